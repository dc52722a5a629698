"""Hashed, smoothed TF-IDF vectors with Spark ML.

The chain is ``Tokenizer`` (lower-case, split at each whitespace
character) -> ``HashingTF`` (Murmur3 x86_32 of the token's UTF-8 bytes,
seed 42, non-negative remainder by the bucket count) -> ``IDF`` (weight
``ln((m + 1) / (df + 1))`` over the m fitted rows).  All three run in the
JVM; fitting the IDF is one distributed aggregate of bucket document
frequencies, and the fitted weights travel to the tasks with the model.

Vectors are returned as plain ``ARRAY<DOUBLE>`` columns indexed by bucket
so that results can be stored, compared and queried like any column.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = "words"
_RAW = "_raw_vector"
_WEIGHTED = "_weighted_vector"


def tokenizer(text: str) -> Tokenizer:
    return Tokenizer(inputCol=text, outputCol=WORDS)


def hashing(num_features: int = 20) -> HashingTF:
    return HashingTF(inputCol=WORDS, outputCol=_RAW, numFeatures=num_features)


def hashed_tfidf_pipeline(text: str = "reviewText", num_features: int = 20) -> Pipeline:
    """Tokenizer -> HashingTF(num_features) -> IDF, not yet fitted."""
    idf = IDF(inputCol=_RAW, outputCol=_WEIGHTED)
    return Pipeline(stages=[tokenizer(text), hashing(num_features), idf])


def with_text(df: DataFrame, text: str) -> DataFrame:
    """Rows whose text is present (the tokenizer rejects NULL)."""
    return df.where(F.col(text).isNotNull())


def fit_hashed_tfidf(df: DataFrame, text: str = "reviewText", num_features: int = 20) -> PipelineModel:
    """Fit the chain on every row of ``df`` with a non-NULL ``text``."""
    return hashed_tfidf_pipeline(text, num_features).fit(with_text(df, text))


def apply_hashed_tfidf(model: PipelineModel, df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """(*keep, words, raw_features, features) for rows with text.

    ``model`` may have been fitted on another table; its text column is
    renamed onto ``text`` of ``df``.
    """
    fitted_text = model.stages[0].getInputCol()
    rows = with_text(df, text).select(*keep, F.col(text).alias(fitted_text))
    out = model.transform(rows)
    return out.select(
        *keep,
        WORDS,
        vector_to_array(_RAW).alias("raw_features"),
        vector_to_array(_WEIGHTED).alias("features"),
    )


def tokens(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """(*keep, words) for rows with text."""
    return tokenizer(text).transform(with_text(df, text)).select(*keep, WORDS)


def bucket_counts(df: DataFrame, text: str, keep: list[str], num_features: int = 20) -> DataFrame:
    """(*keep, raw_features): token counts per hash bucket, rows with text."""
    hashed = hashing(num_features).transform(tokenizer(text).transform(with_text(df, text)))
    return hashed.select(*keep, vector_to_array(_RAW).alias("raw_features"))


def bucket_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(bucket, doc_freq, num_docs, idf): what the fitted IDF stage learned.

    One row per bucket, built from the fitted model's own arrays.
    """
    idf_model = model.stages[-1]
    weights = idf_model.idf.toArray().tolist()
    rows = [
        (b, int(d), int(idf_model.numDocs), float(w))
        for b, (d, w) in enumerate(zip(idf_model.docFreq, weights))
    ]
    return spark.createDataFrame(rows, "bucket INT, doc_freq BIGINT, num_docs BIGINT, idf DOUBLE")
