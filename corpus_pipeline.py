"""From raw documents to packed training rows, as a chain of Spark jobs.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet before the next stage reads it, so a stage can be run again
on its own.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.decontam import decontaminated
from reviewlens.llm.neardup import near_duplicates
from reviewlens.llm.packing import VOCABULARY, packed_with_ids, token_pieces
from reviewlens.llm.pii import masked
from reviewlens.llm.quality import quality_scores
from reviewlens.llm.store import identified, one_row_each, small_batches, stored, without_ids


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted again, after a change of the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, accepts."""
    small_batches(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = quality_scores(identified(docs), labels.select("doc_id", F.col("quality").alias("label")))
    return without_ids(docs, scores.where("score < 0.5"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Rows that share an id are one document, and so are rows without an id that
    share a text.  Documents without words are duplicates of nothing and stay.
    """
    small_batches(spark)
    docs = stored(one_row_each(docs), "one-row-each")
    return without_ids(docs, near_duplicates(identified(docs)).where("doc_id <> component_id"))


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats items of ``benchmark``.

    The passages of 13 or more words that they repeat are cut out.
    """
    small_batches(spark)
    return _measured(decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), cut_words=13))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    small_batches(spark)
    return _measured(masked(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces with their places in rows of 4096 tokens.

    ``ids`` holds a piece's tokens as little-endian 32-bit numbers.
    """
    small_batches(spark)
    return packed_with_ids(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), with_ids=True))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_test_items),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
