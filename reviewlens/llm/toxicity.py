"""A toxicity classifier learned from confirmed cases and unlabelled text.

Reviewers confirm toxic documents, but nobody labels everything else, so what
is not confirmed is a mixture.  The non-negative positive-unlabelled risk
corrects for that: with a share p of toxic text, the loss of calling unlabelled
text harmless, less p times the same loss on the confirmed cases, estimates the
loss on truly harmless text.  Where that estimate turns negative the model has
begun to learn single documents by heart, and the step is undone.

A document is the set of its words; only words that confirmed cases hold far
more often than unlabelled text become features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.quality import held_out
from reviewlens.llm.training import descend, examples, sampled, sigmoid
from reviewlens.llm.words import ALPHANUMERIC, chunks, long_column, split_words

MAX_WORDS = 512
# Log-likelihood by which a word must favour the positives (about ln of 3 million).
MIN_EVIDENCE = 15


def _words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, word) pairs."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    text = words.text_of()
    order = np.lexsort((words.hashes, text))
    text, hashes = text[order], words.hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positive = batch.column("positive").to_numpy(zero_copy_only=False).astype(bool)
        for row, texts in chunks(batch.column("text")):
            text, hashes = _words_of(texts)
            words, place = np.unique(hashes, return_inverse=True)
            toxic = np.bincount(place, positive[row + text], len(words)).astype(np.int64)
            other = np.bincount(place, minlength=len(words)) - toxic
            yield pa.RecordBatch.from_arrays([long_column(words), pa.array(toxic), pa.array(other)], ["word", "toxic", "other"])


def telling_words(known: DataFrame, n_positive: int, n_other: int, prior: float) -> np.ndarray:
    """Sorted hashes of the words most typical of the positive examples.

    At least half of the texts with such a word are toxic by this estimate,
    and its frequency in the positives isn't one that some of many thousand
    rare words reach by chance.
    """
    counts = known.mapInArrow(_counted, "word long, toxic long, other long").groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic >= 3")
    ratio = (F.col("toxic") / n_positive) / ((F.col("other") + 1) / max(1, n_other))
    weight = F.col("toxic") * F.log(ratio)
    best = counts.where((prior * ratio >= 0.5) & (weight >= MIN_EVIDENCE)).orderBy(F.desc(weight), "word").limit(MAX_WORDS).select("word").collect()
    return np.sort(np.array([r.word for r in best], np.int64).view(np.uint64))


def _present(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs of the feature words that occur."""
    if not len(words):
        return np.zeros(0, int), np.zeros(0, int)
    found = split_words(texts, ALPHANUMERIC, lower=True)
    at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
    known = words[at] == found.hashes
    pairs = np.unique(found.text_of()[known] * len(words) + at[known])
    return pairs // len(words), pairs % len(words)


def positive_unlabelled(confirmed: np.ndarray, sample: np.ndarray, prior: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model under the non-negative PU risk.

    A share ``prior`` of the rows of ``sample`` is toxic, those included that
    are ``confirmed`` as well.
    """
    # Most texts hold the same few words or none: each kind of row once, with its share.
    toxic, n_toxic = np.unique(confirmed, axis=0, return_counts=True)
    other, n_other = np.unique(sample, axis=0, return_counts=True)
    n_toxic, n_other = n_toxic / n_toxic.sum(), n_other / n_other.sum()

    def gradient(weights: list[np.ndarray], _: int) -> list[np.ndarray]:
        w, b = weights
        p, u = sigmoid(toxic @ w + b), sigmoid(other @ w + b)
        # Sigmoid loss: 1 - p for label 1, p for label 0; bounded, so no single text rules.
        slope_p, slope_u = p * (1 - p) * n_toxic, u * (1 - u) * n_other
        if u @ n_other >= prior * (p @ n_toxic):
            on_toxic, on_other = -2 * prior * slope_p, slope_u
        else:
            on_toxic, on_other = prior * slope_p, -slope_u
        return [toxic.T @ on_toxic + other.T @ on_other + 1e-5 * w, np.array([on_toxic.sum() + on_other.sum()])]

    w, b = descend(gradient, [np.zeros(confirmed.shape[1]), np.array([np.log(prior / (1 - prior))])], steps, rate=0.03)
    return w, float(b[0])


def toxicity_scores(
    docs: DataFrame, positives: DataFrame, unlabelled: DataFrame, prior: float, max_examples: int = 20_000
) -> DataFrame:
    """(doc_id, score): how likely each of ``docs`` (doc_id, text) is toxic.

    ``positives`` (doc_id) are confirmed toxic documents, ``unlabelled``
    (doc_id) documents of any kind, confirmed ones too, a share ``prior`` of
    which is toxic; at most ``max_examples`` of each are used, chosen by a hash of the id.  Empty
    and NULL texts get the score of a text without telling words.  Without
    positives every score is ``prior``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prior = min(max(float(prior), 0.001), 0.9)
    positives = sampled(positives.select("doc_id").where("doc_id IS NOT NULL").distinct(), max_examples)
    unlabelled = sampled(unlabelled.select("doc_id").where("doc_id IS NOT NULL").distinct(), max_examples)
    chosen = positives.withColumn("positive", F.lit(True)).unionByName(unlabelled.withColumn("positive", F.lit(False)))
    kinds = [F.max("positive").alias("positive"), F.min("positive").alias("confirmed_only")]
    known = examples(docs, chosen.groupBy("doc_id").agg(*kinds), "toxicity")
    sizes = {r.positive: r["count"] for r in known.groupBy("positive").count().collect()}
    n_positive, n_other = sizes.get(True, 0), sizes.get(False, 0)
    words = telling_words(known, n_positive, n_other, prior) if n_positive and n_other else np.zeros(0, np.uint64)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                text, word = _present(texts, words)
                lists = np.split(word, np.searchsorted(text, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("positive").slice(row, len(texts)),
                        batch.column("confirmed_only").slice(row, len(texts)),
                        pa.array([x.tolist() for x in lists], pa.list_(pa.int32())),
                    ],
                    ["positive", "confirmed_only", "words"],
                )

    weights, bias = np.zeros(len(words)), float(np.log(prior / (1 - prior)))
    if len(words):
        # At most twice max_examples short rows.
        rows = known.select("positive", "confirmed_only", "text")
        rows = rows.mapInArrow(features, "positive boolean, confirmed_only boolean, words array<int>").collect()
        x = np.zeros((len(rows), len(words)), np.float32)
        for i, row in enumerate(rows):
            x[i, row.words] = 1
        weights, bias = positive_unlabelled(x[[r.positive for r in rows]], x[[not r.confirmed_only for r in rows]], prior)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                text, word = _present(texts, words)
                total = np.bincount(text, weights[word], len(texts)) + bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(sigmoid(total))], ["doc_id", "score"]
                )

    return docs.mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Every document with its toxicity, learned from three quarters of the ids.

    (doc_id, held_out, score, predicted).  The share of toxic text is taken
    from the same labels.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(4, 2) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    scores = toxicity_scores(docs, labels.where("toxic = 1"), docs.where(~held_out(4, 2)), prior)
    return scores.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
