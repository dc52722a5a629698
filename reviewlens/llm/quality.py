"""A learned quality score: word vectors, pooled, and a small network.

Word vectors come from random indexing: every token has a fixed sparse random
vector, and a token's meaning is the sum of the random vectors of its
neighbours, so tokens used alike get similar vectors without any matrix
factorisation.  Tokens are runs of one kind of character; those too rare to
have a vector share one with tokens of the same kind and length, and a token
that only repeats one just before it counts as a repetition.  A document is
the mean and the spread of its token vectors.  A two-layer network turns that
into a probability, calibrated by a temperature on examples that were kept out
of the training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.store import stored
from reviewlens.llm.training import descend, examples, sampled, sigmoid
from reviewlens.llm.words import Words, chunks, frugal, long_column, split_words

VOCABULARY = 4096
DIMENSIONS = 32
REACH = 2
HIDDEN = 32
LONGEST_SHAPE = 8

# Kinds of characters: small and non-ASCII letters, capitals, digits, marks.
_KINDS = np.full(256, 4, np.uint8)
_KINDS[:0x21] = 0
_KINDS[0x7F] = 0
_KINDS[0x30:0x3A] = 3
_KINDS[0x41:0x5B] = 2
_KINDS[0x61:0x7B] = 1
_KINDS[0x80:] = 1


def _token_ids(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each token in the sorted ``vocabulary``, or of its shape after it.

    Repetitions of one of the two tokens before have the last place.
    """
    shape = (_KINDS[words.data[words.start]].astype(np.int64) - 1) * LONGEST_SHAPE
    shape += np.minimum(words.end - words.start, LONGEST_SHAPE) - 1
    ids = len(vocabulary) + shape
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        ids = np.where(vocabulary[at] == words.hashes, at, ids)
    text = words.text_of()
    for step in (1, 2):
        again = (words.hashes[step:] == words.hashes[:-step]) & (text[step:] == text[:-step])
        ids[step:][again] = _n_tokens(vocabulary) - 1
    return ids


def _n_tokens(vocabulary: np.ndarray) -> int:
    return len(vocabulary) + 4 * LONGEST_SHAPE + 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in chunks(batch.column("text")):
            tokens, n = np.unique(split_words(texts, _KINDS).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([long_column(tokens), pa.array(n)], ["token", "n"])


def _neighbours(vocabulary: np.ndarray):
    """Sums of the random vectors around each token, per task."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = _n_tokens(vocabulary)
        index = np.random.default_rng(5).choice([-1.0, 0, 0, 0, 0, 1.0], (n, DIMENSIONS))
        sums = np.zeros((n, DIMENSIONS))
        for batch in batches:
            for _, texts in chunks(batch.column("text")):
                words = split_words(texts, _KINDS)
                ids, text = _token_ids(words, vocabulary), words.text_of()
                for step in range(1, REACH + 1):
                    near = text[step:] == text[:-step]
                    left, right = ids[:-step][near], ids[step:][near]
                    for d in range(DIMENSIONS):
                        sums[:, d] += np.bincount(left, index[right, d], n) + np.bincount(right, index[left, d], n)
        used = np.flatnonzero(np.abs(sums).sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sums[used].tolist(), pa.list_(pa.float64()))], ["token", "vector"]
        )

    return task


def word_vectors(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(vocabulary, vectors) learned from all of ``texts`` (text)."""
    counts = texts.mapInArrow(frugal(_counted), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    frequent = counts.where("n >= 5").orderBy(F.desc("n"), "token").limit(VOCABULARY).collect()
    vocabulary = np.sort(np.array([r.token for r in frequent], np.int64).view(np.uint64))
    sums = texts.mapInArrow(frugal(_neighbours(vocabulary)), "token long, vector array<double>").groupBy("token")
    vectors = np.zeros((_n_tokens(vocabulary), DIMENSIONS), np.float32)
    for row in sums.agg(*(F.sum(F.col("vector")[d]).alias(f"d{d}") for d in range(DIMENSIONS))).collect():
        vectors[row.token] = row[1:]
    return vocabulary, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(words: Words, vocabulary: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's token vectors; zeros without tokens."""
    n = np.diff(words.first)
    out = np.zeros((len(n), 2 * DIMENSIONS), np.float32)
    some = np.flatnonzero(n)
    if len(some):
        each = vectors[_token_ids(words, vocabulary)]
        mean = np.add.reduceat(each, words.first[some]) / n[some, None]
        np.square(each, out=each)
        square = np.add.reduceat(each, words.first[some]) / n[some, None]
        out[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
    return out


class Network:
    """Two layers with a temperature; plain numpy, sent to tasks as it is."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 1500, batch: int = 256):
        rng = np.random.default_rng(11)
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.centre) / self.scale
        apart = np.arange(len(y)) % 5 == 0  # for the temperature
        train, target = x[~apart], y[~apart]

        def gradient(weights: list[np.ndarray], _: int) -> list[np.ndarray]:
            w1, b1, w2, b2 = weights
            some = rng.integers(0, len(train), min(batch, len(train)))
            inner = np.tanh(train[some] @ w1 + b1)
            error = (sigmoid(inner @ w2 + b2) - target[some]) / len(some)
            back = np.outer(error, w2) * (1 - inner * inner)
            decay = 1e-4
            return [
                train[some].T @ back + decay * w1,
                back.sum(axis=0),
                inner.T @ error + decay * w2,
                np.array([error.sum()]),
            ]

        wide = x.shape[1]
        start = [rng.normal(0, wide**-0.5, (wide, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        self.weights, self.temperature = descend(gradient, start, steps), 1.0
        logits = self._logits(x[apart])
        sure = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(y[apart] > 0, -1, 1) * logits / t).mean() for t in sure]
        self.temperature = float(sure[int(np.argmin(loss))])

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(x @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self._logits((x - self.centre) / self.scale) / self.temperature)


def _mapped(vocabulary: np.ndarray, vectors: np.ndarray, finish, name: str):
    """Task that adds ``finish(features)`` as a column and drops the text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.drop_columns(["text"])
            for row, texts in chunks(batch.column("text")):
                found = finish(pooled(split_words(texts, _KINDS), vocabulary, vectors))
                part = rest.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, name])

    return task


def quality_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """(doc_id, score): how likely each of ``docs`` (doc_id, text) has label 1.

    ``labels`` (doc_id, label 0 or 1) are what to learn from; at most
    ``max_examples`` of them are used, chosen by a hash of the id.  Token
    counts and vectors come from all of ``docs``.  Only the text is looked at.  Empty and NULL texts get the score of a text without
    tokens.  Without examples of both labels every score is the share of
    label 1, or 0.5 without any.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    known = examples(docs, sampled(labels, max_examples), "quality")
    vocabulary, vectors = word_vectors(docs)
    features = known.select("doc_id", F.col("label").cast("double").alias("label"), "text").mapInArrow(
        _mapped(vocabulary, vectors, lambda x: pa.array(x.tolist(), pa.list_(pa.float32())), "x"),
        "doc_id long, label double, x array<float>",
    )
    rows = sorted(features.collect())  # at most max_examples short rows
    y = np.array([r.label for r in rows])
    if len(set(y)) == 2:
        network = Network(np.array([r.x for r in rows], np.float64), y)
        score = network.score
    else:
        share = float(y.mean()) if len(y) else 0.5

        def score(x: np.ndarray) -> np.ndarray:
            return np.full(len(x), share)

    return docs.mapInArrow(
        frugal(_mapped(vocabulary, vectors, lambda x: pa.array(np.asarray(score(x), np.float64)), "score")),
        "doc_id long, score double",
    )


def held_out(parts: int, part: int):
    """Column: whether a document is kept out of training, by crc32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Every document with its quality score, learned from two thirds of the labels.

    (doc_id, held_out, score, predicted).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(3, 1))
    scores = quality_scores(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scores.select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
