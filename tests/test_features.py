"""Hashed TF-IDF against a plain Python Murmur3 and the recorded toy vectors."""

import math
import re

import pytest

from reviewlens.operators import features

MASK = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Murmur3 x86_32 as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = _rotl((k * c1) & MASK, 15) * c2 & MASK
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & MASK
    tail = data[4 * n :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = _rotl((k * c1) & MASK, 15) * c2 & MASK
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, n: int = 20) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def test_spot_buckets():
    assert [bucket(t) for t in ["spark", "book", "the", "a", "café", ""]] == [6, 13, 17, 7, 1, 12]


def test_toy_sentences(spark):
    # Three short example sentences and the bucket counts Spark gives them.
    df = spark.createDataFrame(
        [(0, "Hi I heard about Spark"), (1, "I wish Java could use case classes"), (2, "Logistic regression models are neat")],
        "id INT, sentence STRING",
    )
    model = features.fit_hashed_tfidf(df, "sentence", 20)
    rows = {r.id: r for r in features.apply_hashed_tfidf(model, df, "sentence", ["id"]).collect()}
    expected = [{6: 1, 8: 1, 13: 1, 16: 2}, {0: 1, 2: 1, 7: 2, 13: 1, 15: 1, 16: 1}, {3: 1, 4: 1, 6: 1, 11: 1, 19: 1}]
    for i, counts in enumerate(expected):
        assert {b: v for b, v in enumerate(rows[i].raw_features) if v} == counts
    weights = {r.bucket: r.idf for r in features.bucket_weights(spark, model).collect()}
    assert weights[16] == pytest.approx(0.287682, abs=1e-6)
    assert weights[8] == pytest.approx(0.693147, abs=1e-6)
