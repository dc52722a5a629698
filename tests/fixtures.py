"""Small hand-built tables written as a data folder, for job-level tests."""

from __future__ import annotations

import os
import tempfile

from reviewlens.sources.schemas import METADATA, REVIEWS

# Reviews of the hand-sized cases: (row_id, asin, reviewText).
HAND_REVIEWS = [
    (1, "P1", "Good book"),
    (2, "P1", "good  GOOD read!"),
    (3, "P2", "It's a_bad book"),
    (4, "P2", None),
    (5, "P3", ""),
    (6, "P4", "Café book"),
    (7, "P5", "book"),
    (8, "P9", "no product book"),
    (9, "P6", None),
]
# Prices of the hand-sized products; P9 has no product row.
HAND_PRICES = [("P1", 1.0), ("P2", 2.0), ("P3", 4.0), ("P4", 0.0), ("P5", None), ("P6", 8.0), ("P7", 3.0)]


def review_rows(rows):
    """Full review rows from (row_id, asin, reviewText) triples."""
    return [(r, a, "[0, 0]", 5, t, "01 1, 2010", "A1", "Name", "Sum", 1262304000) for r, a, t in rows]


def meta_rows(prices):
    return [(a, f"title {a}", p, None, None, None, [["Books", "Fiction"]], None, None) for a, p in prices]


def write_folder(spark, reviews=None, meta=None, extra: dict | None = None) -> str:
    """A fresh data folder holding the given tables as Parquet."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if reviews is not None:
        spark.createDataFrame(reviews, REVIEWS).coalesce(1).write.parquet(os.path.join(folder, "book_reviews.parquet"))
    if meta is not None:
        spark.createDataFrame(meta, METADATA).coalesce(1).write.parquet(os.path.join(folder, "book_meta.parquet"))
    for name, df in (extra or {}).items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def hand_folder(spark) -> str:
    return write_folder(spark, review_rows(HAND_REVIEWS), meta_rows(HAND_PRICES))
