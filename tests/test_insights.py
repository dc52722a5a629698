"""Site reports without a SQL statement, against plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import review_length
from reviewlens.plans import insights


def test_review_length_by_rating(spark, sf001):
    got = {r.overall: r for r in insights.review_length_by_rating(spark, sf001).collect()}
    rows = (
        spark.read.parquet(f"{sf001}/book_reviews.parquet")
        .where(F.col("overall").isNotNull())
        .select("overall", review_length("reviewText").alias("n"))
        .collect()
    )
    by = {}
    for r in rows:
        by.setdefault(r.overall, []).append(r.n)
    assert set(got) == set(by)
    for rating, lengths in by.items():
        lengths = np.sort(np.array(lengths))
        g = got[rating]
        assert g.reviews == len(lengths)
        assert g.avg_length == pytest.approx(lengths.mean())
        # Approximate quantiles: the value must sit at a rank close to the target.
        for q, value in ((0.5, g.median_length), (0.9, g.p90_length)):
            rank = np.searchsorted(lengths, value, side="right") / len(lengths)
            low = np.searchsorted(lengths, value, side="left") / len(lengths)
            assert low - 0.01 <= q <= rank + 0.01
