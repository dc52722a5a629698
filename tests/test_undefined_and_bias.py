"""Hand-worked cases: undefined correlations, NULL against empty structs, rating bias."""

import pytest

from reviewlens.functions.numeric import pearson_agg
from reviewlens.operators.quality import key_conflicts
from reviewlens.plans import insights
from reviewlens.sources.schemas import METADATA
from tests.fixtures import write_folder


def test_infinite_value_has_no_correlation(spark):
    rows = spark.createDataFrame([(float("inf"), 1.0), (1.0, 2.0), (2.0, 4.0)], "x double, y double")
    assert rows.agg(pearson_agg("x", "y").alias("r")).first().r is None


def test_null_struct_differs_from_struct_of_nulls(spark):
    none = ("P1", None, None, None, None, None, None, None, None)
    empty = ("P1", None, None, None, None, None, None, (None, None, None, None), None)
    found = key_conflicts(spark.createDataFrame([none, empty, empty], METADATA), "asin", "price").first()
    assert (found["rows"], found.versions) == (3, 2)


def test_reviewer_rating_bias(spark):
    # P1 is rated 5, 5, 2 (mean 4) by A, A, B; P2 is rated 3 by A three times and 1 by B three times (mean 2).
    rated = [("P1", "A", 5)] * 2 + [("P1", "B", 2)] + [("P2", "A", 3)] * 3 + [("P2", "B", 1)] * 3
    rows = [(i, a, None, n, None, None, r, None, None, None) for i, (a, r, n) in enumerate(rated)]
    got = insights.reviewer_rating_bias(spark, write_folder(spark, reviews=rows)).collect()
    # A: (2 * 1 + 3 * 1) / 5; B has four reviews only.
    assert [(r.reviewerID, r.reviews, r.bias) for r in got] == [("A", 5, pytest.approx(1.0))]
