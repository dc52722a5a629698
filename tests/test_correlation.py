"""Pearson jobs on hand-sized tables, golden moments and undefined cases."""

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import stats
from reviewlens.plans import correlation
from tests.fixtures import hand_folder, meta_rows, review_rows, write_folder


@pytest.fixture(scope="module")
def hand(spark):
    return hand_folder(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_price_length_correlation_hand(spark, hand):
    row = one(correlation.price_length_correlation(spark, hand))
    assert row.n == 4
    assert row.r == pytest.approx(-0.815366, abs=1e-6)


def test_nonnull_variant_hand(spark, hand):
    row = one(correlation.price_length_correlation_nonnull(spark, hand))
    assert row.n == 4
    assert row.r == pytest.approx(-0.560612, abs=1e-6)


def test_moments_agree_with_aggregate(spark, hand):
    a = one(correlation.pearson_from_moments(spark, hand))
    b = one(correlation.price_length_correlation(spark, hand))
    assert a.n == b.n and a.r == pytest.approx(b.r, abs=1e-12)


def test_golden_moments(spark):
    # The count and power sums recorded for the original correlation run.
    m = spark.createDataFrame(
        [(57156, 221364.0700000272, 5787234.967057779, 23438528.029087618, 4105045.0819000844, 806520114.3575892)],
        "n BIGINT, sum_x DOUBLE, sum_y DOUBLE, sum_xy DOUBLE, sum_xx DOUBLE, sum_yy DOUBLE",
    )
    row = one(stats.pearson_from_moments(m))
    assert row.r == pytest.approx(0.03828714598766705, abs=1e-12)


@pytest.mark.parametrize(
    "points",
    [[], [(1.0, 2.0)], [(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], [(1.0, 2.0), (2.0, 2.0)]],
)
def test_undefined_r_is_null(spark, points):
    df = spark.createDataFrame(points, "price DOUBLE, avg_length DOUBLE")
    assert one(stats.correlation(df)).r is None
    assert one(stats.pearson_from_moments(stats.moments(df))).r is None


def test_constant_price_across_partitions(spark):
    df = spark.createDataFrame([(0.99, float(y)) for y in range(42)], "price DOUBLE, avg_length DOUBLE").repartition(2)
    assert one(stats.correlation(df)).r is None
    assert one(stats.pearson_from_moments(stats.moments(df))).r is None


def test_r_bounds_and_scaling(spark, sf001):
    base = one(correlation.price_length_correlation(spark, sf001))
    assert -1 <= base.r <= 1
    meta = spark.read.parquet(f"{sf001}/book_meta.parquet").withColumn("price", F.col("price") * 7.5)
    reviews = spark.read.parquet(f"{sf001}/book_reviews.parquet")
    scaled = one(stats.correlation(stats.price_length_observations(reviews, meta)))
    assert scaled.n == base.n and scaled.r == pytest.approx(base.r, abs=1e-9)


def test_pairwise_correlation_matches_explicit_pairs(spark, odd):
    reviews = spark.read.parquet(f"{odd}/book_reviews.parquet")
    meta = spark.read.parquet(f"{odd}/book_meta.parquet")
    fast = one(stats.pairwise_correlation(reviews, meta))
    pairs = (
        stats.review_lengths(reviews, nulls="drop")
        .join(stats.priced_rows(meta, positive=False), "asin")
        .select(F.col("price").alias("x"), F.col("length").cast("double").alias("y"))
    ).collect()
    n = len(pairs)
    mx = sum(p.x for p in pairs) / n
    my = sum(p.y for p in pairs) / n
    sxy = sum((p.x - mx) * (p.y - my) for p in pairs)
    sxx = sum((p.x - mx) ** 2 for p in pairs)
    syy = sum((p.y - my) ** 2 for p in pairs)
    assert fast.n == n
    assert fast.r == pytest.approx(sxy / math.sqrt(sxx * syy), abs=1e-9)


def test_no_observations(spark):
    folder = write_folder(spark, review_rows([(1, "P1", "a b")]), meta_rows([("P2", 1.0)]))
    row = one(correlation.price_length_correlation(spark, folder))
    assert row.n == 0 and row.r is None
    m = one(correlation.moment_sums(spark, folder))
    assert m.n == 0 and m.sum_x is None and m.max_y is None
    c = one(correlation.corr(spark, folder))
    assert c.n == 0 and c.r is None


def test_category_observations(spark):
    # Made-up catalogue rows: a repeated second level, a one-level path and
    # a NULL path must each be handled as the category rule says.
    meta = [
        ("P1", "t", 1.0, None, None, None, [["Books", "Fiction"], ["Shop", "Fiction"], ["Books"]], None, None),
        ("P2", "t", 2.0, None, None, None, [["Books", "Fiction"], None], None, None),
        ("P3", "t", 4.0, None, None, None, [["Books", "Fiction", "Horror"], ["Books", "Travel"]], None, None),
        ("P4", "t", 8.0, None, None, None, [["Books"]], None, None),
    ]
    reviews = review_rows([(1, "P1", "a"), (2, "P2", "a b"), (3, "P3", "a b c d"), (4, "P4", "a")])
    folder = write_folder(spark, reviews, meta)
    got = {r.category: (r.n, r.r) for r in correlation.price_length_correlation_by_category(spark, folder).collect()}
    assert set(got) == {"Fiction", "Travel"}
    assert got["Fiction"][0] == 3 and got["Fiction"][1] == pytest.approx(1.0)
    assert got["Travel"] == (1, None)


def test_grouped_moments_match_each_group(spark, odd):
    reviews = spark.read.parquet(f"{odd}/book_reviews.parquet")
    meta = spark.read.parquet(f"{odd}/book_meta.parquet")
    obs = stats.price_length_observations(reviews, meta).withColumn(
        "band", F.when(F.col("price") < 3, "low").otherwise("high")
    )
    grouped = {r.band: r for r in stats.moments(obs, by=["band"]).collect()}
    for band, row in grouped.items():
        alone = one(stats.moments(obs.where(F.col("band") == band)))
        assert row.n == alone.n
        assert row.sum_xy == pytest.approx(alone.sum_xy)
        assert row.max_y == alone.max_y
