"""Price versus review length: per-product lengths, observations, Pearson r.

Design notes for large inputs:

* Review rows are always reduced to one row per product (count, sum,
  spread) *before* any join, with Spark's partial aggregation combining on
  the map side.  A product holding a third of all reviews therefore costs
  one row per map task, not a third of the shuffle.
* Joins then pair per-product rows with metadata rows, two tables sized
  by the catalogue rather than by the review volume; adaptive execution
  broadcasts the smaller side when its measured size allows.
* Global statistics are single aggregates whose partial states merge
  across tasks; r comes from centred moments (``covar_pop``,
  ``stddev_pop``) rather than raw power sums wherever the observations
  exist as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.numeric import (
    clamp_unit,
    pearson_agg,
    pearson_from_sums,
    positive_price,
    real_number,
)
from reviewlens.functions.text import review_length
from reviewlens.session import shared_dir


def review_lengths(reviews: DataFrame, text: str = "reviewText", nulls: str = "empty") -> DataFrame:
    """One row per review with a product: (row_id?, asin, length).

    ``nulls='empty'`` counts a NULL text as '' (length 1); ``nulls='drop'``
    leaves such reviews out.
    """
    df = reviews.where(F.col("asin").isNotNull())
    if nulls == "drop":
        df = df.where(F.col(text).isNotNull())
        length = review_length(text, nulls="keep")
    elif nulls == "empty":
        length = review_length(text, nulls="empty")
    else:
        raise ValueError("nulls must be 'empty' or 'drop'")
    return df.select("asin", length.alias("length"))


def product_lengths(reviews: DataFrame, text: str = "reviewText", nulls: str = "empty") -> DataFrame:
    """Per product: ``reviews`` (rows counted) and ``avg_length``."""
    return (
        review_lengths(reviews, text, nulls)
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("length").alias("avg_length"))
    )


def average_length(reviews: DataFrame, text: str = "reviewText", nulls: str = "empty") -> DataFrame:
    """(asin, avg_length): mean length of each product's reviews."""
    return product_lengths(reviews, text, nulls).select("asin", "avg_length")


def priced_rows(meta: DataFrame, positive: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Metadata rows with a usable price: (asin, price, *extra).

    ``positive=True`` keeps prices above zero; otherwise any real price
    (not NULL, not NaN), zero included.
    """
    keep = positive_price("price") if positive else real_number("price")
    cols = ["asin", "price"] + list(extra or [])
    return meta.where(F.col("asin").isNotNull() & keep).select(*cols)


def price_length_observations(
    reviews: DataFrame,
    meta: DataFrame,
    nulls: str = "empty",
    positive: bool = True,
    distinct_prices: bool = False,
    extra: list[str] | None = None,
) -> DataFrame:
    """Observations (asin, price, avg_length, reviews[, extra]).

    Default: one observation per metadata row with a positive price whose
    product has reviews; NULL texts count as ''.  With ``nulls='drop'``,
    ``positive=False`` and ``distinct_prices=True`` it is the join-first
    variant: NULL texts dropped, zero prices kept, one observation per
    distinct (asin, price).  Aggregating reviews before the join gives the
    same means as averaging the joined rows, without shuffling them.
    """
    prices = priced_rows(meta, positive, extra)
    if distinct_prices:
        prices = prices.dropDuplicates(["asin", "price"])
    return prices.join(product_lengths(reviews, nulls=nulls), "asin")


def correlation(obs: DataFrame, x: str = "price", y: str = "avg_length", by: list[str] | None = None) -> DataFrame:
    """(n, r) over the observation rows, optionally per group ``by``."""
    aggs = [F.count(F.lit(1)).alias("n"), pearson_agg(x, y).alias("r")]
    if by:
        return obs.groupBy(*by).agg(*aggs)
    return obs.agg(*aggs)


def moments(obs: DataFrame, x: str = "price", y: str = "avg_length", by: list[str] | None = None) -> DataFrame:
    """n, the five power sums and the ranges of x and y: one row, or one
    per group ``by``."""
    cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
    grouped = obs.groupBy(*by) if by else obs
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cx).alias("sum_x"),
        F.sum(cy).alias("sum_y"),
        F.sum(cx * cy).alias("sum_xy"),
        F.sum(cx * cx).alias("sum_xx"),
        F.sum(cy * cy).alias("sum_yy"),
        F.min(cx).alias("min_x"),
        F.max(cx).alias("max_x"),
        F.min(cy).alias("min_y"),
        F.max(cy).alias("max_y"),
    )


def ranges_differ(m: DataFrame) -> Column | None:
    """The constant-variable test, when the moments carry ranges."""
    if {"min_x", "max_x", "min_y", "max_y"} <= set(m.columns):
        return (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    return None


def pearson_from_moments(m: DataFrame) -> DataFrame:
    """(n, r) from a moments row (see :func:`moments`)."""
    r = pearson_from_sums("n", "sum_x", "sum_y", "sum_xy", "sum_xx", "sum_yy", ranges_differ(m))
    return m.select(F.col("n").cast("long").alias("n"), r.alias("r"))


def pearson_factors(m: DataFrame) -> DataFrame:
    """The parts of the Pearson formula: numerator, both factors, root."""
    n = F.col("n").cast("double")
    numerator = n * F.col("sum_xy") - F.col("sum_x") * F.col("sum_y")
    left = n * F.col("sum_xx") - F.col("sum_x") * F.col("sum_x")
    right = n * F.col("sum_yy") - F.col("sum_y") * F.col("sum_y")
    return m.select(
        F.col("n").cast("long").alias("n"),
        numerator.alias("numerator"),
        left.alias("left"),
        right.alias("right"),
        F.sqrt(left * right).alias("denominator"),
    )


def pairwise_correlation(reviews: DataFrame, meta: DataFrame, text: str = "reviewText") -> DataFrame:
    """(n, r) over every (metadata row, review) pair of the same product.

    Each pair is one observation (x = price, y = that review's length);
    reviews with NULL text and NULL/NaN prices are left out, zero prices
    kept.  The pairs are never built: within a product they form the
    cross product of its prices and its lengths, so the centred co-moment
    of a product is ``m * c * (mean_x - X)(mean_y - Y)`` and its variances
    follow from per-product means and spreads.  Both inputs are reduced
    to one row per product first, which also removes the skew of a
    product with a very large share of the reviews.  Runs one job when
    called (the checkpoint of the per-product table).
    """
    lengths = (
        review_lengths(reviews, text, nulls="drop")
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.avg("length").alias("my"),
            (F.var_pop("length") * F.count(F.lit(1))).alias("m2y"),
            F.min("length").alias("min_y"),
            F.max("length").alias("max_y"),
        )
    )
    prices = (
        priced_rows(meta, positive=False)
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.avg("price").alias("mx"),
            (F.var_pop("price") * F.count(F.lit(1))).alias("m2x"),
            F.min("price").alias("min_x"),
            F.max("price").alias("max_x"),
        )
    )
    # One row per product with both reviews and prices.  It is
    # checkpointed because r takes two passes over it (the centre, then
    # the centred sums); the second pass then reads this small table
    # instead of scanning the reviews again.
    shared_dir(reviews.sparkSession)
    per_product = (
        lengths.join(prices, "asin").withColumn("w", F.col("c").cast("double") * F.col("m")).checkpoint()
    )
    centre = per_product.select(
        F.struct(
            (F.sum(F.col("w") * F.col("mx")) / F.sum("w")).alias("x"),
            (F.sum(F.col("w") * F.col("my")) / F.sum("w")).alias("y"),
        )
    ).scalar()
    dx = F.col("mx") - centre.getField("x")
    dy = F.col("my") - centre.getField("y")
    co = F.sum(F.col("w") * dx * dy)
    vx = F.sum(F.col("c") * (F.col("m2x") + F.col("m") * dx * dx))
    vy = F.sum(F.col("m") * (F.col("m2y") + F.col("c") * dy * dy))
    n = F.coalesce(F.sum(F.col("c") * F.col("m")), F.lit(0)).cast("long")
    defined = (
        (n >= 2)
        & (F.min("min_x") < F.max("max_x"))
        & (F.min("min_y") < F.max("max_y"))
    )
    r = F.when(defined, clamp_unit(F.try_divide(co, F.sqrt(vx * vy))))
    return per_product.agg(n.alias("n"), r.alias("r"))
