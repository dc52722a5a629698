"""Jobs on price and review length, each a function of (spark, data_dir).

``data_dir`` is a folder holding the ``book_reviews`` and ``book_meta``
tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import stats
from reviewlens.sources.tables import read_metadata, read_reviews


def avg_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review length (space-separated pieces) of every reviewed product.

    NULL review text counts as '' (one piece); NULL product keys are left out.
    """
    return stats.average_length(read_reviews(spark, data_dir))


def price_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do dearer products get longer reviews?  One row (n, r).

    One observation per metadata row with a price above zero whose product
    has reviews: x = price, y = the product's mean review length (NULL text
    as '').  r is NULL when undefined (fewer than two observations or a
    constant variable).
    """
    obs = stats.price_length_observations(read_reviews(spark, data_dir), read_metadata(spark, data_dir))
    return stats.correlation(obs)


def price_length_correlation_nonnull(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join-first variant of the correlation: (n, r).

    NULL texts and NULL/NaN prices are dropped, zero prices kept, and each
    distinct (asin, price) is one observation.
    """
    obs = stats.price_length_observations(
        read_reviews(spark, data_dir),
        read_metadata(spark, data_dir),
        nulls="drop",
        positive=False,
        distinct_prices=True,
    )
    return stats.correlation(obs)


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review length and review count per (asin, price).

    Over reviews with text joined to metadata rows with a real price.
    """
    obs = stats.price_length_observations(
        read_reviews(spark, data_dir),
        read_metadata(spark, data_dir),
        nulls="drop",
        positive=False,
        distinct_prices=True,
    )
    return obs.select("asin", "price", "avg_length", F.col("reviews").cast("long"))


def _default_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_length_observations(read_reviews(spark, data_dir), read_metadata(spark, data_dir))


def moment_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, five power sums and ranges of the price/length observations."""
    return stats.moments(_default_observations(spark, data_dir))


def pearson_from_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r recomputed from the count and the five power sums."""
    return stats.pearson_from_moments(stats.moments(_default_observations(spark, data_dir)))


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numerator and denominator factors of the Pearson formula."""
    return stats.pearson_factors(stats.moments(_default_observations(spark, data_dir)))


def corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of price and review length taken review by review.

    Every (metadata row, review) pair of a product is one observation; NULL
    texts and NULL/NaN prices are dropped, zero prices kept.
    """
    return stats.pairwise_correlation(read_reviews(spark, data_dir), read_metadata(spark, data_dir))


def join_on_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positively priced metadata rows beside their product's mean review length.

    The review side is keyed ``asin_id``, joined on ``asin == asin_id``,
    and the duplicate key dropped.
    """
    lengths = stats.average_length(read_reviews(spark, data_dir)).withColumnRenamed("asin", "asin_id")
    prices = stats.priced_rows(read_metadata(spark, data_dir), positive=True)
    return prices.join(lengths, prices.asin == lengths.asin_id, "inner").drop("asin_id")


def price_length_correlation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of price and mean review length per second-level category.

    A metadata row observes once in each distinct second element of its
    category paths.
    """
    meta = read_metadata(spark, data_dir).withColumn(
        "second_levels",
        F.array_distinct(
            F.filter(
                F.transform("categories", lambda path: F.try_element_at(path, F.lit(2))),
                lambda c: c.isNotNull(),
            )
        ),
    )
    obs = stats.price_length_observations(
        read_reviews(spark, data_dir), meta, extra=["second_levels"]
    ).select("price", "avg_length", F.explode("second_levels").alias("category"))
    return stats.correlation(obs, by=["category"]).select("category", "n", "r")
