"""When products are reviewed, and by how many people: bursts and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.plans.insights import review_day
from reviewlens.session import job_dir
from reviewlens.sources import versions
from reviewlens.sources.tables import read_reviews

# Seconds that may pass between two reviews of the same burst.
BURST_GAP = 2 * 86_400
# 2**15 registers: a standard error of 0.6 % in at most 32 kB a day.
SKETCH_SIZE = 15


def bursts(reviews: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Runs of ``reviews`` (asin, unixReviewTime, overall) of a product at most ``gap`` seconds apart.

    Returns (asin, first_time, last_time, reviews, avg_rating); reviews without
    a product or a time don't count.

    Time is cut into slots of ``gap`` seconds.  Reviews in one slot always
    belong together, so each slot is summed up first, and what is put in order
    is a row per product and slot, however many reviews a product has.
    """
    time = F.col("unixReviewTime")
    slots = (
        reviews.where(F.col("asin").isNotNull() & time.isNotNull())
        .groupBy("asin", (time - F.pmod(time, F.lit(gap))).alias("slot"))
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.count(F.lit(1)).alias("reviews"),
            F.sum("overall").alias("stars"),
            F.count("overall").alias("rated"),
        )
    )
    order = Window.partitionBy("asin").orderBy("slot")
    starts = F.coalesce(F.col("first_time") - F.lag("last_time").over(order) > gap, F.lit(True))
    runs = slots.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
    return (
        runs.groupBy("asin", "run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("reviews").alias("reviews"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        )
        .drop("run")
    )


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and run of reviews at most two days apart: its times, size and mean rating."""
    return bursts(read_reviews(spark, data_dir))


def daily_reviewers(reviews: DataFrame) -> DataFrame:
    """(day, reviews, reviewers): per UTC day the number of reviews and a sketch of who wrote them.

    Sketches of any days merge into one that counts each reviewer once.
    """
    counted = reviews.where(F.col("reviewerID").isNotNull() & F.col("unixReviewTime").isNotNull())
    # Hashed, since the sketch would pass over an empty key.
    who = F.hll_sketch_agg(F.xxhash64("reviewerID"), F.lit(SKETCH_SIZE))
    return counted.groupBy(review_day().alias("day")).agg(F.count(F.lit(1)).alias("reviews"), who.alias("reviewers"))


def by_period(days: DataFrame, periods: tuple[str, ...] = ("month", "quarter", "year")) -> DataFrame:
    """(period, start, reviews, reviewers) of each of ``periods``, from ``daily_reviewers`` alone."""
    each = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in periods)))
    return (
        days.select(each.alias("of"), "reviews", "reviewers")
        .groupBy("of")
        .agg(F.sum("reviews").alias("reviews"), F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("reviewers"))
        .select("of.*", "reviews", "reviewers")
    )


def reviewers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, quarter and year: reviews, and about how many people wrote them.

    The daily summaries are kept as a table, from which other spans of days
    can be counted as well.
    """
    days = daily_reviewers(read_reviews(spark, data_dir))
    path = versions.publish(days, f"{job_dir(spark, 'reviewers_by_period', data_dir)}/days")
    return by_period(spark.read.schema(days.schema).parquet(path))
