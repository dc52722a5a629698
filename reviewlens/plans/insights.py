"""Further review-site reports: helpfulness, reviewer activity, monthly
ratings, related-product coverage, review length by rating and price
bands.  Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import review_length
from reviewlens.session import stored
from reviewlens.sources.tables import read_metadata, read_reviews

# Helpfulness votes are written "[yes, total]".
HELPFUL_FORM = r"\A\[([0-9]+), ([0-9]+)\]\z"


def review_day(seconds: str = "unixReviewTime") -> Column:
    """The UTC calendar day of a time in seconds since 1970-01-01."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def helpfulness_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: how helpful readers found its reviews.

    ``helpful`` holds "[yes, total]".  A value that does not have that form,
    or says more yes votes than votes, is counted as malformed and leaves
    the sums alone; a missing value is neither.  helpful_share =
    helpful_votes / total_votes, NULL without votes.
    """
    reviews = read_reviews(spark, data_dir).where(F.col("asin").isNotNull())
    yes = F.regexp_extract("helpful", HELPFUL_FORM, 1).try_cast("long")
    total = F.regexp_extract("helpful", HELPFUL_FORM, 2).try_cast("long")
    parsed = reviews.select(
        "asin",
        F.when(F.col("helpful").rlike(HELPFUL_FORM) & (yes <= total), F.struct(yes.alias("yes"), total.alias("total"))).alias("votes"),
        F.col("helpful").isNotNull().alias("present"),
    )
    per_product = parsed.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("votes.total") > 0, True)).alias("voted_reviews"),
        F.coalesce(F.sum("votes.yes"), F.lit(0)).alias("helpful_votes"),
        F.coalesce(F.sum("votes.total"), F.lit(0)).alias("total_votes"),
        F.count(F.when(F.col("present") & F.col("votes").isNull(), True)).alias("malformed"),
    )
    return per_product.select(
        "asin",
        "reviews",
        "voted_reviews",
        "helpful_votes",
        "total_votes",
        F.try_divide(F.col("helpful_votes"), F.col("total_votes")).alias("helpful_share"),
        "malformed",
    )


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating, first and last day.

    Distinct products are counted by a two-level aggregation that folds a
    prolific reviewer's rows on the map side.
    """
    reviews = read_reviews(spark, data_dir).where(F.col("reviewerID").isNotNull())
    return reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("asin").alias("products"),
        F.avg("overall").alias("avg_rating"),
        F.min(review_day()).alias("first_day"),
        F.max(review_day()).alias("last_day"),
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and UTC calendar month of the review: reviews and mean rating."""
    reviews = read_reviews(spark, data_dir).where(
        F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull()
    )
    return (
        reviews.groupBy("asin", F.trunc(review_day(), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_rating"))
    )


def related_product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: its distinct 'also bought' keys and how many have metadata.

    The keys of all of a product's metadata rows are pooled; a key counts
    once.  share = with_metadata / also_bought.
    """
    meta = read_metadata(spark, data_dir)
    pairs = meta.select("asin", F.explode("related.also_bought").alias("bought")).where(
        F.col("bought").isNotNull()
    ).distinct()
    known = meta.select(F.col("asin").alias("bought")).distinct().withColumn("known", F.lit(True))
    flagged = stored(pairs, "also_bought").join(stored(known, "known_products"), "bought", "left")
    per_product = flagged.groupBy("asin").agg(
        F.count(F.lit(1)).alias("also_bought"),
        F.count("known").alias("with_metadata"),
    )
    return per_product.select(
        "asin", "also_bought", "with_metadata", (F.col("with_metadata") / F.col("also_bought")).alias("share")
    )


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star rating: reviews, mean length and approximate median and 90th
    percentile of the length (U+0020 pieces, NULL text as '').

    The percentiles come from a fixed-size quantile sketch per task (about
    0.01% rank error), so the largest rating group never has to fit in one
    task's memory.
    """
    reviews = read_reviews(spark, data_dir).where(F.col("overall").isNotNull())
    lengths = reviews.select("overall", review_length("reviewText", nulls="empty").alias("length"))
    quantiles = F.percentile_approx("length", [0.5, 0.9], 10000)
    return (
        lengths.groupBy("overall")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("length").alias("avg_length"), quantiles.alias("q"))
        .select(
            "overall",
            "reviews",
            "avg_length",
            F.col("q")[0].alias("median_length"),
            F.col("q")[1].alias("p90_length"),
        )
    )


# Upper bounds (exclusive) of the price bands, in dollars; the last band is open.
PRICE_BANDS = [1.0, 3.0, 10.0]


def price_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price band: products, their reviews and mean rating.

    Bands are [0, 1), [1, 3), [3, 10) and 10 or more dollars, over metadata
    rows with a real, non-negative price; a product listed at prices in two
    bands counts in both.  Reviews are reduced to one row per product
    before meeting the price bands.
    """
    price = F.col("price")
    band = F.when(price < PRICE_BANDS[0], F.lit("under 1"))
    for low, high in zip(PRICE_BANDS, PRICE_BANDS[1:]):
        band = band.when(price < high, F.lit(f"{low:g} to {high:g}"))
    band = band.otherwise(F.lit(f"{PRICE_BANDS[-1]:g} or more"))
    products = (
        read_metadata(spark, data_dir)
        .where(F.col("asin").isNotNull() & price.isNotNull() & ~F.isnan(price) & (price >= 0))
        .select("asin", band.alias("band"))
        .distinct()
    )
    per_product = (
        read_reviews(spark, data_dir)
        .where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("overall").alias("rating_sum"),
            F.count("overall").alias("rated"),
        )
    )
    joined = products.join(per_product, "asin", "left")
    return joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
    )


def reviewer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers who rate more kindly (above 0) or harshly than others.

    (reviewerID, reviews, bias) for reviewers of at least five rated reviews:
    bias is the mean, over these, of the rating minus the product's mean
    rating.  Ratings are summed per reviewer and product before they meet the
    product means, so a busy reviewer or product costs few rows.
    """
    rated = read_reviews(spark, data_dir).where(F.col("asin").isNotNull() & F.col("overall").isNotNull())
    sums = [F.count(F.lit(1)).alias("n"), F.sum("overall").alias("total")]
    means = rated.groupBy("asin").agg(F.avg("overall").alias("mean"))
    own = rated.where(F.col("reviewerID").isNotNull()).groupBy("reviewerID", "asin").agg(*sums)
    return (
        stored(own, "reviewer_ratings")
        .join(stored(means, "product_means"), "asin")
        .groupBy("reviewerID")
        .agg(
            F.sum("n").alias("reviews"),
            (F.sum(F.col("total") - F.col("n") * F.col("mean")) / F.sum("n")).alias("bias"),
        )
        .where(F.col("reviews") >= 5)
    )
