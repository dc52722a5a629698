"""The product catalog: merging deliveries, and the table behind product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ordering import top_k_per_group
from reviewlens.session import stored


def merged(catalog: DataFrame, products: DataFrame, order: str) -> DataFrame:
    """``catalog`` with every product of a delivery in its newest version.

    ``products`` has the columns of ``catalog`` and ``order``.  Of the rows of
    an asin the one with the highest ``order`` takes the place of all rows that
    the catalog has for it; absent values don't keep old ones.  Other catalog
    rows stay as they are, repeated ones and those without an asin included.
    Merging the same delivery again changes nothing.
    """
    newest = products.groupBy("asin").agg(F.max_by(F.struct(*catalog.columns), order).alias("row"))
    newest = stored(newest.select("row.*"), "newest_products")
    return catalog.join(newest.select("asin"), "asin", "left_anti").select(*catalog.columns).unionByName(newest)


def product_pages(catalog: DataFrame, reviews: DataFrame, newest: int = 10) -> DataFrame:
    """One row per product of ``catalog`` with its review figures.

    Columns: asin, title, price, imUrl, reviews, avg_rating (NULL without
    ratings), star_counts (ratings that occur) and latest_reviews, the
    ``newest`` ones by time, then row_id, undated ones last.  Copies of a review
    count once, as the row with the smallest row_id.

    Copies are told by a digest of their columns, and figures and ranks need
    only keys, ratings and times, so of all review texts those on a page alone
    are joined.
    """
    values = [c for c in reviews.columns if c != "row_id"]
    digest = F.sha2(F.to_json(F.struct(*values)), 256)
    single = (
        reviews.where("asin IS NOT NULL")
        .groupBy("asin", "overall", "unixReviewTime", digest.alias("digest"))
        .agg(F.min("row_id").alias("row_id"))
    )
    single = stored(single.drop("digest"), "single_reviews")
    stars = single.groupBy("asin", "overall").agg(F.count(F.lit(1)).alias("n"))
    rated = F.when(F.col("overall").isNotNull(), F.col("n"))
    figures = stars.groupBy("asin").agg(
        F.sum("n").alias("reviews"),
        (F.sum(F.col("overall") * rated) / F.sum(rated)).alias("avg_rating"),
        F.map_from_entries(F.collect_list(F.when(rated.isNotNull(), F.struct("overall", "n")))).alias("star_counts"),
    )
    order = [F.desc_nulls_last("unixReviewTime"), F.desc("row_id")]
    shown = top_k_per_group(single, newest, ["asin"], order).select("asin", "rank", "row_id")
    texts = reviews.select("row_id", "overall", "reviewerName", "summary", "reviewText")
    columns = F.struct("rank", *texts.columns)
    latest = stored(shown, "shown_reviews").join(texts, "row_id").groupBy("asin").agg(F.sort_array(F.collect_list(columns)).alias("shown"))
    latest = latest.select("asin", F.transform("shown", lambda r: F.struct(*(r[c].alias(c) for c in texts.columns))).alias("latest_reviews"))
    kind = latest.schema["latest_reviews"].dataType.simpleString()
    product = catalog.groupBy("asin").agg(F.min(F.struct("title", "price", "imUrl")).alias("product"))
    return (
        product.join(figures, "asin", "left")
        .join(latest, "asin", "left")
        .select(
            "asin",
            "product.*",
            F.coalesce("reviews", F.lit(0)).alias("reviews"),
            "avg_rating",
            F.coalesce("star_counts", F.expr("CAST(map() AS map<int, bigint>)")).alias("star_counts"),
            F.coalesce("latest_reviews", F.expr(f"CAST(array() AS {kind})")).alias("latest_reviews"),
        )
    )
