"""Jobs behind the site's catalog and product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import catalog, related
from reviewlens.session import job_dir, stored
from reviewlens.sources import json_lines, versions
from reviewlens.sources.schemas import META_LINES, METADATA
from reviewlens.sources.tables import read_meta_lines, read_metadata, read_reviews


def refresh_catalog(spark: SparkSession, products: DataFrame, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Merge a delivery of metadata ``lines`` (line_no, line) into the catalog ``products``.

    The merged catalog becomes the newest version of the table ``out_dir/catalog``,
    and lines that are no product with an asin that of ``out_dir/quarantine``;
    blank lines are skipped.  ``products`` may be the version before.  A run that
    stops midway leaves both tables as they were, or the quarantine ahead.
    Returns (catalog, quarantine) as read back.
    """
    parsed = json_lines.parse_lines(lines, loose=True, keep=["line_no"])
    good = F.col("_canonical").isNotNull() & F.col("asin").isNotNull()
    parsed = stored(parsed.select(good.alias("good"), "line_no", "line", *METADATA.fieldNames()), "delivered_products")
    rejects = versions.publish(parsed.where("NOT good").select("line_no", "line"), f"{out_dir}/quarantine")
    delivered = parsed.where("good").select("line_no", *METADATA.fieldNames())
    merged = versions.publish(catalog.merged(products.select(*METADATA.fieldNames()), delivered, "line_no"), f"{out_dir}/catalog")
    return spark.read.schema(METADATA).parquet(merged), spark.read.schema(META_LINES).parquet(rejects)


def refresh_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog after merging in the raw metadata delivery."""
    out = job_dir(spark, "refresh_product_catalog", data_dir)
    return refresh_catalog(spark, read_metadata(spark, data_dir), read_meta_lines(spark, data_dir), out)[0]


def product_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: catalog data, review count, mean rating, star distribution and newest reviews."""
    pages = catalog.product_pages(read_metadata(spark, data_dir), read_reviews(spark, data_dir))
    path = versions.publish(pages, f"{job_dir(spark, 'product_page_table', data_dir)}/pages")
    return spark.read.schema(pages.schema).parquet(path)


def also_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the ten products whose reviewers overlap most with its own."""
    pairs = read_reviews(spark, data_dir).select("asin", F.col("reviewerID").alias("reviewer")).dropna().distinct()
    return related.most_similar(pairs)


def also_bought_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog product: how many products list it as 'also bought', and its importance among them.

    A product counts for more if important products list it.
    """
    meta = read_metadata(spark, data_dir)
    nodes = stored(meta.select(F.col("asin").alias("node")).distinct(), "importance")
    edges = meta.select(F.col("asin").alias("node"), F.explode("related.also_bought").alias("other")).where("node <> other")
    edges = edges.distinct().join(nodes.withColumnRenamed("node", "other"), "other", "left_semi")
    return related.importance(nodes, edges.select("node", "other")).withColumnRenamed("node", "asin")


def category_path_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node of the category tree: its products, their reviews and mean rating.

    A product belongs to every node that one of its category paths leads
    through, and counts there once.  Names missing from a path are left out of
    it.  Reviews are summed up per product before they meet the nodes.
    """
    names = F.filter("names", lambda name: name.isNotNull())
    paths = read_metadata(spark, data_dir).select("asin", F.explode("categories").alias("names")).select("asin", names.alias("names"))
    levels = F.transform(
        F.sequence(F.lit(1), F.size("names")),
        lambda level: F.struct(F.array_join(F.slice("names", 1, level), " > ").alias("path"), level.alias("level")),
    )
    nodes = paths.where(F.size("names") > 0).select("asin", F.explode(levels).alias("node")).select("asin", "node.*").distinct()
    ratings = read_reviews(spark, data_dir).where(F.col("asin").isNotNull()).groupBy("asin")
    ratings = ratings.agg(F.count(F.lit(1)).alias("reviews"), F.sum("overall").alias("stars"), F.count("overall").alias("rated"))
    return (
        nodes.join(ratings, "asin", "left")
        .groupBy("path", "level")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        )
    )
