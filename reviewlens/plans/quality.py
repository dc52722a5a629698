"""Data-quality jobs: repeated reviews, reviews without a product, and
products whose metadata arrives in conflicting versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import quality
from reviewlens.sources.schemas import REVIEW_VALUE_COLUMNS
from reviewlens.sources.tables import read_metadata, read_reviews


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews without repeated copies, keeping each first arrival.

    Copies agree in every column but row_id (NULL equal to NULL, text
    compared exactly); the copy with the smallest row_id stays.
    """
    return quality.dedupe_first(read_reviews(spark, data_dir), "row_id", REVIEW_VALUE_COLUMNS)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, asin) of reviews whose product has no metadata row."""
    return quality.orphans(
        read_reviews(spark, data_dir), read_metadata(spark, data_dir), "asin", ["row_id", "asin"]
    )


def metadata_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, rows, versions, prices) of products with more than one metadata row."""
    return quality.key_conflicts(read_metadata(spark, data_dir), "asin", "price")
