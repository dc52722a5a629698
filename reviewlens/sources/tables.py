"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews (``book_reviews``)."""
    return read_table(spark, data_dir, "book_reviews", schemas.REVIEWS)


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested product metadata (``book_meta``)."""
    return read_table(spark, data_dir, "book_meta", schemas.METADATA)


def read_meta_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metadata delivery, one text line per row (``meta_lines``)."""
    return read_table(spark, data_dir, "meta_lines", schemas.META_LINES)


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review delivery, one CSV record per row (``review_lines``)."""
    return read_table(spark, data_dir, "review_lines", schemas.REVIEW_LINES)
