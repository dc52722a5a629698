"""Load jobs: raw deliveries into typed tables, extracts and serving copies.

Each takes (spark, data_dir).  Jobs that write put their output below the
shared folder (``spark.checkpoint.dir``) and return what they wrote, read
back; the two loads replace their table on every run.  The library functions they call take explicit
destinations, so a production run points them at its own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.session import job_dir, stored, work_dir
from reviewlens.sources import csv_records, files, json_lines, sinks, versions
from reviewlens.sources.schemas import METADATA, PARSED_REVIEWS, REVIEWS
from reviewlens.sources.tables import read_meta_lines, read_metadata, read_review_lines, read_reviews

QUARANTINE_RECORDS = T.StructType(
    [T.StructField("record_no", T.LongType()), T.StructField("record", T.StringType())]
)
QUARANTINE_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)


def _read_outcome(spark: SparkSession, path: str, schema: T.StructType, status: str) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("status", T.StringType())])
    return spark.read.schema(full).parquet(path).where(F.col("status") == status).select(*schema.fieldNames())


def load_reviews(spark: SparkSession, records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse review CSV records into a reviews table and a quarantine table.

    ``records`` has (record_no, record).  One pass parses every record and
    writes ``out_dir/parsed``, partitioned by outcome: ``status=good`` holds
    the typed reviews, ``status=reject`` the record number and text of each
    reject.  Every run writes a new version of that table; the one before
    stays readable until it is complete.  Returns (reviews, quarantine) as
    read back.
    """
    outcome = csv_records.outcomes(csv_records.parse_records(records, keep=["record_no"]))
    path = versions.publish(outcome, f"{out_dir}/parsed", partition_by="status")
    return (
        _read_outcome(spark, path, PARSED_REVIEWS, csv_records.GOOD),
        _read_outcome(spark, path, QUARANTINE_RECORDS, csv_records.REJECT),
    )


def load_metadata(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse loose-JSON metadata lines into a product table and a quarantine table.

    ``lines`` has (line_no, line); blank lines are skipped.  One pass
    decodes every line and writes ``out_dir/parsed`` partitioned by
    outcome: ``status=good`` holds the nested product rows, ``status=reject``
    the line number and text of each bad line.  Every run writes a new
    version of that table; the one before stays readable until it is
    complete.  Returns (metadata, quarantine) as read back.
    """
    parsed = json_lines.parse_lines(lines, loose=True, keep=["line_no"])
    good = F.col("_canonical").isNotNull()
    outcome = parsed.select(
        F.when(good, F.lit("good")).otherwise(F.lit("reject")).alias("status"),
        "line_no",
        F.when(~good, F.col("line")).alias("line"),
        *METADATA.fieldNames(),
    )
    path = versions.publish(outcome, f"{out_dir}/parsed", partition_by="status")
    return (
        _read_outcome(spark, path, METADATA, "good"),
        _read_outcome(spark, path, QUARANTINE_LINES, "reject"),
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_review_lines(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_meta_lines(spark, data_dir)


def load_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews parsed from the raw CSV delivery; rejects are quarantined."""
    reviews, _ = load_reviews(spark, _records(spark, data_dir), job_dir(spark, "load_reviews_table", data_dir))
    return reviews


def load_metadata_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested product table parsed from the loose-JSON delivery; bad lines quarantined."""
    meta, _ = load_metadata(spark, _lines(spark, data_dir), job_dir(spark, "load_metadata_table", data_dir))
    return meta


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_no, typed review columns) of the well-formed CSV records."""
    parsed = csv_records.parse_records(_records(spark, data_dir), keep=["record_no"])
    return csv_records.good_reviews(parsed, keep=["record_no"])


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, product fields) of the lines that are standard JSON objects."""
    parsed = json_lines.parse_lines(_lines(spark, data_dir), loose=False, keep=["line_no"])
    return json_lines.good_products(parsed, keep=["line_no"])


def json_lenient_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank metadata line in the loose form; unparsable lines keep
    their text in ``_corrupt_record`` with all fields NULL."""
    parsed = json_lines.parse_lines(_lines(spark, data_dir), loose=True, keep=["line_no"])
    return json_lines.with_corrupt_record(parsed, keep=["line_no"])


EXTRACT_SCHEMA = T.StructType([REVIEWS["row_id"], REVIEWS["asin"], REVIEWS["reviewText"]])


def review_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with text written as a CSV folder (with header) and read back.

    The round trip is lossless: spaces, '' versus NULL, quotes, commas,
    backslashes and line breaks survive.
    """
    out = f"{work_dir(spark, 'review_text_extract')}/extract"
    reviews = read_reviews(spark, data_dir).where(F.col("reviewText").isNotNull())
    sinks.write_csv(reviews.select(*EXTRACT_SCHEMA.fieldNames()), out)
    return sinks.read_csv(spark, out, EXTRACT_SCHEMA)


def export_reviews_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the typed reviews into the website's relational database.

    The JDBC URL and table come from ``spark.reviewlens.reviews.jdbcUrl`` and
    ``spark.reviewlens.reviews.jdbcTable`` (default ``reviews``), with the
    driver's user and password in ``...jdbcUser`` / ``...jdbcPassword``.
    Without a URL the copy is staged as a Parquet table below the shared
    folder, ready for the database's bulk loader.  Returns the rows as
    read back from where they were written.
    """
    reviews = read_reviews(spark, data_dir)
    url = spark.conf.get("spark.reviewlens.reviews.jdbcUrl", None)
    if url:
        table = spark.conf.get("spark.reviewlens.reviews.jdbcTable", "reviews")
        props = {
            k: spark.conf.get(f"spark.reviewlens.reviews.jdbc{k.capitalize()}", None)
            for k in ("user", "password")
        }
        props = {k: v for k, v in props.items() if v}
        sinks.write_jdbc(reviews, url, table, props)
        return spark.read.jdbc(url, table, properties=props)
    out = f"{work_dir(spark, 'export_reviews_to_database')}/reviews"
    sinks.write_table(reviews, out)
    return spark.read.schema(REVIEWS).parquet(out)


def export_metadata_to_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the nested metadata as one JSON document per product row.

    The documents are written as JSON Lines (nesting kept, NULL fields
    left out), the bulk-import format of a document store, and returned
    as read back with the declared schema.
    """
    out = f"{work_dir(spark, 'export_metadata_to_document_store')}/documents"
    sinks.write_documents(read_metadata(spark, data_dir), out)
    return sinks.read_documents(spark, out, METADATA)


def ingest_files(spark: SparkSession, reviews_csv: str, metadata_json: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Turn delivered files into the data folder every job reads.

    ``reviews_csv`` (CSV files with a header; the unnamed first column is
    the row index) becomes ``out_dir/book_reviews.parquet`` and
    ``metadata_json`` (JSON-lines files, loose legacy form allowed) becomes
    ``out_dir/book_meta.parquet``, by the rules of :func:`load_reviews` and
    :func:`load_metadata`.  What doesn't parse goes, as delivered, to
    ``out_dir/quarantine/reviews`` and ``.../metadata``: every record is in
    one place or the other.  Each delivery is parsed once.  All outputs are
    replaced on every run.  Returns (reviews, metadata).
    """
    records = csv_records.parse_records(files.read_review_records(spark, reviews_csv), keep=["source"])
    records = stored(csv_records.outcomes(records, number="source"), "ingest_reviews")
    good = F.col("status") == csv_records.GOOD
    reviews = records.where(good).select(F.col("review_id").alias("row_id"), *REVIEWS.fieldNames()[1:])
    reviews.write.mode("overwrite").parquet(f"{out_dir}/book_reviews.parquet")
    records.where(~good).select("source", "record").write.mode("overwrite").parquet(f"{out_dir}/quarantine/reviews")
    meta = stored(files.read_metadata_json(spark, metadata_json), "ingest_metadata")
    bad = F.col(files.CORRUPT).isNotNull()
    meta.where(~bad).select(*METADATA.fieldNames()).write.mode("overwrite").parquet(f"{out_dir}/book_meta.parquet")
    meta.where(bad).select("source", files.CORRUPT).write.mode("overwrite").parquet(f"{out_dir}/quarantine/metadata")
    return (
        spark.read.schema(REVIEWS).parquet(f"{out_dir}/book_reviews.parquet"),
        spark.read.schema(METADATA).parquet(f"{out_dir}/book_meta.parquet"),
    )
