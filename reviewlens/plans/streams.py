"""Streaming jobs run over the stored tables as their arriving data.

Each function of (spark, data_dir) streams one table of ``data_dir``
through its job with an ``availableNow`` trigger (process everything
that has arrived, then stop), keeping checkpoint and output below the
shared folder, and returns the job's current result table.  A second call
continues from the checkpoint with what has arrived since.  A deployment
starts the same ``reviewlens.streaming.jobs`` functions on its landing
folder with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans.terms import most_distinctive
from reviewlens.session import job_dir, stored
from reviewlens.sources.schemas import REVIEW_LINES, REVIEWS
from reviewlens.sources.tables import read_metadata
from reviewlens.streaming import jobs


# Files taken at once, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1_000


def _folders(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = job_dir(spark, job, data_dir)
    return f"{base}/out", f"{base}/checkpoint"


def _stream(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    """The files of a table as they arrive, be it a single file or a folder.

    The braces make the path a pattern, which matches either.
    """
    return jobs.arriving(spark, f"{data_dir}/{{{table}.parquet}}", schema, files_per_batch=FILES_PER_BATCH)


def _reviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "book_reviews", REVIEWS)


def stream_load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews parsed from the arriving raw CSV records."""
    out, ckpt = _folders(spark, "stream_load_reviews", data_dir)
    records = _stream(spark, data_dir, "review_lines", REVIEW_LINES)
    jobs.start_load_reviews(records, out, ckpt).awaitTermination()
    return jobs.loaded_reviews(spark, out)


def stream_avg_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, reviews, avg_length) kept current as reviews arrive."""
    out, ckpt = _folders(spark, "stream_avg_review_length", data_dir)
    jobs.start_avg_review_length(_reviews_stream(spark, data_dir), out, ckpt).awaitTermination()
    return jobs.current_avg_review_length(spark, out)


def stream_price_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n, r) of price and mean review length kept current as reviews arrive."""
    out, ckpt = _folders(spark, "stream_price_length_correlation", data_dir)
    meta = read_metadata(spark, data_dir)
    jobs.start_price_length_correlation(_reviews_stream(spark, data_dir), meta, out, ckpt).awaitTermination()
    return jobs.current_price_length_correlation(spark, out)


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, doc_freq) kept current as reviews arrive."""
    out, ckpt = _folders(spark, "stream_document_frequency", data_dir)
    jobs.start_document_frequency(_reviews_stream(spark, data_dir), out, ckpt).awaitTermination()
    return jobs.current_document_frequency(spark, out)


def stream_top_terms_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most distinctive words of each product, kept current as reviews arrive."""
    out, ckpt = _folders(spark, "stream_top_terms_per_product", data_dir)
    jobs.start_term_counts(_reviews_stream(spark, data_dir), out, ckpt).awaitTermination()
    return most_distinctive(stored(jobs.current_term_counts(spark, out), "term_counts"))


def stream_dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving reviews without the later copies of reviews already seen."""
    out, ckpt = _folders(spark, "stream_dedupe_reviews", data_dir)
    jobs.start_dedupe_reviews(_reviews_stream(spark, data_dir), out, ckpt).awaitTermination()
    return jobs.deduped_reviews(spark, out)


def stream_daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, reviews) per UTC review day, with a 30-day allowance for late reviews."""
    out, ckpt = _folders(spark, "stream_daily_review_counts", data_dir)
    jobs.start_daily_review_counts(_reviews_stream(spark, data_dir), out, ckpt).awaitTermination()
    return jobs.current_daily_review_counts(spark, out)
