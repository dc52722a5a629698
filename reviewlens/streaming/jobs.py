"""Structured Streaming versions of the load and aggregate jobs.

Arriving data is a folder of Parquet files (a landing area); Spark's file
source picks up new files in order, and each job keeps its progress and
state in a checkpoint folder, so it can be stopped and restarted at any
point without losing or doubling rows.

Sinks are written in one of two exactly-once ways:

* append-only results go to Spark's file sink, whose commit log makes a
  replayed batch invisible until it completes;
* results that change (running counts, means, a correlation) are written
  per micro-batch into ``<out>/batch_id=<n>`` folders with ``foreachBatch``.
  A batch that is replayed after a failure rewrites its own folder, and
  the current table is the latest version of each key
  (:func:`latest_by_key`), or the sum of what each batch has added.

Running state of few keys (per product, per day) lives in Spark's state
store.  Product-word pairs are too many for it: there the written batches
are the state.  The number of state partitions is fixed by
``spark.sql.shuffle.partitions`` when a checkpoint is first created.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.text import ascii_words, review_length
from reviewlens.operators import quality, stats, tfidf
from reviewlens.sources import csv_records
from reviewlens.sources.schemas import PARSED_REVIEWS, REVIEW_VALUE_COLUMNS, REVIEWS

BATCH = "batch_id"


def arriving(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` that match ``name_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def versioned_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All written micro-batches of a versioned sink, with their batch_id."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)  # before the first batch


def latest_by_key(versions: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns from the latest batch that wrote each key."""
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


# ---------------------------------------------------------------- loading


def start_load_reviews(
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse arriving (record_no, record) rows into reviews and quarantine.

    Each micro-batch is parsed once and written to
    ``out_dir/parsed/batch_id=<n>``, partitioned by outcome (``status=good``
    typed reviews, ``status=reject`` record number and text).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        outcome = csv_records.outcomes(csv_records.parse_records(batch, keep=["record_no"]))
        outcome.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/parsed/{BATCH}={batch_id}")

    return _start(records.writeStream.foreachBatch(write), checkpoint, available_now, interval)


def _outcome(spark: SparkSession, out_dir: str, schema: T.StructType, status: str) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("status", T.StringType())])
    versions = read_versions(spark, f"{out_dir}/parsed", full)
    return versions.where(F.col("status") == status).select(*schema.fieldNames())


def loaded_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    return _outcome(spark, out_dir, PARSED_REVIEWS, csv_records.GOOD)


def quarantined_records(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("record_no", T.LongType()), T.StructField("record", T.StringType())])
    return _outcome(spark, out_dir, schema, csv_records.REJECT)


# ---------------------------------------------------------- running means

LENGTH_STATE = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("length_sum", T.LongType()),
    ]
)


def _length_sums(reviews: DataFrame) -> DataFrame:
    return (
        reviews.where(F.col("asin").isNotNull())
        .select("asin", review_length("reviewText", nulls="empty").alias("length"))
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("length").cast("long").alias("length_sum"))
    )


def start_avg_review_length(
    reviews: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep (reviews, length sum) per product; changed products are written each batch."""
    agg = _length_sums(reviews)
    writer = agg.writeStream.outputMode("update").foreachBatch(versioned_writer(out_dir))
    return _start(writer, checkpoint, available_now, interval)


def current_avg_review_length(spark: SparkSession, out_dir: str) -> DataFrame:
    """(asin, reviews, avg_length) as of the last completed batch."""
    latest = latest_by_key(read_versions(spark, out_dir, LENGTH_STATE), ["asin"], ["reviews", "length_sum"])
    return latest.select("asin", "reviews", (F.col("length_sum") / F.col("reviews")).alias("avg_length"))


# ---------------------------------------------------- running correlation


def start_price_length_correlation(
    reviews: DataFrame,
    meta: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep per-product length sums; after each batch recompute (n, r)
    against the static metadata and write it.

    The per-product table is emitted whole (complete mode), which is one
    row per reviewed product, and joined with the positively priced
    metadata rows as a batch job.
    """
    prices = stats.priced_rows(meta, positive=True)
    agg = _length_sums(reviews)

    def write(batch: DataFrame, batch_id: int) -> None:
        obs = batch.select("asin", (F.col("length_sum") / F.col("reviews")).alias("avg_length")).join(
            prices, "asin"
        )
        stats.correlation(obs).write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")

    writer = agg.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now, interval)


def current_price_length_correlation(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("r", T.DoubleType())])
    versions = read_versions(spark, out_dir, schema)
    return versions.agg(F.max_by(F.struct("n", "r"), F.col(BATCH)).alias("_v")).select("_v.n", "_v.r")


# -------------------------------------------------- document frequencies

PAIRS = T.StructType([T.StructField("term", T.StringType()), T.StructField("asin", T.StringType())])
DOC_FREQ = T.StructType([T.StructField("term", T.StringType()), T.StructField("doc_freq", T.LongType())])


def start_document_frequency(
    reviews: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep the number of products containing each word.

    Each batch writes the (word, product) pairs that no batch before it has
    seen to ``out_dir/pairs``, and to ``out_dir/added`` how many of them each
    word has.  Later reviews of a product thus never count a word again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, pairs = batch.sparkSession, f"{out_dir}/pairs"
        seen = read_versions(spark, pairs, PAIRS).where(F.col(BATCH) < batch_id)
        found = tfidf.distinct_pairs(tfidf.term_counts(batch))
        versioned_writer(pairs)(found.join(seen, PAIRS.fieldNames(), "left_anti"), batch_id)
        new = read_versions(spark, pairs, PAIRS).where(F.col(BATCH) == batch_id)
        versioned_writer(f"{out_dir}/added")(tfidf.document_frequency(new), batch_id)

    return _start(reviews.writeStream.foreachBatch(write), checkpoint, available_now, interval)


def current_document_frequency(spark: SparkSession, out_dir: str) -> DataFrame:
    added = read_versions(spark, f"{out_dir}/added", DOC_FREQ)
    return added.groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"))


# --------------------------------------------------- distinctive words

TERM_COUNTS = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def start_term_counts(
    reviews: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep the number of occurrences of each word in each product's reviews.

    Each batch writes the counts of its own reviews; their sums are the current
    ones.  A word's document frequency is the number of its rows there, so the
    one table holds all that TF-IDF needs and can't disagree with itself after
    a stop.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned_writer(out_dir)(tfidf.term_counts(batch), batch_id)

    return _start(reviews.writeStream.foreachBatch(write), checkpoint, available_now, interval)


def current_term_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_versions(spark, out_dir, TERM_COUNTS).groupBy("asin", "term").agg(F.sum("count").alias("count"))


# ------------------------------------------------------------ dedupe

DIGEST = T.StructField("_digest", T.StringType())


def start_dedupe_reviews(
    reviews: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Pass arriving reviews on, dropping copies of reviews already seen.

    Copies share every column but row_id.  Of the copies in one micro-batch
    the smallest row_id stays; those that an earlier batch wrote are found by
    a SHA-256 digest of their columns (NULL and '' kept apart), which is
    stored beside each review.
    """
    digest = F.sha2(F.to_json(F.struct(*REVIEW_VALUE_COLUMNS)), 256)

    def write(batch: DataFrame, batch_id: int) -> None:
        first = quality.dedupe_first(batch, "row_id").withColumn(DIGEST.name, digest)
        seen = read_versions(batch.sparkSession, out_dir, T.StructType([DIGEST])).where(F.col(BATCH) < batch_id)
        fresh = first.join(seen.select(DIGEST.name), DIGEST.name, "left_anti")
        versioned_writer(out_dir)(fresh, batch_id)

    return _start(reviews.writeStream.foreachBatch(write), checkpoint, available_now, interval)


def deduped_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_versions(spark, out_dir, REVIEWS).select(*REVIEWS.fieldNames())


# ----------------------------------------------------------- daily counts

DAY_COUNTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("reviews", T.LongType())])


def start_daily_review_counts(
    reviews: DataFrame,
    out_dir: str,
    checkpoint: str,
    allowance: str = "30 days",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Count reviews per UTC day of unixReviewTime.

    The watermark trails the latest review time by ``allowance``: a review
    older than that is dropped as late, and a day's state is dropped once
    the watermark passes its end.  Updated days are written each batch.
    """
    timed = reviews.where(F.col("unixReviewTime").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds("unixReviewTime")
    )
    counts = (
        timed.withWatermark("event_time", allowance)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    days = counts.select(
        F.date_from_unix_date(
            F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")
        ).alias("day"),
        "reviews",
    )
    writer = days.writeStream.outputMode("update").foreachBatch(versioned_writer(out_dir))
    return _start(writer, checkpoint, available_now, interval)


def current_daily_review_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_by_key(read_versions(spark, out_dir, DAY_COUNTS), ["day"], ["reviews"])
