"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    nothing is computed twice, and a join between two stored tables is one
    whose hot keys adaptive execution can split.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession, limit: int = 4 << 20) -> None:
    """Let this session hand texts to Python at most ``limit`` bytes at a time, or one longer row.

    Each task holds a batch several times over, in the executor and in its
    Python process.  A smaller limit that the session gives in bytes stays.
    """
    now = spark.conf.get(BATCH_BYTES)
    if not now.rstrip("bB").isdecimal() or int(now.rstrip("bB")) > limit:
        spark.conf.set(BATCH_BYTES, str(limit))


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until none of ``columns`` is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


# Values of the id hash by which documents are told apart before a join: a
# table of them takes a few megabytes however many ids there are.
ID_BUCKETS = 1 << 20


def told_apart(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(some, rest): ``rest`` holds no row whose doc_id is in ``ids``.

    Joining only ``some`` with ``ids`` spares shuffling the texts of the rest.
    The buckets of the ids are broadcast, at most ``ID_BUCKETS`` numbers; with
    so many ids that they fill them all, ``some`` is the whole table.
    """
    bucket = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_BUCKETS))
    name = unused("_bucket", docs.columns)
    buckets = F.broadcast(ids.select(bucket.alias(name)).distinct())
    return tuple(docs.join(buckets, bucket == F.col(name), how) for how in ("left_semi", "left_anti"))


# Where ``identified`` keeps the ids that the rows came with, if no column has that name.
GIVEN_ID = "_given_id"


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id in every row; ``as_given`` takes that back.

    A row without one gets a number made from its text, the same in every run.
    These numbers start at 2**62, so of several documents one that came with an
    id has the smallest.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return docs.withColumn(unused(GIVEN_ID, docs.columns), F.col("doc_id")).withColumn(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), made)
    )


def as_given(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns``, all that the rows had before ``identified``, with the ids that they came with."""
    given = unused(GIVEN_ID, list(columns))
    return docs.select(*(F.col(given).alias(c) if c == "doc_id" else F.col(c) for c in columns))


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id, as ``identified`` has it, is in ``ids``."""
    ids = stored(ids.select("doc_id").distinct(), "ids")
    some, rest = told_apart(identified(docs), ids)
    some = some.join(ids, "doc_id", "left_anti")
    return as_given(rest, *docs.columns).unionByName(as_given(some, *docs.columns))


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each doc_id, as ``identified`` has it: that with the longest text."""
    docs, columns = identified(docs), docs.columns
    repeated = stored(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "ids")
    some, rest = told_apart(docs, repeated)
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), F.col("text")))
    some = some.groupBy("doc_id").agg(longest.alias("row")).select("row.*")
    return as_given(rest, *columns).unionByName(as_given(some, *columns))
