"""Session helpers: shared work folders and a default session builder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution (runtime broadcast
# decisions from measured sizes, skew-join splitting, partition coalescing),
# UTC for the review-day arithmetic, Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "reviewlens", conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings applied.

    The master, memory and the shared checkpoint folder come from the
    launcher (``spark-submit``) or ``spark-defaults.conf``; nothing here
    picks a machine-local path.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must write (materialised tables, streaming checkpoints,
    extracts) put their files below this folder so that every executor
    can read them and they survive the loss of any one machine.  Only a
    single-machine session (``local`` master) without the setting gets a
    fresh temporary folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (HDFS, S3, a shared mount)"
            )
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/reviewlens/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that ``job`` keeps for ``data_dir`` from run to run.

    A load replaces its table there, and a stream finds its checkpoint.  It
    lies below ``spark.checkpoint.dir``; without that setting it lasts as long
    as the session's own shared folder.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")
    return f"{base}/reviewlens/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Adaptive execution splits a hot key of a join only if both sides come
    straight from a scan and a shuffle; storing an aggregate first makes it so.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
