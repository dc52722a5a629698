"""Tables that are replaced as a whole and are complete at every moment.

A table's folder holds a data folder for each version and a log that names
them.  A new version is written beside the old one and counts only once the
log has its line, which a file system adds in one step.  A run that stops
midway leaves files that nothing refers to; readers still see the version
before.  Old versions stay until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "version long, data string"


def _latest(spark: SparkSession, table: str):
    try:
        log = spark.read.schema(LOG).parquet(f"{table}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.desc("version"), "data").first()


def current_path(spark: SparkSession, table: str) -> str | None:
    """Where the newest complete version of ``table`` lies; None before the first."""
    latest = _latest(spark, table)
    return latest and f"{table}/{latest.data}"


def publish(df: DataFrame, table: str, partition_by: str | None = None) -> str:
    """Make ``df`` the newest version of ``table``; returns where it lies.

    ``df`` may be derived from the version before.
    """
    spark, data = df.sparkSession, f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{data}", partitionBy=partition_by)
    latest = _latest(spark, table)
    line = [(latest.version + 1 if latest else 0, data)]
    spark.createDataFrame(line, LOG).coalesce(1).write.mode("append").parquet(f"{table}/log")
    return f"{table}/{data}"
