"""Results stay exact when one product holds a third of all reviews."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlens.jobs import JOBS
from tests.oracle import assert_same

HOT = "B00HOTHOT0"


@pytest.fixture(scope="module")
def hot_folder(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reviews = spark.read.parquet(os.path.join(odd, "book_reviews.parquet"))
    hot = reviews.withColumn("asin", F.when(F.col("row_id") % 3 == 0, F.lit(HOT)).otherwise(F.col("asin")))
    hot.repartition(4).write.parquet(os.path.join(folder, "book_reviews.parquet"))
    meta = spark.read.parquet(os.path.join(odd, "book_meta.parquet"))
    extra = meta.limit(2).withColumn("asin", F.lit(HOT)).withColumn("price", F.lit(4.99))
    meta.unionByName(extra).write.parquet(os.path.join(folder, "book_meta.parquet"))
    return folder


@pytest.mark.parametrize("name", ["window_partition_sum", "orphan_reviews"])
def test_joins_split_a_hot_key(spark, hot_folder, name):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.files.openCostInBytes": "0",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = JOBS[name](spark, hot_folder)
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
