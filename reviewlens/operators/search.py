"""A stored word index of texts, and ranked searches that read little of it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import ascii_words
from reviewlens.operators.ordering import top_k_per_group
from reviewlens.session import stored
from reviewlens.sources import versions

POSTINGS = "word string, row_id long, asin string, length int, tf long"
SIZE = "documents long, mean_length double, postings string"
# BM25: how soon repeated words stop counting, and how much long texts are held back.
K1, B = 1.2, 0.75


def word_counts(reviews: DataFrame) -> DataFrame:
    """(word, row_id, asin, length, tf, first): each word of each review with its count.

    ``first`` marks one word of every review that has any.  A review is counted
    where it is read: nothing is shuffled.
    """
    # In a sorted text each word starts a run, as long as the word is frequent.
    texts = reviews.select("row_id", "asin", F.array_sort(ascii_words("reviewText")).alias("words"))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    starts = F.filter(places, lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    runs = F.transform(
        "starts",
        lambda start, i: F.struct(
            F.get("words", start).alias("word"),
            (F.coalesce(F.get("starts", i + 1), F.size("words")) - start).cast("long").alias("tf"),
            (i == 0).alias("first"),
        ),
    )
    texts = texts.withColumn("starts", starts).select("row_id", "asin", F.size("words").alias("length"), F.explode(runs).alias("run"))
    return texts.select("run.word", "row_id", "asin", "length", "run.tf", "run.first")


def write_index(reviews: DataFrame, index: str) -> None:
    """Index the words of ``reviews`` (row_id, asin, reviewText; row_id unique) in the folder ``index``.

    The postings have a row for each word of each review, in the order of the
    words.  A file thus holds a narrow range of words, and a frequent word
    several files, so that searches skip most files by their statistics.

    An index that the folder holds already answers searches until the new one is
    complete.
    """
    counts = stored(word_counts(reviews), "postings")
    name = f"postings-{uuid.uuid4().hex}"
    postings = counts.drop("first").repartitionByRange("word", "row_id").sortWithinPartitions("word", "row_id")
    postings.write.parquet(f"{index}/{name}")
    # The row of its first word stands for the text.
    size = counts.where("first").agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length"))
    versions.publish(size.withColumn("postings", F.lit(name)), f"{index}/size")


def search(spark: SparkSession, index: str, searches: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best texts for each of ``searches`` by BM25, from the folder ``index``.

    Returns (search, rank, row_id, asin, score).  A text with any of a search's
    words is found; scores that agree to six decimals are ordered by row_id.
    """
    wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    wanted = wanted.select("search", F.explode(F.array_distinct(ascii_words("search"))).alias("word"))
    words = [row.word for row in wanted.select("word").distinct().collect()]
    documents, mean, name = spark.read.schema(SIZE).parquet(versions.current_path(spark, f"{index}/size")).first()
    postings = spark.read.schema(POSTINGS).parquet(f"{index}/{name}").where(F.col("word").isin(words))

    # Both small tables have a row per searched word.
    found = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weight = F.log(1 + (documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weights = wanted.join(found, "word").select("search", "word", weight.alias("weight"))
    saturated = (K1 + 1) * F.col("tf") / (F.col("tf") + K1 * (1 - B + B * F.col("length") / F.lit(mean)))
    hits = postings.join(F.broadcast(weights), "word").groupBy("search", "row_id", "asin")
    hits = hits.agg(F.sum(F.col("weight") * saturated).alias("score"))
    best = top_k_per_group(hits, k, ["search"], [F.desc(F.round("score", 6)), F.col("row_id")])
    return best.select("search", "rank", "row_id", "asin", "score")
