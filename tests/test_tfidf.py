"""Exact TF-IDF on the hand-sized tables and its laws on generated data."""

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import tfidf
from reviewlens.plans import terms
from tests.fixtures import hand_folder


@pytest.fixture(scope="module")
def hand(spark):
    return hand_folder(spark)


def test_hand_scores(spark, hand):
    rows = {(r.asin, r.term): r for r in terms.exact_tfidf(spark, hand).collect()}
    assert len(rows) == 14
    assert {t for _, t in rows} == {"good", "book", "read", "it", "s", "a", "bad", "caf", "no", "product"}
    for (asin, term), r in rows.items():
        if term == "book":
            assert r.tfidf == 0
    assert rows[("P1", "good")].tfidf == pytest.approx(0.965663, abs=1e-6)
    assert rows[("P4", "caf")].tfidf == pytest.approx(0.804719, abs=1e-6)
    assert rows[("P9", "no")].tfidf == pytest.approx(0.536479, abs=1e-6)
    assert rows[("P9", "product")].tfidf == pytest.approx(0.536479, abs=1e-6)
    others = [r.tfidf for (a, t), r in rows.items() if (a, t) in {("P1", "read"), ("P2", "it"), ("P2", "s"), ("P2", "a"), ("P2", "bad")}]
    assert others == pytest.approx([0.321888] * 5, abs=1e-6)
    stats = terms.corpus_statistics(spark, hand).collect()[0]
    assert (stats.tokens, stats.terms, stats.documents, stats.pairs) == (16, 10, 5, 14)


def test_laws(spark, odd):
    reviews = spark.read.parquet(f"{odd}/book_reviews.parquet")
    counts = tfidf.term_counts(reviews)
    scores = tfidf.tfidf(counts)
    sums = scores.groupBy("asin").agg(F.sum("tf").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    n_docs = counts.select("asin").distinct().count()
    everywhere = scores.where(F.col("doc_freq") == n_docs)
    assert everywhere.where(F.col("idf") != 0).count() == 0
    assert scores.where((F.col("idf") < 0) | (F.col("tf") <= 0) | (F.col("tf") > 1)).count() == 0
    idf = tfidf.inverse_document_frequency(counts).collect()
    assert all(r.idf == pytest.approx(math.log(r.num_docs / r.doc_freq)) for r in idf)


def test_partitioning_does_not_matter(spark, odd):
    reviews = spark.read.parquet(f"{odd}/book_reviews.parquet")
    a = tfidf.tfidf(tfidf.term_counts(reviews.repartition(1)))
    b = tfidf.tfidf(tfidf.term_counts(reviews.repartition(7, "row_id")))
    key = ["asin", "term"]
    ra = sorted((r.asin, r.term, round(r.tfidf, 9)) for r in a.select(*key, "tfidf").collect())
    rb = sorted((r.asin, r.term, round(r.tfidf, 9)) for r in b.select(*key, "tfidf").collect())
    assert ra == rb


def test_top_k_per_group_keeps_ten(spark, sf001):
    out = terms.top_terms_per_product(spark, sf001)
    per = out.groupBy("asin").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("c")).collect()
    assert all(r.m == r.c <= 10 for r in per)


def test_words_are_counted_in_parts_of_even_size(spark):
    """One file, whose reviews are nearly all of one product, is shared among several tasks."""
    one = spark.range(4_000, numPartitions=1).selectExpr("IF(id % 10 = 0, CAST(id AS STRING), 'hot') AS asin", "repeat(sha2(CAST(id AS STRING), 256), 9) AS reviewText")
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = tfidf.term_counts(one)
        assert plan.agg(F.sum("count")).first()[0] == 4_000
        plan.collect()
        lines = plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
        assert any("Exchange" in line and "_near" in line for line in lines[[("Generate" in line) for line in lines].index(True) :])
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_scores_are_ranked_in_parts_of_even_size(spark):
    """The scores of a large file are dealt out before any task sorts them."""
    rows = [("hot", f"w{i}", 1 + i) for i in range(30)] + [(f"p{i}", f"w{i}", 2) for i in range(15)]
    best = terms.most_distinctive(spark.createDataFrame(rows, "asin string, term string, count long").coalesce(1))
    got = {(r.asin, r.rank): r.term for r in best.collect()}
    assert len(got) == 10 + 15 and got["hot", 1] == "w29" and got["p3", 1] == "w3"
    plan = best._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "_near" in plan[plan.rindex("WindowGroupLimit") :]
