"""Round trips through the writers, and the data-quality jobs."""

import math

from pyspark.sql import functions as F

from reviewlens.operators import quality
from reviewlens.plans import columns, loading, quality as quality_jobs
from reviewlens.sources import sinks
from reviewlens.sources.schemas import METADATA
from tests.fixtures import meta_rows, review_rows, write_folder

# Texts chosen to break naive CSV handling (made up for the test).
AWKWARD = [
    (1, "a", " lead"),
    (2, None, "trail "),
    (3, "b", ""),
    (4, "", "say \"hi\", ok"),
    (5, "d", "back\\slash \\N"),
    (6, "e", "tab\there"),
    (7, "f", "two\nlines\r\nx"),
    (8, "g", "Café 😀 東京"),
    (9, "h", '""'),
    (10, "i", "\\"),
    (11, "j", " "),
    (12, "k", "a,b\n"),
]


def test_review_text_extract_is_lossless(spark, odd):
    folder = write_folder(spark, review_rows(AWKWARD))
    got = sorted(tuple(r) for r in loading.review_text_extract(spark, folder).collect())
    assert got == sorted(AWKWARD)
    whole = loading.review_text_extract(spark, odd)
    want = spark.read.parquet(f"{odd}/book_reviews.parquet").where("reviewText IS NOT NULL")
    assert whole.exceptAll(want.select("row_id", "asin", "reviewText")).count() == 0
    assert whole.count() == want.count()


def test_document_export_round_trip(spark, odd):
    out = loading.export_metadata_to_document_store(spark, odd)
    src = spark.read.schema(METADATA).parquet(f"{odd}/book_meta.parquet")
    assert out.count() == src.count()
    key = [c for c in METADATA.fieldNames() if c != "salesRank"]
    assert out.select(*key).exceptAll(src.select(*key)).count() == 0


def test_database_staging_copy(spark, odd):
    out = loading.export_reviews_to_database(spark, odd)
    src = spark.read.parquet(f"{odd}/book_reviews.parquet")
    assert out.exceptAll(src).count() == 0 and out.count() == src.count()


def test_dedupe_keeps_first_and_is_a_fixed_point(spark, odd):
    rows = review_rows([(1, "P1", "x"), (2, "P1", "x"), (3, None, None), (4, None, None), (5, "P1", "x "), (6, "P1", "")])
    folder = write_folder(spark, rows)
    kept = sorted(r.row_id for r in quality_jobs.dedupe_reviews(spark, folder).collect())
    assert kept == [1, 3, 5, 6]
    once = quality_jobs.dedupe_reviews(spark, odd)
    twice = quality.dedupe_first(once, "row_id")
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_orphans(spark):
    folder = write_folder(spark, review_rows([(1, "P1", "a"), (2, "p1", "b"), (3, None, "c"), (4, "P2", "d")]), meta_rows([("P1", 1.0)]))
    assert sorted(tuple(r) for r in quality_jobs.orphan_reviews(spark, folder).collect()) == [(2, "p1"), (4, "P2")]


def test_key_conflicts(spark):
    nan = float("nan")
    meta = [
        ("A", "t", 1.0, None, None, None, [["x"]], None, {"s": 1, "t": 2}),
        ("A", "t", 1.0, None, None, None, [["x"]], None, {"t": 2, "s": 1}),
        ("A", "t", 2.0, None, None, None, [["x"]], None, None),
        ("B", "t", nan, None, None, None, None, None, None),
        ("B", "t", nan, None, None, None, None, None, None),
        ("B", "t", None, None, None, None, None, None, None),
        ("C", "t", 1.0, None, None, None, None, None, None),
    ]
    folder = write_folder(spark, meta=meta)
    got = {r.asin: (r.rows, r.versions, r.prices) for r in quality_jobs.metadata_key_conflicts(spark, folder).collect()}
    assert got == {"A": (3, 2, 2), "B": (3, 2, 2)}


def test_approx_distinct_is_close(spark, sf001):
    est = columns.approx_distinct_products(spark, sf001).collect()[0].products
    exact = spark.read.parquet(f"{sf001}/book_reviews.parquet").select(F.count_distinct("asin")).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_row_map_equals_column_rule(spark, odd):
    a = columns.row_map(spark, odd)
    b = columns.rename_columns(spark, odd).withColumnRenamed("asin_id", "asin")
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()


def test_cast_numeric_rounds_to_float(spark):
    folder = write_folder(spark, meta=meta_rows([("A", 0.99), ("B", None), ("C", float("nan"))]))
    got = {r.asin: r.price_float for r in columns.cast_numeric(spark, folder).collect()}
    assert abs(got["A"] - 0.99000001) < 1e-7 and got["B"] is None and math.isnan(got["C"])
    assert sinks.LOSSLESS_CSV["escape"] == '"'
