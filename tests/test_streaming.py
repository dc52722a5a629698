"""Streaming jobs fed in several files with a restart, against batch results."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from reviewlens.plans import correlation, loading, quality, streams, terms
from reviewlens.sources import csv_records
from reviewlens.sources.schemas import REVIEW_LINES, REVIEWS
from reviewlens.streaming import jobs

CHUNKS = 6


def landing_files(path, order_by, folder):
    """Write the table in ``CHUNKS`` files of ascending ``order_by``."""
    table = pq.read_table(path).sort_by(order_by)
    size = -(-table.num_rows // CHUNKS)
    files = []
    for i in range(CHUNKS):
        part = os.path.join(folder, f"_part-{i:04d}.parquet.tmp")
        pq.write_table(table.slice(i * size, size), part)
        files.append(part)
    return files


def run_in_two_parts(spark, path, order_by, schema, start, **kwargs):
    """Deliver the first half of the files, run, stop; deliver the rest and
    run again from the same checkpoint."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    os.makedirs(landing)
    staged = landing_files(path, order_by, base)
    for i, f in enumerate(staged):
        os.rename(f, os.path.join(landing, f"part-{i:04d}.parquet"))
        if i == CHUNKS // 2 - 1:
            stream = jobs.arriving(spark, landing, schema, files_per_batch=1)
            start(stream, out, ckpt, **kwargs).awaitTermination()
    stream = jobs.arriving(spark, landing, schema, files_per_batch=1)
    start(stream, out, ckpt, **kwargs).awaitTermination()
    return out


def rows(df, places=9):
    return sorted(
        (tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr
    )


@pytest.fixture(scope="module")
def reviews_path(odd):
    return os.path.join(odd, "book_reviews.parquet")


def test_dedupe(spark, odd, reviews_path):
    out = run_in_two_parts(spark, reviews_path, "row_id", REVIEWS, jobs.start_dedupe_reviews)
    assert rows(jobs.deduped_reviews(spark, out)) == rows(quality.dedupe_reviews(spark, odd))


def test_avg_length(spark, odd, reviews_path):
    out = run_in_two_parts(spark, reviews_path, "row_id", REVIEWS, jobs.start_avg_review_length)
    got = jobs.current_avg_review_length(spark, out).select("asin", "avg_length")
    assert rows(got) == rows(correlation.avg_review_length(spark, odd))


def test_document_frequency(spark, odd, reviews_path):
    out = run_in_two_parts(spark, reviews_path, "row_id", REVIEWS, jobs.start_document_frequency)
    want = terms.inverse_document_frequency(spark, odd).select("term", "doc_freq")
    assert rows(jobs.current_document_frequency(spark, out)) == rows(want)


def test_top_terms_per_product(spark, odd, reviews_path):
    out = run_in_two_parts(spark, reviews_path, "row_id", REVIEWS, jobs.start_term_counts)
    got = terms.most_distinctive(jobs.current_term_counts(spark, out))
    assert rows(got) == rows(terms.top_terms_per_product(spark, odd))


@pytest.mark.parametrize("start", [jobs.start_document_frequency, jobs.start_term_counts])
def test_pairs_are_no_rows_of_the_state_store(spark, odd, start):
    """There every word of every review would be looked up by itself."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    query = start(jobs.arriving(spark, odd, REVIEWS, "book_reviews.parquet"), f"{base}/out", f"{base}/ckpt")
    query.awaitTermination()
    assert query.recentProgress[0]["numInputRows"] > 0
    assert not query.recentProgress[0]["stateOperators"]


def test_price_length_correlation(spark, odd, reviews_path):
    meta = spark.read.parquet(os.path.join(odd, "book_meta.parquet"))
    out = run_in_two_parts(
        spark, reviews_path, "row_id", REVIEWS, lambda s, o, c: jobs.start_price_length_correlation(s, meta, o, c)
    )
    assert rows(jobs.current_price_length_correlation(spark, out)) == rows(
        correlation.price_length_correlation(spark, odd)
    )


def test_load_reviews(spark, odd):
    path = os.path.join(odd, "review_lines.parquet")
    out = run_in_two_parts(spark, path, "record_no", REVIEW_LINES, jobs.start_load_reviews)
    assert rows(jobs.loaded_reviews(spark, out)) == rows(loading.load_reviews_table(spark, odd))
    records = csv_records.parse_records(spark.read.parquet(path), keep=["record_no"])
    assert rows(jobs.quarantined_records(spark, out)) == rows(csv_records.rejects(records))


def test_daily_counts_within_allowance(spark, reviews_path):
    out = run_in_two_parts(spark, reviews_path, "row_id", REVIEWS, jobs.start_daily_review_counts)
    got = {r.day: r.reviews for r in jobs.current_daily_review_counts(spark, out).collect()}
    ordered = spark.read.parquet(reviews_path).orderBy("row_id").select("unixReviewTime").collect()
    low, high = {}, {}
    latest = None
    for r in ordered:
        t = r.unixReviewTime
        if t is None:
            continue
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=t // 86400)
        late = latest is not None and t < latest - 30 * 86400
        high[day] = high.get(day, 0) + 1
        if not late:
            low[day] = low.get(day, 0) + 1
        latest = t if latest is None else max(latest, t)
    for day, n in got.items():
        assert low.get(day, 0) <= n <= high[day]
    assert set(low) <= set(got)


def test_tables_of_several_files_in_several_batches(spark, odd, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("book_reviews", "book_meta", "review_lines"):
        spark.read.parquet(os.path.join(odd, f"{table}.parquet")).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    assert rows(streams.stream_load_reviews(spark, folder)) == rows(loading.load_reviews_table(spark, odd))
    means = streams.stream_avg_review_length(spark, folder).select("asin", "avg_length")
    assert rows(means) == rows(correlation.avg_review_length(spark, odd))
    got = streams.stream_dedupe_reviews(spark, folder)
    assert got.count() == quality.dedupe_reviews(spark, odd).count()
    # A second call finds its checkpoint and nothing new.
    assert streams.stream_dedupe_reviews(spark, folder).count() == got.count()
