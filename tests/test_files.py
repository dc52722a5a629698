"""Reading delivered files: the invented dirty review CSV and metadata lines."""

import os
import tempfile

from reviewlens.plans import loading
from reviewlens.sources import csv_records, files

# A made-up review file: doubled quotes, a line break inside quotes and an
# empty text field.
DIRTY_CSV = (
    ",asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime\n"
    '0,P1,"[1, 2]",5,"said ""hi, there"" ok",t,R,N,S,100\n'
    '1,P2,"[0, 0]",4,"two\nlines",t,R,N,S,200\n'
    '2,P3,"[0, 0]",3,,t,R,N,S,300\n'
)

# Made-up metadata lines in the loose legacy form, the last one truncated.
DIRTY_JSON = "\n".join(
    [
        "{'asin': 'P1', 'price': 1.5, 'salesRank': {'Cell Phones & Accessories': 7}, 'categories': [['a','b']]}",
        "{'asin': 'P2', 'title': \"it's\", 'price': 2.0}",
        "{'asin': 'P3', 'title': 'it\\'s \"x\"', 'price': 3.0}",
        "{'asin': 'P4', 'title': 'caf\\xe9', 'price': 4.0}",
        "",
        "{'asin': 'P5', 'price':",
    ]
)


def write(text, name):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_review_csv(spark):
    records = files.read_review_records(spark, write(DIRTY_CSV, "reviews.csv"))
    rows = csv_records.good_reviews(csv_records.parse_records(records)).orderBy("review_id").collect()
    assert [r.review_id for r in rows] == [0, 1, 2]
    assert [r.unixReviewTime for r in rows] == [100, 200, 300]
    assert rows[0].reviewText == 'said "hi, there" ok'
    assert rows[1].reviewText == "two\nlines"
    assert rows[2].reviewText is None


def test_ingest_loses_no_record(spark):
    # Made-up faults: a bad rating, time and row number, a short row, a lone
    # word, a stray quote.
    bad = [
        '3,P1,"[0, 0]",x,text,t,R,N,S,100',
        '4,P1,"[0, 0]",5,text,t,R,N,S,zz',
        'q,P1,"[0, 0]",5,text,t,R,N,S,100',
        "6,P1,5",
        "word",
        '7,P1,"[0, 0]",5,a"b,t,R,N,S,100',
    ]
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "books")
    delivered = write(DIRTY_CSV + "\n".join(bad) + "\n", "reviews.csv")
    reviews, _ = loading.ingest_files(spark, delivered, write(DIRTY_JSON, "meta.json"), out)
    assert sorted(r.row_id for r in reviews.collect()) == [0, 1, 2]
    rejects = spark.read.parquet(os.path.join(out, "quarantine", "reviews"))
    assert sorted(r.record for r in rejects.collect()) == sorted(bad)


def test_metadata_json(spark):
    rows = files.read_metadata_json(spark, write(DIRTY_JSON, "meta.json")).collect()
    good = {r.asin: r for r in rows if r._corrupt_record is None}
    bad = [r for r in rows if r._corrupt_record is not None]
    assert sorted(good) == ["P1", "P2", "P3", "P4"]
    assert good["P4"].title == "café"
    assert good["P1"].salesRank == {"Cell Phones & Accessories": 7}
    assert len(bad) == 1 and bad[0]._corrupt_record == "{'asin': 'P5', 'price':"


def test_ingest_then_run_a_job(spark):
    from reviewlens.__main__ import main
    from reviewlens.plans import correlation

    reviews = write(DIRTY_CSV, "reviews.csv")
    meta = write(DIRTY_JSON, "meta.json")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "books")
    assert main(["ingest", "--reviews-csv", reviews, "--metadata-json", meta, "--out", out]) == 0
    assert spark.read.parquet(os.path.join(out, "book_reviews.parquet")).count() == 3
    assert spark.read.parquet(os.path.join(out, "book_meta.parquet")).count() == 4
    assert spark.read.parquet(os.path.join(out, "quarantine", "metadata")).count() == 1
    row = correlation.price_length_correlation(spark, out).collect()[0]
    assert row.n == 3
