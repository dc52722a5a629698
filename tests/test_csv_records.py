"""Review CSV records: invented dirty records and a plain Python parser."""

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import loading
from reviewlens.sources import csv_records
from reviewlens.sources.schemas import REVIEW_CSV_HEADER
from tests.fixtures import write_folder


def parse_fields(rec: str):
    """Fields of one CSV record, or None when its quoting is broken."""
    fields, i, n = [], 0, len(rec)
    while True:
        if i < n and rec[i] == '"':
            j, buf = i + 1, []
            while True:
                k = rec.find('"', j)
                if k < 0:
                    return None
                buf.append(rec[j:k])
                if k + 1 < n and rec[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if rec[i] != ",":
                return None
            i += 1
        else:
            k = rec.find(",", i)
            value = rec[i:] if k < 0 else rec[i:k]
            if '"' in value:
                return None
            fields.append(value if value else None)
            if k < 0:
                return fields
            i = k + 1


def as_int(v, bits):
    if v is None or v == "":
        return None, True
    body = v[1:] if v.startswith("-") else v
    if not body.isdigit() or not body.isascii():
        return None, False
    x = int(v)
    return (x, True) if -(2 ** (bits - 1)) <= x < 2 ** (bits - 1) else (None, False)


def expected(records):
    good, rejects, skipped = {}, set(), 0
    for no, rec in records:
        if rec == "" or rec == REVIEW_CSV_HEADER:
            skipped += 1
            continue
        f = parse_fields(rec)
        ok = f is not None and len(f) == 10
        if ok:
            rid, ok1 = as_int(f[0], 64)
            overall, ok4 = as_int(f[3], 32)
            t, ok10 = as_int(f[9], 64)
            ok = ok1 and rid is not None and ok4 and ok10
        if ok:
            good[no] = (rid, f[1], f[2], overall, f[4], f[5], f[6], f[7], f[8], t)
        else:
            rejects.add(no)
    return good, rejects, skipped


# Invented records exercising quoting: doubled quotes, a line break inside
# quotes, an empty field, a missing field, a quote in an unquoted field, a
# non-integer rating and a blank record.
DIRTY = [
    (0, REVIEW_CSV_HEADER),
    (1, '0,P1,"[1, 2]",5,"said ""hi, there"" ok",t,R,N,S,100'),
    (2, '1,P2,"[0, 0]",4,"two\nlines",t,R,N,S,200'),
    (3, '2,P3,"[0, 0]",,,t,R,N,S,300'),
    (4, '3,P4,"[0, 0]",4,text,t,R,N,S'),
    (5, '4,P5,[0, 0],4,text,t,R,N,S,1'),
    (6, '5,P6,"[0, 0]",4.0,text,t,R,N,S,1'),
    (7, ""),
    (8, '6,P7,"[0, 0]",3,"unterminated,t,R,N,S,1'),
    (9, '7,P8,"[0, 0]",3," padded ",t,R,N,S,-5'),
    (10, '8,P9,"",2,"",t,R,N,S,1'),
]


def check(spark, records):
    df = spark.createDataFrame(records, "record_no BIGINT, record STRING")
    parsed = csv_records.parse_records(df, keep=["record_no"])
    got = {r.record_no: tuple(r)[1:] for r in csv_records.good_reviews(parsed, keep=["record_no"]).collect()}
    bad = {r.record_no for r in csv_records.rejects(parsed).collect()}
    good, rejects, skipped = expected(records)
    assert got == good
    assert bad == rejects
    assert len(got) + len(bad) + skipped == len(records)
    return got


def test_dirty_records(spark):
    got = check(spark, DIRTY)
    assert sorted(got) == [1, 2, 3, 9, 10]
    assert got[1][4] == 'said "hi, there" ok'
    assert got[2][4] == "two\nlines"
    assert got[3][3] is None and got[3][4] is None
    assert got[9][4] == " padded " and got[9][9] == -5
    assert got[10][2] == "" and got[10][4] == ""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_python_parser(spark, dataset):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), dataset, "review_lines.parquet")
    records = [(r.record_no, r.record) for r in spark.read.parquet(path).collect()]
    check(spark, records)


def test_load_job_writes_reviews_and_quarantine(spark):
    lines = spark.createDataFrame(DIRTY, "record_no BIGINT, record STRING")
    folder = write_folder(spark, extra={"review_lines": lines})
    out = folder + "/out"
    reviews, quarantine = loading.load_reviews(spark, lines, out)
    assert reviews.count() == 5
    assert sorted(r.record_no for r in quarantine.collect()) == [4, 5, 6, 8]
    # A rerun replaces the output instead of appending to it.
    reviews, quarantine = loading.load_reviews(spark, lines, out)
    assert reviews.count() == 5 and quarantine.count() == 4
    assert loading.load_reviews_table(spark, folder).where(F.col("review_id") == 0).count() == 1


def test_random_records_match_python_parser(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    field = st.one_of(
        st.text(alphabet='ab ,"\n-0123456789é', max_size=8),
        st.from_regex(r"-?[0-9]{1,3}", fullmatch=True),
        st.just(""),
    )
    quoted = field.map(lambda f: '"' + f.replace('"', '""') + '"')
    record = st.lists(st.one_of(field, quoted), min_size=8, max_size=11).map(",".join)

    @settings(max_examples=5, deadline=None)
    @given(st.lists(record, min_size=50, max_size=200))
    def run(records):
        check(spark, list(enumerate(records)))

    run()
