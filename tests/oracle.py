"""Run a job's SQL statement on DuckDB and compare with the Spark result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["book_reviews", "book_meta", "meta_lines", "review_lines"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Large sums differ in their last bits between engines (summation
        # order), so compare them to 11 significant digits.
        r = float(f"{v:.11g}") if abs(v) >= 1e5 else round(v, places)
        return 0.0 if r == 0 else r
    if hasattr(v, "asDict"):
        # A nested struct: compare by field name, as DuckDB returns it.
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows, places: int = 6, ordered: bool = False) -> list[tuple]:
    out = [tuple(norm(x, places) for x in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, places: int = 6, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = normalised(s_rows, places, ordered)
    b = normalised(d_rows, places, ordered)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
