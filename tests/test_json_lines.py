"""Metadata lines: the invented loose lines and a character-level parser."""

import os
import re

import pytest

from reviewlens.plans import loading
from reviewlens.sources import json_lines
from tests.conftest import data_root

NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")


class Bad(Exception):
    pass


class Parser:
    """A small recursive-descent reader of (loose) JSON for checking."""

    def __init__(self, text, loose):
        self.s, self.i, self.loose = text, 0, loose

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\n\r":
            self.i += 1

    def peek(self):
        if self.i >= len(self.s):
            raise Bad("end")
        return self.s[self.i]

    def value(self):
        self.ws()
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c == '"' or (self.loose and c == "'"):
            return self.string()
        for word, v in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return v
        m = NUMBER.match(self.s, self.i)
        if not m:
            raise Bad("value")
        self.i = m.end()
        t = m.group(0)
        return int(t) if re.fullmatch(r"-?[0-9]+", t) else float(t)

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return out
        while True:
            self.ws()
            if self.peek() not in ("\"'" if self.loose else '"'):
                raise Bad("key")
            k = self.string()
            self.ws()
            if self.peek() != ":":
                raise Bad(":")
            self.i += 1
            out[k] = self.value()
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise Bad(",")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "]":
                return out
            if c != ",":
                raise Bad(",")

    def string(self):
        q = self.peek()
        self.i += 1
        units = []
        while True:
            c = self.peek()
            self.i += 1
            if c == q:
                break
            if ord(c) < 0x20:
                raise Bad("control")
            if c != "\\":
                units.append(c)
                continue
            e = self.peek()
            self.i += 1
            simple = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
            if self.loose:
                simple["'"] = "'"
            if e in simple:
                units.append(simple[e])
            elif e == "u" or (self.loose and e in "xU"):
                width = {"u": 4, "x": 2, "U": 8}[e]
                h = self.s[self.i : self.i + width]
                if len(h) != width or not all(ch in "0123456789abcdefABCDEF" for ch in h):
                    raise Bad("hex")
                self.i += width
                cp = int(h, 16)
                if cp > 0x10FFFF:
                    raise Bad("range")
                units.append(chr(cp))
            else:
                raise Bad("escape")
        try:
            return "".join(units).encode("utf-16-le", "surrogatepass").decode("utf-16-le")
        except UnicodeError as e:
            raise Bad("surrogate") from e


def expected_product(line, loose):
    """The product fields of a line as plain Python values, or None."""
    try:
        p = Parser(line, loose)
        obj = p.value()
        p.ws()
        if p.i != len(line) or not isinstance(obj, dict):
            return None
        out = {}
        for k in ("asin", "title", "brand", "description", "imUrl"):
            v = obj.get(k)
            if v is not None and not isinstance(v, str):
                return None
            out[k] = v
        price = obj.get("price")
        if price is not None and (isinstance(price, bool) or not isinstance(price, (int, float))):
            return None
        out["price"] = None if price is None else float(price)
        cats = obj.get("categories")
        if cats is not None:
            if not isinstance(cats, list) or any(
                c is not None and (not isinstance(c, list) or any(x is not None and not isinstance(x, str) for x in c))
                for c in cats
            ):
                return None
        out["categories"] = cats
        rel = obj.get("related")
        if rel is not None:
            if not isinstance(rel, dict):
                return None
            rel = {k: rel.get(k) for k in ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")}
            for v in rel.values():
                if v is not None and (not isinstance(v, list) or any(x is not None and not isinstance(x, str) for x in v)):
                    return None
        out["related"] = rel
        ranks = obj.get("salesRank")
        if ranks is not None:
            if not isinstance(ranks, dict) or any(
                v is not None and (isinstance(v, bool) or not isinstance(v, int)) for v in ranks.values()
            ):
                return None
        out["salesRank"] = ranks
        for v in out.values():
            if isinstance(v, str):
                v.encode("utf-8")
        return out
    except (Bad, UnicodeError):
        return None


def spark_product(row):
    d = row.asDict(recursive=True)
    return {k: d[k] for k in ("asin", "title", "brand", "description", "imUrl", "price", "categories", "related", "salesRank")}


# Invented loose lines: nested values, both quote styles, an escaped quote,
# a \x escape, and a truncated line.
LOOSE = [
    "{'asin': 'P1', 'price': 1.5, 'salesRank': {'Cell Phones & Accessories': 7}, 'categories': [['a','b']]}",
    "{'asin': 'P2', 'title': \"it's\", 'price': 2.0}",
    "{'asin': 'P3', 'title': 'it\\'s \"x\"', 'price': 3.0}",
    "{'asin': 'P4', 'title': 'caf\\xe9', 'price': 4.0}",
    "{'asin': 'P5', 'price':",
    "",
    "   ",
    "{'asin': 'P6', 'title': 'x\\U0001F600'}",
    '{"asin": "P7", "price": 3}',
    "{'asin': 'P8', 'price': '3'}",
]


def check(spark, lines, loose):
    df = spark.createDataFrame(list(enumerate(lines)), "line_no BIGINT, line STRING")
    parsed = json_lines.parse_lines(df, loose=loose, keep=["line_no"])
    got = {r.line_no: spark_product(r) for r in json_lines.good_products(parsed, keep=["line_no"]).collect()}
    bad = {r.line_no for r in json_lines.bad_lines(parsed).collect()}
    want = {}
    want_bad = set()
    for no, line in enumerate(lines):
        if re.fullmatch(r"[ \t\n\x0b\f\r]*", line):
            continue
        p = expected_product(line, loose)
        if p is None:
            want_bad.add(no)
        else:
            want[no] = p
    assert got == want
    assert bad == want_bad
    return got, bad


def test_invented_loose_lines(spark):
    got, bad = check(spark, LOOSE, loose=True)
    assert sorted(got) == [0, 1, 2, 3, 7, 8]
    assert bad == {4, 9}
    assert got[3]["title"] == "café"
    assert got[2]["title"] == 'it\'s "x"'
    assert got[7]["title"] == "x😀"
    assert got[0]["salesRank"] == {"Cell Phones & Accessories": 7}
    strict, _ = check(spark, LOOSE, loose=False)
    assert sorted(strict) == [8]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("loose", [True, False])
def test_matches_character_parser(spark, dataset, loose):
    path = os.path.join(data_root(), dataset, "meta_lines.parquet")
    rows = spark.read.parquet(path).orderBy("line_no").collect()
    check(spark, [r.line for r in rows], loose)


def test_lenient_scan_and_load(spark, odd):
    scan = loading.json_lenient_scan(spark, odd)
    bad = scan.where("_corrupt_record IS NOT NULL")
    assert bad.where("asin IS NOT NULL OR price IS NOT NULL").count() == 0
    lines = spark.read.parquet(f"{odd}/meta_lines.parquet")
    nonblank = lines.where(~json_lines.is_blank(lines.line)).count()
    assert scan.count() == nonblank
    meta = loading.load_metadata_table(spark, odd)
    assert meta.count() + bad.count() == nonblank
