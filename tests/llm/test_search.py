"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

import pytest

from reviewlens.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranking(docs, items, k):
    """(item, rank, doc, score) in whole numbers, document by document."""
    held = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    total = sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, asked in items.items():
        scores = Counter()
        for term in asked & df.keys():
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[term] + 1)))
            for i, c in held.items():
                m = 50 + 50 * sum(c.values()) * len(held) // total
                scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(str(item), rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [search.SHARD_POSTINGS, 700])
def test_equals_a_full_scan(spark, tmp_path, monkeypatch, shard):
    """Ties, hot terms, copies, long and empty texts, repeated ids and items without one."""
    monkeypatch.setattr(search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(search, "FIRST_VISIT", 1)
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(("the", "A", "é")) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(n))
    docs = [(i, text(rng.choice((1, 5, 5, 30, 31, 32, 400)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(400, ""), (401, None), (402, " -- ")]
    rows = [(i, t, 1) for i, t in docs] + [(None, "the w1 no id", 1), (0, "", 1)]
    build = spark.createDataFrame(rows, "doc_id long, text string, term int").repartition(3)
    search.build_index(build, str(tmp_path / "index"))
    items = [(1, "THE w1, w2."), (2, text(40)), (3, "unheard-of"), (4, None), (5, docs[7][1]), (None, "w3"), (None, "w4"), (2, "w9")]
    got = search.search(spark, str(tmp_path / "index"), spark.createDataFrame(items, "item_id int, text string"), k=20)
    asked = {}
    for item, t in items:
        asked.setdefault(item, set()).update(terms(t))
    want = ranking(docs, asked, 20)
    assert sorted((str(r.item_id), r["rank"], r.doc_id, r.score) for r in got.collect()) == want
    assert len(want) > 60


def test_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    search.build_index(none, str(tmp_path / "empty"))
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert search.search(spark, str(tmp_path / "empty"), items).count() == 0
    search.build_index(spark.createDataFrame([(1, "word")], none.schema), str(tmp_path / "one"))
    assert search.search(spark, str(tmp_path / "one"), items.where("false")).count() == 0
    assert search.search(spark, str(tmp_path / "one"), items).count() == 1
