"""Cases at the edges: rare languages, unusual links, long turns, clashing column names."""

import os
import random

import pytest

from reviewlens.llm import chat, packing, pii, rules, store, urls

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_every_language_has_its_own_reference(spark, monkeypatch):
    """References that are joined give the same distances as those sent to the tasks."""
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(("the", "und", "la", "x1", "Ω", "--")) * (i % 7 + 1) for _ in range(60)), f"l{i % 30}" if i % 9 else None) for i in range(270)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    want = {r.doc_id: r for r in rules.text_statistics(docs).collect()}
    monkeypatch.setattr(rules, "SENT_LANGUAGES", 12)
    got = {r.doc_id: r for r in rules.text_statistics(docs).collect()}
    assert len(got) == len(rows)
    known = [i for i, _, lang in rows if lang]
    for i in known:
        assert tuple(got[i]) == pytest.approx(tuple(want[i]))
    assert len({round(got[i].char_distance, 9) for i in known}) > 30


@pytest.mark.parametrize(
    "html",
    [
        '<link rel="canonical" href="a.html">',
        '<link rel="canonical" href="./b/../a.html#part">',
        '<link rel="canonical" href="/es/../shop/a.html">',
        '''<meta http-equiv="refresh" content="0; url='http://blocked.net/es/page'">''',
        '<link rel="canonical" href="http://else.org/"><LINK REL=canonical HREF=//blocked.net/es/page>',
        '<link rel="canonical" href="mailto:x@y.org"><meta http-equiv=refresh content="1;url=a.html">',
    ],
)
def test_blocks_follow_every_form_of_link(spark, html):
    pages = [
        (1, "http://blocked.net/es/page", '<link rel="canonical" href="http://alias.org/shop/a.html">'),
        (2, "http://alias.org/shop/index", html),
        (3, "http://alias.org/shop/other", '<link rel="canonical" href="?a=1">'),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.judged(table, urls.BOOKSHOP_RULES).collect()}
    assert got == {1: "block", 2: "block", 3: "allow"}


def test_windows_stay_within_their_budget():
    """Made-up turns of given token counts; only a turn that is longer by itself exceeds the budget."""
    rng = random.Random(4)
    windows = chat.Windows(budget=100, history=60)
    sizes = {conv: [rng.choice((5, 20, 55, 90, 99, 150)) for _ in range(30)] for conv in range(40)}
    for conv, tokens in sizes.items():
        for i, n in enumerate(tokens):
            role = ("user", "assistant")[i % 2] if i else "system"
            windows.add(conv, role, f"{chat.BEGIN}{role}\n{i}{chat.END}", n)
    windows.finish()
    new = {conv: 0 for conv in sizes}
    for conv, _, text, _, n_repeated, n_tokens in windows.rows:
        turns = text.count(chat.BEGIN)
        assert n_tokens <= 100 or (turns, n_repeated) == (1, 0)
        new[conv] += turns - n_repeated
    assert set(new.values()) == {30}
    assert any(row[4] > 1 for row in windows.rows)


def test_tables_may_have_columns_named_like_helpers(spark):
    # An invented address to mask.
    names = ("_bucket", "_spans", "_given_id", "_GIVEN_ID_")
    rows = [(1, "write to a@example.org", *names), (1, "shorter", *names), (None, "call b@example.org", *names), (2, "nothing", *names)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'{n} string' for n in names)}")
    single = store.one_row_each(docs)
    kept = store.without_ids(single, spark.createDataFrame([(2,)], "doc_id long"))
    got = sorted(pii.masked(kept).collect(), key=lambda r: r.text)
    assert [tuple(r) for r in got] == [(None, "call [EMAIL]", *names), (1, "write to [EMAIL]", *names)]
