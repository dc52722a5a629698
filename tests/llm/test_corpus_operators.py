"""The corpus operators on small made-up texts, against plain versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from reviewlens.llm import chat, decontam, neardup, packing, pii, quality, repeats, rules, toxicity, urls
from reviewlens.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, component string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def prose(seed, n, words=400):
    """Invented text: n words of a small vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages and odd rows; a column whose name operators use themselves."""
    passage, base = prose(1, 70), prose(2, 300)
    near = base.split()
    near[100] = "changed"
    texts = [
        base,
        base,
        " ".join(near),
        f"{prose(3, 40)} {passage} {prose(4, 30)}",
        f"{prose(5, 25)}\n{passage}\t{prose(6, 45)}",
        prose(7, 5_000),
        "",
        None,
        "one",
        "One",
        "  \n ",
        prose(8, 49),
        prose(8, 49),
    ]
    rows = [(i, t, None if i % 5 == 0 else "en", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "en", "x"), rows[3]], DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages(spark, docs):
    texts = {r.doc_id: (r.text or "").split() for r in docs.where("doc_id IS NOT NULL").collect()}
    first = {}
    for i, words in sorted(texts.items()):
        for p in range(len(words) - 49):
            first.setdefault(tuple(words[p : p + 50]), i)
    got = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for i, words in texts.items():
        cut = set()
        for p in range(len(words) - 49):
            if first[tuple(words[p : p + 50])] < i:
                cut.update(range(p, p + 50))
        assert got[i].n_removed == len(cut)
        assert got[i].text == " ".join(w for p, w in enumerate(words) if p not in cut)
    assert got[1].text == "" and got[4].n_removed == 70 and got[None].text == "no id"
    assert repeats.without_repeats(empty(spark)).count() == 0


def test_near_duplicates(spark, docs):
    got = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items() if i != r.component_id} == {1: 0, 2: 0, 9: 8, 12: 11}
    assert got[7].n_shingles == 0 and got[8].n_shingles == 1
    assert neardup.near_duplicates(empty(spark)).count() == 0


def test_near_duplicates_through_a_chain(spark):
    """Each text is similar to its neighbours only; all are one group."""
    words = prose(9, 800, 10_000).split()
    rows = [(i, " ".join(words[20 * i : 20 * i + 400])) for i in range(12)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2)
    assert {r.component_id for r in got.collect()} == {0}


def test_near_duplicates_among_many_differing_copies(spark):
    """Copies of two related texts, changed a little to a lot: groups equal those of comparing all pairs."""
    rng = random.Random(12)
    shared = prose(5, 60).split()
    bases = [shared + prose(seed, 90).split() for seed in (6, 7)]
    texts = []
    for i in range(160):
        share = rng.choice((0.02, 0.05, 0.08, 0.11))
        texts.append([f"w{rng.randrange(400)}" if rng.random() < share else word for word in bases[i % 2]])
    rng.shuffle(texts)
    sets = [set(zip(words, words[1:])) for words in texts]
    group = list(range(len(texts)))
    for i, left in enumerate(sets):
        for j in range(i):
            if 100 * len(left & sets[j]) >= 80 * len(left | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 10
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(40, 41), (50, 50), (None, 3), (41, 40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, 40: 40, 41: 40, 50: 50}


def test_benchmark_passages(spark):
    rng = random.Random(4)
    items = [(str(i), " ".join(rng.choice("abcd") for _ in range(n))) for i, n in enumerate((3, 9, 14, 20, 5, 5))]
    items += [(None, "a b"), ("none", None), ("2", items[2][1])]
    texts = [" ".join(rng.choice("abcdE") for _ in range(rng.randrange(200))) for _ in range(60)]
    texts += [None, "", f"x {items[3][1].upper()}, y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in decontam.benchmark_passages(docs, table, window=6).collect()}
    for i, text in enumerate(texts):
        words, hit, found = re.findall(r"[a-z]+", (text or "").lower()), set(), set()
        for item, content in items:
            own = (content or "").split() if item else []
            size = min(6, len(own))
            windows = {tuple(own[p : p + size]) for p in range(len(own) - size + 1)} if own else set()
            for p in range(len(words)):
                if tuple(words[p : p + size]) in windows:
                    hit.update(range(p, p + size))
                    found.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))
    kept = decontam.decontaminated(docs, table, window=14, min_share=0.5, cut_words=14)
    assert kept.columns == docs.columns and 62 not in {r.doc_id for r in kept.collect()}


def test_benchmark_passage_over_short_items(spark):
    """Short items inside a longer passage leave its words counted once, and all of them."""
    words = [f"w{i}" for i in range(13)]
    items = [("long", " ".join(words)), ("three", "w3"), ("six", "w6"), ("nine", "w9 w10")]
    docs = spark.createDataFrame([(1, f"x {' '.join(words)} y w6")], "doc_id long, text string")
    row = decontam.benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string")).first()
    assert (row.n_words, row.n_hit, [tuple(s) for s in row.spans]) == (16, 14, [(1, 14), (15, 16)])


def test_benchmark_in_blocks_gives_the_same_rows(spark, docs, monkeypatch):
    """Many small blocks of items: still a row for each row, ids repeated or missing."""
    items = [(i, prose(seed, n)) for i, (seed, n) in enumerate(((1, 70), (2, 300), (8, 30), (3, 4)))] + [(9, "no id")]
    table = spark.createDataFrame(items, "item_id long, text string")

    def found():
        rows = decontam.benchmark_passages(docs, table).collect()
        return sorted(map(str, rows))

    whole = found()
    monkeypatch.setattr(decontam, "BLOCK_WORDS", 50)
    assert found() == whole and len(whole) == docs.count()


def test_pipeline_cuts_test_items_out_of_long_documents(spark, tmp_path):
    item, before, after = prose(20, 16), prose(21, 300), prose(22, 300)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"{before} {item} {after}", f"{item} {item} end", before, None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in corpus_pipeline.without_test_items(spark, docs, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == {0: f"{before}  {after}", 2: before, 3: None}
    assert got[0].n_chars == len(got[0].text)


def test_pipeline_filters_and_masks_rows_without_an_id(spark, tmp_path):
    """Missing and repeated ids; the address is made up."""
    good = [prose(30 + i, 80) for i in range(40)]
    bad = [" ".join(w + "$$$" for w in prose(80 + i, 80).split()) for i in range(40)]
    rows = [(i, t, 0) for i, t in enumerate(good + bad)]
    rows += [(None, bad[0] + " more$$$", 0), (None, prose(200, 80), 0), (None, f"{prose(201, 80)} a@b.co", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.good_quality(spark, docs, str(tmp_path)).where("doc_id IS NULL")
    assert {r.text for r in kept.collect()} == {rows[81][1], rows[82][1]}
    masked = corpus_pipeline.without_personal_data(spark, kept, str(tmp_path))
    assert {(r.doc_id, r.text) for r in masked.collect()} == {(None, rows[81][1]), (None, f"{prose(201, 80)} [EMAIL]")}

    texts = [(1, good[0]), (1, good[0]), (None, good[0]), (None, good[1]), (None, good[1]), (2, ""), (3, ""), (4, None), (4, good[2])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], docs.schema)
    got = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(
        str(r) for r in spark.createDataFrame([(i, t, 0) for i, t in (texts[0], texts[3], *texts[5:7], texts[8])], docs.schema).collect()
    )


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    texts = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = packing.token_pieces(texts, TOKENIZER, capacity=512, with_ids=True)
    placed = packing.packed(pieces, capacity=512)
    plain = Tokenizer.from_file(TOKENIZER)
    found = {}
    for row in packing.training_rows(placed, pieces).collect():
        assert len(row.input_ids) <= 512 and row.offsets[0] == 0
        for doc, start, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], len(row.input_ids)], strict=True):
            found.setdefault(doc, []).append(row.input_ids[start:stop])
    for row in texts.collect():
        want = [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        parts = [want[i : i + 512] for i in range(0, len(want), 512)]
        assert sorted(found[row.doc_id]) == sorted(parts)


def test_sum_of_squares_wastes_little():
    lengths = np.sort(np.random.default_rng(1).integers(1, 400, 5_000))[::-1]
    row, offset = packing.sum_of_squares(lengths, 1_000)
    assert row.max() + 1 <= -(-lengths.sum() // 1_000) + 3
    assert (offset + lengths).max() <= 1_000


def test_personal_data(spark):
    key = "0123456789abcdef" * 2  # made up
    texts = [f"my token = \"{key[i:] + key[:i]}\" ok" for i in range(9)]
    texts += ['my token = "ab12cd34" ok', "in room 12345678 now", "a@b.co at 10.0.0.1 or 300.1.1.1", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in pii.masked(docs).orderBy("doc_id").collect()]
    assert masked[:10] == ['my token = "[ID]" ok'] * 10
    assert masked[10:] == [texts[10], "[EMAIL] at [IP] or 300.1.1.1", None, ""]


def test_quality_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = prose(100 + i, rng.randrange(60, 200), 300).split()
        bad, toxic = i % 4 == 0, i % 5 == 0
        if bad:
            words = [w + "$$$" for w in words]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["slur", "insult"])  # stand-ins
        rows.append((i, " ".join(words), int(not bad), int(toxic)))
    rows += [(600, None, 1, 0), (601, "", 1, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int")
    train = table.where("doc_id < 400")
    scores = quality.quality_scores(table.select("doc_id", "text"), train.selectExpr("doc_id", "good AS label"))
    score = {r.doc_id: r.score for r in scores.collect()}
    assert len(score) == 602 and all((score[i] >= 0.5) == bool(g) for i, _, g, _ in rows[400:600])
    scores = toxicity.toxicity_scores(table, train.where("toxic = 1 AND doc_id % 2 = 0"), train, 0.2)
    score = {r.doc_id: r.score for r in scores.collect()}
    assert all((score[i] >= 0.3) == bool(t) for i, _, _, t in rows[400:])
    nothing = quality.quality_scores(table, train.where("false").selectExpr("doc_id", "good AS label"))
    assert {r.score for r in nothing.collect()} == {0.5}


def test_token_vectors_come_from_all_documents(spark, monkeypatch):
    """Labels for a few documents don't limit what the vectors are learned from."""
    table = spark.createDataFrame([(i, prose(i, 50)) for i in range(60)], "doc_id long, text string")
    labels = table.where("doc_id < 20").selectExpr("doc_id", "int(doc_id % 2) AS label")
    learn, seen = quality.word_vectors, []
    monkeypatch.setattr(quality, "word_vectors", lambda texts: seen.append(texts.count()) or learn(texts))
    assert quality.quality_scores(table, labels, max_examples=10).count() == 60 and seen == [60]


def test_rules(spark, docs):
    got = {r.doc_id: r for r in rules.text_statistics(docs).collect()}
    assert (got[7].n_words, got[7].char_distance) == (0, 0) and got[5].n_words == 5_000
    odd = spark.createDataFrame([(1, "a b c a b c\nx |\nx |\n \n", "en", "")], DOCS)
    row = rules.text_statistics(odd).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (10, 10, 2, 1, 6)
    assert rules.text_statistics(empty(spark)).count() == 0
    same = np.array([[3.0, 1.0]])
    assert rules.jensen_shannon(same, 2 * same)[0] == 0
    assert rules.jensen_shannon(np.array([[1.0, 0]]), np.array([[0, 1.0]]))[0] == 1


def test_url_groups(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://bad.net/es/a", ""),
        (2, "https://alias.org/x?utm_source=f#top", link.format("http://bad.net/es/a/")),
        (3, "http://www.alias.org/x/", None),
        (4, "http://far.org/1", '<meta http-equiv="refresh" content="0; url=//alias.org/x">'),
        (5, "http://good.com/", link.format("http://bad.net/es/a")),
        (6, "http://other.org", ""),
        (7, None, None),
        (8, "no address", ""),
    ]
    table = spark.createDataFrame(pages[:4] + pages[5:], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.judged(table, urls.BOOKSHOP_RULES).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 6: "allow", 7: "allow", 8: "allow"}
    # An allowed member frees those of its group that no rule names.
    table = spark.createDataFrame(pages, table.schema)
    got = {r.page_id: r.verdict for r in urls.judged(table, urls.BOOKSHOP_RULES).collect()}
    assert (got[1], got[2], got[5]) == ("block", "allow", "allow")


def test_chat_windows(spark):
    # Made-up turns; some texts hold control marks of chat templates.
    rng = random.Random(6)
    rows = [(1, 0, "system", "be <|brief|>")]
    rows += [(1, i, ("assistant", "user")[i % 2], f"{prose(i, rng.randrange(1, 60))} </s>[INST]\\") for i in range(1, 40)]
    rows += [(2, None, None, None), (2, 0, "assistant", "hi"), (2, 0, "assistant", "hi"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.training_windows(turns, TOKENIZER, budget=600, history=150)
    own = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(own) > 3 and all(w.n_tokens <= 600 for w in own)
    assert all(chat.turns_in(w.text)[0] == ("system", "be <|brief|>") for w in own)
    for digest in chat.window_digests(windows).collect():
        told = [(r or "", t or "") for c, _, r, t in rows if c == digest.conv_id]
        loss = "".join(t for r, t in told if r == "assistant")
        assert digest.n_turns == len(told) and digest.loss_chars == len(loss)
        assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in told).encode()).hexdigest()
        assert digest.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
