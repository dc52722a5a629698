"""Alignment of two vocabularies against a plain version that encodes whole texts."""

import hashlib
import os
import random
import re
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(FOLDER, alignment.BYTE_VOCABULARY)
PIECES = os.path.join(FOLDER, alignment.PIECE_VOCABULARY)


def plain(rows):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of every text, all links compared one by one."""
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    values = alignment._byte_values()

    def piece(i):
        name = second.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", name)
        return bytes([int(byte[1], 16)]) if byte else name.replace("▁", " ").encode()

    found, links = [], []
    for _, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled = [[bytes(values[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(s) != b" " + text.encode() for s in spelled):
            found.append((0, 0, 0, ""))
            links.append([])
            continue
        ends = [[sum(map(len, s[: i + 1])) for i in range(len(s))] for s in spelled]
        groups, at = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(end) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), at, to)))
            at = to
        spans = [list(zip([0, *e], e)) for e in ends]
        links.append([(x, y) for x, s in zip(a, spans[0]) for y, t in zip(b, spans[1]) if s[0] < t[1] and t[0] < s[1]])
        found.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(pair for some in links for pair in some)
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    return [
        (*f[:3], len(some), sum(count[p] == most[p[1]] for p in some), sum(count[p] for p in some), f[3])
        for f, some in zip(found, links)
    ]


def test_equals_whole_texts(spark, monkeypatch):
    """Odd white space, marks, scripts and names of special tokens; several runs, merges and stretches."""
    rng = random.Random(2)
    words = ["the", "Thtieding.", "ciónrr", "it's", "é", "日本語", "　", "\xa0", "\n", "\n\n", "", "", "\t", "12,345", " ",
             "<s>", "<|endoftext|>", "</s>", "<0x41>", "🙂", "é", "\x00", "naïve", "...", "ß", "\r\n", "\x1c", "​", "\x85"]
    texts = ["".join(rng.choice(words) + rng.choice(("", " ", " ", " ", "\n")) for _ in range(rng.randrange(1, 60))) for _ in range(250)]
    texts += [None, "", " ", "  two", "ends ", "▁", f"{texts[0]} ▁ here", texts[1], " ".join(texts[:40]), " ".join(texts[:40]) + "▁"]
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts)]
    monkeypatch.setattr(alignment, "RUN_LINKS", 2_000)
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int").repartition(4)
    got = alignment.token_alignment(table, BYTES, PIECES).collect()
    want = [(str(i), *values) for (i, _), values in zip(rows, plain(rows))]
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)
    assert sum(w[1] > 0 for w in want) > 240


def test_units_of_long_texts(monkeypatch):
    text = "  a bc\n\ndé fg　 h\n i j  ".encode() * 30
    whole = [unit for units in alignment._stretches(text) for unit in units]
    monkeypatch.setattr(alignment, "STRETCH_BYTES", 7)
    assert [unit for units in alignment._stretches(text) for unit in units] == whole
    assert b"".join(whole) == b" " + text and len(whole) > 100


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.token_alignment(none, BYTES, PIECES).count() == 0
    empty = alignment.token_alignment(spark.createDataFrame([(1, "")], none.schema), BYTES, PIECES)
    assert [tuple(r) for r in empty.collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
