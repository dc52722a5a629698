"""Passages of evaluation sets inside training documents.

The normalised test items form one generalised suffix automaton over words.
A document's words stream through it; after each word the automaton knows the
longest stretch of words up to here that occurs in some item, so a passage is
found wherever it starts and however long it is.  Stretches of a document
whose neighbouring words never stand together in any item can't hold a
passage; numpy leaves them out before the automaton sees them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import ALPHANUMERIC, Spans, chunks, frugal, split_words

HITS = "doc_id long, n_words long, n_hit long, spans array<struct<start:int,stop:int>>, items array<string>"
# Words of test items in one automaton (about 100 MB); larger sets take several.
BLOCK_WORDS = 200_000
# Documents for which a task builds each of several automata once.
HELD_BYTES = 64 << 20
SLICE_BYTES = 1 << 21  # text searched and passed on at once
# Ids and word hashes of test items.
Block = list[tuple[str, np.ndarray]]


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items' windows.

    An item's windows are its runs of ``window`` words; an item of fewer words
    is one window itself.
    """

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: list[tuple[str, np.ndarray]] = []

    @classmethod
    def of(cls, block: Block, window: int) -> ItemAutomaton:
        automaton = cls(window)
        for item, words in block:
            automaton.add(item, words)
        automaton.close()
        return automaton

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of ``word`` from ``state`` that holds nothing longer."""
        target = self.next[state][word]
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        copy = self._state(length, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, item: str, words: np.ndarray) -> None:
        self.items.append((item, words))
        last = 0
        for word in words.tolist():
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def close(self) -> None:
        """Note at each state which items have a window ending there."""
        own: list[dict[int, set[str]]] = [{} for _ in self.next]
        for item, words in self.items:
            size, state = min(self.window, len(words)), 0
            for i, word in enumerate(words.tolist()):
                state = self.next[state][word]
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    own[at].setdefault(size, set()).add(item)
        self.windows: list[tuple] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.windows[state] = tuple(own[state].items()) + self.windows[self.link[state]]
        self.shortest = min((min(self.window, len(w)) for _, w in self.items), default=0)
        self.vocabulary = np.unique(np.concatenate([w for _, w in self.items] or [np.zeros(0, np.uint64)]))
        pairs = [Spans(w).every(2) for _, w in self.items if len(w) > 1]
        self.pairs = np.unique(np.concatenate(pairs or [np.zeros(0, np.uint64)]))
        self.items = []

    def stretches(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and stop of the runs of words that may hold a window."""
        known = _member(words, self.vocabulary)
        joined = np.zeros(len(words) + 1, bool)  # joined[i]: words i - 1 and i stand together in an item
        if len(words) > 1:
            both = np.flatnonzero(known[:-1] & known[1:] & (text[:-1] == text[1:]))
            pair = Spans(words).of(both, 2)
            joined[both[_member(pair, self.pairs)] + 1] = True
        start = np.flatnonzero(known & ~joined[:-1])
        stop = np.flatnonzero(known & ~joined[1:]) + 1
        long = stop - start >= self.shortest
        return start[long], stop[long]

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(stop, size, items) of every window that ends before ``stop``."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            for size, items in self.windows[state]:
                if size <= length:
                    yield i + 1, size, items


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _item_blocks(items: DataFrame) -> list[Block]:
    """The items' ids and words, in blocks of a bounded number of words."""
    blocks, size = [[]], 0
    for row in items.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        words = split_words(pa.array([row.text]), ALPHANUMERIC, lower=True).hashes
        if row.item_id is None or not len(words):
            continue
        if size and size + len(words) > BLOCK_WORDS:
            blocks.append([])
            size = 0
        blocks[-1].append((row.item_id, words))
        size += len(words)
    return blocks


class Finds:
    """What the rows of one batch repeat."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.n_words = np.zeros(len(batch), np.int64)
        self.spans: list[list[tuple[int, int]]] = [[] for _ in range(len(batch))]
        self.items: list[set[str]] = [set() for _ in range(len(batch))]

    def search(self, automaton: ItemAutomaton) -> None:
        for row, texts in chunks(self.batch.column("text")):
            words = split_words(texts, ALPHANUMERIC, lower=True)
            text = words.text_of()
            self.n_words[row : row + len(texts)] = np.diff(words.first)
            spans: dict[int, list[tuple[int, int]]] = {}
            for start, stop in zip(*automaton.stretches(words.hashes, text), strict=True):
                doc = int(text[start])
                base = int(start - words.first[doc])
                for end, size, found in automaton.matches(words.hashes[start:stop].tolist()):
                    self.items[row + doc] |= found
                    _join(spans.setdefault(row + doc, []), base + end - size, base + end)
            for doc, own in spans.items():
                both, self.spans[doc] = sorted(self.spans[doc] + own, key=lambda s: s[1]), []
                for low, high in both:
                    _join(self.spans[doc], low, high)

    def n_hit(self) -> np.ndarray:
        return np.array([sum(high - low for low, high in spans) for spans in self.spans], np.int64)

    def longer(self, least: int) -> dict[int, list[tuple[int, int]]]:
        """The spans of at least so many words, for the rows that have any."""
        long = {row: [s for s in spans if s[1] - s[0] >= least] for row, spans in enumerate(self.spans) if spans}
        return {row: spans for row, spans in long.items() if spans}


def _join(spans: list[tuple[int, int]], low: int, high: int) -> None:
    """Add a span that ends last; it can reach back over several others."""
    while spans and spans[-1][1] >= low:
        low = min(low, spans.pop()[0])
    spans.append((low, high))


def _searched(batches: Iterator[pa.RecordBatch], blocks: list[Block], window: int) -> Iterator[Finds]:
    """The finds of every batch, with one automaton in memory at a time."""
    automaton = ItemAutomaton.of(blocks[0], window) if len(blocks) == 1 else None
    # Small slices, since what is made of a batch takes several times its memory.
    slices = (batch.slice(row, len(texts)) for batch in batches for row, texts in chunks(batch.column("text"), SLICE_BYTES))
    for held in _held(slices, 0 if automaton else HELD_BYTES):
        finds = [Finds(batch) for batch in held]
        for block in blocks:
            one = automaton or ItemAutomaton.of(block, window)
            for found in finds:
                found.search(one)
            del one
        yield from finds


def _held(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches in lists of at least ``limit`` bytes, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat ``items`` (item_id, text).

    Returns (doc_id, n_words, n_hit, spans, items), a row per input row: the
    number of words, how many lie inside an occurrence of ``window``
    consecutive item words, their ranges (words from 0, stop exclusive), and
    the ids of the items concerned, sorted.  Words are runs of ASCII letters,
    digits and non-ASCII characters, A-Z in lower case.  An item with fewer
    words must occur as a whole.  Empty and NULL texts have no words; an item
    without an id or without words matches nothing.  Sets of more than
    ``BLOCK_WORDS`` item words are searched for in blocks, one after the other
    within each task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_item_blocks(items))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _searched(batches, shared.value, window):
            yield pa.RecordBatch.from_arrays(
                [
                    found.batch.column("doc_id"),
                    pa.array(found.n_words),
                    pa.array(found.n_hit()),
                    pa.array(found.spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    pa.array([sorted(x) for x in found.items], pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "n_hit", "spans", "items"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(frugal(task), HITS)


def contaminated(n_hit, n_words, min_share: float = 0.05):
    """Whether documents are too much a test item, for columns or arrays of their numbers of words."""
    return (n_hit > 0) & (n_hit * 10_000 >= n_words * round(min_share * 10_000))


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    words = split_words(pa.array([text]), ALPHANUMERIC)
    raw, kept, at = text.encode(), [], 0
    for start, stop in spans:
        kept.append(raw[at : words.start[start]])
        at = int(words.end[stop - 1])
    return b"".join([*kept, raw[at:]]).decode()


def decontaminated(
    docs: DataFrame, items: DataFrame, window: int = 13, min_share: float = 0.05, cut_words: int | None = None
) -> DataFrame:
    """``docs`` without those that hold too much of ``items``.

    A document goes if at least ``min_share`` of its words lie inside
    passages.  The others stay as they are, unless ``cut_words`` is given:
    passages of at least so many words are then cut out of their texts.  Each
    row is judged by its own text, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_item_blocks(items))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _searched(batches, shared.value, window):
            batch, at = found.batch, found.batch.schema.get_field_index("text")
            long = {} if cut_words is None else found.longer(cut_words)
            if long:
                texts = batch.column(at).to_pylist()
                for row, spans in long.items():
                    texts[row] = _cut(texts[row], spans)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch.filter(pa.array(~contaminated(found.n_hit(), found.n_words, min_share)))

    return docs.mapInArrow(frugal(task), docs.schema)


def benchmark_hits(spark, data_dir: str) -> DataFrame:
    """Every document with the test items that it repeats.

    (doc_id, n_words, n_hit, n_items, items_sha256, contaminated): the digest
    is that of the item ids, joined by commas.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    hits = benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
