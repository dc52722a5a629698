"""Tokens of two vocabularies, aligned by bytes, with corpus-wide pair counts.

Two tokenizers cut the same text differently.  Their tokens are linked where
their byte ranges overlap; how often two token ids are linked in the whole
corpus tells which tokens correspond.  Far more links exist than ids, so they
are counted outside memory:

1. A task turns its documents into links, sorts a bounded number of them at a
   time by (B id, A id, document) and writes each as a run.  A run is cut by a
   hash of the B id into one compressed row per part: its distinct pairs with
   their counts, and the documents behind them.
2. The pairs of a part are merged by a heap over its runs, ``FAN_IN`` at a
   time, until one list is left.  It is ordered by B id, so all pairs of an id
   stand together and the highest count of each is known at once.
3. Each run meets the counts of its part again and adds up what its documents
   get from them.

A merge holds distinct pairs only, whose number the vocabularies bound, and a
frequent id is spread over as many rows as there are runs.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import sys
import types
from array import array
from collections.abc import Iterator
from itertools import chain, compress, groupby
from operator import itemgetter, not_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.store import stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Links that a task sorts at a time, parts of a run, and runs that one merge reads.
RUN_LINKS = 2_000_000
PARTS = 16
FAN_IN = 64
# Text that is cut into units at a time, and units that a worker remembers.
STRETCH_BYTES = 1 << 20
REMEMBERED_UNITS = 250_000
# Token ids below 2**20 and documents below 2**23 of a run share a 63-bit number.
ID_BITS, DOCUMENT_BITS = 20, 23

DESCRIBED = "document long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUNS = "run long, part int, pairs binary, times binary, held binary, documents binary, occurrences binary"


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as differences, compressed."""
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=np.int64(0)).tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligned tokens of text units, remembered between texts.

    A unit starts at a space or line break that follows another character and
    ends before the next one.  Both tokenizers always cut there, so a unit has
    the same tokens in every text.
    """

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_path)
        values = _byte_values()
        size = self._a.get_vocab_size()
        names = (self._a.id_to_token(i) or "" for i in range(size))
        self._a_bytes = [bytes(values[c] for c in name) if all(map(values.__contains__, name)) else b"" for name in names]
        self._b_bytes = [self._piece(self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self._blank = self._b.piece_to_id("▁")
        self._a_lengths, self._b_lengths = (np.array(list(map(len, names))) for names in (self._a_bytes, self._b_bytes))
        # Every id as text, with the mark after it inside and at the end of its side of a group.
        sides = ((self._a_bytes, ",|"), (self._b_bytes, ",;"))
        self._written = [f"{i}{mark}".encode() for names, marks in sides for i in range(len(names)) for mark in marks]
        self._written_lengths = np.array(list(map(len, self._written)))
        self.forget()

    @staticmethod
    def _piece(name: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", name)
        return bytes([int(byte[1], 16)]) if byte else name.replace("▁", " ").encode()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[bytes] = []  # b"a1,a2|b1;..." of each unit
        self.sizes = np.zeros((0, 5), np.int64)  # of each unit: A tokens, B tokens, groups, links; whether it has tokens
        self.first = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)  # (B id, A id) of each link as a number

    def codes(self, units: list[bytes]) -> np.ndarray:
        """The number of each unit in ``groups`` and ``sizes``, until the next call; new units are tokenized."""
        if len(self.known) > REMEMBERED_UNITS:
            self.forget()
        fresh = list(set(units).difference(self.known))
        for at in range(0, len(fresh), 20_000):
            self._learn(fresh[at : at + 20_000])
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))

    def links_of(self, codes: np.ndarray) -> np.ndarray:
        """The links of the units ``codes``, one after the other."""
        length = self.sizes[codes, 3]
        at = np.cumsum(length) - length
        return self.links[np.repeat(self.first[codes] - at, length) + np.arange(int(length.sum()))]

    def _learn(self, units: list[bytes]) -> None:
        texts = [unit.decode() for unit in units]
        a = [found.ids for found in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        # The second tokenizer puts a blank before every text.
        b = self._b.encode([text[1:] if text[:1] == " " else text for text in texts], num_threads=1)
        b = [
            (ids or [self._blank]) if unit[:1] == b" " else ids[1:] if ids[:1] == [self._blank] else []
            for ids, unit in zip(b, units, strict=True)
        ]
        if self._spelled(a, b) != (b"".join(units),) * 2:
            whole = [self._spelled([x], [y]) == (unit, unit) for x, y, unit in zip(a, b, units, strict=True)]
            for unit in compress(units, map(not_, whole)):
                self.known[unit] = len(self.groups)
                self.groups.append(b"")
            missing = np.zeros((len(units) - sum(whole), 5), np.int64)
            self.sizes = np.concatenate([self.sizes, missing])
            self.first = np.append(self.first, np.repeat(self.first[-1], len(missing)))
            units, a, b = (list(compress(some, whole)) for some in (units, a, b))
        if units:
            self.known.update(zip(units, range(len(self.groups), len(self.groups) + len(units))))
            self._align(np.array([len(unit) for unit in units]), a, b)

    def _spelled(self, a: list[list[int]], b: list[list[int]]) -> tuple[bytes, bytes]:
        sides = ((self._a_bytes, a), (self._b_bytes, b))
        return tuple(b"".join(map(names.__getitem__, chain.from_iterable(ids))) for names, ids in sides)

    def _align(self, lengths: np.ndarray, a: list[list[int]], b: list[list[int]]) -> None:
        """Append groups, sizes and links of units, given their lengths and tokens, all units as one text."""
        n_a, n_b = np.array([len(ids) for ids in a]), np.array([len(ids) for ids in b])
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        a_end, b_end, unit_end = np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b]), np.cumsum(lengths)
        # Between two neighbouring ends lies one token of each side: that's a link.
        ends = np.zeros((2, unit_end[-1] + 1), bool)
        ends[0, a_end] = ends[1, b_end] = True
        any_end, both = np.flatnonzero(ends[0] | ends[1]), ends[0] & ends[1]
        links = b[np.searchsorted(b_end, any_end)] << ID_BITS | a[np.searchsorted(a_end, any_end)]
        n_links = np.diff(np.searchsorted(any_end, unit_end, "right"), prepend=0)
        n_groups = np.diff(np.searchsorted(np.flatnonzero(both), unit_end, "right"), prepend=0)

        # As text, the A tokens of a group stand before its B tokens.
        a_last, b_last = both[a_end], both[b_end]
        a_until, b_until = np.flatnonzero(a_last) + 1, np.append(0, np.flatnonzero(b_last) + 1)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + b_until[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        written[np.arange(len(b)) + a_until[np.cumsum(b_last) - b_last]] = 2 * (len(self._a_bytes) + b) + b_last
        text = b"".join(map(self._written.__getitem__, written.tolist()))
        stops = np.cumsum(self._written_lengths[written])[np.cumsum(n_a + n_b) - 1].tolist()
        self.groups += [text[start : stop - 1] for start, stop in zip([0, *stops], stops)]

        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, n_links, np.ones_like(n_a)], axis=1)])
        self.first = np.append(self.first, self.first[-1] + np.cumsum(n_links))
        self.links = np.append(self.links, links)


def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two vocabularies, kept while the worker process lives."""
    kept = sys.modules.setdefault("_alignment_worker", types.ModuleType("_alignment_worker")).__dict__
    name = f"{byte_path}\n{piece_path}"
    if name not in kept:
        kept[name] = Aligner(byte_path, piece_path)
    return kept[name]


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where in UTF-8 ``data`` a space or line break follows something that isn't white space.

    After some characters of two or three bytes, all white space of that
    length among them, no unit starts.
    """
    before, earlier = data[1:-1], data[:-2]
    blank = (data[2:] == 0x20) | (data[2:] == 0x0A)
    solid = (before > 0x20) & (before < 0x80)
    solid |= (before >= 0x80) & (earlier != 0xC2) & (earlier != 0x80) & (earlier != 0x81) & (earlier != 0x9A)
    return np.flatnonzero(blank & solid) + 2


def _stretches(text: bytes) -> Iterator[list[bytes]]:
    """The units of a space and ``text``, some at a time."""
    at, rest = 0, b" "
    while rest:
        piece = rest + text[at : at + STRETCH_BYTES]
        at += STRETCH_BYTES
        starts = [0, *unit_starts(np.frombuffer(piece, np.uint8)).tolist(), len(piece)]
        if at < len(text):  # the last unit may go on
            starts.pop()
        rest = piece[starts[-1] :]
        if len(starts) > 1:
            yield [piece[a:b] for a, b in zip(starts, starts[1:])]


def _sections(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """(units, where each text begins among them), for several short texts or one of any length."""
    if len(texts) == 1:
        for units in _stretches(texts[0]):
            yield units, np.zeros(1, np.int64)
        return
    joined = b" " + b" ".join(texts)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    borders = np.zeros(len(joined) + 1, bool)
    borders[unit_starts(np.frombuffer(joined, np.uint8))] = borders[begins] = True
    starts = np.flatnonzero(borders)
    edges = starts.tolist()
    yield [joined[a:b] for a, b in zip(edges, edges[1:])], np.searchsorted(starts, begins[:-1])


def _together(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that take up to ``STRETCH_BYTES``, or hold one longer text."""
    low, held = 0, 0
    for i, text in enumerate(texts):
        if i > low and held + len(text) > STRETCH_BYTES:
            yield low, i
            low, held = i, 0
        held += len(text)
    if low < len(texts):
        yield low, len(texts)


class _Run:
    """Links of documents, collected until there are enough to write."""

    def __init__(self):
        self.keys: list[np.ndarray] = []
        self.links = 0
        self.documents: list[int] = []

    def add(self, documents: np.ndarray, counts: np.ndarray, links: np.ndarray) -> None:
        """Take in the ``links`` of ``documents``, ``counts`` of them for each."""
        place = np.repeat(np.arange(len(documents)) + len(self.documents), counts)
        self.keys.append(links << DOCUMENT_BITS | place)
        self.documents += documents.tolist()
        self.links += len(links)

    def full(self) -> bool:
        return self.links >= RUN_LINKS or len(self.documents) >> DOCUMENT_BITS - 1 > 0

    def rows(self) -> pa.RecordBatch:
        """The run in B-major order, a row for each part that has links."""
        keys = np.concatenate(self.keys)
        keys.sort()
        at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        occurrences = np.diff(np.append(at, len(keys)))
        keys = keys[at]
        part = (keys >> ID_BITS + DOCUMENT_BITS) % PARTS
        columns = []
        for number in np.unique(part).tolist():
            some = part == number
            pairs, times = keys[some] >> DOCUMENT_BITS, occurrences[some]
            documents = np.array(self.documents)[keys[some] & (1 << DOCUMENT_BITS) - 1]
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            held = np.diff(np.append(first, len(pairs)))
            packed = map(_packed, (pairs[first], np.add.reduceat(times, first), held, documents, times))
            columns.append((self.documents[0], number, *packed))
        return pa.RecordBatch.from_pylist([dict(zip(_RUN_FIELDS.names, row, strict=True)) for row in columns], _RUN_FIELDS)


_RUN_FIELDS = pa.schema(
    [("run", pa.int64()), ("part", pa.int32())]
    + [(name, pa.binary()) for name in ("pairs", "times", "held", "documents", "occurrences")]
)
_DESCRIBED_FIELDS = pa.schema(
    [(name, pa.int64()) for name in ("document", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string())]
)


def _both_kinds(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of documents or runs, with NULL in the columns of the other kind."""
    columns = [
        batch.column(field.name) if field.name in batch.schema.names else pa.nulls(len(batch), field.type)
        for field in (*_DESCRIBED_FIELDS, *_RUN_FIELDS)
    ]
    return pa.RecordBatch.from_arrays(columns, [*_DESCRIBED_FIELDS.names, *_RUN_FIELDS.names])


def _encoded(byte_path: str, piece_path: str):
    """Rows of documents with their token counts, and rows of runs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        run, number = _Run(), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            whole = np.array([len(text) > 0 for text in texts])
            sizes = np.zeros((len(texts), 4), np.int64)
            digests = [hashlib.sha256() for _ in texts]
            for low, high in _together(texts):
                if len(texts[low]) > STRETCH_BYTES:  # only the end of a long text tells whether it has tokens
                    whole[low] = all(aligner.sizes[aligner.codes(units), 4].all() for units in _stretches(texts[low]))
                for units, first in _sections(texts[low:high]):
                    codes = aligner.codes(units)
                    count = np.diff(np.append(first, len(codes)))
                    found = np.add.reduceat(aligner.sizes[codes], first)
                    whole[low:high] &= found[:, 4] == count
                    good = np.flatnonzero(whole[low:high])
                    if not len(good):
                        continue
                    for i in good.tolist():
                        groups = map(aligner.groups.__getitem__, codes[first[i] : first[i] + count[i]].tolist())
                        digests[low + i].update(b";" * bool(sizes[low + i, 0]) + b";".join(groups))
                    sizes[low + good] += found[good, :4]
                    links = aligner.links_of(codes[np.repeat(whole[low:high], count)])
                    run.add(number + low + good, found[good, 3], links)
                    if run.full():
                        yield _both_kinds(run.rows())
                        run = _Run()
            sizes[~whole] = 0
            described = [
                number + np.arange(len(texts)),
                batch.column("doc_id"),
                *sizes.T,
                [digest.hexdigest() if good else "" for digest, good in zip(digests, whole, strict=True)],
            ]
            columns = [pa.array(c, field.type) for c, field in zip(described, _DESCRIBED_FIELDS, strict=True)]
            yield _both_kinds(pa.RecordBatch.from_arrays(columns, _DESCRIBED_FIELDS.names))
            number += len(texts)
        if run.links:
            yield _both_kinds(run.rows())

    return task


def _in_order(pairs: bytes, times: bytes) -> Iterator[tuple[int, int]]:
    """(pair, count) of a sorted list, a few thousand turned into Python numbers at a time."""
    pairs, times = _unpacked(pairs), _unpacked(times)
    for at in range(0, len(pairs), 4096):
        yield from zip(pairs[at : at + 4096].tolist(), times[at : at + 4096].tolist())


def _merged(table: pa.Table) -> pa.Table:
    """One sorted list of pairs with their counts from several."""
    lists = zip(table.column("pairs").to_pylist(), table.column("times").to_pylist(), strict=True)
    pairs, times = array("q"), array("q")
    for pair, same in groupby(heapq.merge(*(_in_order(*one) for one in lists)), itemgetter(0)):
        pairs.append(pair)
        times.append(sum(n for _, n in same))
    row = {name: table.column(name)[0].as_py() for name in ("part", "group")}
    row |= {"pairs": _packed(np.array(pairs)), "times": _packed(np.array(times))}
    return pa.Table.from_pylist([row], _MERGED_FIELDS)


_MERGED_FIELDS = pa.schema([("part", pa.int32()), ("group", pa.int64()), ("pairs", pa.binary()), ("times", pa.binary())])
MERGED = "part int, group long, pairs binary, times binary"


def _credited(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """(document, n_best, count_sum) from the runs of a part and the counts of all its pairs."""
    documents, best, total = [], [], []
    for known in counts.to_pylist():  # one row
        pairs, times = _unpacked(known["pairs"]), _unpacked(known["times"])
        side = pairs >> ID_BITS
        first = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
        highest = np.repeat(np.maximum.reduceat(times, first), np.diff(np.append(first, len(side)))) == times
        for run in runs.to_pylist():
            at = np.repeat(np.searchsorted(pairs, _unpacked(run["pairs"])), _unpacked(run["held"]))
            occurrences = _unpacked(run["occurrences"])
            document, place = np.unique(_unpacked(run["documents"]), return_inverse=True)
            sums = np.zeros((2, len(document)), np.int64)
            np.add.at(sums[0], place, occurrences * highest[at])
            np.add.at(sums[1], place, occurrences * times[at])
            documents.append(document)
            best.append(sums[0])
            total.append(sums[1])
    columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (documents, best, total)]
    return pa.table(dict(zip(("document", "n_best", "count_sum"), columns, strict=True)))


def token_alignment(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each row of ``docs`` (doc_id, text).

    ``byte_path`` is a byte-level BPE tokenizer (A), ``piece_path`` a
    SentencePiece model with byte fallback (B); both see a space and the text,
    in which the names of special tokens are ordinary text.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256): the tokens of both; the groups between byte positions where
    tokens of both end; the links, pairs of tokens with overlapping bytes; how
    many links join a B id with the A id, or one of those, that it has most links
    with in all of ``docs``; and the sum over the links of the number of links
    that join the same two ids.  The digest is that of the groups as
    ``a1,a2|b1;a3|b2``.  A text that is empty or NULL, or whose tokens don't
    spell it out, has no tokens: zeros and an empty digest.  Repeated rows
    count as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = stored(docs.mapInArrow(_encoded(byte_path, piece_path), f"{DESCRIBED}, {RUNS}"), "alignment")
    described = encoded.where("document IS NOT NULL").select(*_DESCRIBED_FIELDS.names)
    runs = encoded.where("part IS NOT NULL").select(*_RUN_FIELDS.names)

    left = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    groups = max(1, -(-left // FAN_IN))

    def grouped(lists: DataFrame, key: str, groups: int) -> DataFrame:
        return lists.withColumn("group", F.pmod(F.xxhash64(key), F.lit(groups)))

    runs = grouped(runs, "run", groups)
    counts = runs.select("part", "group", "pairs", "times")
    more = groups
    while True:
        counts = stored(counts.groupBy("part", "group").applyInArrow(_merged, MERGED), "alignment")
        if more == 1:
            break
        more = -(-more // FAN_IN)
        counts = grouped(counts, "group", more)

    everywhere = counts.drop("group").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    credited = (
        runs.groupBy("part", "group")
        .cogroup(everywhere.groupBy("part", "group"))
        .applyInArrow(_credited, "document long, n_best long, count_sum long")
    )
    sums = stored(credited.groupBy("document").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "alignment")
    return described.join(sums, "document", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256",
    )


def aligned_documents(spark, data_dir: str) -> DataFrame:
    """Every document with the alignment of a byte-level and a piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_alignment(docs, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
