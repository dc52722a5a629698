"""Documents as token sequences, packed into fixed-size training rows.

Sum-of-squares packing: of all places where a document fits, it goes where the
sum, over residual gaps, of the squared number of open rows with that gap
becomes smallest.  Rows then never pile up at one awkward gap that nothing
fits.  Within a group the longest documents are placed first, which leaves a
few rows per group partly empty.

Groups hold a bounded number of documents, so packing spreads over tasks and
needs only the documents' lengths, never their tokens, to be shuffled.
"""

from __future__ import annotations

import os
import re
import sys
import types
import zlib
from array import array
from collections.abc import Iterator
from itertools import batched, chain, filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.store import stored
from reviewlens.llm.words import chunks, frugal

VOCABULARY = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
# Documents packed together by one task.
GROUP_DOCUMENTS = 50_000
# Entries that a worker remembers, at about 150 bytes each: stems are dear to
# tokenize, whole words cheap to put together.
CACHED_STEMS, CACHED_WORDS = 1_500_000, 500_000
# Latin letters, then ASCII punctuation: the vocabulary's splitting rule cuts
# such a word exactly there, so both parts can be looked up on their own.
_LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _remembered(path: str) -> tuple:
    """The tokenizer, its stems and its words, kept while the worker process lives."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    kept = sys.modules.setdefault("_packing_worker", types.ModuleType("_packing_worker")).__dict__
    if path not in kept:
        kept[path] = (Tokenizer.from_file(path), {}, {})
    return kept[path]


class WordTokenizer:
    """Token ids of whole texts, for vocabularies that drop white space.

    A text's ids are the ids of its blank-separated words one after the other,
    so each distinct word is tokenized once.
    """

    def __init__(self, path: str):
        self._tokenizer, self._stems, self._words = _remembered(path)

    def _learn(self, keys: set[str]) -> None:
        """Tokenize the stems that aren't known yet."""
        for some in batched(keys.difference(self._stems), 2_000):
            for key, found in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self._stems[key] = array("I", found.ids).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """32-bit ids of each UTF-8 text, in this machine's (little-endian) order."""
        split = [text.split() for text in texts]
        for cache, limit in ((self._stems, CACHED_STEMS), (self._words, CACHED_WORDS)):
            if len(cache) > limit:
                cache.clear()
        stems, words = self._stems, self._words
        parts = {}
        for word in set(filterfalse(words.__contains__, chain.from_iterable(split))):
            plain = _LETTERS_THEN_MARKS.fullmatch(text := word.decode("utf-8", "replace"))
            parts[word] = (plain[1].lower(), plain[2]) if plain else (text, "")
        self._learn({part for both in parts.values() for part in both})
        for word, (letters, marks) in parts.items():
            words[word] = stems[letters] + stems[marks]
        return [b"".join(map(words.__getitem__, found)) for found in split]


def _pieces(path: str, capacity: int, end_id: int, with_ids: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                docs = batch.column("doc_id").slice(row, len(texts)).to_pylist()
                columns = []
                raw = texts.fill_null("").cast(pa.large_binary()).to_pylist()
                for doc, ids in zip(docs, tokenizer.encode(raw), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        columns.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
                doc, piece, start, length, crc, part = zip(*columns, strict=True)
                out = {
                    "doc_id": pa.array(doc, pa.int64()),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                }
                if with_ids:
                    out["ids"] = pa.array(part, pa.binary())
                yield pa.RecordBatch.from_pydict(out)

    return task


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): a row for each, at most ``capacity`` long.

    Columns: doc_id, piece (from 0), start (the document's ids before it),
    length, ids_crc32 (of the little-endian 32-bit ids) and, with
    ``with_ids``, the ids themselves as such bytes.  Every document ends with
    ``end_id``; an empty or NULL text has that id alone.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(
        frugal(_pieces(tokenizer_path, capacity, end_id, with_ids)), PIECES + ", ids binary" * with_ids
    )


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(row number, offset) of each item, items taken in the given order.

    Lengths lie between 1 and ``capacity``.
    """
    open_rows = np.zeros(capacity + 1, np.int64)  # by residual gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    row_of, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rows = 0
    never = np.int64(1) << 40
    for i, length in enumerate(lengths.tolist()):
        # Moving a row from gap g to g - length changes the sum of squares by
        # 2 * (count[g - length] - count[g] + 1), a new row by 2 * count + 1.
        gaps = open_rows[length:capacity]
        change = np.where(gaps > 0, open_rows[: capacity - length] - gaps, never)
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] < never and change[best] < open_rows[capacity - length]:
            gap = best + length
            row = by_gap[gap].pop()
            open_rows[gap] -= 1
        else:
            gap, row, rows = capacity, rows, rows + 1
        row_of[i], offset[i] = row, capacity - gap
        if gap > length:  # full rows are closed and count no more
            open_rows[gap - length] += 1
            by_gap[gap - length].append(row)
    return row_of, offset


def _placed(capacity: int):
    def task(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        row, offset = sum_of_squares(pieces["length"].to_numpy(), capacity)
        return pieces.assign(sequence_id=(int(key[0]) << 32) + row, offset=offset).drop(columns="part")

    return task


def packed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place every row of ``pieces`` (see ``token_pieces``) in a training row.

    Adds sequence_id and offset; the pieces of a sequence lie one after the
    other from offset 0 and add up to at most ``capacity`` tokens.  Repeated
    rows are placed each on their own; an empty table gives an empty one.
    """
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", "ids_crc32"), "packing")
    groups = -(-pieces.count() // GROUP_DOCUMENTS)
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(1, groups)))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(_placed(capacity), PLACED)


def packed_with_ids(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """What ``packed`` returns for ``pieces`` with ids, and the ids beside each place.

    The pieces of a sequence, in the order of their offsets, are a training row.
    Pieces are numbered for this, so ids of documents may be NULL or repeated.
    """
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "tokens")
    placed = packed(pieces.drop("doc_id").withColumnRenamed("number", "doc_id"), capacity)
    placed = placed.select(F.col("doc_id").alias("number"), "sequence_id", "offset")
    return pieces.join(placed, "number").select(*pieces.drop("number", "ids").columns, "sequence_id", "offset", "ids")


def training_rows(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """(sequence_id, input_ids, doc_ids, offsets): the packed rows themselves.

    ``pieces`` are those of ``token_pieces`` with ids.  Attention can be kept
    inside documents by ``offsets``, where each piece begins.
    """
    ids = pieces.select("doc_id", "piece", "ids")
    parts = placed.join(ids, ["doc_id", "piece"]).groupBy("sequence_id")
    parts = parts.agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))

    def numbers(row: pa.RecordBatch) -> pa.Array:
        whole = [np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").astype(np.int32) for parts in row.column("parts").to_pylist()]
        return pa.array(whole, pa.list_(pa.int32()))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequence_id"), numbers(batch), batch.column("doc_ids"), batch.column("offsets")],
                ["sequence_id", "input_ids", "doc_ids", "offsets"],
            )

    return parts.select(
        "sequence_id", "parts", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets")
    ).mapInArrow(task, "sequence_id long, input_ids array<int>, doc_ids array<long>, offsets array<long>")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents in training rows of at most 4096 tokens, a row per piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packed(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
