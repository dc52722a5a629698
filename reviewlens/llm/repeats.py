"""Long passages that repeat across documents, found by doubling their length.

A passage is a window of ``length`` consecutive words.  Storing the hash of
every window would take many times the size of the text, so windows are found
in two levels:

1. Half-length windows.  Each passage is represented by the half-length window
   inside it whose hash is smallest.  Equal passages choose equal windows, and
   neighbouring passages mostly share theirs, so about one row per thirteen
   words (at a length of 50) describes all of them: a *run* of passages with
   the same representative.  A representative that occurs in one document
   alone ends there.
2. Full length.  A run whose very same words began in an earlier document is a
   repeat as a whole.  Only where the same half-length window stands in
   different surroundings are its passages extended to full length one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.store import stored, told_apart
from reviewlens.llm.words import NOT_BLANK, Spans, chunks, long_column, sliding_min, split_words

RUNS = "doc_id long, half long, run long, low int, high int"
WINDOWS = "doc_id long, half long, passage long, low int"


def _runs(length: int):
    """Half-length windows of every text, as runs of passages low .. high."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                words = split_words(texts, NOT_BLANK)
                spans = Spans(words.hashes)
                smallest = sliding_min(spans.every(length // 2), length - length // 2 + 1)
                text = words.text_of()
                low = np.flatnonzero(text[: len(smallest)] == text[length - 1 :]) if len(smallest) else np.zeros(0, int)
                if not len(low):
                    continue
                half = smallest[low]
                new = np.ones(len(low), bool)
                new[1:] = (half[1:] != half[:-1]) | (np.diff(low) > 1)
                at = np.flatnonzero(new)
                first, last = low[at], low[np.append(at[1:], len(low)) - 1]
                where = text[first]
                offset = words.first[where]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(where + row)),
                        long_column(half[at]),
                        long_column(spans.of(first, last - first + length)),
                        pa.array((first - offset).astype(np.int32)),
                        pa.array((last - offset).astype(np.int32)),
                    ],
                    ["doc_id", "half", "run", "low", "high"],
                )

    return task


def _extended(length: int):
    """Full-length hashes of the passages in each text's listed runs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                words = split_words(texts, NOT_BLANK)
                spans = Spans(words.hashes)
                runs = batch.column("runs").slice(row, len(texts))
                text = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy(zero_copy_only=False))
                low, high, half = (runs.flatten().field(i).to_numpy() for i in range(3))
                count = high - low + 1
                at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
                text, half = np.repeat(text, count), np.repeat(half, count)
                start = at + words.first[text]
                fits = start + length <= words.first[text + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(text[fits] + row)),
                        pa.array(half[fits]),
                        long_column(spans.of(start[fits], length)),
                        pa.array(at[fits].astype(np.int32)),
                    ],
                    ["doc_id", "half", "passage", "low"],
                )

    return task


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, start, stop): word ranges of ``docs`` (doc_id, text) that
    repeat a passage of a document with a smaller id.

    Words are runs of non-blank characters, compared as they are; ``start``
    counts from 0 and ``stop`` is exclusive; ranges of a document may overlap.
    Documents of fewer than ``length`` words, empty and NULL texts have none.
    Repeats inside one document alone don't count.  Rows without an id are
    left out; rows that share an id count as one document and are expected
    to hold the same text.
    """
    if length < 2:
        raise ValueError("a passage has two words or more")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    runs = stored(docs.mapInArrow(_runs(length), RUNS), "repeats")
    shared = stored(
        runs.groupBy("half")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .where("least < most")
        .select("half"),
        "repeats",
    )
    alive = stored(runs.join(shared, "half"), "repeats")

    origin = alive.groupBy("half", "run").agg(F.min("doc_id").alias("origin"))
    origin = stored(origin, "repeats")
    contested = stored(origin.groupBy("half").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1"), "repeats")
    placed = alive.join(origin, ["half", "run"])
    copied = placed.where("doc_id > origin").select("doc_id", F.col("low").alias("start"), (F.col("high") + length).alias("stop"))

    open_runs = (
        placed.where("doc_id = origin")
        .join(contested, "half", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("low", "high", "half")).alias("runs"))
    )
    open_runs = stored(open_runs, "repeats")
    windows = stored(told_apart(docs, open_runs)[0].join(open_runs, "doc_id").mapInArrow(_extended(length), WINDOWS), "repeats")
    earliest = stored(
        windows.groupBy("half", "passage")
        .agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last"))
        .where("origin < last")
        .drop("last"),
        "repeats",
    )
    extended = windows.join(earliest, ["half", "passage"]).where("doc_id > origin")
    return copied.unionByName(extended.select("doc_id", F.col("low").alias("start"), (F.col("low") + length).alias("stop")))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            keep = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                keep[span["start"] : span["stop"]] = False
            kept = b" ".join(words if keep.all() else compress(words, keep))
            columns.append((len(words), int(len(words) - keep.sum()), kept.decode("utf-8", "surrogatepass")))
        n_words, n_removed, kept = zip(*columns, strict=True) if columns else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without the passages that earlier documents hold.

    Returns (doc_id, n_words, n_removed, text), one row per input row; the
    text is the kept words joined by one space, '' for a NULL text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans = stored(spans, "repeats")
    some, rest = told_apart(docs, spans)
    some = some.join(spans, "doc_id", "left")
    rest = rest.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    columns = "doc_id long, n_words long, n_removed long, text string"
    return some.mapInArrow(_kept, columns).unionByName(rest.mapInArrow(_kept, columns))


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Every document with how many of its words repeat earlier documents.

    (doc_id, n_words, n_removed, kept_sha256): the digest is that of the kept
    words joined by one space.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
