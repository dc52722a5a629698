"""Groups of near-identical texts by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles.  Texts are linked if their fingerprints differ in at most
``radius`` bits, and every such pair is found, not just most of them:

1. Each bit position is given a vector of ``radius + 1`` binary coordinates.
   For every non-zero vector v there is a mask of the positions whose vector
   has an odd product with v.  Whatever ``radius`` positions two fingerprints
   differ in, some v is orthogonal to all their vectors, so the two agree under
   the mask of v: they meet in one of the 2 ** (radius + 1) - 1 tables.
2. Distinct fingerprints that agree under a mask form a bucket.  A bucket of
   more than ``CROWD`` is divided by masks that cover, in the same way, the bits
   that the first mask leaves open.  Two or three such steps leave so few open
   bits that no bucket can be larger, however many similar texts there are.
3. Within a bucket all fingerprints are compared, and those linked directly or
   through others point to the smallest; connected components join the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlens.llm.components import connected_components
from reviewlens.llm.store import stored
from reviewlens.llm.words import LOWER, NOT_BLANK, parts

SEED = 42
BITS = 64
# Fingerprints of a bucket that are compared with each other; the masks of the
# last step leave at most 8 bits open, so it must be 2 ** 8 or more.
CROWD = 256
_LOWER = LOWER.tobytes()


def _hashes(words: list[bytes], size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, joined by spaces."""
    joined = b" ".join(words)
    edges = [-1, *np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20).tolist(), len(joined)]
    return [xxh64_intdigest(joined[a + 1 : b], SEED) for a, b in zip(edges, edges[size:])]


def fingerprint(text: pa.Array, size: int) -> int:
    """The fingerprint of a single text; 0 without words."""
    ones, n, before = np.zeros(BITS, np.int64), 0, []
    for part in parts(text, NOT_BLANK):
        words = before + part.cast(pa.large_binary())[0].as_py().translate(_LOWER).split()
        if len(words) >= size:
            found = np.array(_hashes(words, size), ">u8")
            ones += np.unpackbits(found.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
            n += len(found)
        before = words[max(0, len(words) - size + 1) :]
    if not n and before:
        return xxh64_intdigest(b" ".join(before), SEED)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _fingerprints(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            found = np.array([fingerprint(texts.slice(i, 1), size) for i in range(len(texts))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return task


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks of ``positions``, as 64-bit numbers, under one of which any two
    fingerprints agree that differ in at most ``radius`` of the positions."""
    vectors = range(1, 2 ** (radius + 1))
    masks = (
        sum(1 << p for i, p in enumerate(positions) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors
    )
    return sorted(set(masks))


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _linked(radius: int):
    """(node, other): each fingerprint of a bucket beside the smallest one it is connected with."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = batch.column("bucket")
            sizes = bucket.value_lengths().to_numpy(zero_copy_only=False)
            prints = bucket.flatten().to_numpy()
            last = np.repeat(np.cumsum(sizes), sizes)
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for step in range(1, int(sizes.max(initial=0))):
                at = np.flatnonzero(np.arange(step, len(prints) + step) < last)
                at = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= radius]
                left.append(at)
                right.append(at + step)
            left, right = np.concatenate(left), np.concatenate(right)
            least = prints.copy()
            while (least[left] != least[right]).any():
                smaller = np.minimum(least[left], least[right])
                np.minimum.at(least, left, smaller)
                np.minimum.at(least, right, smaller)
            moved = np.flatnonzero(least != prints)
            yield pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(least[moved])], ["node", "other"])

    return task


def close_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (node, other) that connect all ``prints`` (fingerprint) within ``radius`` bits.

    ``prints`` holds each fingerprint once.  Two fingerprints are connected by
    the links, directly or not, exactly if a chain of close pairs joins them.
    """
    masks = {0: covering_masks(list(range(BITS)), radius)}
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    links = []
    while masks:
        finer = [(F.lit(_signed(old)), F.array(*(F.lit(_signed(old | new)) for new in some))) for old, some in masks.items()]
        rows = rows.select("fingerprint", F.explode(F.create_map(*chain(*finer))[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sizes = stored(sizes, "simhash")
        small = rows.join(sizes.where(F.col("n") <= CROWD), ["mask", "key"])
        buckets = small.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("bucket")).select("bucket")
        links.append(stored(buckets.mapInArrow(_linked(radius), "node long, other long").distinct(), "simhash"))
        crowded = sizes.where(F.col("n") > CROWD)
        used = [r["mask"] % 2**64 for r in crowded.select("mask").distinct().collect()]
        masks = {m: covering_masks([p for p in range(BITS) if not m >> p & 1], radius) for m in used}
        rows = stored(rows.join(crowded, ["mask", "key"], "left_semi").select("fingerprint", "mask"), "simhash") if used else rows
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def simhash_groups(docs: DataFrame, size: int = 5, radius: int = 3) -> DataFrame:
    """The fingerprint and group of every row of ``docs`` (doc_id, text).

    Returns (doc_id, fingerprint, component_id).  Shingles are runs of ``size``
    words (A-Z in lower case, words being runs of non-blank characters),
    repeats included; a shorter text is one shingle.  Fingerprints are 16
    hexadecimal digits; that of a text without words, or of a NULL one, is 0
    and is linked like any other.  ``component_id`` is the smallest doc_id
    reachable over links, NULL if no row of the group has an id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(docs.mapInArrow(_fingerprints(size), "doc_id long, fingerprint long"), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    distinct = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    distinct = stored(distinct.withColumn("component", F.coalesce("component", "fingerprint")), "simhash")
    smallest = distinct.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(distinct.join(smallest, "component").select("fingerprint", "component_id"), "simhash")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def simhash_duplicates(spark, data_dir: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and its group."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3)
