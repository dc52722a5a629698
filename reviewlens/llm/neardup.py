"""Groups of near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles.  Each random permutation
gives two signature values, the smallest and the largest shingle, so half as
many hash evaluations yield a signature of the same length; both values agree
between two documents with a probability equal to their Jaccard similarity.

1. One pass over the text stores per document its set size, a fingerprint of
   the whole set, and the signature cut into bands.  Documents with equal sets
   are one class from here on.
2. Classes that agree in a band are candidates.  Every class is first linked
   to the smallest class of the bands it shares most often, which costs one
   pair per class and joins the members of a group of copies.
3. Bands that still hold classes of different groups are searched without
   forming all pairs.  Their classes are compared with one member of the group
   that the band's smallest class belongs to, the pivot, and described by the
   shingles in which they differ from it.  Two classes that aren't both similar
   to the pivot can only be similar to each other if they share a good part of
   those differences, which are few and mostly rare, so an exact bound on the
   shared ones leaves few candidates even in a group of thousands.
4. Each candidate link is confirmed on the full sets.

Two classes of similarity 0.8 share a band with probability 0.99999
(40 bands of six values).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.store import stored, told_apart
from reviewlens.llm.words import NOT_BLANK, U64, Spans, Words, chunks, frugal, long_column, mix, powers, split_words

BANDS = 40
PERMUTATIONS_PER_BAND = 3
# Signature bits kept for comparing two candidates before reading their texts:
# the lowest bit of each of 192 signature values.
SKETCH_WORDS = 3
SETS = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"

_rng = np.random.default_rng(7)
_SCALE = (_rng.integers(0, 2**31, BANDS * PERMUTATIONS_PER_BAND) * 2 + 1).astype(np.uint32)
_SHIFT = _rng.integers(0, 2**32, BANDS * PERMUTATIONS_PER_BAND).astype(np.uint32)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, and each text's first position.

    A text of fewer than ``size`` words, but not none, has its whole word
    sequence as its one shingle.
    """
    counts = np.diff(words.first)
    spans = Spans(words.hashes)
    text = words.text_of()
    every = spans.every(size)
    whole = text[: len(every)] == text[size - 1 :] if len(every) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    shingles = np.concatenate([every[whole], spans.of(words.first[short], counts[short])])
    text = np.concatenate([text[: len(every)][whole], short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    return shingles, np.searchsorted(text, np.arange(len(counts) + 1))


def _signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Min-max signature: two uint32 values a permutation, a row per set."""
    small = (shingles >> U64(32)).astype(np.uint32)
    out = np.empty((len(first), 2 * len(_SCALE)), np.uint32)
    room = np.empty_like(small)
    for i, (scale, shift) in enumerate(zip(_SCALE, _SHIFT, strict=True)):
        np.multiply(small, scale, out=room)
        np.add(room, shift, out=room)
        np.minimum.reduceat(room, first, out=out[:, 2 * i])
        np.maximum.reduceat(room, first, out=out[:, 2 * i + 1])
    return out


def _described(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 * PERMUTATIONS_PER_BAND
        step = powers(0xD1342543DE82EF95, width)
        band = np.arange(1, BANDS + 1, dtype=U64)
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                shingles, first = shingle_sets(split_words(texts, NOT_BLANK, lower=True), size)
                counts = np.diff(first)
                some = np.flatnonzero(counts)
                if not len(some):
                    continue
                at = first[some]
                values = _signatures(shingles, at)
                keys = mix((values.reshape(len(some), BANDS, width) * step).sum(axis=2, dtype=U64) + band)
                bits = np.packbits((values[:, : 64 * SKETCH_WORDS] >> np.uint32(16)).astype(np.uint8) & 1, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(some + row)),
                        pa.array(counts[some]),
                        long_column(np.add.reduceat(shingles, at)),
                        long_column(np.add.reduceat(mix(shingles), at)),
                        pa.FixedSizeListArray.from_arrays(long_column(keys.ravel()), BANDS).cast(pa.list_(pa.int64())),
                        pa.FixedSizeListArray.from_arrays(long_column(bits.view(U64).ravel()), SKETCH_WORDS).cast(
                            pa.list_(pa.int64())
                        ),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )

    return task


def _sets_of_pairs(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles of the left and the right text of each row."""
    sides = []
    for side in ("left_text", "right_text"):
        parts = []
        for _, texts in chunks(batch.column(side)):
            shingles, first = shingle_sets(split_words(texts, NOT_BLANK, lower=True), size)
            parts += np.split(shingles, first[1:-1])
        sides.append(parts)
    return zip(*sides, strict=True)


def _confirmed(size: int, percent: int):
    """Pairs whose full sets reach the similarity."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in _sets_of_pairs(batch, size):
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column("left"), batch.column("right")], ["left", "right"]
            ).filter(pa.array(keep, pa.bool_()))

    return task


def _differences(size: int):
    """The shingles that only one text of each pair has, with both set sizes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, apart = [], []
            for left, right in _sets_of_pairs(batch, size):
                sizes.append((len(left), len(right)))
                apart.append(np.setxor1d(left, right, assume_unique=True).view(np.int64))
            pivots, classes = zip(*sizes, strict=True) if sizes else ((), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("left"),
                    batch.column("right"),
                    pa.array(pivots, pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.array(apart, pa.list_(pa.int64())),
                ],
                ["pivot", "class", "n_pivot", "n", "apart"],
            )

    return task


def _similar_by_difference(recoded: DataFrame, percent: int) -> DataFrame:
    """Pairs (left, right) of classes of different groups that may be similar.

    ``recoded`` has (pivot, class, n_pivot, n, apart, linked, component).  Sets
    of n and m shingles are similar if at most c * (n + m) shingles are in only
    one of them, c being (100 - percent) / (100 + percent).  With a and b
    differences from the pivot, that takes (a + b - c * (n + m)) / 2 shared
    differences or more.  The number is positive unless both are similar to the
    pivot, as ``linked`` says.  Differences are ordered from rare to common;
    the first that two classes share must have enough others behind it.
    """
    c = (100 - percent) / (100 + percent)
    each = recoded.select("pivot", "class", F.explode("apart").alias("shingle"))
    shared = each.groupBy("pivot", "shingle").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    ordered = (
        stored(each, "neardup")
        .join(stored(shared, "neardup"), ["pivot", "shingle"])
        .groupBy("pivot", "class")
        .agg(F.sort_array(F.collect_list(F.struct("classes", "shingle")), asc=False).alias("common_first"))
        .select("pivot", "class", F.posexplode("common_first").alias("behind", "found"))
    )
    traits = recoded.select("pivot", "class", "n", "n_pivot", "linked", "component", F.size("apart").alias("n_apart"))
    index = ordered.select("pivot", "class", (F.col("behind") + 1).alias("most"), "found.shingle").join(
        traits, ["pivot", "class"]
    )
    # The least that a class must share with any partner shortens both sides.
    index = stored(index, "neardup")
    seeking = index.where(f"NOT linked AND 2 * most >= n_apart - {c} * (n + n_pivot)")
    offered = index.where(f"2 * most >= {1 - c} * n_apart")
    pairs = seeking.alias("l").join(offered.alias("r"), ["pivot", "shingle"]).where(
        "l.component <> r.component AND (r.linked OR l.class < r.class)"
        f" AND 2 * least(l.most, r.most) >= l.n_apart + r.n_apart - {c} * (l.n + r.n) - 0.001"
    )
    return pairs.select(F.col("l.class").alias("left"), F.col("r.class").alias("right")).distinct()


def _plausible(percent: int) -> str:
    """SQL test of two classes' sizes and sketches, passed by all but about one
    in a thousand million pairs that reach the similarity."""
    bits = 64 * SKETCH_WORDS
    agree = (1 + percent / 100) / 2
    least = int(bits * agree - 6 * (bits * agree * (1 - agree)) ** 0.5)
    differ = " + ".join(f"bit_count(l.sketch[{i}] ^ r.sketch[{i}])" for i in range(SKETCH_WORDS))
    return (
        f"100 * least(l.n_shingles, r.n_shingles) >= {percent} * greatest(l.n_shingles, r.n_shingles)"
        f" AND {differ} <= {bits - least}"
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document of ``docs`` (doc_id, text).

    Returns (doc_id, n_shingles, component_id), a row per distinct id.
    Documents are linked if their sets of ``size``-word shingles (A-Z in lower
    case, words being runs of non-blank characters) have a Jaccard similarity
    of at least ``percent`` / 100; ``component_id`` is the smallest id
    reachable over links.  Documents without words (empty or NULL) have no
    shingles and form groups of their own; rows without an id are left out,
    and rows that share an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sets = stored(docs.mapInArrow(frugal(_described(size)), SETS), "neardup")
    equal = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        sets.groupBy(*equal).agg(F.min("doc_id").alias("class")),
        "neardup",
    )
    first = sets.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    first = stored(first, "neardup").withColumnRenamed("doc_id", "class")
    bands = first.select("class", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("class").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(shared.drop("n"), "neardup")
    members = stored(bands.join(shared, "band"), "neardup")

    nearest = (
        members.where("class > hub")
        .groupBy("class", "hub")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("class")
        .agg(F.max_by("hub", F.struct("n", -F.col("hub"))).alias("hub"))
    )
    traits = first.select("class", "n_shingles", "sketch")
    plausible = F.expr(_plausible(percent))

    def with_texts(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("left", "right")).alias("doc_id")).distinct()
        texts = stored(told_apart(docs, wanted)[0].join(wanted, "doc_id", "left_semi"), "neardup")
        left = texts.select(F.col("doc_id").alias("left"), F.col("text").alias("left_text"))
        right = texts.select(F.col("doc_id").alias("right"), F.col("text").alias("right_text"))
        return pairs.join(left, "left").join(right, "right").select("left", "right", "left_text", "right_text")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = with_texts(stored(pairs, "neardup"))
        return stored(pairs.mapInArrow(frugal(_confirmed(size, percent)), "left long, right long"), "neardup")

    pairs = (
        nearest.join(traits.alias("l"), "class")
        .join(traits.withColumnRenamed("class", "hub").alias("r"), "hub")
        .where(plausible)
        .select(F.col("hub").alias("left"), F.col("class").alias("right"))
    )
    groups = stored(connected_components(confirmed(pairs)), "neardup")
    component = groups.withColumnRenamed("node", "class")
    placed = members.select("band", "class").join(component, "class", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "class")), "neardup")
    contested = placed.groupBy("band").agg(
        F.min("component").alias("least"),
        F.max("component").alias("most"),
        F.min_by("component", "class").alias("pivot"),
    )
    contested = stored(contested.where("least < most").select("band", "pivot"), "neardup")
    apart = placed.join(contested, "band").where("class <> pivot")
    apart = stored(apart.select(F.col("pivot").alias("left"), F.col("class").alias("right")).distinct(), "neardup")
    if not apart.isEmpty():
        recoded = with_texts(apart).mapInArrow(
            frugal(_differences(size)), "pivot long, class long, n_pivot long, n long, apart array<long>"
        )
        linked = F.expr(f"size(apart) * {100 + percent} <= (n + n_pivot) * {100 - percent}")
        recoded = stored(recoded.withColumn("linked", linked), "neardup")
        known = recoded.join(component, "class", "left").withColumn(
            "component", F.when(F.col("linked"), F.col("pivot")).otherwise(F.coalesce("component", "class"))
        )
        links = recoded.where("linked").select("class", "pivot")
        links = links.union(confirmed(_similar_by_difference(stored(known, "neardup"), percent)))
        groups = connected_components(groups.union(links))

    found = (
        classes.join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select(*equal, F.coalesce("component", "class").alias("component_id"))
    )
    placed = sets.select("doc_id", *equal).join(stored(found, "neardup"), equal).select("doc_id", "n_shingles", "component_id")
    return (
        docs.select("doc_id")
        .distinct()
        .join(placed.distinct(), "doc_id", "left")
        .select("doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Every document with its group under two-word shingles.

    (doc_id, n_shingles, component_id, kept): one document of each group,
    that with the smallest id, is marked as kept.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, size=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))
