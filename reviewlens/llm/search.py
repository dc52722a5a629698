"""Ranked word search over an index that is stratified by document length.

A document's score is the sum, over the distinct terms of a query, of the
term's weight times an impact that depends on two numbers alone: how often the
document holds the term (tf) and its length normaliser m.  The index makes use
of that.

1. Documents are indexed in shards of a bounded number of postings.  Within a
   shard, documents with the same m form a stratum, and a term's postings are
   grouped by stratum and tf, so an impact is computed once for each group.
2. The largest tf of each term in a stratum bounds every score in it.  A query
   visits strata from the highest bound down and stops where none can reach
   its k-th best score so far.
3. The best k of every shard meet in one ranking.

Terms are stored as 64-bit hashes.  Nothing is sampled or cut: every document
with a term is indexed, and the ranking equals that of a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.store import one_row_each, stored
from reviewlens.llm.words import ALPHANUMERIC, chunks, long_column, parts, split_words
from reviewlens.session import work_dir

# Postings of a shard, which one task holds at a time.
SHARD_POSTINGS = 2_000_000
# Queries that are scored together against a shard.
QUERY_BLOCK = 1_000
# Strata of a query's first visit to a shard.
FIRST_VISIT = 8
POSTINGS = "shard long, term long, documents int, strata array<int>, tfs array<int>, sizes array<int>, docs array<long>"


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(documents, terms): texts with a term, and all terms of these texts."""
    for batch in batches:
        documents = terms = 0
        for _, texts in chunks(batch.column("text")):
            counts = sum(np.diff(split_words(part, ALPHANUMERIC).first) for part in parts(texts, ALPHANUMERIC))
            documents += np.count_nonzero(counts)
            terms += int(np.sum(counts))
        yield pa.RecordBatch.from_pydict({"documents": pa.array([documents], pa.int64()), "terms": pa.array([terms], pa.int64())})


def _counted(text: np.ndarray, terms: np.ndarray, tf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (text, term) once, its counts added up."""
    order = np.lexsort((terms, text))
    text, terms, tf = text[order], terms[order], tf[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])
    at = np.flatnonzero(new)
    return text[at], terms[at], np.add.reduceat(tf, at) if len(at) else tf


def term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, lengths, text, terms, tf) for runs of texts from ``row`` on.

    ``lengths`` has the number of terms of each text; ``text``, ``terms`` and
    ``tf`` list its distinct terms with their counts.
    """
    for row, some in chunks(texts):
        lengths, found = 0, None
        for part in parts(some, ALPHANUMERIC):
            words = split_words(part, ALPHANUMERIC, lower=True)
            lengths = lengths + np.diff(words.first)
            more = (words.text_of(), words.hashes.view(np.int64), np.ones(len(words.hashes), np.int64))
            found = _counted(*(more if found is None else map(np.concatenate, zip(found, more, strict=True))))
        yield row, lengths, *found


def _expanded(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start .. start + length - 1 of every range, one after the other."""
    at = np.cumsum(length) - length
    return np.repeat(start - at, length) + np.arange(int(length.sum()))


def _shard(number: int, postings: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row per term of the postings (doc, m, term, tf)."""
    doc, m, term, tf = map(np.concatenate, zip(*postings, strict=True))
    order = np.lexsort((doc, -tf, m, term))
    doc, m, term, tf = doc[order], m[order], term[order], tf[order]
    fresh = np.ones(len(term), bool)
    fresh[1:] = term[1:] != term[:-1]
    group = fresh.copy()
    group[1:] |= (m[1:] != m[:-1]) | (tf[1:] != tf[:-1])
    row, at = np.flatnonzero(fresh), np.flatnonzero(group)
    docs_end = np.append(row, len(term)).astype(np.int32)
    groups_end = np.searchsorted(at, docs_end).astype(np.int32)

    def lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    columns = [
        pa.array(np.full(len(row), number)),
        pa.array(term[row]),
        pa.array(np.diff(docs_end)),
        lists(groups_end, m[at].astype(np.int32)),
        lists(groups_end, tf[at].astype(np.int32)),
        lists(groups_end, np.diff(np.append(at, len(term))).astype(np.int32)),
        lists(docs_end, doc),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "term", "documents", "strata", "tfs", "sizes", "docs"])


def _indexed(documents: int, terms: int):
    """Shards of the documents that a task reads, given the size of the corpus."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        postings, held = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, lengths, text, term, tf in term_counts(batch.column("text")):
                different, which = np.unique(lengths, return_inverse=True)
                # Whole numbers without a limit: the product can pass 64 bits.
                m = np.array([50 + 50 * n * documents // terms for n in different.tolist()], np.int64)[which]
                postings.append((ids[text + row], m[text], term, tf))
                held += len(term)
                if held >= SHARD_POSTINGS:
                    yield _shard(number, postings)
                    number, postings, held = number + 1, [], 0
        if held:
            yield _shard(number, postings)

    return task


def build_index(docs: DataFrame, path: str) -> None:
    """Write an index of ``docs`` (doc_id, text) to the new folder ``path``.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z
    are lower-cased.  Rows without an id are left out; of rows that share an id
    the one with the longest text counts.  Empty and NULL texts have no terms.
    """
    docs = one_row_each(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL"))
    size = docs.select("text").mapInArrow(_lengths, "documents long, terms long")
    size = stored(size.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("documents", "terms"))), "search")
    size.write.parquet(f"{path}/corpus")
    documents, terms = size.first()
    docs.mapInArrow(_indexed(documents, terms), POSTINGS).write.parquet(f"{path}/postings")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, text, term, _ in term_counts(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(text + row)), long_column(term)], ["item_id", "term"])


class _Shard:
    """The postings that a block of queries needs from one shard."""

    def __init__(self, table: pa.Table):
        def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
            lists = table.column(name).combine_chunks()
            ends = np.cumsum(np.append(0, lists.value_lengths().to_numpy(zero_copy_only=False)))
            return ends, lists.flatten().to_numpy()

        self.row_groups, m = flat("strata")
        _, tf = flat("tfs")
        _, self.sizes = flat("sizes")
        _, docs = flat("docs")
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.docs, self.posting = np.unique(docs, return_inverse=True)
        strata, self.stratum = np.unique(m, return_inverse=True)
        self.n_strata = len(strata)
        m, tf = m.astype(np.int64), tf.astype(np.int64)
        self.impact = 1_000_000_000 * tf // (1_000 * tf + 20 * m)
        self.largest = np.ones(len(m), bool)  # the first group of each term and stratum has the highest tf
        self.largest[1:] = m[1:] != m[:-1]
        self.largest[self.row_groups[:-1]] = True

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, visit: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores): the k best of one query, whose terms stand in ``rows``.

        The first visit takes ``visit`` strata, each later one twice as many.
        """
        counts = np.diff(self.row_groups)[rows]
        group = _expanded(self.row_groups[rows], counts)
        value = np.repeat(weights, counts) * self.impact[group]
        stratum, largest = self.stratum[group], self.largest[group]
        bound = np.zeros(self.n_strata, np.int64)
        np.add.at(bound, stratum[largest], value[largest])
        order = np.argsort(-bound, kind="stable")
        ids, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        at = 0
        while at < len(order):
            some = order[at : at + visit]
            some = some[bound[some] >= least]
            if not len(some):
                break
            inside = np.zeros(self.n_strata, bool)
            inside[some] = True
            chosen = inside[stratum]
            sizes = self.sizes[group[chosen]]
            total = np.zeros(len(self.docs), np.int64)
            np.add.at(total, self.posting[_expanded(self.starts[group[chosen]], sizes)], np.repeat(value[chosen], sizes))
            found = np.flatnonzero(total >= least)
            ids, scores = np.append(ids, self.docs[found]), np.append(scores, total[found])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            least = max(least, int(scores[-1])) if len(scores) == k else least
            at, visit = at + visit, 2 * visit
        return ids, scores


def _scored(k: int):
    def task(table: pa.Table) -> pa.Table:
        shard = _Shard(table)
        queries = table.column("queries").combine_chunks()
        row = np.repeat(np.arange(len(queries)), queries.value_lengths().to_numpy(zero_copy_only=False))
        queries = queries.flatten()
        number, weight = queries.field("number").to_numpy(), queries.field("weight").to_numpy()
        order = np.argsort(number, kind="stable")
        number, weight, row = number[order], weight[order], row[order]
        at = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
        found = []
        for low, high in zip(at, np.append(at[1:], len(number)), strict=True):
            ids, scores = shard.best(row[low:high], weight[low:high], k, FIRST_VISIT)
            found.append((np.full(len(ids), number[low]), ids, scores))
        return pa.table(dict(zip(("number", "doc_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return task


def search(spark: SparkSession, path: str, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each of ``items`` (item_id, text), from the index in ``path``.

    Returns (item_id, rank, doc_id, score) with ranks from 1 and equal scores
    in order of doc_id.  Only documents with a score above 0 are listed.  Items
    that share an id, or have none, are one query with the terms of all their
    texts.
    """
    size = spark.read.schema("documents long, terms long").parquet(f"{path}/corpus").first()
    postings = spark.read.schema(POSTINGS).parquet(f"{path}/postings")
    kind = items.schema["item_id"].dataType.simpleString()
    terms = items.select("item_id", "text").mapInArrow(_item_terms, f"item_id {kind}, term long").distinct()
    terms = stored(terms, "search")
    names = stored(terms.select("item_id").distinct().withColumn("number", F.monotonically_increasing_id()), "search")
    wanted = terms.select("term").distinct()
    held = postings.select("term", "documents").join(wanted, "term").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * size["documents"] + 2) / (2 * F.col("df") + 1)))
    blocks = -(-names.count() // QUERY_BLOCK)
    queries = (
        terms.join(names, terms["item_id"].eqNullSafe(names["item_id"]))
        .join(held, "term")
        .groupBy("term", F.pmod("number", F.lit(max(1, blocks))).alias("block"))
        .agg(F.collect_list(F.struct("number", weight.cast("long").alias("weight"))).alias("queries"))
    )
    found = (
        postings.join(stored(queries, "search"), "term")
        .groupBy("shard", "block")
        .applyInArrow(_scored(k), "number long, doc_id long, score long")
    )
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(names, "number").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item: (item_id, rank, doc_id, score).

    High scores point to documents that hold an item or discuss it.
    """
    path = work_dir(spark, "search_index")
    build_index(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return search(spark, path, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
