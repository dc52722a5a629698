"""Exact TF-IDF over products, a product's reviews forming one document.

Words are the lower-cased ASCII runs of :func:`reviewlens.functions.text.ascii_words`.
The whole family is derived from one table, the term counts
``(asin, term, count)``:

* tf        = count / the product's word total (a per-product sum joined back),
* doc_freq  = number of products holding the term (count of its pairs),
* N         = number of products with any word (a scalar subquery),
* idf       = ln(N / doc_freq), tfidf = tf * idf.

Every statistic is a ``groupBy`` whose partial aggregation runs before the
shuffle, so a word present in every product, or a product holding a large
share of all reviews, sends one combined row per map task instead of one
row per occurrence.  Per-key figures are joined back rather than computed
with ``Window.partitionBy``: a window would pull every row of a hot key
into one task.  Adaptive execution splits a hot key of a join if neither side
is an aggregate, so the per-key figures are stored before they are joined, and
callers pass term counts that are stored as well (:func:`stored_counts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import ASCII_WORD, ascii_words
from reviewlens.session import stored


def word_occurrences(reviews: DataFrame, text: str = "reviewText", pattern: str = ASCII_WORD) -> DataFrame:
    """One row per word occurrence: (row_id, asin, pos, word).

    Keeps rows with a NULL product key; ``pos`` is the 0-based position of
    the word within its review.
    """
    return reviews.select(
        "row_id", "asin", F.posexplode(ascii_words(text, pattern)).alias("pos", "word")
    )


def even_parts(rows: DataFrame, *columns: str) -> DataFrame:
    """``asin`` and ``columns`` of the same rows, in parts of even size whatever the size of the files.

    A task counts or sorts its part in memory, and a part of a few dozen
    megabytes keeps that small.  The rows of a product stay together as far
    as they fit, so most of its results are complete before they are shuffled.
    They are dealt by a hash of the key: by the key itself, Spark would take
    each part for final and could not split that of a hot product.
    """
    near = F.xxhash64("asin").alias("_near")
    return rows.select("asin", *columns, near).hint("rebalance", "_near").select("asin", *columns)


def term_counts(reviews: DataFrame, text: str = "reviewText", pattern: str = ASCII_WORD) -> DataFrame:
    """(asin, term, count): occurrences of each word in each product's reviews."""
    return (
        even_parts(reviews.where(F.col("asin").isNotNull()), text)
        .select("asin", F.explode(ascii_words(text, pattern)).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("asin", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def stored_counts(reviews: DataFrame) -> DataFrame:
    """:func:`term_counts`, written once: the reviews are tokenised once."""
    return stored(term_counts(reviews), "term_counts")


def distinct_pairs(counts: DataFrame) -> DataFrame:
    """(term, asin): each word once per product that contains it."""
    return counts.select("term", "asin")


def product_totals(counts: DataFrame) -> DataFrame:
    """(asin, total): word occurrences of each product."""
    return counts.groupBy("asin").agg(F.sum("count").alias("total"))


def with_product_total(counts: DataFrame) -> DataFrame:
    """(asin, term, count, total): each count beside its product's total."""
    return counts.join(stored(product_totals(counts), "product_totals"), "asin")


def term_frequency(counts: DataFrame) -> DataFrame:
    """(asin, term, tf) with tf = count / the product's word total."""
    return with_product_total(counts).select(
        "asin", "term", (F.col("count") / F.col("total")).alias("tf")
    )


def document_frequency(counts: DataFrame) -> DataFrame:
    """(term, doc_freq): number of products whose reviews contain the term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def document_count(counts: DataFrame) -> Column:
    """N, the number of products with at least one word, as a scalar subquery.

    Spark runs it once and substitutes the value, so N stays lazy and no
    one-row join is needed.
    """
    return counts.select("asin").distinct().agg(F.count(F.lit(1))).scalar()


def inverse_document_frequency(counts: DataFrame) -> DataFrame:
    """(term, doc_freq, num_docs, idf) with idf = ln(N / doc_freq)."""
    n_docs = document_count(counts)
    return document_frequency(counts).select(
        "term",
        "doc_freq",
        n_docs.cast("long").alias("num_docs"),
        F.log(n_docs / F.col("doc_freq")).alias("idf"),
    )


def pair_document_frequency(counts: DataFrame) -> DataFrame:
    """(term, asin, doc_freq, idf): the term's figures beside each of its pairs."""
    idf = stored(inverse_document_frequency(counts).select("term", "doc_freq", "idf"), "idf")
    return distinct_pairs(counts).join(idf, "term").select("term", "asin", "doc_freq", "idf")


def tfidf(counts: DataFrame) -> DataFrame:
    """(asin, term, tf, doc_freq, idf, tfidf), one row per (asin, term)."""
    idf = stored(inverse_document_frequency(counts).select("term", "doc_freq", "idf"), "idf")
    return (
        term_frequency(counts)
        .join(idf, "term")
        .select(
            "asin",
            "term",
            "tf",
            "doc_freq",
            "idf",
            (F.col("tf") * F.col("idf")).alias("tfidf"),
        )
    )


def concat_documents(df: DataFrame, key: str, text: str, order: str, sep: str = " ") -> DataFrame:
    """(key, texts, document): each key's non-NULL texts joined by ``sep``
    in ``order``; ``texts`` counts them and ``document`` is NULL when there
    are none.  A key's whole document is one value built by one task."""
    joined = F.expr(f"listagg(`{text}`, '{sep}') WITHIN GROUP (ORDER BY `{order}`)")
    return df.groupBy(key).agg(F.count(text).alias("texts"), joined.alias("document"))
