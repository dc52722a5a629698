"""Word jobs over the reviews: tokens, counts, exact TF-IDF and its reports.

A product's document is all of its reviews (repeated reviews included);
words are lower-cased runs of ASCII letters and digits.  Each function
takes (spark, data_dir) with ``book_reviews`` in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import ASCII_WORD, ascii_words, split_non_word
from reviewlens.operators import ordering, tfidf
from reviewlens.session import work_dir
from reviewlens.sources.tables import read_reviews


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.term_counts(_reviews(spark, data_dir))


def _stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.stored_counts(_reviews(spark, data_dir))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence: (row_id, asin, pos, word)."""
    return tfidf.word_occurrences(_reviews(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, term, count): occurrences of each word per product."""
    return _counts(spark, data_dir)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, term, tf): each word's share of its product's words."""
    return tfidf.term_frequency(_stored_counts(spark, data_dir))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, doc_freq, num_docs, idf) with idf = ln(N / doc_freq)."""
    return tfidf.inverse_document_frequency(_stored_counts(spark, data_dir))


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, asin): each word once per product containing it."""
    return tfidf.distinct_pairs(_counts(spark, data_dir))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """(documents): products whose reviews hold at least one word (N)."""
    worded = read_reviews(spark, data_dir).where(F.col("reviewText").rlike(ASCII_WORD))
    return worded.agg(F.count_distinct("asin").alias("documents"))


def window_partition_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, term, count, total): each count beside its product's word total."""
    return tfidf.with_product_total(_stored_counts(spark, data_dir)).select("asin", "term", "count", "total")


def window_partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, asin, doc_freq): each pair beside the number of products with the word."""
    return tfidf.pair_document_frequency(_stored_counts(spark, data_dir)).select("term", "asin", "doc_freq")


def log_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, log_ratio) = ln(N / doc_freq)."""
    idf = tfidf.inverse_document_frequency(_stored_counts(spark, data_dir))
    return idf.select("term", F.col("idf").alias("log_ratio"))


def join_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies joined to per-pair document frequencies on (asin, term)."""
    counts = _stored_counts(spark, data_dir)
    tf = tfidf.term_frequency(counts)
    df = tfidf.pair_document_frequency(counts)
    return tf.join(df, ["asin", "term"], "inner").select("asin", "term", "tf", "doc_freq", "idf")


def exact_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact TF-IDF of every (product, word), written as a table and read back.

    The reviews are tokenised once, into stored term counts.
    """
    counts = _stored_counts(spark, data_dir)
    out = work_dir(spark, "exact_tfidf")
    tfidf.tfidf(counts).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _rounded(c: str):
    return F.round(F.col(c), 6)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 (asin, term) pairs with the highest TF-IDF (rounded to 6 places)."""
    scores = tfidf.tfidf(_stored_counts(spark, data_dir))
    best = ordering.top_k(scores, 20, [_rounded("tfidf").desc(), F.col("asin"), F.col("term")])
    return best.select("rank", "asin", "term", "tf", "doc_freq", "idf", "tfidf")


def top_terms_by_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent (asin, term) pairs with their term frequency."""
    counts = _stored_counts(spark, data_dir)
    best = ordering.top_k(counts, 20, [F.col("count").desc(), F.col("asin"), F.col("term")])
    # Only the products of these 20 rows need a total.
    totals = tfidf.product_totals(counts.join(F.broadcast(best.select("asin").distinct()), "asin", "left_semi"))
    return best.join(totals, "asin").select("rank", "asin", "term", "count", (F.col("count") / F.col("total")).alias("tf"))


def top_terms_by_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 (term, asin) pairs whose term is rarest across products."""
    counts = _stored_counts(spark, data_dir)
    # Every term has a pair, so the first 20 pairs belong to the first 20 terms.
    terms = tfidf.inverse_document_frequency(counts).orderBy(_rounded("idf").desc(), "term").limit(20)
    pairs = tfidf.distinct_pairs(counts).join(F.broadcast(terms), "term")
    best = ordering.top_k(pairs, 20, [_rounded("idf").desc(), F.col("term"), F.col("asin")])
    return best.select("rank", "term", "asin", "doc_freq", "idf")


def most_distinctive(counts: DataFrame) -> DataFrame:
    """(asin, rank, term, tfidf): the ten words of each product with the highest TF-IDF."""
    scores = tfidf.even_parts(tfidf.tfidf(counts), "term", "tfidf")
    best = ordering.top_k_per_group(scores, 10, ["asin"], [_rounded("tfidf").desc(), F.col("term")])
    return best.select("asin", "rank", "term", "tfidf")


def top_terms_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most distinctive words of each product by TF-IDF."""
    return most_distinctive(_stored_counts(spark, data_dir))


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (asin, term) count with its position in descending count order."""
    counts = _counts(spark, data_dir)
    ranked = ordering.rank_all(counts, [F.col("count").desc(), F.col("asin"), F.col("term")])
    return ranked.select("rank", "asin", "term", "count")


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size figures of the corpus in one row.

    The reviews are tokenised once into (product, word) counts, NULL
    products kept as their own group so that ``tokens`` covers every row;
    terms, documents, pairs and tokens come from one aggregate over those
    counts, and the two row counts from a plain scan, as scalar subqueries.
    """
    reviews = _reviews(spark, data_dir)
    counts = (
        tfidf.even_parts(reviews, "reviewText")
        .select("asin", F.explode(ascii_words("reviewText")).alias("term"))
        .groupBy("asin", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    keyed = F.col("asin").isNotNull()
    rows = (
        read_reviews(spark, data_dir)
        .agg(F.struct(F.count(F.lit(1)).alias("reviews"), F.count("reviewText").alias("with_text")))
        .scalar()
    )
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("tokens"),
        F.count_distinct(F.when(keyed, F.col("term"))).alias("terms"),
        F.count_distinct("asin").alias("documents"),
        F.count(F.when(keyed, True)).alias("pairs"),
    ).select(
        rows.getField("reviews").alias("reviews"),
        rows.getField("with_text").alias("with_text"),
        "tokens",
        "terms",
        "documents",
        "pairs",
    )


def concat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, reviews, document): a product's texts joined by one space in file order.

    NULL texts are skipped; the document is NULL when every text is NULL.
    The result holds each product's whole text in one value, so the task
    that builds the largest product's document needs memory for it.
    """
    reviews = read_reviews(spark, data_dir).where(F.col("asin").isNotNull())
    return tfidf.concat_documents(reviews, "asin", "reviewText", "row_id").select(
        "asin", F.col("texts").alias("reviews"), "document"
    )


def split_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, pieces): each text cut at runs of non-ASCII-word characters."""
    return read_reviews(spark, data_dir).select("row_id", split_non_word("reviewText").alias("pieces"))
