"""Row-level jobs on the reviews and the metadata: projections, filters,
per-row functions and the simple joins.  Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.numeric import positive_price
from reviewlens.functions.text import char_count, clean_name, piece_count, review_length
from reviewlens.operators.rowmap import asin_and_pieces, map_rows
from reviewlens.sources.tables import read_metadata, read_reviews

# The columns the analytics never use.
UNUSED_REVIEW_COLUMNS = [
    "row_id",
    "helpful",
    "overall",
    "reviewTime",
    "reviewerID",
    "reviewerName",
    "summary",
    "unixReviewTime",
]


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rows): rows of the review table, copies and NULLs included."""
    return read_reviews(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five reviews in file order (smallest row_id)."""
    return read_reviews(spark, data_dir).orderBy("row_id").limit(5)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews reduced to (asin, reviewText); unknown names are ignored."""
    return read_reviews(spark, data_dir).drop(*UNUSED_REVIEW_COLUMNS, "no_such_column")


def select_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, asin, reviewLength); NULL text gives a NULL length."""
    return read_reviews(spark, data_dir).select(
        "row_id", "asin", piece_count("reviewText").alias("reviewLength")
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, asin_id, review_split), NULL text counting as '' (length 1)."""
    df = read_reviews(spark, data_dir).select(
        "row_id", "asin", review_length("reviewText", nulls="empty").alias("length")
    )
    return df.withColumnsRenamed({"asin": "asin_id", "length": "review_split"})


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """All review columns plus review_length (NULL for NULL text)."""
    return read_reviews(spark, data_dir).withColumns({"review_length": piece_count("reviewText")})


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with NULL in every string column replaced by ''."""
    df = read_reviews(spark, data_dir)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna("", subset=strings)


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, price) of metadata rows with a key and a real price."""
    meta = read_metadata(spark, data_dir).select("asin", "price")
    return meta.dropna(subset=["asin", "price"]).where(~F.isnan("price"))


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, price) of metadata rows priced above zero (NULL and NaN are not)."""
    return read_metadata(spark, data_dir).where(positive_price("price")).select("asin", "price")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, asin, reviewText) of reviews that have a text."""
    return (
        read_reviews(spark, data_dir)
        .where(F.col("reviewText").isNotNull())
        .select("row_id", "asin", "reviewText")
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, word_count): U+0020-separated pieces, NULL for NULL text."""
    return read_reviews(spark, data_dir).select("row_id", piece_count("reviewText").alias("word_count"))


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, n_chars): Unicode code points of the review text."""
    return read_reviews(spark, data_dir).select("row_id", char_count("reviewText").alias("n_chars"))


def lower_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, name_clean): reviewer names lower-cased, outer spaces removed."""
    return read_reviews(spark, data_dir).select("row_id", clean_name("reviewerName").alias("name_clean"))


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, price_float): prices rounded to 32-bit floats."""
    return read_metadata(spark, data_dir).select("asin", F.col("price").cast("float").alias("price_float"))


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, bought_asin): one row per 'also bought' entry of each metadata row."""
    return read_metadata(spark, data_dir).select(
        "asin", F.explode(F.col("related.also_bought")).alias("bought_asin")
    )


def join_one_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metadata row paired with every review of the same product.

    Both key columns are kept.  The output is as large as the pairs it
    lists; adaptive execution splits the partition of a product with very
    many reviews across tasks.
    """
    meta = read_metadata(spark, data_dir).select(F.col("asin").alias("meta_asin"), "title", "price")
    reviews = read_reviews(spark, data_dir).select(
        "row_id", F.col("asin").alias("review_asin"), "reviewText"
    )
    return meta.join(reviews, meta.meta_asin == reviews.review_asin, "inner")


def row_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, asin, review_split) by a per-row Python function.

    The same rule as ``rename_columns`` written as user code, for logic
    that has no column-expression form.
    """
    schema = T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("asin", T.StringType()),
            T.StructField("review_split", T.IntegerType()),
        ]
    )
    reviews = read_reviews(spark, data_dir).select("row_id", "asin", "reviewText")
    return map_rows(reviews, asin_and_pieces, schema)


# Star ratings and the sentiment band each one falls in, written in the job.
RATING_BANDS = [
    (1, "negative"),
    (2, "negative"),
    (3, "neutral"),
    (4, "positive"),
    (5, "positive"),
]


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per star rating with its sentiment band.

    The bands are a small table built from literal rows in the job and
    joined (broadcast: five rows) to the rating counts of the reviews;
    ratings outside the table get a NULL band.
    """
    bands = spark.createDataFrame(RATING_BANDS, "overall INT, band STRING")
    counts = read_reviews(spark, data_dir).groupBy("overall").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.join(F.broadcast(bands), "overall", "left").select("overall", "band", "reviews")


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """(products): HyperLogLog++ estimate of distinct non-NULL product keys.

    Each task keeps a fixed-size sketch, so copies and a hot product cost
    nothing extra; a 1% relative standard deviation keeps the estimate
    well inside 5% of the exact count.
    """
    return read_reviews(spark, data_dir).agg(
        F.approx_count_distinct("asin", rsd=0.01).cast("long").alias("products")
    )
