"""Declared schemas of the review and catalog tables.

Every reader passes one of these, so no job pays for (or depends on)
schema inference.
"""

from pyspark.sql import types as T

# Typed reviews: one row per review row of the review file.
REVIEWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("overall", T.IntegerType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
    ]
)

# The columns of a review other than its row index, in file order.
REVIEW_VALUE_COLUMNS = [f.name for f in REVIEWS.fields[1:]]

# Reviews as parsed from the raw CSV delivery; the unnamed first field is
# the delivery's own row index.
PARSED_REVIEWS = T.StructType(
    [T.StructField("review_id", T.LongType())] + list(REVIEWS.fields[1:])
)

RELATED = T.StructType(
    [
        T.StructField("also_bought", T.ArrayType(T.StringType())),
        T.StructField("also_viewed", T.ArrayType(T.StringType())),
        T.StructField("bought_together", T.ArrayType(T.StringType())),
        T.StructField("buy_after_viewing", T.ArrayType(T.StringType())),
    ]
)

# Product metadata; salesRank is a map because its keys are store names.
METADATA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("brand", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("imUrl", T.StringType()),
        T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("related", RELATED),
        T.StructField("salesRank", T.MapType(T.StringType(), T.LongType())),
    ]
)

# Raw deliveries: one metadata text line, or one CSV review record, per row.
META_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)
REVIEW_LINES = T.StructType(
    [T.StructField("record_no", T.LongType()), T.StructField("record", T.StringType())]
)

# Header line that starts each delivered review file.
REVIEW_CSV_HEADER = (
    ",asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime"
)
