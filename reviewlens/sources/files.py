"""Readers for delivered files: review CSV files and metadata JSON-lines files.

These read the raw deliveries straight from storage (HDFS, object store,
local) with declared schemas.  The record-per-row tables handled by
:mod:`reviewlens.sources.csv_records` and :mod:`reviewlens.sources.json_lines`
are what these files become once split into records; the same parsing
rules apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources import json_lines

CORRUPT = "_corrupt_record"

# Review CSV files: fields quoted with " and a doubled quote inside a quoted
# field; quoted fields may span lines; spaces are data.
REVIEW_CSV = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def read_review_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """(source, record): the records of CSV files as delivered, header included.

    The reader is told to expect a single column, so it keeps the text of
    every record that has more; the typed columns are then cut out by
    :mod:`reviewlens.sources.csv_records`.  ``multiline`` lets quoted fields
    hold line breaks; it reads each file in one task, so deliver many files
    for a parallel read.  Without it the files are split by size, which is
    only safe when no field holds a line break.
    """
    schema = T.StructType([T.StructField("only", T.StringType()), T.StructField(CORRUPT, T.StringType())])
    reader = spark.read.schema(schema).options(**REVIEW_CSV).option("multiLine", "true" if multiline else "false")
    return reader.csv(path).select(
        F.input_file_name().alias("source"), F.coalesce(CORRUPT, "only", F.lit("")).alias("record")
    )


def read_metadata_json(spark: SparkSession, path: str, loose: bool = True) -> DataFrame:
    """Product rows from JSON-lines files, one object per line.

    Blank lines are skipped; every other line gives a row: the product
    fields when it parses (loose legacy form when ``loose``), otherwise
    NULL fields and the line in ``_corrupt_record``.  ``source`` names the
    file the line came from.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("source"), F.col("value").alias("line"))
    parsed = json_lines.parse_lines(lines, loose=loose, keep=["source"])
    return json_lines.with_corrupt_record(parsed, keep=["source"])
