"""Apply a user's per-row Python function to a DataFrame, Arrow-batched.

This is the escape hatch for logic that has no column-expression form.
Rows travel to Python in Arrow record batches through ``mapInPandas``;
the function sees one row at a time as a dict and returns a tuple that
matches ``schema``.  Prefer column expressions where they exist: they stay
in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_rows(df: DataFrame, fn: Callable[[dict], tuple], schema: StructType) -> DataFrame:
    """One output row per input row: ``fn(row_as_dict)``."""
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            records = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
            yield pd.DataFrame([fn(r) for r in records], columns=names)

    return df.mapInPandas(run, schema)


def asin_and_pieces(row: dict) -> tuple:
    """(row_id, asin, review_split): pieces of the text split at U+0020,
    a missing text counting as ''."""
    text = row.get("reviewText") or ""
    return (row.get("row_id"), row.get("asin"), len(text.split(" ")))
