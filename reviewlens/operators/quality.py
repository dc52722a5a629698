"""Data-quality operators: copies, orphans and conflicting metadata versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.session import stored


def dedupe_first(df: DataFrame, order_key: str, value_columns: list[str] | None = None) -> DataFrame:
    """Keep, from each set of copies, the row with the smallest ``order_key``.

    Rows are copies when equal in every ``value_columns`` column (default:
    all but ``order_key``), NULL equal to NULL.  Grouping on the values
    lets partial aggregation fold copies together on the map side, so even
    a set of copies holding a large share of the table sends one row per
    map task.  The result is a fixed point: deduplicating it changes
    nothing.
    """
    values = value_columns or [c for c in df.columns if c != order_key]
    kept = df.groupBy(*values).agg(F.min(order_key).alias(order_key))
    return kept.select(*df.columns)


def orphans(child: DataFrame, parent: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``key`` matches no ``parent`` row.

    A left-anti join; the parent side is reduced to its distinct keys
    first and stored.  Adaptive execution broadcasts the key set when it is
    small and splits a skewed child partition otherwise.
    """
    keys = stored(parent.select(key).where(F.col(key).isNotNull()).distinct(), "keys")
    return child.where(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*columns)


def comparable(c: Column, dtype: T.DataType) -> Column:
    """A form of a column that Spark can group on: maps become entry arrays
    sorted by key (map equality ignores entry order), recursively."""
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(c)
        return F.array_sort(entries)
    if isinstance(dtype, T.StructType):
        fields = F.struct(*[comparable(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(c.isNotNull(), fields)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.MapType, T.StructType)):
        return F.transform(c, lambda e: comparable(e, dtype.elementType))
    return c


def key_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys present in more than one row: (key, rows, versions, <value>s).

    ``versions`` counts distinct whole rows (nested columns included, NULL
    equal to NULL, NaN equal to NaN); the last column counts distinct
    ``value`` values with NULL and NaN each counting as one value.  Two
    aggregation levels keep a key with very many rows cheap: identical
    rows fold together first, map-side.
    """
    schema = df.schema
    row_form = [comparable(F.col(f.name), f.dataType).alias(f"_c{i}") for i, f in enumerate(schema.fields)]
    versions = (
        df.select(F.col(key).alias("_key"), F.col(value).alias("_value"), *row_form)
        .groupBy("_key", "_value", *[f"_c{i}" for i in range(len(schema.fields))])
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_value = versions.groupBy("_key", "_value").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return (
        per_value.groupBy("_key")
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum("_versions").alias("versions"),
            F.count(F.lit(1)).alias(f"{value}s"),
        )
        .where(F.col("rows") > 1)
        .select(F.col("_key").alias(key), "rows", "versions", f"{value}s")
    )
