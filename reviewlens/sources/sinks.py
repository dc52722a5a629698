"""Writers: loaded tables with their quarantine, CSV extracts, serving copies.

Every writer replaces its destination (``overwrite``), so running a job
again yields the same output instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV settings that make a write/read round trip lossless: a doubled quote
# escapes a quote (so backslashes stay literal), spaces are not trimmed,
# and quoted fields may span lines.  NULL is written as an empty unquoted
# field and '' as "" (the writer's default).
LOSSLESS_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On reading, the parser hands an empty unquoted field over as this marker
# and "" as ''; only the marker becomes NULL.  The writer never emits the
# marker, so '' and NULL stay apart.
_NULL_MARKER = "\u0000null\u0000"


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, losslessly."""
    df.write.mode("overwrite").options(**LOSSLESS_CSV).option("nullValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    ``multiline`` allows line breaks inside quoted fields; it reads each
    file in one task, so write many part files for parallel reads.
    """
    reader = spark.read.schema(schema).options(**LOSSLESS_CSV).option("mode", "FAILFAST")
    reader = reader.option("nullValue", _NULL_MARKER).option("emptyValue", "")
    return reader.option("multiLine", "true" if multiline else "false").csv(path)


def write_documents(df: DataFrame, path: str) -> None:
    """One JSON document per row (JSON Lines), nesting kept, NULL fields
    left out: the import format of a document store."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    connections: int = 32,
    batch_rows: int = 10000,
) -> None:
    """Replace ``table`` in a relational database with ``df``.

    At most ``connections`` tasks write at once (Spark coalesces to that
    many partitions), each sending ``batch_rows`` rows per batch.
    """
    props = {"batchsize": str(batch_rows), "numPartitions": str(connections), **(properties or {})}
    df.write.mode("overwrite").jdbc(url, table, properties=props)
