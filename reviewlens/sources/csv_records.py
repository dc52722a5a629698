"""Parse raw review CSV records (one record per row) into typed reviews.

The delivery stores one CSV record per row (a quoted field may hold line
breaks, so records are already split).  Parsing is done with JVM regular
expressions, so it runs inside Spark's generated code:

* a record is well formed when the whole string matches ten fields
  separated by commas, where a field is either a quoted field (``"`` ...
  ``"`` with ``""`` standing for one quote; commas and line breaks allowed)
  or an unquoted run containing neither a comma nor a quote;
* the fields are then cut out in order, quotes removed and ``""`` folded;
* field 1 must be an integer, fields 4 and 10 empty or integers (an
  optional minus and digits only, within range of their types).

Possessive quantifiers keep matching linear on very long reviews (no
backtracking, no deep recursion).  Empty records and header lines are
skipped; everything else that fails is a reject, kept with its record
number and text for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.schemas import PARSED_REVIEWS, REVIEW_CSV_HEADER

# One CSV field: quoted (doubled quotes inside) or unquoted without , or ".
FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# A whole record of exactly ten fields.
TEN_FIELDS = r"\A(?:" + FIELD + r")(?:,(?:" + FIELD + r")){9}\z"
# Successive fields, each after the start or a comma.
EACH_FIELD = r"(?:\A|,)(" + FIELD + r")"
INTEGER = r"\A-?[0-9]+\z"

GOOD, SKIP, REJECT = "good", "skip", "reject"


def _unquote(raw: Column) -> Column:
    """Field text: quotes removed and doubled quotes folded; an empty
    unquoted field is NULL."""
    inner = F.substring(raw, 2, F.length(raw) - 2)
    return (
        F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .when(raw == "", F.lit(None).cast("string"))
        .otherwise(raw)
    )


def _integer(value: Column, type_name: str) -> Column:
    """The value as an integer type, NULL when it is not one."""
    return F.when(value.rlike(INTEGER), value.try_cast(type_name))


def _empty_or(value: Column, parsed: Column) -> Column:
    """An empty field, or one that parsed."""
    return value.isNull() | (value == "") | parsed.isNotNull()


def parse_records(records: DataFrame, record: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Add ``status`` ('good', 'skip', 'reject') and the typed review columns.

    The typed columns are meaningful for good records only.  The record is
    matched and cut once, inside a one-row generator: a later filter on the
    status cannot be pushed below a generator, so the regular expressions
    are not copied into the filter condition once per field.
    """
    keep = list(keep or [])
    rec = F.col(record)
    match = F.struct(
        F.regexp_extract_all(rec, F.lit(EACH_FIELD), 1).alias("_fields"),
        rec.rlike(TEN_FIELDS).alias("_ten_fields"),
    )
    cut = records.select(*keep, record, F.inline(F.array(match)))
    raw = cut.select(
        *keep,
        record,
        "_ten_fields",
        *[_unquote(F.get(F.col("_fields"), i)).alias(f"_f{i}") for i in range(10)],
    )
    values = [F.col(f"_f{i}") for i in range(10)]
    typed = {
        "review_id": _integer(values[0], "bigint"),
        "overall": _integer(values[3], "int"),
        "unixReviewTime": _integer(values[9], "bigint"),
    }
    well_formed = (
        F.col("_ten_fields")
        & typed["review_id"].isNotNull()
        & _empty_or(values[3], typed["overall"])
        & _empty_or(values[9], typed["unixReviewTime"])
    )
    status = (
        F.when((rec == "") | (rec == REVIEW_CSV_HEADER), F.lit(SKIP))
        .when(well_formed, F.lit(GOOD))
        .otherwise(F.lit(REJECT))
    )
    cols = [typed.get(f.name, values[i]).alias(f.name) for i, f in enumerate(PARSED_REVIEWS.fields)]
    return raw.select(*keep, record, status.alias("status"), *cols)


def good_reviews(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The typed review rows of the good records."""
    return parsed.where(F.col("status") == GOOD).select(*(keep or []), *PARSED_REVIEWS.fieldNames())


def rejects(parsed: DataFrame, number: str = "record_no", record: str = "record") -> DataFrame:
    """(record_no, record) of records that are neither good nor skipped."""
    return parsed.where(F.col("status") == REJECT).select(number, record)


def outcomes(parsed: DataFrame, number: str = "record_no", record: str = "record") -> DataFrame:
    """Good and rejected records in one table, for writing in one pass.

    (status, record_no, record, typed review columns): the record text is
    kept for rejects only and the typed columns for good records only;
    skipped records are left out.  Partition it by ``status`` when writing.
    """
    status = F.col("status")
    good = status == GOOD
    return parsed.where(status != SKIP).select(
        "status",
        number,
        F.when(~good, F.col(record)).alias(record),
        *[F.when(good, F.col(c)).alias(c) for c in PARSED_REVIEWS.fieldNames()],
    )
