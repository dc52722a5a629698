"""Read product metadata lines, strict JSON or the loose legacy form.

Most metadata lines are written in a loose legacy form that Spark's JSON
reader cannot take as it is: single-quoted strings, ``\\'`` and ``\\xNN``
escapes, and ``\\UNNNNNNNN`` escapes for characters beyond the BMP.  The
reader also coerces any value into a string field, accepts ``NaN`` and
ignores text after the object, while a line with a value of the wrong
type must be rejected as a whole.

So each line is checked and rewritten by a small Python step, run as an
Arrow-batched pandas UDF: it decodes the line, validates the known fields
against the declared schema and emits canonical strict JSON (or NULL for
a bad line).  Spark's own ``from_json`` then builds the nested typed row
in the JVM.  Blank lines are dropped before any Python runs.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.schemas import METADATA

# A quoted string in the loose form: double or single quotes, any escapes
# (checked when the body is decoded).  Possessive repeats keep a string
# without its closing quote from backtracking.
_LOOSE_STRING = re.compile(r'"(?:[^"\\]++|\\.)*+"|\'(?:[^\'\\]++|\\.)*+\'', re.S)
# Escapes allowed inside a loose string; a lone backslash or a raw control
# character matches the last two alternatives and makes the line bad.
_LOOSE_ESCAPE = re.compile(
    r"\\(?:x([0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|([\"'\\/bfnrt]))|(\\)|([\x00-\x1f])",
    re.S,
)
_SIMPLE_ESCAPES = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}

_STRING_FIELDS = ("asin", "title", "brand", "description", "imUrl")
_RELATED_FIELDS = tuple(f.name for f in METADATA["related"].dataType.fields)
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


class BadLine(ValueError):
    """The line is not one valid product object."""


def _decode_loose_body(body: str) -> str:
    out: list[str] = []
    pos = 0
    for m in _LOOSE_ESCAPE.finditer(body):
        out.append(body[pos : m.start()])
        hex2, hex4, hex8, simple, lone, control = m.groups()
        if hex2:
            out.append(chr(int(hex2, 16)))
        elif hex4:
            out.append(chr(int(hex4, 16)))
        elif hex8:
            code = int(hex8, 16)
            if code > 0x10FFFF:
                raise BadLine("code point out of range")
            out.append(chr(code))
        elif simple:
            out.append(_SIMPLE_ESCAPES[simple])
        else:
            raise BadLine("bad escape" if lone else "raw control character")
        pos = m.end()
    out.append(body[pos:])
    text = "".join(out)
    try:
        # Join UTF-16 surrogate pairs; a lone surrogate is an error.
        return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le")
    except UnicodeError as e:
        raise BadLine("lone surrogate") from e


def _loose_to_json_text(line: str) -> str:
    """Rewrite every loose string as a strict JSON string; the rest of the
    line is left for the strict parser to judge."""
    out: list[str] = []
    pos = 0
    for m in _LOOSE_STRING.finditer(line):
        out.append(line[pos : m.start()])
        out.append(json.dumps(_decode_loose_body(m.group(0)[1:-1]), ensure_ascii=False))
        pos = m.end()
    out.append(line[pos:])
    return "".join(out)


def _reject_constant(name: str):
    raise BadLine(f"{name} is not a JSON number")


def _check_text(value: str) -> str:
    try:
        value.encode("utf-8")
    except UnicodeError as e:
        raise BadLine("lone surrogate") from e
    return value


def _string(value):
    if value is None:
        return None
    if not isinstance(value, str):
        raise BadLine("string expected")
    return _check_text(value)


def _string_list(value):
    if value is None:
        return None
    if not isinstance(value, list):
        raise BadLine("array expected")
    return [_string(v) for v in value]


def _number(value):
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise BadLine("number expected")
    try:
        return float(value)
    except OverflowError as e:
        raise BadLine("number out of range") from e


def _integer(value):
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, int):
        raise BadLine("integer expected")
    if not _LONG_MIN <= value <= _LONG_MAX:
        raise BadLine("integer out of range")
    return value


def _product(obj) -> dict:
    """The known fields of a product object, type-checked."""
    if not isinstance(obj, dict):
        raise BadLine("object expected")
    out = {name: _string(obj.get(name)) for name in _STRING_FIELDS}
    out["price"] = _number(obj.get("price"))
    cats = obj.get("categories")
    if cats is not None:
        if not isinstance(cats, list):
            raise BadLine("array expected")
        cats = [_string_list(p) for p in cats]
    out["categories"] = cats
    related = obj.get("related")
    if related is not None:
        if not isinstance(related, dict):
            raise BadLine("object expected")
        related = {k: _string_list(related.get(k)) for k in _RELATED_FIELDS}
    out["related"] = related
    ranks = obj.get("salesRank")
    if ranks is not None:
        if not isinstance(ranks, dict):
            raise BadLine("object expected")
        ranks = {_check_text(k): _integer(v) for k, v in ranks.items()}
    out["salesRank"] = ranks
    return out


def canonical_json(line: str | None, loose: bool = True) -> str | None:
    """Canonical strict JSON of a product line, or None when it is bad.

    ``loose=False`` accepts standard JSON only (RFC 8259).
    """
    if line is None:
        return None
    try:
        text = _loose_to_json_text(line) if loose else line
        obj = json.loads(text, parse_constant=_reject_constant)
        return json.dumps(_product(obj), ensure_ascii=False, allow_nan=False)
    except (BadLine, ValueError, RecursionError):
        return None


def _canonical_series(lines: pd.Series, loose: bool) -> pd.Series:
    return pd.Series([canonical_json(x, loose) for x in lines], index=lines.index, dtype=object)


@F.pandas_udf(T.StringType())
def loose_to_canonical(lines: pd.Series) -> pd.Series:
    """Canonical JSON of loose-form lines (NULL when bad)."""
    return _canonical_series(lines, loose=True)


@F.pandas_udf(T.StringType())
def strict_to_canonical(lines: pd.Series) -> pd.Series:
    """Canonical JSON of standard-JSON lines (NULL when bad)."""
    return _canonical_series(lines, loose=False)


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return line.rlike(r"\A\s*\z")


def parse_lines(lines: DataFrame, loose: bool = True, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Non-blank lines with ``_canonical`` (NULL when bad) and the typed fields."""
    convert = loose_to_canonical if loose else strict_to_canonical
    nonblank = lines.where(~is_blank(F.col(line)))
    with_json = nonblank.select(*(keep or []), line, convert(F.col(line)).alias("_canonical"))
    typed = F.from_json("_canonical", METADATA)
    return with_json.select("*", typed.alias("_product")).select(
        *(keep or []), line, "_canonical", "_product.*"
    )


def good_products(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return parsed.where(F.col("_canonical").isNotNull()).select(*(keep or []), *METADATA.fieldNames())


def bad_lines(parsed: DataFrame, number: str = "line_no", line: str = "line") -> DataFrame:
    return parsed.where(F.col("_canonical").isNull()).select(number, line)


def with_corrupt_record(parsed: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """Every non-blank line: the fields for a good line, or all NULL fields
    and ``_corrupt_record`` = the line for a bad one."""
    return parsed.select(
        *(keep or []),
        *METADATA.fieldNames(),
        F.when(F.col("_canonical").isNull(), F.col(line)).alias("_corrupt_record"),
    )
