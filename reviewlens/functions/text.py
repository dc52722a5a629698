"""Text rules as JVM-side column expressions.

Three different ideas of a "word" are in use, and each job names the one it
means:

* pieces      -- split at the space character U+0020 only; empty pieces
                 count, so '' has 1 piece and 'a  b' has 3; tabs and line
                 breaks do not split.  Used for review length.
* ASCII words -- maximal runs of ``[A-Za-z0-9]``, lower-cased; every other
                 character (underscore and non-ASCII letters included)
                 separates.  Used for exact TF-IDF.
* tokens      -- lower-case by Unicode rules, then split at each single
                 whitespace character, keeping leading and inner empty
                 tokens and dropping trailing ones.  Used for hashed TF-IDF
                 (this is what ``pyspark.ml.feature.Tokenizer`` does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of ASCII letters and digits.
ASCII_WORD = "[A-Za-z0-9]+"
# A maximal run of anything else.
NON_ASCII_WORD = "[^A-Za-z0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def piece_count(text) -> Column:
    """Number of U+0020-separated pieces of ``text``; NULL stays NULL.

    Counts spaces instead of splitting, so no array is built per row.
    """
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + 1).cast("int")


def review_length(text, nulls: str = "empty") -> Column:
    """Review length in pieces; with ``nulls='empty'`` NULL text counts as ''."""
    t = _col(text)
    if nulls == "empty":
        t = F.coalesce(t, F.lit(""))
    elif nulls != "keep":
        raise ValueError("nulls must be 'empty' or 'keep'")
    return piece_count(t)


def ascii_words(text, pattern: str = ASCII_WORD) -> Column:
    """Array of the lower-cased ASCII words of ``text`` in order.

    Words are extracted before lower-casing, so no non-ASCII letter can turn
    into an ASCII one (the Kelvin sign lower-cases to 'k').  NULL text gives
    NULL and text without a word gives an empty array.
    """
    return F.transform(
        F.regexp_extract_all(_col(text), F.lit(pattern), 0), lambda w: F.lower(w)
    )


def split_non_word(text) -> Column:
    """``text`` cut at every maximal run of non-ASCII-word characters.

    Case is kept; a leading or trailing separator run gives an empty first
    or last piece, as Java's split with a negative limit does.
    """
    return F.split(_col(text), NON_ASCII_WORD, -1)


def char_count(text) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(text))


def clean_name(text) -> Column:
    """Lower-case by Unicode rules and strip U+0020 at both ends only."""
    return F.btrim(F.lower(_col(text)), F.lit(" "))
