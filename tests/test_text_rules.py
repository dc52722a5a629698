"""The three word rules on the hand-sized inputs."""

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from reviewlens.functions import text

CASES = [
    # (input, pieces, ASCII words, ML tokens)
    ("", 1, [], [""]),
    ("a  b", 3, ["a", "b"], ["a", "", "b"]),
    (" a ", 3, ["a"], ["", "a"]),
    ("a\nb", 1, ["a", "b"], ["a", "b"]),
    ("It's day-to-day_x 42", 3, ["it", "s", "day", "to", "day", "x", "42"], ["it's", "day-to-day_x", "42"]),
    ("Café déjà", 2, ["caf", "d", "j"], ["café", "déjà"]),
    ("tab\there", 1, ["tab", "here"], ["tab", "here"]),
    # The Kelvin sign is not an ASCII letter, though it lower-cases to "k".
    ("\u212a", 1, [], ["k"]),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)] + [(len(CASES), None)]
    return spark.createDataFrame(rows, "i INT, t STRING")


def test_pieces_and_words(cases):
    out = {
        r.i: r
        for r in cases.select(
            "i",
            text.piece_count("t").alias("pieces"),
            text.review_length("t").alias("length"),
            text.ascii_words("t").alias("words"),
        ).collect()
    }
    for i, (_, pieces, words, _) in enumerate(CASES):
        assert out[i].pieces == pieces
        assert out[i].length == pieces
        assert out[i].words == words
    null_row = out[len(CASES)]
    assert null_row.pieces is None and null_row.length == 1 and null_row.words is None


def test_ml_tokens(cases):
    tokens = Tokenizer(inputCol="t", outputCol="w").transform(cases.where(F.col("t").isNotNull()))
    out = {r.i: r.w for r in tokens.collect()}
    for i, (_, _, _, expected) in enumerate(CASES):
        assert out[i] == expected


def test_split_and_lengths(spark):
    df = spark.createDataFrame(
        [(" a ",), ("",), ("It's",), ("😀東\n",), (None,), ("  Zoë Ann  ",)], "t STRING"
    )
    rows = df.select(
        text.split_non_word("t").alias("p"), text.char_count("t").alias("n"), text.clean_name("t").alias("c")
    ).collect()
    assert rows[0].p == ["", "a", ""]
    assert rows[1].p == [""] and rows[1].n == 0
    assert rows[2].p == ["It", "s"]
    assert rows[3].n == 3
    assert rows[4].p is None and rows[4].n is None and rows[4].c is None
    assert rows[5].c == "zoë ann"
