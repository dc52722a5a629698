"""Quality rules that compare a document with what its language looks like.

A document is described by two histograms: how its characters fall into
classes, and how often the most common words of several languages occur.  The
reference of a language is the sum of the histograms of all its documents.  The
Jensen-Shannon distance (0 to 1) to the reference tells running text from
tables, shouting, symbol noise and word lists without a list of bad cases.
Short texts have too few characters and words for a fair histogram, so each
test applies from a minimum length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.store import stored
from reviewlens.llm.words import NOT_BLANK, Spans, Words, byte_set, chunks, mix, split_words

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not this are or from at",
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "de la le et les des en un du une que est pour qui dans par sur au pas avec",
    "de la que el en y los se del las un por con una su para es al como lo",
)
# Character classes by UTF-8 byte; a character counts once, at its first byte.
CLASSES = {
    "lower": ((0x61, 0x7A),),
    "upper": ((0x41, 0x5A),),
    "digit": ((0x30, 0x39),),
    "blank": ((0x09, 0x0D), (0x20, 0x20)),
    "stop": ((0x2C, 0x2C), (0x2E, 0x2E)),
    "mark": ((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
    "other_letter": ((0xC2, 0xDF),),
    "other": ((0xE0, 0xF7),),
}
SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_CONTINUED = byte_set((0x80, 0xBF))
_CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _i, _spans in enumerate(CLASSES.values()):
    _CLASS_OF[byte_set(*_spans)] = _i

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
# Languages whose references are sent to every task, those with most words; the
# references of all others are joined to their documents.
SENT_LANGUAGES = 200


def _word_bins() -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of the common words as they stand in text, with their bins."""
    words = list(dict.fromkeys(" ".join(COMMON_WORDS).split()))
    forms = [(form + stop, i) for i, w in enumerate(words) for form in (w, w.capitalize()) for stop in ("", ",", ".")]
    hashes = split_words(pa.array([" ".join(f for f, _ in forms)]), NOT_BLANK).hashes
    order = np.argsort(hashes)
    return hashes[order], np.array([i for _, i in forms])[order], len(words)


def _per_text(mask: np.ndarray, start: np.ndarray, end: int) -> np.ndarray:
    """How many places of ``mask`` are set between consecutive text starts."""
    sums = np.concatenate([[0], np.cumsum(mask)])
    return np.diff(sums[np.append(start, end)])


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text, the words inside ``size``-word windows that it holds twice or more."""
    text = words.text_of()
    every = Spans(words.hashes).every(size)
    covered = np.zeros(len(text) + 1, np.int64)
    if len(every):
        at = np.flatnonzero(text[: len(every)] == text[size - 1 :])
        key = every[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + size, -1)
    return _per_text(np.cumsum(covered)[:-1] > 0, words.first[:-1], len(text))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common, bins, n_bins = _word_bins()
    n_classes = len(CLASSES) + 1
    for batch in batches:
        for row, texts in chunks(batch.column("text")):
            words = split_words(texts, NOT_BLANK)
            n, begin, size = len(texts), words.text_start, len(words.data)
            n_words = np.diff(words.first)
            first_byte = ~_CONTINUED[words.data]
            of = np.repeat(np.arange(n), np.diff(np.append(begin, size)))
            kinds = np.bincount((of * n_classes + _CLASS_OF[words.data])[first_byte], minlength=n * n_classes)
            found = np.minimum(np.searchsorted(common, words.hashes), len(common) - 1)
            known = common[found] == words.hashes
            frequent = np.bincount(words.text_of()[known] * n_bins + bins[found[known]], minlength=n * n_bins)
            histogram = np.hstack([kinds.reshape(n, -1), frequent.reshape(n, -1)]).astype(np.int32)
            raw = texts.fill_null("").cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, n),
                    batch.column("lang").slice(row, n),
                    pa.array(n_words),
                    pa.array(_per_text(first_byte & NOT_BLANK[words.data], begin, size)),
                    pa.array(_per_text(SYMBOLS[words.data], begin, size)),
                    pa.array([repeated_lines(x.as_py()) for x in raw], pa.int64()),
                    pa.array(repeated_words(words)),
                    pa.FixedSizeListArray.from_arrays(pa.array(histogram.ravel()), histogram.shape[1]).cast(
                        pa.list_(pa.int32())
                    ),
                ],
                ["doc_id", "lang", *(c.split()[0] for c in COUNTS.split(", ")), "histogram"],
            )


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of the rows of two count tables, 0 to 1.

    A row without counts has distance 0 to anything.
    """
    p = p / np.maximum(p.sum(axis=-1, keepdims=True), 1)
    q = q / np.maximum(q.sum(axis=-1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=-1) for x in (p, q)]
    both = (p.sum(axis=-1) > 0) & (q.sum(axis=-1) > 0)
    return np.where(both, np.sqrt(np.clip((parts[0] + parts[1]) / 2, 0, 1)), 0)


def _histograms(batch: pa.RecordBatch) -> np.ndarray:
    """A row per document: characters by class, then common words and all other words."""
    counts = batch.column("histogram").flatten().to_numpy().reshape(len(batch), -1).astype(float)
    rest = batch.column("n_words").to_numpy() - counts[:, len(CLASSES) + 1 :].sum(axis=1)
    return np.column_stack([counts, np.maximum(rest, 0)])


def _distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """(by characters, by words) for each row of ``counts``."""
    return np.stack([jensen_shannon(counts[:, part], references[:, part]) for part in _PARTS], axis=1)


def _with_distances(batch: pa.RecordBatch, distances: np.ndarray) -> pa.RecordBatch:
    kept = batch.drop_columns([c for c in batch.schema.names if c in ("histogram", "lang", "reference")])
    columns = [*kept.columns, pa.array(distances[:, 0]), pa.array(distances[:, 1])]
    return pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "char_distance", "word_distance"])


def _compared(references: dict[str, np.ndarray]):
    """Distances to the language's own reference or, without one, to the nearest."""
    place = {lang: i for i, lang in enumerate(references)}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, distances = _histograms(batch), np.zeros((len(batch), 2))
            if references:
                own = np.array([place.get(x, -1) for x in batch.column("lang").to_pylist()], int)
                each = np.stack([_distances(counts, ref[None]) for ref in references.values()])
                nearest = np.where(own >= 0, own, each.sum(axis=2).argmin(axis=0))
                distances = each[nearest, np.arange(len(batch))]
            yield _with_distances(batch, distances)

    return task


def _compared_with_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances to the reference that stands in each row."""
    for batch in batches:
        references = batch.column("reference").flatten().to_numpy().reshape(len(batch), -1).astype(float)
        yield _with_distances(batch, _distances(_histograms(batch), references))


_PARTS = (slice(0, len(CLASSES) + 1), slice(len(CLASSES) + 1, None))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and distances of ``docs`` (doc_id, text, lang), a row per row.

    Returns doc_id; n_words (runs of non-blank characters); word_chars, the
    characters in them; n_symbols, those of ``#*$%&|<>``; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, words inside
    three-word windows that the text holds twice or more; char_distance and
    word_distance, the Jensen-Shannon distances to the document's language.
    Empty and NULL texts have zeros throughout.  Every language has a reference,
    made of all its documents; one whose language is NULL is compared with the
    nearest of the ``SENT_LANGUAGES`` largest.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang")
    )
    described = stored(docs.mapInArrow(_described, f"doc_id long, lang string, {COUNTS}, histogram array<int>"), "rules")
    width = len(CLASSES) + 1 + _word_bins()[2]
    sums = [F.sum(F.col("histogram")[i]) for i in range(width)]
    others = F.greatest(F.lit(0), F.sum("n_words") - sum(sums[len(CLASSES) + 1 :]))
    by_language = stored(
        described.where("lang IS NOT NULL").groupBy("lang").agg(F.sum("n_words").alias("n_words"), F.array(*sums, others).alias("reference")),
        "rules",
    )
    largest = by_language.orderBy(F.desc("n_words"), "lang").limit(SENT_LANGUAGES).collect()
    references = {row.lang: np.array(row.reference, float) for row in largest}
    columns = f"doc_id long, {COUNTS}, char_distance double, word_distance double"
    if len(largest) < SENT_LANGUAGES:
        return described.mapInArrow(_compared(references), columns)
    joined = stored(by_language.where(~F.col("lang").isin(list(references))).select("lang", "reference"), "rules")
    return (
        described.join(joined, "lang", "left_anti")
        .mapInArrow(_compared(references), columns)
        .unionByName(described.join(joined, "lang").mapInArrow(_compared_with_joined, columns))
    )


def kept_by_rules(
    char_distance: float = 0.12,
    word_distance: float = 0.08,
    char_allowance: float = 1.0,
    word_allowance: float = 2.4,
    min_words: int = 50,
):
    """Column: whether a row of ``text_statistics`` looks like its language.

    A histogram of few words strays from its language by chance, by about the
    inverse square root of their number; the allowances are multiples of that
    on top of the allowed distances.  Texts of under ``min_words`` words pass.
    """
    chance = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    return (F.col("n_words") < min_words) | (
        (F.col("char_distance") <= char_distance + char_allowance * chance)
        & (F.col("word_distance") <= word_distance + word_allowance * chance)
    )


def quality_rules(spark, data_dir: str) -> DataFrame:
    """Every document with its counts, the basic rule and the verdict.

    (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, char_distance, word_distance): the basic rule fails
    texts of under 50 words and those with over half of their words in
    repeated windows.
    """
    stats = text_statistics(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & kept_by_rules()).alias("kept"),
        "char_distance",
        "word_distance",
    )
