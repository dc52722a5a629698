"""Personal data in documents, found by its form and by its context.

Addresses, card and phone numbers have a form of their own.  Other identifiers
(account keys, member numbers) are recognised by bootstrapping: entities that
are certain seed the search, the words in front of them become patterns, and
other identifier-like strings behind the same words are scored by those
patterns in turn.  Patterns and instances form a graph; each round scores a
pattern by the share of its instances that are believed, and an instance by
the patterns it follows.  Patterns that stay convincing mark what they precede.

The text is read once; the graph, its scores and the spans are small tables.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.store import as_given, identified, stored, told_apart, unused
from reviewlens.llm.words import chunks, frugal

# Kinds in their order; "id" are the identifiers found by context.
KINDS = ("email", "ip", "card", "phone", "id")
SPAN = "struct<start:int,kind:int,stop:int>"
FOUND = f"doc_id long, spans array<{SPAN}>, candidates array<struct<start:int,stop:int,pattern:string,instance:long,seed:boolean>>"

_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]+")
# An identifier: at least six letters, digits and joining marks, with a digit.
_IDENTIFIER = re.compile(r"[A-Za-z0-9][A-Za-z0-9_/+-]{4,}[A-Za-z0-9]")
_BLANK = re.compile(r"[\s\"'(<\[]")
# Random-looking keys are certain as well: 32 or more hexadecimal digits.
_KEY = re.compile(r"(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,}")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, stop) of what its form gives away, sorted.

    Matches of a kind are taken from left to right without overlap.
    """
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        if host := _MAIL_HOST.match(text, at):
            start = at
            while start > free and _MAIL_NAME.match(text, start - 1):
                start -= 1
            if start < at:
                found.append((start, 0, host.end()))
                free = host.end()
        # Characters up to this sign can't begin the next address.
        free = max(free, at + 1)
        at = text.find("@", free)
    if _NUMBER.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(x[-4:]) <= 255 and not x[:-4].strip("0") for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdecimal, m[0])) <= 15]
    return sorted(found)


def _context(text: str, start: int) -> str:
    """The two words in front of ``start``, in lower case, digits as 0."""
    before = text[max(0, start - 60) : start]
    return re.sub(r"[0-9]", "0", " ".join(before.lower().split()[-2:]))


def candidates(text: str, certain: list[tuple[int, int, int]]) -> list[dict]:
    """Identifier-like strings with their contexts; certain ones are seeds."""
    out = [
        {"start": start, "stop": stop, "pattern": _context(text, start), "instance": _instance(text[start:stop]), "seed": True}
        for start, _, stop in certain
    ]
    done = covered = 0
    taken = iter([*certain, (len(text) + 1, 0, len(text) + 1)])
    current = next(taken)
    for number in _NUMBER.finditer(text):
        if number.start() < done:
            continue
        while current[2] <= number.start():
            covered, current = max(covered, current[2]), next(taken)
        if number.start() >= current[0] or number.start() < covered:
            continue
        start = number.start()
        while start > max(done, covered) and (text[start - 1].isalnum() or text[start - 1] in "_/+-") and text[start - 1].isascii():
            start -= 1
        found = _IDENTIFIER.match(text, start)
        done = max(number.end(), found.end() if found else 0)
        if found and number.start() < found.end() <= current[0]:
            out.append(
                {
                    "start": start,
                    "stop": found.end(),
                    "pattern": _context(text, start),
                    "instance": _instance(found[0]),
                    "seed": bool(_KEY.fullmatch(found[0])),
                }
            )
    return out


def _instance(text: str) -> int:
    raw = text.encode("utf-8", "surrogatepass")
    return zlib.crc32(raw) << 31 | zlib.adler32(raw) >> 1


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]))
    candidate = pa.list_(
        pa.struct(
            [
                ("start", pa.int32()),
                ("stop", pa.int32()),
                ("pattern", pa.string()),
                ("instance", pa.int64()),
                ("seed", pa.bool_()),
            ]
        )
    )
    for batch in batches:
        for row, texts in chunks(batch.column("text")):
            spans, others = [], []
            for text in texts.to_pylist():
                certain = certain_spans(text or "")
                spans.append([{"start": a, "kind": k, "stop": b} for a, k, b in certain])
                others.append(candidates(text or "", certain))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(texts)), pa.array(spans, span), pa.array(others, candidate)],
                ["doc_id", "spans", "candidates"],
            )


def convincing_patterns(
    occurrences: DataFrame, rounds: int = 3, min_score: float = 0.5, min_instances: int = 5
) -> DataFrame:
    """(pattern, score) of the contexts that mark identifiers.

    ``occurrences`` has pattern, instance and seed (boolean).  Seeds are
    believed throughout.  In each round a pattern scores the mean belief of
    its distinct instances, with two doubtful ones added so that a few lucky
    hits don't convince, and any other instance is believed as much as at
    least one of its patterns is right.  Kept are patterns of at least
    ``min_instances`` distinct instances.
    """
    edges = stored(
        occurrences.where("pattern <> '' AND instance IS NOT NULL")
        .groupBy("pattern", "instance")
        .agg(F.max("seed").cast("double").alias("seed")),
        "pii",
    )
    beliefs = edges.groupBy("instance").agg(F.max("seed").alias("belief"))
    for _ in range(rounds):
        beliefs = stored(beliefs, "pii")
        scores = (
            edges.join(beliefs, "instance")
            .groupBy("pattern")
            .agg((F.sum("belief") / (F.count(F.lit(1)) + 2)).alias("score"), F.count(F.lit(1)).alias("instances"))
        )
        scores = stored(scores, "pii")
        doubt = F.exp(F.sum(F.log1p(-F.least("score", F.lit(0.999)))))
        beliefs = (
            edges.join(scores, "pattern").groupBy("instance").agg(F.greatest(F.max("seed"), 1 - doubt).alias("belief"))
        )
    return scores.where((F.col("score") >= min_score) & (F.col("instances") >= min_instances)).select("pattern", "score")


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, certain, spans) for each row of ``docs`` (doc_id, text).

    Both are arrays of (start, kind, stop), sorted, in characters with an
    exclusive stop; ``kind`` counts ``KINDS`` from 0.  ``certain`` holds what
    its form gives away, ``spans`` also the identifiers found by context.
    Empty and NULL texts have none.  Rows that share an id are expected to
    hold the same text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = stored(docs.mapInArrow(frugal(_scanned), FOUND), "pii")
    each = scanned.select("doc_id", F.inline("candidates"))
    patterns = stored(convincing_patterns(each.select("pattern", "instance", "seed")), "pii")
    # What is certain by its form stands behind patterns too, but keeps its kind.
    certain = F.transform("spans", lambda s: s.start)
    open_ones = scanned.select(
        "doc_id", F.inline(F.filter("candidates", lambda c: ~F.array_contains(certain, c.start)))
    )
    found = (
        stored(open_ones, "pii")
        .join(patterns, "pattern")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", F.lit(KINDS.index("id")).alias("kind"), "stop")).alias("found"))
    )
    spans = F.array_sort(F.concat("spans", F.coalesce("found", F.array().cast(f"array<{SPAN}>"))))
    return scanned.join(found, "doc_id", "left").select("doc_id", F.col("spans").alias("certain"), spans.alias("spans"))


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows without their last column, the spans that it lists masked in ``text``."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column(-1).to_pylist(), strict=True):
            if text and spans:
                parts, at = [], 0
                for span in spans:
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], f"[{KINDS[span['kind']].upper()}]"]
                    at = max(at, span["stop"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        batch = batch.select(batch.schema.names[:-1])
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as [EMAIL].

    All other columns and all rows stay.
    """
    every = identified(docs)
    name = unused("_spans", every.columns)
    spans = personal_data(every).where(F.size("spans") > 0).groupBy("doc_id").agg(F.first("spans").alias(name))
    spans = stored(spans, "pii")
    some, rest = told_apart(every, spans)
    some = as_given(some.join(spans, "doc_id", "left"), *docs.columns, name)
    return some.mapInArrow(frugal(_masked), docs.schema).unionByName(as_given(rest, *docs.columns))


def personal_data_spans(spark, data_dir: str) -> DataFrame:
    """Every document with its personal data.

    (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_id): spans
    are written kind:start:end and joined by commas; the digest is that of the
    spans found by form.
    """
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def written(spans: str):
        parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.stop))
        return F.array_join(parts, ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(number(k) for k in KINDS[:-1]),
        F.sha2(written("certain"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
        number("id"),
    )
