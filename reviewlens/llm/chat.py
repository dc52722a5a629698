"""Conversations as training windows of a token budget, with a loss mask.

Running sums of the turns' tokens tell where a window is full; windows begin
and end between turns.  Each repeats the system turn and a limited stretch of
the turns before it, so that answers keep their context, but only answers that
are new in a window are learned from.

    <|im_start|>role
    text<|im_end|>

Strings inside a text that could be taken for control marks of this or other
common templates get a backslash after their first character, which can be
taken back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.packing import WordTokenizer

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of a control mark: <|...|>, <s>, </s>,
# <<SYS>>, <</SYS>>, [INST] and [/INST].
_MARKS = r"\||/?s>|</?SYS>>|/?INST\]"
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_MARKS}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{_MARKS}))")
_TURN = re.compile(rf"{re.escape(BEGIN)}([^\n]*)\n(.*?){re.escape(END)}", re.DOTALL)

WINDOWS = (
    "conv_id long, window int, text string, targets array<struct<start:int,stop:int>>, n_repeated int, n_tokens long"
)
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows int"


def escaped(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def _role(role: str) -> str:
    """A role on one line."""
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_back(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


class Turn(NamedTuple):
    role: str
    text: str  # with its marks
    head: int  # where the turn's own text begins
    before: int  # tokens of the conversation before this turn
    tokens: int


class Windows:
    """Cuts one conversation after the other; turns arrive in order."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.conv: int | None = None
        self.rows: list[tuple] = []

    def _begin(self, conv: int) -> None:
        self.conv, self.window, self.upto = conv, 0, 0
        self.system: Turn | None = None
        self.recent: deque[Turn] = deque()
        self.new: list[Turn] = []
        self.lead: list[Turn] = []  # repeated turns of the window that is being filled

    def add(self, conv: int, role: str, text: str, tokens: int) -> None:
        if conv != self.conv:
            self.finish()
            self._begin(conv)
        turn = Turn(role, text, len(BEGIN) + len(_role(role)) + 1, self.upto, tokens)
        room = self.budget - sum(t.tokens for t in self.lead)
        if self.new and turn.before + tokens - self.new[0].before > room:
            self._emit()
        if not self.new:
            self.lead = self._repeated(self.budget - tokens)
        if role == "system" and turn.before == 0:
            self.system = turn
        self.new.append(turn)
        self.upto += tokens

    def _repeated(self, room: int) -> list[Turn]:
        """The system turn and the latest turns, as many as fit into ``room``."""
        turns = deque(self.recent)
        system = [self.system] if self.system and self.window and self.system.tokens <= room else []
        room -= sum(t.tokens for t in system)
        while turns and sum(t.tokens for t in turns) > room:
            turns.popleft()
        return [*system, *turns]

    def _emit(self) -> None:
        repeated = self.lead
        turns = [*repeated, *self.new]
        targets, at = [], 0
        for i, turn in enumerate(turns):
            if i >= len(repeated) and turn.role == "assistant":
                targets.append({"start": at + turn.head, "stop": at + len(turn.text) - len(END)})
            at += len(turn.text)
        whole = "".join(t.text for t in turns)
        self.rows.append((self.conv, self.window, whole, targets, len(repeated), sum(t.tokens for t in turns)))
        self.window += 1
        self.recent.extend(t for t in self.new if t is not self.system)
        while self.recent and self.upto - self.recent[0].before > self.history:
            self.recent.popleft()
        self.new = []

    def finish(self) -> None:
        if self.conv is not None and self.new:
            self._emit()

    def taken(self) -> pa.RecordBatch:
        names = [c.split()[0] for c in re.split(r", (?=\w+ )", WINDOWS)]
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        kinds = [pa.int64(), pa.int32(), pa.string(), span, pa.int32(), pa.int64()]
        columns = zip(*self.rows, strict=True) if self.rows else [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def training_windows(turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text), in training format.

    Returns (conv_id, window, text, targets, n_repeated, n_tokens): ``targets``
    are the character ranges to learn from, the assistant texts that no earlier
    window had; ``n_repeated`` of a window's first turns stood in earlier ones.

    Turns are taken by turn, role and text, NULLs first; repeated rows are
    turns of their own; NULL roles and texts count as empty; rows without a
    conversation are left out.  Repeated turns give way, oldest first and the
    system turn last, where a new turn needs their room.  A turn longer than the
    budget has a window to itself and is never cut.  A conversation is read as a stream, so its
    length is not bounded by memory.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), *order[1:]).where("conv_id IS NOT NULL")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, windows = WordTokenizer(tokenizer_path), Windows(budget, history)
        for batch in batches:
            roles = [x or "" for x in batch.column("role").to_pylist()]
            texts = [x or "" for x in batch.column("text").to_pylist()]
            marked = [f"{BEGIN}{_role(r)}\n{escaped(t)}{END}" for r, t in zip(roles, texts, strict=True)]
            sizes = [len(ids) // 4 for ids in tokenizer.encode([m.encode() for m in marked])]
            for row in zip(batch.column("conv_id").to_pylist(), roles, marked, sizes, strict=True):
                windows.add(*row)
            yield windows.taken()
        windows.finish()
        yield windows.taken()

    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(task, WINDOWS)


def turns_in(text: str) -> list[tuple[str, str]]:
    """(role, text) of the turns in a window."""
    return [(_role_back(m[1]), unescaped(m[2])) for m in _TURN.finditer(text)]


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    current, state = None, None

    def row() -> pa.RecordBatch:
        turns, loss = state["turns"].hexdigest(), state["loss"].hexdigest()
        values = [current, state["n"], turns, state["chars"], loss, state["size"], state["windows"]]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    for batch in batches:
        done = []
        for window in batch.to_pylist():
            if window["conv_id"] != current:
                if state:
                    done.append(row())
                current = window["conv_id"]
                state = {"turns": hashlib.sha256(), "loss": hashlib.sha256(), "n": 0, "chars": 0, "size": 0, "windows": 0}
            for role, text in turns_in(window["text"])[window["n_repeated"] :]:
                state["turns"].update(f"{role}\n{text}\n".encode())
                state["n"] += 1
            for target in window["targets"]:
                text = unescaped(window["text"][target["start"] : target["stop"]])
                state["loss"].update(text.encode())
                state["chars"] += len(text)
            state["size"] += len(window["text"])
            state["windows"] += 1
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if state:
        yield row()


def window_digests(windows: DataFrame) -> DataFrame:
    """What each conversation's windows hold, read back from their texts.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, n_windows): digests of role, newline, text, newline of
    every turn, and of all text under the loss mask.
    """
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(_digested, DIGESTS)
