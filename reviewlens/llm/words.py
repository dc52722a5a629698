"""Words of Arrow text columns as 64-bit hashes, taken from the raw UTF-8 bytes.

Splitting and hashing run over whole chunks of text with numpy, so no Python
object is made per word.  Every word rule here separates at ASCII bytes only,
which never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Text per numpy chunk: the arrays made from it take about forty times as much.
CHUNK_BYTES = 1 << 19

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.int64).astype(U64)
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_WORD_BACK = pow(_WORD_STEP, -1, 2**64)


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the inclusive ``spans``."""
    mask = np.zeros(256, bool)
    for low, high in spans:
        mask[low : high + 1] = True
    return mask


# Words are runs of anything but blanks (space and U+0009 to U+000D) ...
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
# ... or runs of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = ~byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)) | byte_set((0x41, 0x5A))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frugal(task: Task) -> Task:
    """``task`` for ``mapInArrow``, after which its worker process is small again.

    Spark keeps workers between tasks, and the C library keeps what numpy
    frees, so idle workers would go on holding the memory of their largest task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim:
            trim(0)

    return run


class Words(NamedTuple):
    """Words of several texts, one after the other.

    ``first[i]`` is the index of text i's first word and ``first[-1]`` the
    number of words; ``start`` and ``end`` are byte positions in ``data``,
    where text i begins at ``text_start[i]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_start: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that their order and low bits look random."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), U64(base % 2**64))
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pieces of at most ``limit`` bytes, or one longer text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def parts(texts: pa.Array, word_bytes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """``texts`` itself or, if it is a single text of over ``limit`` bytes, that text cut between words.

    Every word is in one part.  A part is longer than ``limit`` only where a word is.
    """
    texts = texts.cast(pa.large_string())
    if len(texts) != 1 or texts.null_count:
        yield texts
        return
    at, end = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + 2].tolist()
    if end - at <= limit:
        yield texts
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    while at < end:
        stop = min(at + limit, end)
        while stop < end and word_bytes[data[stop]]:
            some = np.flatnonzero(word_bytes[data[stop : min(stop + 4096, end)]] == 0)
            stop = stop + int(some[0]) if len(some) else min(stop + 4096, end)
        offsets = pa.py_buffer(np.array([0, stop - at], np.int64))
        yield pa.LargeStringArray.from_buffers(1, offsets, texts.buffers()[2].slice(at, stop - at))
        at = stop


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Split texts (NULL counts as empty) into runs of bytes of one kind.

    ``word_bytes`` gives each byte its kind; bytes of kind 0 (False) separate
    words.  ``lower`` turns A-Z into a-z first.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = LOWER[data]
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = word_bytes[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[bounds] = True
    border = fresh | (kind[1:] != kind[:-1])
    inside = kind[1:-1] > 0
    start = np.flatnonzero(inside & border[:-1])
    end = np.flatnonzero(inside & border[1:]) + 1
    length = end - start
    at = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(at, length)
    code = _BYTE_CODE[data[inside]]
    code *= powers(_BYTE_STEP, int(length.max(initial=0)))[place]
    hashes = mix(np.add.reduceat(code, at)) if len(at) else np.zeros(0, U64)
    return Words(hashes, np.searchsorted(start, bounds), start, end, data, bounds[:-1])


class Spans:
    """Hashes of any run of consecutive words, each in constant time.

    Equal word sequences have equal hashes wherever they stand.
    """

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self._sums = np.zeros(n + 1, U64)
        np.cumsum(hashes * powers(_WORD_STEP, n), out=self._sums[1:])
        self._back = powers(_WORD_BACK, n + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the ``length`` words from each ``start``."""
        return mix((self._sums[start + length] - self._sums[start]) * self._back[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all windows of ``length`` words, text borders ignored."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._back[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])


def long_column(values: np.ndarray) -> pa.Array:
    """An unsigned 64-bit array as a signed BIGINT column."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
