"""Hashes of words and word runs over many texts at once, in numpy.

Words are the runs between the white space characters space, tab, line feed,
vertical tab, form feed and carriage return. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20_231).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) at least; grown as longer texts come."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's offset (one more than texts); null is empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; other bytes stay."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << np.uint8(5))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte position of every word, and each text's first word (one more than texts)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    data, inside = data[starts[0]:], inside[starts[0]:]
    spans = np.diff(np.append(starts - starts[0], len(data)))
    place = np.arange(len(data)) - np.repeat(starts - starts[0], spans)
    values = _BYTE_VALUES[data]
    values *= _power_table(int(_WORD_BASE), int(spans.max()) + 1)[place]
    values *= inside
    return mixed(np.add.reduceat(values, starts - starts[0])), starts, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; runs may cross texts, see ``run_starts``."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers = _power_table(_RUN_BASE, len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[: len(words)], out=total[1:])
    inverse = _power_table(pow(_RUN_BASE, -1, 2**64), len(words) + 1)
    return mixed((total[length:] - total[:-length]) * inverse[:n])


def run_starts(first_word: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a run of ``length`` words fits into its text, and the text of each."""
    counts = np.maximum(np.diff(first_word) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.repeat(np.cumsum(counts) - counts, counts)
    return first_word[text] + np.arange(len(text)) - before, text


def give_back() -> None:
    """Returns freed memory to the system, which workers of later stages otherwise go on holding."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(work):
    """A function of one group, or of a pair of groups, that gives its memory back when it is done."""
    def done(table):
        try:
            return work(table)
        finally:
            give_back()

    def both_done(first, second):
        try:
            return work(first, second)
        finally:
            give_back()

    return done if work.__code__.co_argcount == 1 else both_done


def slices(column: pa.ChunkedArray | pa.Array, limit: int = 1 << 19):
    """Consecutive parts of a text column of about ``limit`` bytes, to bound temporary memory: (first row, part)."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for part in parts:
        sizes = pc.fill_null(pc.binary_length(part), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(part):
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield row + at, part.slice(at, to - at)
            at = to
        row += len(part)
