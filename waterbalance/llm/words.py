"""Words of Arrow text columns as 64-bit numbers, without Python strings.

The text operators compare billions of words.  They work on the UTF-8 bytes
Arrow already holds: a word is a run of bytes that a 256-entry table maps to a
non-zero value, and its number is a hash of the mapped bytes.  The numbers are
the same in every task, so tables of them can be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text handled at a time; bounds the temporary arrays of a task.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def byte_table(separators: bytes, lower_ascii: bool = False) -> np.ndarray:
    """Table that maps separator bytes to 0 and every other byte to itself
    (byte 0, if it belongs to words, to 255, which UTF-8 never uses)."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower_ascii:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


# Words between blanks and line controls, unchanged.
BLANK_SEPARATED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
# Letters, digits and everything beyond ASCII; A-Z in lower case.
ALPHANUMERIC = byte_table(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]),
    lower_ascii=True)


@dataclass
class Words:
    """Words of consecutive texts; text ``i`` has words ``first[i]:first[i + 1]``."""

    row: int                # index of the first text in its column
    codes: np.ndarray       # uint64, one per word
    first: np.ndarray       # int64, texts + 1
    start: np.ndarray       # byte offsets into ``data``
    end: np.ndarray
    data: np.ndarray        # uint8
    text_start: np.ndarray  # byte offsets of the texts in ``data``, texts + 1

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def following(self, count: int) -> Iterator[np.ndarray]:
        """For 1 to ``count``: the byte so many places after every byte, 0 beyond
        the end of its text."""
        left = np.repeat(self.text_start[1:], np.diff(self.text_start)) - np.arange(len(self.data))
        for i in range(1, count + 1):
            yield np.where(left > i, np.append(self.data[i:], np.zeros(min(i, len(self.data)), np.uint8)), 0).astype(np.uint32)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values (the final steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    steps = np.full(max(count, 1), _STEP)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts of about ``limit`` bytes (one
    text at least): index of the first text, bytes, and offsets from 0."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def read_words(row: int, data: np.ndarray, text_start: np.ndarray, table: np.ndarray) -> Words:
    """Find and number the words of some texts."""
    mapped = table[data]
    inside = mapped != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = text_start[:-1][np.diff(text_start) > 0]
    opens[full] = inside[full]
    last = text_start[1:][np.diff(text_start) > 0] - 1
    closes[last] = inside[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if len(start):
        length = np.diff(np.append(start, len(data)))
        place = np.arange(start[0], len(data)) - np.repeat(start, length)
        value = np.where(inside, BYTE_VALUE[mapped], np.uint64(0))[start[0]:]
        value *= powers(int(place.max()) + 1)[place]
        codes = mix(np.add.reduceat(value, start - start[0]))
    else:
        codes = np.zeros(0, np.uint64)
    return Words(row, codes, np.searchsorted(start, text_start), start, end, data, text_start)


def words_of(column: pa.Array, table: np.ndarray = BLANK_SEPARATED) -> Iterator[Words]:
    """The words of a string column, some texts at a time."""
    for row, data, text_start in slices(column):
        yield read_words(row, data, text_start, table)


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A number for every ``size`` consecutive codes, wherever they start
    (also across texts: the caller leaves those out)."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    span, value = 1, codes
    while 2 * span <= size:
        value = mix(value[:-span] * _STEP + value[span:])
        span *= 2
    # Two overlapping spans cover the window.
    return mix(value[:len(codes) - size + 1] * _MIX_1 + value[size - span:])


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Mask over ``windows``: true where the window lies in one text."""
    total = int(first[-1])
    inside = np.zeros(max(total - size + 1, 0), bool)
    if len(inside):
        left = np.repeat(first[1:], np.diff(first)) - np.arange(total)
        inside[:] = left[:len(inside)] >= size
    return inside


def spread(marks: np.ndarray, total: int, size: int) -> np.ndarray:
    """Mask of the ``total`` words covered by windows of ``size`` words that
    start at ``marks``."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, marks, 1)
    np.add.at(steps, marks + size, -1)
    return np.cumsum(steps[:total]) > 0


def spans(mask: np.ndarray) -> list[dict[str, int]]:
    """Runs of true values as (start, end) ranges."""
    if not mask.any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
