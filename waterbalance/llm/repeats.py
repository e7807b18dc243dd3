"""Long passages that occur more than once in a collection, by recompression.

Recompression shortens a text in rounds.  First, runs of one word are named;
then, in each round, every symbol is assigned a side by its name, and each
left symbol followed by a right one is named as a pair.  Names are hashes of
what they stand for, so all tasks give equal word strings equal symbols
without sharing a dictionary.  Which symbols arise depends on few words
around them, and that context is tracked: a symbol whose context lies inside a
passage arises wherever the passage occurs.

Every window of ``window`` words is therefore filed under one of the highest
symbols whose context it contains.  Equal windows are filed alike, so each file
(a shuffle bucket) verifies its windows by itself, and neighbouring windows
stay together.  Windows that repeat among those a task holds are settled there and
sent on once, however common they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.llm import words as W

WINDOW = 35   # words
ROUNDS = 5    # of naming pairs
BUCKETS_PER_PARTITION = 2
WINDOWS_HELD = 1_000_000  # about, by a task before it sends them on

_FILED = "bucket int, texts binary, starts binary, counts binary, codes binary"
_NAMES = [part.split()[0] for part in _FILED.split(", ")]


@dataclass
class Symbols:
    """Symbols of consecutive texts in order.  ``low`` and ``high`` bound the
    words that a symbol depends on; neither ever decreases."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray


def name_runs(s: Symbols, first: np.ndarray) -> Symbols:
    """Replace each maximal run of one symbol by one symbol."""
    if not len(s.name):
        return s
    opens = np.ones(len(s.name), bool)
    opens[1:] = (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])
    start = np.flatnonzero(opens)
    last = np.append(start[1:], len(s.name)) - 1
    length = (last - start + 1).astype(np.uint64)
    name = np.where(length == 1, s.name[start], W.mix(s.name[start] + length))
    return Symbols(name, _before(s, start, first), _after(s, last, first), s.text[start])


def _before(s: Symbols, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Context that reaches to the symbol before, or out of the text."""
    left = np.maximum(at - 1, 0)
    return np.where((at > 0) & (s.text[left] == s.text[at]), s.low[left], first[s.text[at]] - 1)


def _after(s: Symbols, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    right = np.minimum(at + 1, len(s.name) - 1)
    return np.where((at < len(s.name) - 1) & (s.text[right] == s.text[at]), s.high[right], first[s.text[at] + 1] + 1)


def name_pairs(s: Symbols, first: np.ndarray, number: int) -> Symbols:
    """Replace each left symbol and the right symbol after it by one symbol."""
    if not len(s.name):
        return s
    right = (W.mix(s.name + np.uint64(number)) & np.uint64(1)).astype(bool)
    pair = np.zeros(len(s.name), bool)
    pair[:-1] = ~right[:-1] & right[1:] & (s.text[1:] == s.text[:-1])
    kept = np.ones(len(s.name), bool)
    kept[1:] = ~pair[:-1]
    at = np.flatnonzero(kept)
    after = np.minimum(at + 1, len(s.name) - 1)
    paired = pair[at]
    name = np.where(paired, W.mix(s.name[at] * np.uint64(3) + s.name[after]), s.name[at])
    # A single symbol depends on the neighbour that could have joined it.
    low = np.where(right[at], _before(s, at, first), s.low[at])
    high = np.where(paired, s.high[after], np.where(right[at], s.high[at], _after(s, at, first)))
    return Symbols(name, low, high, s.text[at])


def levels(part: W.Words, rounds: int = ROUNDS) -> list[Symbols]:
    """The words, and the symbols after each round."""
    place = np.arange(len(part.codes))
    out = [Symbols(part.codes, place, place + 1, part.text_of_word())]
    out.append(name_runs(out[0], part.first))
    for number in range(1, rounds + 1):
        out.append(name_pairs(out[-1], part.first, number))
    return out


def _smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Minimum of ``values[start:end]`` for non-empty ranges."""
    out, size, length = np.empty(len(start), np.uint64), 1, end - start
    while len(start) and size <= int(length.max()):
        own = np.flatnonzero((length >= size) & (length < 2 * size))
        out[own] = np.minimum(values[start[own]], values[end[own] - size])
        values = np.minimum(values[:-size], values[size:]) if len(values) > size else values
        size *= 2
    return out


def filing_symbols(part: W.Words, start: np.ndarray, window: int) -> np.ndarray:
    """For every window, the symbol it is filed under: of the highest level
    with a symbol that depends on the window's words alone, the one with the
    smallest name."""
    out = np.zeros(len(start), np.uint64)
    open_ = np.arange(len(start))
    for symbols in reversed(levels(part)):
        if not len(open_):
            break
        a = np.searchsorted(symbols.low, start[open_], side="left")
        b = np.searchsorted(symbols.high, start[open_] + window, side="right")
        found = b > a
        out[open_[found]] = _smallest(symbols.name, a[found], b[found])
        open_ = open_[~found]
    return out


def _runs(text: np.ndarray, start: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive windows of one text: first place and size of each."""
    cut = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
    for values in more:
        cut |= values[1:] != values[:-1]
    first = np.flatnonzero(np.concatenate([[True], cut])) if len(text) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(text)))


def _rows_by_bucket(parts: list[tuple]) -> pa.RecordBatch:
    """One row per bucket with its windows, and one with the windows that are
    settled because they repeat among ``parts``."""
    text, start, bucket, code = (np.concatenate(x) for x in zip(*parts))
    _, first, place, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
    rows = []
    settled = np.flatnonzero(count[place] > 1)
    if len(settled):
        at, size = _runs(text[settled], start[settled])
        rows.append((int(bucket[settled[0]]), text[settled][at], start[settled][at], size, code[:0]))
    sent = np.sort(first)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    for own in np.split(sent, np.flatnonzero(np.diff(bucket[sent])) + 1):
        at, size = _runs(text[own], start[own])
        rows.append((int(bucket[own[0]]), text[own][at], start[own][at], size, code[own]))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1].tobytes() for r in rows], pa.binary()),
         pa.array([r[2].tobytes() for r in rows], pa.binary()),
         pa.array([r[3].astype(np.int32).tobytes() for r in rows], pa.binary()),
         pa.array([r[4].tobytes() for r in rows], pa.binary())], _NAMES)


def _file_windows(buckets: int, window: int):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for part in W.words_of(batch["text"]):
                start = np.flatnonzero(W.window_starts(part.first, window))
                if not len(start):
                    continue
                text = part.text_of_word()[start]
                parts.append((keys[part.row + text], (start - part.first[text]).astype(np.int32),
                              (filing_symbols(part, start, window) % np.uint64(buckets)).astype(np.int32),
                              W.windows(part.codes, window)[start]))
                held += len(start)
                if held >= WINDOWS_HELD:
                    yield _rows_by_bucket(parts)
                    parts, held = [], 0
        if parts:
            yield _rows_by_bucket(parts)

    return file


def _verify_bucket(window: int):
    def verify(table: pa.Table) -> pa.Table:
        """Ranges of words covered by windows that occur more than once."""
        text, start, code, known = [], [], [], []
        for row in table.select(_NAMES[1:]).to_pylist():
            size = np.frombuffer(row["counts"], np.int32)
            first = np.repeat(np.frombuffer(row["starts"], np.int32), size)
            offset = np.arange(len(first)) - np.repeat(np.cumsum(size) - size, size)
            text.append(np.repeat(np.frombuffer(row["texts"], np.int64), size))
            start.append(first + offset)
            codes = np.frombuffer(row["codes"], np.uint64)
            known.append(np.full(len(first), not len(codes)))
            code.append(codes)
        text, start, repeated = np.concatenate(text), np.concatenate(start), np.concatenate(known)
        _, place, count = np.unique(np.concatenate(code), return_inverse=True, return_counts=True)
        repeated[~repeated] = count[place] > 1
        text, start = text[repeated], start[repeated]
        at, size = _runs(text, start)
        return pa.table({"text_key": text[at], "start": pa.array(start[at], pa.int32()),
                         "end": pa.array(start[at] + size - 1 + window, pa.int32())})

    return verify


def _text_key(id_col: str, text_col: str) -> Column:
    """Rows with equal id and text are alike in all that follows."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``text_key`` and ``ranges``, the (start, end) word ranges of each text
    that lie in repeated windows; ranges may overlap.  Texts without any are
    left out."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(_text_key(id_col, text_col).alias("text_key"), F.col(text_col).alias("text"))
    filed = keyed.mapInArrow(_file_windows(BUCKETS_PER_PARTITION * partitions, window), _FILED)
    found = filed.groupBy("bucket").applyInArrow(_verify_bucket(window), "text_key long, start int, end int")
    return found.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


@dataclass
class _Kept:
    text: bytes
    words: int
    removed: int


def _without(text: bytes, ranges: list[dict]) -> _Kept:
    words = text.split()  # at blanks and line controls, as ``BLANK_SEPARATED``
    if not ranges:
        return _Kept(b" ".join(words), len(words), 0)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, [r["start"] for r in ranges], 1)
    np.add.at(steps, [r["end"] for r in ranges], -1)
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
    return _Kept(b" ".join([words[i] for i in kept]), len(words), len(words) - len(kept))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every row's id, ``kept_text``, ``n_words`` and ``n_removed``.

    A word is removed if it lies in a run of ``window`` words that also starts
    at another place, in the same text or another.  All copies are removed,
    judged on the texts as given.  The words kept are joined by single blanks.
    Null and wordless texts give an empty text and zeros.
    """

    @F.arrow_udf("struct<kept_text:string,n_words:bigint,n_removed:bigint>")
    def clean(text: pa.Array, ranges: pa.Array) -> pa.Array:
        kept = [_without((t.as_py() or "").encode(), r.as_py()) for t, r in zip(text, ranges)]
        return pa.StructArray.from_arrays(
            [pa.array([k.text for k in kept], pa.binary()).cast(pa.string()),
             pa.array([k.words for k in kept], pa.int64()), pa.array([k.removed for k in kept], pa.int64())],
            ["kept_text", "n_words", "n_removed"])

    ranges = repeated_ranges(docs, id_col, text_col, window)
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _text_key(id_col, text_col).alias("text_key"))
    return (keyed.join(ranges, "text_key", "left").select("id", clean("text", "ranges").alias("c"))
            .select(F.col("id").alias(id_col), "c.*"))
