"""Benchmark passages in training texts, found with suffix arrays.

Each task takes a run of training texts as one shard, sorts its suffixes (the
word positions, ordered by the words that follow) and binary-searches every
benchmark suffix in that array.  A benchmark suffix whose first ``window``
words occur gives all their places in the shard at once.  A training suffix
can only match if its first two words also follow each other in the benchmark,
so only those suffixes are sorted.

The benchmark's suffixes are shipped to the tasks in parts of bounded size;
a larger benchmark takes more passes over the texts, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.llm import words as W

WINDOW = 13
# Words of benchmark text that one pass carries to every task.
WORDS_PER_PASS = 2_000_000

_RESULT = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ARROW_RESULT = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])


class BenchmarkSuffixes:
    """The windows of some benchmark items, ready to be searched for."""

    def __init__(self, ids: list[str], texts: list[str], window: int = WINDOW):
        self.ids = ids
        codes, first = [np.zeros(0, np.uint64)], [0]
        for part in W.words_of(pa.array(texts, pa.string()), W.ALPHANUMERIC):
            codes.append(part.codes)
            first.extend((part.first[1:] + first[-1]).tolist())
        codes, first = np.concatenate(codes), np.array(first, np.int64)
        self.vocabulary = np.unique(codes)
        ranks = self.ranks(codes)
        # Items shorter than the window are one window of their own length.
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        length = np.diff(first)
        for size in np.unique(np.minimum(length, window)).tolist():
            if size == 0:
                continue
            chosen = length >= window if size == window else length == size
            start = np.concatenate([np.arange(a, b - size + 1) for a, b in
                                    zip(first[:-1][chosen], first[1:][chosen])])
            item = np.repeat(np.flatnonzero(chosen), length[chosen] - size + 1)
            keys = suffix_keys(ranks, start, size)
            order = np.lexsort((item, keys))
            self.by_size[size] = (keys[order], item[order].astype(np.int64), start[order])
        follows = np.ones(max(len(codes) - 1, 0), bool)
        follows[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(codes))] - 1] = False
        self.pairs = np.unique(self._pair(ranks[:-1], ranks[1:])[follows])

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Place of each word in the benchmark's vocabulary from 1; 0: absent."""
        if not len(self.vocabulary):
            return np.zeros(len(codes), np.uint32)
        at = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == codes, at + 1, 0).astype(np.uint32)

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right

    def suffixes(self, ranks: np.ndarray, size: int) -> np.ndarray:
        """Word positions whose suffix can start with a benchmark window."""
        if size == 1:
            return np.flatnonzero(ranks)
        known = np.flatnonzero((ranks[:-1] > 0) & (ranks[1:] > 0))
        pair = self._pair(ranks[known], ranks[known + 1])
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return known[self.pairs[at] == pair] if len(self.pairs) else known[:0]


def suffix_keys(ranks: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` words of each suffix as a byte string that sorts as
    the word sequence does."""
    columns = ranks[start[:, None] + np.arange(size)].astype(">u4") if len(start) \
        else np.zeros((0, size), ">u4")
    # A trailing 1 keeps numpy from stripping zero bytes.
    padded = np.ones((len(start), size + 1), ">u4")
    padded[:, :size] = columns
    return np.ascontiguousarray(padded).view(f"S{4 * (size + 1)}").reshape(-1)


def find_in_shard(suffixes: BenchmarkSuffixes, shard: W.Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words of the shard inside benchmark windows (a mask), and for each text
    the places of the items whose windows occur in it."""
    ranks = suffixes.ranks(shard.codes)
    total = len(ranks)
    hit = np.zeros(total, bool)
    found_text, found_item = [], []
    text = shard.text_of_word()
    stop = shard.first[1:][text] if total else np.zeros(0, np.int64)
    for size, (keys, item, _) in suffixes.by_size.items():
        start = suffixes.suffixes(ranks, size)
        start = start[start + size <= stop[start]]
        if not len(start):
            continue
        own = suffix_keys(ranks, start, size)
        order = np.argsort(own, kind="stable")
        array, place = own[order], start[order]          # the shard's suffix array
        searched, first_of = np.unique(keys, return_index=True)
        low = np.searchsorted(array, searched, side="left")
        high = np.searchsorted(array, searched, side="right")
        seen = np.flatnonzero(high > low)
        if not len(seen):
            continue
        count = high[seen] - low[seen]
        spot = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[seen], count)
        hit |= W.spread(place[spot], total, size)
        # One (text, window) pair each, then the items that share the window.
        pair = np.unique(text[place[spot]] * len(searched) + np.repeat(seen, count))
        window = pair % len(searched)
        until = np.append(first_of[1:], len(keys))
        shared = until[window] - first_of[window]
        offset = np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared, shared)
        found_text.append(np.repeat(pair // len(searched), shared))
        found_item.append(item[np.repeat(first_of[window], shared) + offset])
    items: list[np.ndarray] = [np.zeros(0, np.int64)] * shard.texts
    if found_text:
        both = np.unique(np.concatenate(found_text) * len(suffixes.ids) + np.concatenate(found_item))
        texts, at = np.unique(both // len(suffixes.ids), return_index=True)
        for t, group in zip(texts.tolist(), np.split(both % len(suffixes.ids), at[1:])):
            items[t] = group
    return hit, items


def _matcher(part):
    """Arrow function of a text column for one part of the benchmark."""

    @F.arrow_udf(_RESULT)
    def overlap(text: pa.Array) -> pa.Array:
        suffixes, rows = part.value, []
        for shard in W.words_of(text, W.ALPHANUMERIC):
            hit, items = find_in_shard(suffixes, shard)
            for t in range(shard.texts):
                own = hit[shard.first[t]:shard.first[t + 1]]
                rows.append({"n_words": len(own), "spans": W.spans(own),
                             "items": [suffixes.ids[i] for i in items[t]]})
        return pa.array(rows, _ARROW_RESULT)

    return overlap


def _parts(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    chosen = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("i"),
                              F.col(text_col).alias("t")).where("t is not null")
    for row in chosen.toLocalIterator():
        ids.append(row.i)
        texts.append(row.t)
        size += len(row.t) // 2 + 1
        if size >= limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_overlap(text: Column | str, benchmark: DataFrame, id_col: str = "item_id",
                      text_col: str = "text", window: int = WINDOW,
                      words_per_pass: int = WORDS_PER_PASS) -> Column:
    """Struct column describing the benchmark passages in each text.

    ``n_words`` counts the text's words (lower-cased runs of letters, digits
    and non-ASCII characters), ``spans`` are the (start, end) word ranges
    inside occurrences of benchmark windows, ``items`` the sorted ids of the
    items found.

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window.  Null and wordless texts have no words and no hits;
    null or wordless benchmark texts match nothing; a null item id counts as
    the empty one.
    """
    spark = benchmark.sparkSession
    passes = [_matcher(spark.sparkContext.broadcast(BenchmarkSuffixes(ids, texts, window)))(text)
              for ids, texts in _parts(benchmark, id_col, text_col, words_per_pass)]
    if not passes:
        passes = [_matcher(spark.sparkContext.broadcast(BenchmarkSuffixes([], [], window)))(text)]
    if len(passes) == 1:
        spans, items = passes[0]["spans"], passes[0]["items"]
    else:
        spans = merge_spans(F.flatten(F.array(*[p["spans"] for p in passes])))
        items = F.flatten(F.array(*[p["items"] for p in passes]))
    return F.struct(passes[0]["n_words"].alias("n_words"), spans.alias("spans"),
                    F.array_sort(F.array_distinct(items)).alias("items"))


def merge_spans(spans: Column) -> Column:
    """Union of word ranges: sorted, overlapping and touching ones joined."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))) \
            .otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"), add)


def hit_words(overlap: Column) -> Column:
    """Number of words inside benchmark windows."""
    return F.aggregate(overlap["spans"], F.lit(0).cast("bigint"),
                       lambda n, s: n + (s["end"] - s["start"]).cast("bigint"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word, and a twentieth of the words, come from benchmarks."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text is not contaminated, columns unchanged."""
    overlap = benchmark_overlap(F.col(text_col), benchmark, **options)
    kept = docs.select(F.struct("*").alias("row"), overlap.alias("overlap"))
    return (kept.where(~is_contaminated(hit_words(F.col("overlap")), F.col("overlap.n_words")))
            .select("row.*"))
