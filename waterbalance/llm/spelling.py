"""Words that differ by one letter, grouped under their most frequent spelling.

A word is described by how often each group of letters occurs in it.  The
vocabulary forms a trie over these counts: the first level branches by the count
of the first group, the next by the second, and so on.  One inserted letter
raises one count, a deleted one lowers one, a replaced one does both or neither.
So all words one edit away are found by walking down the trie with a surplus of
one and a deficit of one to spend, and comparing the words of the leaves reached.

The top levels of the trie are cut off and name the Spark partitions; a word is
looked up in every part of the trie that its budget can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterbalance.session import stage

WORD = "[A-Za-zÀ-ÿ]+"
SHORTEST = 5            # letters of a word
FEWEST = 3              # occurrences of a word
MORE_FREQUENT = 2       # times as frequent as a word its form must be
GROUPS = 26             # of letters: code points modulo 26, so a to z are apart
WORDS_PER_PART = 100_000 # of the trie that one task holds at a time
LOOKUPS = 50_000        # words looked up at a time
FRONTIER = 500_000      # nodes visited at a time
LEAF = 8                # words of a node that are compared without going deeper

# Level of the trie that counts each letter group; frequent letters come first, so that words part early.
LEVEL = np.argsort([ord(letter) % GROUPS for letter in "eaionrtslucdmpgbvhfkwyzjxq"])

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word starts."""
    return (np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
            np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]))


def letter_counts(points: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How often each letter group occurs: words x ``GROUPS``."""
    owner = np.repeat(np.arange(len(start) - 1), np.diff(start))
    return np.bincount(owner * GROUPS + LEVEL[points % GROUPS], minlength=(len(start) - 1) * GROUPS).reshape(-1, GROUPS)


def one_edit_apart(a: tuple, left: np.ndarray, b: tuple, right: np.ndarray) -> np.ndarray:
    """Which pairs of words (places ``left`` in ``a``, ``right`` in ``b``, both
    as code points and starts) differ by one inserted, deleted or replaced code
    point: their common start and end leave one code point of the longer word."""
    first, last = (a[1][left], b[1][right]), (a[1][left + 1] - 1, b[1][right + 1] - 1)
    length = last[0] - first[0] + 1, last[1] - first[1] + 1
    shorter, longer = np.minimum(*length), np.maximum(*length)
    common = np.zeros(len(left), np.int64)
    for (x, y), step in ((first, 1), (last, -1)):
        open_, k = np.flatnonzero(longer - shorter <= 1), 0
        while len(open_):
            open_ = open_[shorter[open_] > k]
            open_ = open_[a[0][x[open_] + k * step] == b[0][y[open_] + k * step]]
            common[open_] += 1
            k += 1
    # Equal words share start and end twice over.
    return (longer - shorter <= 1) & (common >= longer - 1) & ~((length[0] == length[1]) & (common == 2 * longer))


def reachable(top: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The top counts at which a search may arrive: one count may be one higher,
    and then a later one may be one lower."""
    out = [top]
    for i in range(len(top)):
        more = (*top[:i], top[i] + 1, *top[i + 1:])
        out += [more, *((*more[:j], more[j] - 1, *more[j + 1:]) for j in range(i + 1, len(top)) if more[j])]
    return out


class WordList:
    """Words with their frequencies."""

    def __init__(self, words: list[str], frequency: list[int]):
        self.words, self.frequency = words, np.array(frequency, np.int64)
        self.points = code_points(words)
        # The most frequent come first, then the first in code-point order.
        self.by_rank = np.array(sorted(range(len(words)), key=lambda i: (-frequency[i], words[i])), np.int64)
        self.rank = np.empty(len(words), np.int64)
        self.rank[self.by_rank] = np.arange(len(words))

    def summary(self, others: "WordList", who: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        """For each of ``others`` at ``who``: the number of own words at
        ``place``, and the foremost."""
        order = np.argsort(who, kind="stable")
        who, rank = who[order], self.rank[place[order]]
        at = np.flatnonzero(np.diff(who, prepend=-1))
        best = self.by_rank[np.minimum.reduceat(rank, at)] if len(at) else at
        return pa.RecordBatch.from_arrays(
            [pa.array([others.words[i] for i in who[at]], pa.string()), pa.array(np.diff(np.append(at, len(who)))),
             pa.array(self.frequency[best]), pa.array([self.words[i] for i in best], pa.string())],
            ["word", "n_near", "form_n", "form"])


class CountTrie(WordList):
    """Words ordered by successive letter-group counts.

    The nodes of a level are numbered in that order, so a child is found by
    binary search for its parent's number and its own count.
    """

    def __init__(self, words: list[str], frequency: list[int]):
        counts = letter_counts(*code_points(words))
        order = np.lexsort(counts.T[::-1])
        self.counts = counts = counts[order]
        super().__init__([words[i] for i in order], [frequency[i] for i in order])
        self.base = int(counts.max()) + 3
        self.children, self.first = [], [np.array([0, len(words)])]
        node, starts = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        starts[0] = True
        for level in range(GROUPS):
            starts[1:] |= counts[1:, level] != counts[:-1, level]
            at = np.flatnonzero(starts)
            self.children.append(node[at] * self.base + counts[at, level] + 1)
            self.first.append(np.append(at, len(words)))
            node = np.cumsum(starts) - 1

    def near(self, points: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of places among the words asked for (as code points and starts)
        and among the trie's, one edit apart, and whether the pair turns up this
        way only.  The surplus is spent first; a pair that starts with a deficit
        is left to the search for its other word."""
        counts = letter_counts(*points)
        free = np.ones(len(counts), bool)
        todo = [(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), free, free)]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
        while todo:
            level, who, node, surplus, deficit = todo.pop()
            if len(who) > FRONTIER:
                half = len(who) // 2
                todo += [(level, *(x[cut] for x in (who, node, surplus, deficit))) for cut in (slice(half), slice(half, None))]
                continue
            size = np.diff(self.first[level])[node]
            leaf = size <= (LEAF if level < GROUPS else len(self.words))
            if leaf.any():
                who_, size_ = np.repeat(who[leaf], size[leaf]), size[leaf]
                place = np.arange(len(who_)) - np.repeat(np.cumsum(size_) - size_ - self.first[level][node[leaf]], size_)
                near = one_edit_apart(points, who_, self.points, place)
                who_, place = who_[near], place[near]
                over = self.counts[place] - counts[who_]
                first = np.take_along_axis(over, np.argmax(over != 0, axis=1)[:, None], axis=1)[:, 0]
                found.append((who_[first >= 0], place[first >= 0], first[first >= 0] > 0))
            who, node, surplus, deficit = (x[~leaf] for x in (who, node, surplus, deficit))
            if not len(who):
                continue
            exact = node * self.base + counts[who, level] + 1
            steps = []
            for over, may in ((0, None), (1, surplus), (-1, deficit & ~surplus)):
                on = np.arange(len(who)) if may is None else np.flatnonzero(may)
                child = np.searchsorted(self.children[level], exact[on] + over)
                child[child == len(self.children[level])] = 0
                there = self.children[level][child] == exact[on] + over
                on = on[there]
                steps.append((who[on], child[there], surplus[on] & (over != 1), deficit[on] & (over != -1)))
            todo.append((level + 1, *map(np.concatenate, zip(*steps))))
        return tuple(map(np.concatenate, zip(*found)))

    def answers(self, asked: "WordList") -> Iterator[pa.RecordBatch]:
        """For words that have near words: their number, and the foremost."""
        who, place, only = self.near(asked.points)
        yield self.summary(asked, who, place)
        yield asked.summary(self, place[only], who[only])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by part of the trie, its words first: the number of near
    words of each word looked up, and the most frequent of them."""
    part, held, trie, asked = None, ([], []), None, ([], [])

    def answer() -> Iterator[pa.RecordBatch]:
        nonlocal trie
        if asked[0] and held[0]:
            trie = trie or CountTrie(*held)
            yield from trie.answers(WordList(*asked))
        for column in asked:
            column.clear()

    for batch in batches:
        keys = pc.run_end_encode(batch["part"])
        ends = {*keys.run_ends.to_pylist(), *(np.flatnonzero(np.diff(batch["asks"].to_numpy(zero_copy_only=False))) + 1).tolist()}
        start = 0
        for end in sorted(ends):
            run = batch.slice(start, end - start)
            own, start = run["part"][0].as_py(), end
            if own != part:
                yield from answer()
                part, held, trie = own, ([], []), None
            asks = run["asks"][0].as_py()
            for column, name in zip(asked if asks else held, ("word", "n")):
                column += run[name].to_pylist()
            if len(asked[0]) >= LOOKUPS:
                yield from answer()
    yield from answer()


def _paths(depth: int):
    @F.arrow_udf("struct<own:string, reach:array<string>>")
    def paths(word: pa.Array) -> pa.Array:
        """The part of the trie that holds a word, and all that it can reach."""
        tops = [tuple(row) for row in letter_counts(*code_points(word.to_pylist()))[:, :depth].tolist()]
        return pa.StructArray.from_arrays(
            [pa.array([" ".join(map(str, top)) for top in tops], pa.string()),
             pa.array([[" ".join(map(str, path)) for path in reachable(top)] for top in tops], pa.list_(pa.string()))],
            ["own", "reach"])

    return paths


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of all texts, A-Z in lower case, with their occurrences ``n``."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("run"))
    counted = runs.groupBy("run").agg(F.count("*").alias("n"))
    return counted.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``vocabulary`` (``word, n``, words distinct) that has
    words one edit away: their number ``n_near`` and the most frequent of them,
    ``form`` with ``form_n`` occurrences, ties to the first in code-point order."""
    total, depth = vocabulary.count(), 1
    while True:
        placed = stage(vocabulary.select("word", "n", _paths(depth)("word").alias("p")), "words")
        parts = stage(placed.groupBy("p.own").agg(F.ceil(F.count("*") / WORDS_PER_PART).alias("parts")), "parts")
        if depth == GROUPS or total <= WORDS_PER_PART or parts.where("parts > 1").isEmpty():
            break
        depth += 1
    # Words with equal counts in all groups can still be too many for one part.
    held = placed.withColumn("own", F.col("p.own")).join(parts, "own").select(
        F.concat_ws("/", "own", F.pmod(F.xxhash64("word"), F.col("parts"))).alias("part"), F.lit(False).alias("asks"), "word", "n")
    asked = placed.select("word", "n", F.explode("p.reach").alias("own")).join(parts, "own").select(
        "own", "word", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("i")).select(
        F.concat_ws("/", "own", "i").alias("part"), F.lit(True).alias("asks"), "word", "n")
    found = held.union(asked).repartition("part").sortWithinPartitions("part", "asks").mapInArrow(
        _look_up, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` up to a word without a form, the ``root``.
    Each round doubles the steps taken."""
    jumps = stage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not jumps.where("moved").isEmpty():
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumps = stage(jumps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return jumps.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The words of all texts with the more frequent spelling each may stand for.

    Words are runs of Latin letters of ``SHORTEST`` or more that occur ``FEWEST``
    times or more, A-Z in lower case.  Returns ``word``, its occurrences ``n``,
    ``n_near``, the number of words one edit away, ``form``, the most frequent of
    them if it occurs at least twice as often (else null), ``form_n``, its
    occurrences, and ``root``, where the chain of forms ends: the word itself if
    it has none.  Null and empty texts have no words; repeated rows count again.
    """
    vocabulary = stage(count_words(docs, text_col).where((F.length("word") >= SHORTEST) & (F.col("n") >= FEWEST)), "vocabulary")
    near = near_words(vocabulary)
    frequent = F.col("form_n") >= MORE_FREQUENT * F.col("n")
    told = stage(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("form")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n")), "forms")
    roots = last_forms(told.where("form is not null"))
    return told.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
