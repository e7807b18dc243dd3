"""Texts that share most of their word n-grams.

Texts are compared by the Jaccard similarity of their sets of word n-grams.
MinHash values, banded, name the groups of texts worth comparing.  Inside a
group all pairs are compared a few MinHash values at a time; a pair is dropped
as soon as the posterior probability that it reaches the threshold falls below
a tolerance.  The pairs left are verified on their whole n-gram sets.

Equal texts are compared once.  Bands that gather the same texts form one
group, every pair is compared in the first group that holds both, and a large
group is cut into blocks whose pairs meet in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterbalance.llm import words as W
from waterbalance.llm.components import connected_components
from waterbalance.session import stage

SHINGLE = 5        # words
THRESHOLD = 0.8    # Jaccard similarity of near duplicates
HASHES = 64        # MinHash values of a text
ROWS = 4           # of them in a band: a pair at the threshold is missed once in 4,600, pruning included
STEP = 8           # compared before each pruning decision
TOLERANCE = 1e-6   # posterior probability below which a pair is dropped
BLOCK = 1024       # texts of a group that one task compares with as many others
FEATURES = 4096    # n-grams counted at a time in exact verification

_rng = np.random.default_rng(11)
_FLIP = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTOR = _rng.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(part: W.Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every text's word n-grams, and each text's first place.  A text
    of fewer words has one n-gram, all its words; one without words has none."""
    length = np.diff(part.first)
    codes = W.windows(part.codes, size)[W.window_starts(part.first, size)]
    counts = np.maximum(length - size + 1, 0)
    short = np.flatnonzero((length > 0) & (length < size))
    if len(short):
        whole = [W.windows(part.codes[part.first[t]:part.first[t + 1]], int(length[t]))[0] for t in short]
        codes = np.insert(codes, np.cumsum(counts)[short], whole)
        counts[short] = 1
    return codes, np.concatenate([[0], np.cumsum(counts)])


def minhash(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of consecutive non-empty sets: sets x ``HASHES``."""
    folded = (codes ^ (codes >> np.uint64(32))).astype(np.uint32)
    out = np.empty((len(first) - 1, HASHES), np.uint32)
    for k in range(HASHES):
        value = (folded ^ _FLIP[k]) * _FACTOR[k]
        out[:, k] = np.minimum.reduceat(value ^ (value >> np.uint32(15)), first[:-1])
    return out


def fewest_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For each number of compared MinHash values, the matches below which a
    pair is dropped: with a uniform prior, the similarity given ``m`` matches
    of ``n`` is Beta(m + 1, n - m + 1) distributed."""
    out = np.zeros(HASHES + 1, np.int64)
    for n in range(1, HASHES + 1):
        # P(similarity >= threshold) = P(Binomial(n + 1, threshold) <= m)
        mass = np.cumsum([comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i) for i in range(n + 1)])
        out[n] = int(np.searchsorted(mass, tolerance))
    return out


def _signatures():
    @F.arrow_udf("array<long>")
    def bands(text: pa.Array) -> pa.Array:
        """One code per band; null for a text without words."""
        rows: list = []
        for part in W.words_of(text):
            codes, first = shingles(part)
            full = np.flatnonzero(np.diff(first))
            own: list = [None] * part.texts
            if len(full):
                values = minhash(codes, np.append(first[:-1][full], first[-1])).astype(np.uint64)
                grouped = values.reshape(len(full), HASHES // ROWS, ROWS)
                code = np.arange(HASHES // ROWS, dtype=np.uint64) + np.uint64(1)
                for i in range(ROWS):
                    code = W.mix(code ^ grouped[:, :, i] * np.uint64(0x9E3779B97F4A7C15))
                for t, row in zip(full, code.view(np.int64)):
                    own[t] = row
            rows += own
        return pa.array(rows, pa.list_(pa.int64()))

    return bands


def _shingle_sets():
    @F.arrow_udf("binary")
    def sets(text: pa.Array) -> pa.Array:
        """Sorted distinct n-gram codes, 8 bytes each."""
        rows = []
        for part in W.words_of(text):
            codes, first = shingles(part)
            rows += [np.unique(codes[a:b]).tobytes() for a, b in zip(first, first[1:])]
        return pa.array(rows, pa.binary())

    return sets


def similar_pairs(sets: list[np.ndarray], open_: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs marked in the symmetric matrix ``open_`` are similar: first
    by MinHash values with early pruning, then exactly."""
    least = fewest_matches(threshold, TOLERANCE)
    values = minhash(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    left, right = np.nonzero(np.triu(open_, 1))
    matches = np.zeros(len(left), np.int64)
    for n in range(0, HASHES, STEP):
        matches += (values[left, n:n + STEP] == values[right, n:n + STEP]).sum(1)
        kept = matches >= least[n + STEP]
        left, right, matches = left[kept], right[kept], matches[kept]
    out = np.zeros_like(open_)
    if not len(left):
        return out
    used = np.unique(np.concatenate([left, right]))
    place = np.zeros(len(sets), np.int64)
    place[used] = np.arange(len(used))
    sizes = np.array([len(sets[i]) for i in used], np.int64)
    codes, feature, count = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(used)), sizes)
    shared = count[feature] > 1
    number = np.cumsum(count > 1) - 1
    owner, feature = owner[shared], number[feature[shared]]
    order = np.argsort(feature, kind="stable")
    owner, feature = owner[order], feature[order]
    common = np.zeros((len(used), len(used)), np.float32)
    for start in range(0, int(feature[-1]) + 1 if len(feature) else 0, FEATURES):
        a, b = np.searchsorted(feature, [start, start + FEATURES])
        has = np.zeros((len(used), FEATURES), np.float32)
        has[owner[a:b], feature[a:b] - start] = 1
        common += has @ has.T
    met = common[place[left], place[right]].astype(np.float64)
    similar = met >= threshold * (sizes[place[left]] + sizes[place[right]] - met)
    out[left[similar], right[similar]] = out[right[similar], left[similar]] = True
    return out


def _compare(threshold: float):
    """Arrow function over rows sorted by group block: links of each block."""

    def links_of(rows: dict) -> pa.RecordBatch | None:
        ids, side = np.array(rows["id"]), np.array(rows["side"])
        group = rows["group"][0]
        # Only pairs whose first common group is this one.
        earlier = [frozenset(g for g in own if g < group) for own in rows["groups"]]
        open_ = ids[:, None] != ids[None, :]
        if rows["crossing"][0]:
            open_ &= side[:, None] != side[None, :]
        by_group: dict[int, list[int]] = {}
        for i, own in enumerate(earlier):
            for g in own:
                by_group.setdefault(g, []).append(i)
        for members in by_group.values():
            if len(members) > 1:
                open_[np.ix_(members, members)] = False
        if not open_.any():
            return None
        similar = similar_pairs([np.frombuffer(s, np.uint64) for s in rows["codes"]], open_, threshold)
        linked = np.flatnonzero(similar.any(1))
        if not len(linked):
            return None
        label, before = ids.copy(), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(similar, label[None, :], np.iinfo(np.int64).max).min(1))
        count = similar @ np.array(rows["copies"], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(label[linked]), pa.array(count[linked])], ["a", "b", "links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, key = None, None
        for batch in batches:
            for row in batch.to_pylist():
                own = (row["group"], row["block"])
                if own != key:
                    found = links_of(waiting) if waiting and len(waiting["id"]) > 1 else None
                    if found is not None:
                        yield found
                    waiting, key = {name: [] for name in row}, own
                for name, value in row.items():
                    waiting[name].append(value)
        found = links_of(waiting) if waiting and len(waiting["id"]) > 1 else None
        if found is not None:
            yield found

    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Class and number of links of every row of ``docs``.

    Returns the id, ``class_id`` and ``n_links``.  Two texts are linked if
    their sets of five-word n-grams have a Jaccard similarity of ``threshold``
    or more; equal texts are.  A class holds all texts connected by links and
    is named after its smallest id; ``n_links`` counts the other rows linked to
    the row.

    Null texts and texts without words are alone.  Rows that repeat an id are
    one document with several texts and get one class.  Rows without an id get
    the class of an equal text, or none.
    """
    told = stage(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).select(
        "id", F.unhex(F.md5("text")).alias("key"), _signatures()("text").alias("bands")), "signatures")
    texts = told.where("bands is not null").groupBy("key").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
    texts = stage(texts, "texts")

    # Groups: bands with several texts; the same texts in other bands are the same group.
    banded = texts.where("first_id is not null").select(
        F.col("first_id").alias("id"), "copies", F.explode("bands").alias("band"))
    gathered = banded.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    group = F.struct(F.xxhash64("n", "x", "y").alias("group"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = banded.join(gathered.where("n > 1").select("band", group.alias("g")), "band").groupBy("id").agg(
        F.any_value("copies").alias("copies"), F.collect_set("g").alias("g"))  # one entry per band at most

    # Every text goes to the blocks of its groups, as a row or as a column of the pairs.
    compared = members.join(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id")
    own = F.pmod(F.xxhash64("id"), F.col("one.blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("one.blocks") - 1))
    blocks = (compared.select("id", "copies", F.transform("g", lambda g: g["group"]).alias("groups"), "g",
                              _shingle_sets()("text").alias("codes"))
              .where(F.length("codes") > 0)
              .withColumn("one", F.explode("g")).drop("g")
              .withColumn("own", own.cast("int")).withColumn("other", other)
              .select("id", "copies", "groups", "codes", F.col("one.group").alias("group"),
                      (F.least("own", "other") * F.col("one.blocks") + F.greatest("own", "other")).alias("block"),
                      (F.col("own") <= F.col("other")).alias("side"), (F.col("own") != F.col("other")).alias("crossing")))
    # A block's own texts also meet each other once, in the block of equal numbers.
    links = stage(blocks.repartition("group", "block").sortWithinPartitions("group", "block")
                  .mapInArrow(_compare(threshold), "a long, b long, links long"), "links")

    classes = connected_components(links)
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    known = texts.join(classes, texts.first_id == classes.id, "left").drop("id").join(
        counts, F.col("first_id") == counts.id, "left").select(
        "key", F.coalesce("component", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return told.select("id", "key", F.col("bands").isNotNull().alias("worded")).join(known, "key", "left").select(
        F.col("id").alias(id_col), F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of texts, the one with the smallest id, columns
    unchanged.  Different texts that share an id are compared like any others.
    Rows without an id cannot be told apart and all stay."""
    numbered = docs.where(F.col(id_col).isNotNull()).select(
        F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("number"), F.col(id_col).alias("id"),
        F.col(text_col).alias("text"))
    classes = near_duplicates(numbered, "number", "text").select("number", "class_id").distinct()
    first = numbered.select("number", "id").join(classes, "number").groupBy("class_id").agg(
        F.min(F.struct("id", "number"))["number"].alias("number")).select("number")
    kept = numbered.select("number", "row").join(first, "number", "left_semi").dropDuplicates(["number"]).select("row.*")
    return kept.union(docs.where(F.col(id_col).isNull()))
