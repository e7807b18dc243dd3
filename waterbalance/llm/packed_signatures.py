"""Near duplicates joined into components, found with b-bit MinHash signatures.

Texts are compared by the Jaccard similarity of their sets of two-word
shingles.  Of every MinHash value only the lowest ``BITS`` bits are kept, packed
into a few 64-bit words.  Two such signatures agree in a slot when the minima
are equal, or by chance; counting the equal slots and taking out the chance
gives an estimate of the similarity that costs a few bit operations.

Bands of whole MinHash values name the buckets in which texts meet.  Only
components are wanted, so the texts of a bucket aren't all compared pair by pair:
each first meets the text that leads its buckets, and only texts that this
leaves outside are then compared with all others of the same leader, in blocks
that bound what a task holds.  Every link is confirmed on the whole shingle sets.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.llm import words as W
from waterbalance.llm.components import connected_components
from waterbalance.llm.near_duplicates import FEATURES, shingles
from waterbalance.session import stage

SHINGLE = 2         # words
PERCENT = 80        # Jaccard similarity, in percent, that links two texts
HASHES = 128        # MinHash values of a text
BITS = 2            # kept of each
ROWS = 5            # values in a band; a pair at the threshold shares none of the 25 bands once in 20,000
TOLERANCE = 1e-6    # chance that a pair at the threshold is estimated too low to be verified
PAIRS = 4_000_000   # of texts that one task compares at a time; larger groups are dealt over several
CODES = 4_000_000   # shingles on either side of such a block

BLANK_SEPARATED_LOWER = W.byte_table(bytes([0x20, *range(0x09, 0x0E)]), lower_ascii=True)
SLOTS = 64 // BITS
_EVEN_BITS = 0x5555555555555555

_rng = np.random.default_rng(23)
_FLIP = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTOR = _rng.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array):
    """The sorted distinct shingle codes of every text, some texts at a time."""
    for part in W.words_of(column, BLANK_SEPARATED_LOWER):
        codes, first = shingles(part, SHINGLE)
        yield [np.unique(codes[a:b]) for a, b in zip(first, first[1:])]


def set_number(codes: np.ndarray) -> int:
    """A 64-bit number for a whole set."""
    return int.from_bytes(blake2b(codes.tobytes(), digest_size=8).digest(), "little", signed=True)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets: sets x ``HASHES``."""
    first = np.cumsum([0, *map(len, sets[:-1])])
    codes = np.concatenate(sets)
    folded = (codes ^ (codes >> np.uint64(32))).astype(np.uint32)
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        value = folded ^ _FLIP[k]
        value *= _FACTOR[k]
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        value ^= value >> np.uint32(13)
        out[:, k] = np.minimum.reduceat(value, first)
    return out


def pack(values: np.ndarray) -> np.ndarray:
    """The low bits of each value, ``SLOTS`` of them in a 64-bit word."""
    low = (values & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(len(values), HASHES // SLOTS, SLOTS)
    return np.bitwise_or.reduce(low << (np.arange(SLOTS, dtype=np.uint64) * np.uint64(BITS)), axis=2).view(np.int64)


def band_codes(values: np.ndarray) -> np.ndarray:
    bands = HASHES // ROWS
    grouped = values[:, :bands * ROWS].astype(np.uint64).reshape(len(values), bands, ROWS)
    code = np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(ROWS):
        code = W.mix(code ^ grouped[:, :, i] * np.uint64(0x9E3779B97F4A7C15))
    return code.view(np.int64)


def _signatures():
    @F.arrow_udf("struct<n:long, node:long, bands:array<long>, low:array<long>>")
    def sign(text: pa.Array) -> pa.Array:
        """Size and number of the shingle set, its band codes and packed
        signature; a text without words has size 0 and no signature."""
        size, node, bands, low = [], [], [], []
        for sets in shingle_sets(text):
            size += map(len, sets)
            values = minima(full) if (full := [s for s in sets if len(s)]) else np.zeros((0, HASHES), np.uint32)
            signed = zip(map(set_number, full), band_codes(values), pack(values))
            for s in sets:
                own = next(signed) if len(s) else (None, None, None)
                node.append(own[0])
                bands.append(own[1])
                low.append(own[2])
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(bands, longs), pa.array(low, longs)],
            ["n", "node", "bands", "low"])

    return sign


def _numbered_sets():
    @F.arrow_udf("struct<node:long, codes:binary>")
    def sets_of(text: pa.Array) -> pa.Array:
        sets = [s for part in shingle_sets(text) for s in part]
        return pa.StructArray.from_arrays(
            [pa.array([set_number(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["node", "codes"])

    return sets_of


def _similar(percent: int):
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    return similar


def estimated_similarity(left: Column, right: Column) -> Column:
    """Similarity by two packed signatures: the share of equal slots, less the
    share that would be equal by chance."""
    def equal(i: int) -> Column:
        differing = left[i].bitwiseXOR(right[i])
        differing = differing.bitwiseOR(F.shiftrightunsigned(differing, 1)).bitwiseAND(F.lit(_EVEN_BITS))
        return SLOTS - F.bit_count(differing)

    chance = 2.0 ** -BITS
    share = reduce(Column.__add__, map(equal, range(HASHES // SLOTS))) / HASHES
    return (share - chance) / (1 - chance)


def lowest_estimate(similarity: float, tolerance: float = TOLERANCE) -> float:
    """The estimate that a pair of this similarity undercuts with a probability
    of at most ``tolerance``."""
    chance = 2.0 ** -BITS
    p = similarity + (1 - similarity) * chance
    mass = np.cumsum([comb(HASHES, i) * p**i * (1 - p)**(HASHES - i) for i in range(HASHES + 1)])
    return (int(np.searchsorted(mass, tolerance)) / HASHES - chance) / (1 - chance)


def _with_signatures(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(end), F.col("low").alias(f"low_{end}")), end)
    return pairs


def _sets_of(nodes: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The whole shingle sets of ``nodes``, among them some others."""
    wanted = texts.join(nodes.select("node").distinct(), "node", "left_semi")
    # A text is read again by one of its ids; other texts of that id do no harm.
    return stage(docs.join(wanted.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
                 .select(_numbered_sets()("text").alias("s")).select("s.*").dropDuplicates(["node"]), "sets")


def _verified(pairs: DataFrame, texts: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes ``a``, ``b`` whose whole sets are similar enough."""
    pairs = stage(pairs.select("a", "b"), "pairs")
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), texts, docs)
    # The end that many pairs share comes first, while rows are still small.
    for end in ("b", "a"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("codes").alias(f"codes_{end}")), end)
    return stage(pairs.where(_similar(percent)("codes_a", "codes_b")).select("a", "b"), "links")


def slot_estimates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``estimated_similarity`` of every left with every right signature (rows of words)."""
    equal = np.full((len(left), len(right)), HASHES, np.int16)
    for a, b in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        differing = a[:, None] ^ b
        differing |= differing >> np.uint64(1)
        equal -= np.bitwise_count(differing & np.uint64(_EVEN_BITS))
    chance = np.float32(2.0 ** -BITS)
    return (equal / np.float32(HASHES) - chance) / (1 - chance)


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many codes every left set shares with every right set."""
    codes = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    sides = []
    for sets in (left, right):
        own, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        met = np.isin(own, codes)
        place, owner = np.searchsorted(codes, own[met]), owner[met]
        order = np.argsort(place, kind="stable")
        sides.append((len(sets), owner[order], place[order]))
    for start in range(0, len(codes), FEATURES):
        has = []
        for n, owner, place in sides:
            a, b = np.searchsorted(place, [start, start + FEATURES])
            has.append(np.zeros((n, min(FEATURES, len(codes) - start)), np.float32))
            has[-1][owner[a:b], place[a:b] - start] = 1
        out += has[0] @ has[1].T
    return out


def _joined_components(percent: int, enough: float):
    """Arrow function over one block: the components that links between its
    rows and its columns join, each with the smallest one it reaches there."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def join(block: pa.Table) -> pa.Table:
        is_row = block["is_row"].to_numpy()
        label = block["component"].to_numpy()
        low = block["low"].combine_chunks().flatten().to_numpy().reshape(len(label), -1)
        rows, columns = np.flatnonzero(is_row), np.flatnonzero(~is_row)
        near = (slot_estimates(low[rows], low[columns]) >= enough) & (label[rows][:, None] != label[columns])
        kept_rows, kept_columns = near.any(1), near.any(0)
        rows, columns = rows[kept_rows], columns[kept_columns]
        if not len(rows):
            return schema.empty_table()
        left, right = ([np.frombuffer(block["codes"][int(i)].as_buffer(), np.uint64) for i in side] for side in (rows, columns))
        common = common_shingles(left, right).astype(np.int64)
        sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
        linked = near[np.ix_(kept_rows, kept_columns)] & (100 * common >= percent * (sizes - common))
        a, b, before = label[rows], label[columns], None
        none = np.iinfo(np.int64).max
        while before is None or (a != before).any():
            before = a
            b = np.minimum(b, np.where(linked, a[:, None], none).min(0))
            a = np.minimum(a, np.where(linked, b, none).min(1))
        own, reached = np.concatenate([label[rows], label[columns]]), np.concatenate([a, b])
        moved = own != reached
        return pa.table([own[moved], reached[moved]], schema=schema)

    return join


def _links_between(members: DataFrame, texts: DataFrame, docs: DataFrame, percent: int, enough: float) -> DataFrame:
    """Pairs of components that links join, between the texts of a group that
    are ``outside`` and all of the group (``leader, node, component, outside``).

    A group is a table with a row for each text outside and a column for each
    text.  It is cut into blocks of at most about ``PAIRS`` pairs, so that tasks
    share a large group and every pair is compared.
    """
    members = members.join(texts.select("node", "n", "low"), "node")
    side = max(1, int(PAIRS ** 0.5))

    def parts(size: Column) -> Column:
        return F.greatest(F.ceil(F.count(size) / side), F.ceil(F.sum(size) / CODES)).cast("int")

    cut = members.groupBy("leader").agg(parts(F.when(F.col("outside"), F.col("n"))).alias("rows"),
                                        parts(F.col("n")).alias("columns")).where("rows > 0")
    members = stage(members.join(cut, "leader"), "open_members")

    def cell(row: Column, column: Column, is_row: bool) -> Column:
        return F.struct(row.cast("int").alias("row"), column.cast("int").alias("column"), F.lit(is_row).alias("is_row"))

    def all_of(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    row, column = (F.pmod(F.xxhash64("node"), F.col(count)) for count in ("rows", "columns"))
    as_row = F.when(F.col("outside"), F.transform(all_of("columns"), lambda i: cell(row, i, True)))
    as_column = F.transform(all_of("rows"), lambda i: cell(i, column, False))
    cells = F.explode(F.concat(F.coalesce(as_row, F.array().cast("array<struct<row:int, column:int, is_row:boolean>>")), as_column))
    blocks = members.join(_sets_of(members, texts, docs), "node").select("leader", "component", "low", "codes", cells.alias("cell"))
    blocks = blocks.select("leader", "cell.*", "component", "low", "codes")
    return stage(blocks.groupBy("leader", "row", "column").applyInArrow(
        _joined_components(percent, enough), "a long, b long"), "links")


def duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """Component of every row of ``docs`` under near-duplicate links.

    Returns the id, ``n_shingles`` (distinct two-word shingles, A-Z in lower
    case; a single word counts as one), ``component_id``, the smallest id that
    links reach, and ``kept``, true where that is the row's own id.  Two texts
    are linked if their shingle sets have a Jaccard similarity of ``percent`` or
    more.

    Null texts and texts without words have no shingles and stay alone.  Rows
    that repeat an id are compared each by its own text.  Rows without an id
    take no part: they have no component and are kept.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stage(docs.select("id", _signatures()("text").alias("s")).select("id", "s.*"), "signatures")
    texts = stage(signed.where("id is not null and n > 0").groupBy("node").agg(
        F.min("id").alias("first_id"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands"),
        F.any_value("low").alias("low")), "texts")
    banded = texts.select("node", F.explode("bands").alias("code"))
    buckets = banded.groupBy("code").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(banded.join(buckets, "code"), "buckets")
    enough = lowest_estimate(percent / 100)

    # A text that others are copies of meets more texts than they do, so it leads its buckets.
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    led = shared.join(weight, "node").groupBy("code").agg(F.max(F.struct("weight", "node")).alias("leader"))
    shared = stage(shared.drop("n").join(led, "code"), "led_buckets")
    # Every text with the text that leads most of its buckets.
    estimate = estimated_similarity(F.col("low_a"), F.col("low_b"))
    first = shared.groupBy(F.col("node").alias("a"), "leader").agg(F.count("*").alias("n")).groupBy("a").agg(
        F.max(F.struct("n", "leader"))["leader"]["node"].alias("b")).where("a <> b")
    links = _verified(_with_signatures(first, texts).where(estimate >= enough), texts, docs, percent)
    known = stage(connected_components(links), "components")

    # Texts outside the component of a leader of theirs, with all others that it leads.
    # Texts that share a bucket share its leader.
    placed = shared.select("node", F.col("leader.node").alias("leader")).distinct()
    for node, label in (("node", "component"), ("leader", "leading")):
        placed = placed.join(known.select(F.col("id").alias(node), F.col("component").alias(label)), node, "left")
        placed = placed.withColumn(label, F.coalesce(label, node))
    members = stage(placed.select("leader", "node", "component", (F.col("component") != F.col("leading")).alias("outside")),
                    "members")
    more = _links_between(members, texts, docs, percent, enough)
    if not more.isEmpty():
        known = stage(connected_components(
            known.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)), "components")

    joined = texts.join(known.withColumnRenamed("id", "node"), "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = joined.join(smallest, "component").select("node", "component_id")
    return signed.select("id", "n", F.when(F.col("id").isNotNull(), F.col("node")).alias("node")).join(
        labels, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))
