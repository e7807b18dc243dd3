"""Hard negatives for contrastive training: vectors of another label that score
nearly as high as an anchor's positives, yet clearly lower.

The vectors are stored as Parquet in the order of a Hilbert curve, in blocks of
neighbouring rows, with the smallest and largest value of every dimension of a
block in a zone map.  The products of an anchor's components with these ranges
add up to a range for all scores of the block.  An anchor reads only the blocks
whose range meets what it looks for: first scores above its ``positives``-th best
so far, then scores inside the windows below its positives.

All scores are whole numbers, so bounds and ties are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waterbalance.session import stage

QUANTUM = 256           # steps of a component per unit
POSITIVES = 5           # of an anchor
NEGATIVES = 3           # of an anchor and positive
WINDOW = (50, 95)       # score of a negative, in percent of the positive's
BLOCK_BITS = 12         # a block holds 4096 rows at most
ZONES = 4096            # blocks whose zone maps one task holds
ANCHORS = 100_000       # that one task looks up in a block
AT_ONCE = 500           # of them scored together
CURVE = 8               # dimensions that the curve runs through
CURVE_BITS = 4          # of each
SAMPLE = 10_000         # vectors, about, that choose these dimensions and cut them
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")
ALWAYS, NEVER = np.iinfo(np.int64).max, np.iinfo(np.int64).min


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of grid cells (rows x dimensions, ``bits``
    each): reflections and swaps are undone from the top bit down, then the bits
    are Gray-decoded and interleaved."""
    axes = [axis.copy() for axis in cells.astype(np.int64).T]
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for i, axis in enumerate(axes):
            reflect = (axis >> bit & 1).astype(bool)
            swapped = np.where(reflect, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(reflect, lower, swapped)
            if i:
                axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ flip) >> bit & 1
    return place


def score_range(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each anchor in each block: a positive
    component meets its bound at the same end, a negative one at the other."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def foremost(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest allowed scores, ties to the
    first column."""
    columns = scores.shape[1]
    order = np.where(allowed, scores * columns + np.arange(columns - 1, -1, -1), NEVER)
    k = min(k, columns)
    best = np.argpartition(order, columns - k, axis=1)[:, columns - k:]
    there = np.take_along_axis(allowed, best, axis=1)
    return np.nonzero(there)[0], best[there]


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of whole numbers as floating point, which multiplies faster and is
    exact for sums below 2**53."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _meet(held: DataFrame, asked: DataFrame, answer: Callable[[pa.StructArray, pa.StructArray], pa.RecordBatch],
          schema: str) -> DataFrame:
    """Call ``answer`` with the rows of ``held`` and of ``asked`` that share a
    ``key``, some of the latter at a time."""

    def rows(df: DataFrame, name: str, asks: bool) -> DataFrame:
        return df.select("key", F.lit(asks).alias("asks"), F.struct(*[c for c in df.columns if c != "key"]).alias(name))

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting = None, []
        for batch in batches:
            keys, asks = (batch[name].to_numpy(zero_copy_only=False) for name in ("key", "asks"))
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if keys[a] != key:
                    key, waiting = keys[a], []
                if not asks[a]:
                    waiting.append(batch["held"].slice(a, b - a))
                elif waiting:
                    waiting = [pa.concat_arrays(waiting)]
                    for start in range(a, b, AT_ONCE):
                        yield answer(waiting[0], batch["asked"].slice(start, min(AT_ONCE, b - start)))

    together = rows(held, "held", False).unionByName(rows(asked, "asked", True), allowMissingColumns=True)
    return together.repartition("key").sortWithinPartitions("key", "asks").mapInArrow(answers, schema)


def _columns(rows: pa.StructArray, *names: str) -> list[np.ndarray]:
    return [rows.field(name).to_numpy(zero_copy_only=False) for name in names]


def _zone(block: pa.Table) -> pa.Table:
    vectors = _matrix(block["vector"].combine_chunks()).astype(np.int64)
    label = block["label"].to_numpy()
    return pa.table({"block": [block["block"][0]], "low": [vectors.min(0)], "high": [vectors.max(0)],
                     "first_label": [label.min()], "last_label": [label.max()]})


class VectorBlocks:
    """Vectors (``row, id, label, vector``) in blocks along a Hilbert curve."""

    def __init__(self, vectors: DataFrame, rows: int):
        chosen = vectors.where(F.pmod("row", F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / rows))
        sample = chosen.select("vector").toArrow()["vector"].combine_chunks()
        points = _matrix(sample) if len(sample) else np.zeros((1, 1))
        widest = np.argsort(-points.var(0), kind="stable")[:CURVE]
        cuts = np.quantile(points[:, widest], np.arange(1, 1 << CURVE_BITS) / (1 << CURVE_BITS), axis=0).T

        @F.arrow_udf("long")
        def place(vector: pa.Array) -> pa.Array:
            own = _matrix(vector)[:, widest].T
            return pa.array(hilbert(np.stack([np.searchsorted(c, x) for c, x in zip(cuts, own)], 1), CURVE_BITS))

        # Numbers start anew, at a multiple of the block size, in every partition.
        number = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
        ordered = vectors.withColumn("place", place("vector")).repartitionByRange("place", "row").sortWithinPartitions(
            "place", "row")
        self.rows = stage(ordered.withColumn("block", number).drop("place"), "vector_blocks")
        self.zones = stage(self.rows.groupBy("block").applyInArrow(
            _zone, "block long, low array<long>, high array<long>, first_label long, last_label long"), "zone_maps")

    def blocks_for(self, asked: DataFrame) -> DataFrame:
        """The blocks that each row of ``asked`` must read, as ``row, block``:
        those that may hold a score from ``low`` to ``high`` and a label that is
        the row's own, if ``same`` is true, or another."""
        pages = -(-self.zones.count() // ZONES)

        def choose(zones: pa.StructArray, asked: pa.StructArray) -> pa.RecordBatch:
            block, first, last = _columns(zones, "block", "first_label", "last_label")
            row, label, same, low, high = (x[:, None] for x in _columns(asked, "row", "label", "same", "low", "high"))
            lowest, highest = score_range(*(_matrix(x) for x in (asked.field("vector"), zones.field("low"), zones.field("high"))))
            labelled = np.where(same, (first <= label) & (label <= last), (first != label) | (last != label))
            who, where = np.nonzero(labelled & (highest >= low) & (lowest <= high))
            return pa.RecordBatch.from_arrays([pa.array(row[who, 0]), pa.array(block[where])], ["row", "block"])

        every_page = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long")))
        return _meet(self.zones.withColumn("key", F.pmod("block", F.lit(pages)).cast("long")),
                     asked.withColumn("key", every_page), choose, "row long, block long")

    def best(self, asked: DataFrame, k: int) -> DataFrame:
        """The ``k`` best rows in each ``block`` that a row of ``asked`` names, as
        ``row, lack, id``; ``lack`` is the negated score.  A block that many rows
        ask for is copied, for some of them each."""

        def find(block: pa.StructArray, asked: pa.StructArray) -> pa.RecordBatch:
            ids, labels = _columns(block, "id", "label")
            order = np.argsort(ids, kind="stable")
            ids, labels = ids[order], labels[order]
            row, own, label, same, low, high = (
                x[:, None] for x in _columns(asked, "row", "id", "label", "same", "low", "high"))
            scores = (_matrix(asked.field("vector")) @ _matrix(block.field("vector"))[order].T).astype(np.int64)
            allowed = ((labels == label) == same) & (ids != own) & (scores >= low) & (scores <= high)
            who, where = foremost(scores, allowed, k)
            return pa.RecordBatch.from_arrays(
                [pa.array(row[who, 0]), pa.array(-scores[who, where]), pa.array(ids[where])], ["row", "lack", "id"])

        copies = -(-asked.count() // (ANCHORS * self.zones.count()))
        held = self.rows.join(asked.select("block").distinct(), "block", "left_semi").select(
            "id", "label", "vector", "block", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
        return _meet(held.withColumn("key", F.col("block") * copies + F.col("copy")).drop("copy", "block"),
                     asked.withColumn("key", F.col("block") * copies + F.pmod("row", F.lit(copies))).drop("block"),
                     find, "row long, lack long, id long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each row, with their ``rank`` from 1."""
    order = Window.partitionBy("row").orderBy("lack", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Hard negatives of every row where ``is_anchor`` holds.

    Components are rounded down to steps of 1/256, which makes a score, the inner
    product with the anchor, a whole number.  An anchor's positives are the five
    other rows of its label that score highest; for each of them, the three
    highest rows of another label that score from 50 to 95 percent of the
    positive are returned as ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``: fewer if there are no more, ties to the
    smaller id.

    Rows without id, label or vector, with a null, NaN or infinite component or
    with another number of components than most take no part.  Repeated rows
    count once, and rows that share an anchor's id are never its positives or
    negatives.  Labels are whole numbers.
    """
    numbers = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * QUANTUM))
    usable = vectors.where(
        F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(
            vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), numbers.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).take(1)
    if not widths:
        return vectors.sparkSession.createDataFrame([], RESULT)
    usable = usable.where(F.size("vector") == widths[0]["width"]).withColumn(
        "row", F.xxhash64("id", "label", "vector")).dropDuplicates(["row"])
    blocks = VectorBlocks(usable, widths[0]["count"])
    anchors = blocks.rows.where("is_anchor").drop("is_anchor").withColumn("same", F.lit(True))

    # An anchor's own block shows how good the others must be.
    near = stage(_ranked(blocks.best(anchors.withColumn("low", F.lit(NEVER)).withColumn("high", F.lit(ALWAYS)), POSITIVES),
                         POSITIVES), "near_positives")
    bound = near.where(F.col("rank") == POSITIVES).select("row", (-F.col("lack")).alias("low"))
    bounded = anchors.join(bound, "row", "left").withColumn("low", F.coalesce("low", F.lit(NEVER))).withColumn(
        "high", F.lit(ALWAYS))
    elsewhere = stage(blocks.blocks_for(bounded.drop("block")).join(
        bounded.withColumnRenamed("block", "home"), "row").where("block <> home").drop("home"), "positive_blocks")
    positives = _ranked(near.drop("rank").union(blocks.best(elsewhere, POSITIVES)), POSITIVES)

    score = -F.col("lack")
    windows = stage(positives.select("row", F.col("id").alias("positive_id"), score.alias("positive_score")).join(
        anchors.select("row", "id", "label", "vector"), "row").select(
        F.xxhash64("row", "positive_id", "positive_score").alias("row"), "id", "label", "vector", "positive_id", "positive_score",
        F.lit(False).alias("same"), *[f(F.col("positive_score") * percent / 100).alias(name) for f, percent, name in
                                      ((F.ceil, WINDOW[0], "low"), (F.floor, WINDOW[1], "high"))]), "windows")
    asked = windows.drop("positive_id", "positive_score")
    within = stage(blocks.blocks_for(asked).join(asked, "row"), "negative_blocks")
    negatives = _ranked(blocks.best(within, NEGATIVES), NEGATIVES).withColumnRenamed("id", "negative_id")
    return negatives.join(windows.select("row", "id", "positive_id", "positive_score"), "row").select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", score.alias("negative_score"))
