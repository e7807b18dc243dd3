"""Hard negatives against a full search, on vectors made up here."""

from itertools import product
from math import floor

import numpy as np
from pyspark.sql import functions as F

from waterbalance.llm import hard_negatives
from waterbalance.llm.hard_negatives import hilbert, score_range

SCHEMA = "vec_id long, embedding array<float>, label int, row string, block int"


def expected(rows):
    """The operator's rows by scoring every vector with every anchor."""
    usable = sorted({(i, label, tuple(floor(256 * float(np.float32(x))) for x in vector)) for i, vector, label, *_ in rows
                     if i is not None and vector is not None and label is not None
                     and all(x is not None and np.isfinite(x) for x in vector)})
    out = []
    for anchor, label, vector in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other in usable if i != anchor)
        for lack, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -50 * lack <= -100 * s[0] <= -95 * lack]
            out += [(anchor, positive, rank, i, -lack, -own) for rank, (own, i, _) in enumerate(inside[:3], 1)]
    return sorted(out)


def found(spark, rows):
    return sorted(map(tuple, hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()))


def clustered(count, seed=0):
    """Vectors around eight centres, labelled by centre with some mistakes."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, 12))
    kind = rng.integers(0, 8, count)
    points = centres[kind] + rng.normal(scale=0.2, size=(count, 12))
    wrong = rng.random(count) < 0.2
    return [(i, points[i].tolist(), int((kind[i] + wrong[i]) % 8), "x", 1) for i in range(count)]


def test_full_search_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", 4)
    monkeypatch.setattr(hard_negatives, "ZONES", 3)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rows = clustered(400)
    ties = [(1000 + i, rows[7][1], i % 3, "x", 1) for i in range(40)]  # equal vectors
    odd = [(2000, None, 1, "x", 1), (2005, [0.0] * 12, 2, "x", 1), (2010, [float("nan")] * 12, 1, "x", 1), (2015, [None] * 12, 1, "x", 1),
           (None, rows[3][1], 1, "x", 1), (2020, rows[3][1], None, "x", 1), (2025, [1.0], 1, "x", 1)]
    got = found(spark, rows + ties + rows[:30] + odd)
    assert got == expected(rows + ties + odd[:-1]) and got


def test_no_usable_rows(spark):
    assert found(spark, []) == found(spark, [(5, None, 1, "x", 1)]) == found(spark, [(5, [1.0, 2.0], 1, "x", 1)]) == []


def test_zone_maps_leave_blocks_out(spark, monkeypatch):
    """On clustered vectors an anchor reads a part of the blocks only."""
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", 4)
    vectors = spark.createDataFrame(clustered(2000), SCHEMA).select(
        F.col("vec_id").alias("row"), F.col("vec_id").alias("id"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x * 256)).alias("vector"))
    blocks = hard_negatives.VectorBlocks(vectors, 2000)
    asked = blocks.rows.where("id % 100 = 0").withColumn("same", F.lit(True)).withColumn(
        "low", F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x) * 9 / 10).withColumn("high", F.lit(2**62))
    read = blocks.blocks_for(asked.withColumn("low", F.col("low").cast("long"))).count()
    assert 20 <= read < 0.5 * 20 * blocks.zones.count()


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 3), (3, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        place = hilbert(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_score_range_holds_every_score():
    rng = np.random.default_rng(2)
    block, anchors = rng.integers(-50, 50, (30, 6)), rng.integers(-50, 50, (20, 6))
    low, high = score_range(anchors, block.min(0)[None], block.max(0)[None])
    scores = anchors @ block.T
    assert (low <= scores).all() and (scores <= high).all()
