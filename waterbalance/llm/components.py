"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterbalance.session import stage


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: link the neighbours of every node (its larger ones, or
    its smaller ones and itself) to the smallest node around it."""
    if larger_only:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = around.join(smallest, "a")
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (long columns ``a`` and ``b``) as
    ``id`` and ``component``, the smallest id in it.

    Alternating star steps turn each component into a star around its smallest
    node in a number of rounds that grows with the logarithm of its size; each
    round's links are written to the shared folder.  Self-links and links with
    a null end are ignored.
    """
    links = stage(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        links = stage(_towards_smallest(_towards_smallest(links, True), False), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("a").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
