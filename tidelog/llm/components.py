"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidelog.session import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``m``, the least v of each u."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the least node of its component) for
    every node that an edge of ``edges`` (u, v) joins to a smaller one.

    Alternating star contraction: each node's neighbours are linked to the
    least of them, first the larger ones, then the smaller ones, until every
    component is a star. It takes a number of rounds that grows with the
    logarithm of the longest path; only two totals reach the driver. The
    edges of each round are saved, so a lost executor costs one round at most.
    """
    edges = materialize(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        small = _with_least(large)
        edges = materialize(
            small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .distinct()
        )
