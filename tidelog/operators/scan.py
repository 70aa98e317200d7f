"""Ordered scans that stay parallel when one group holds much of the data.

A window partitioned by a log partition or a key sends that whole group to
one task. Each helper here splits the group's order into buckets (ranges of
the ordering that the caller chooses: offset ranges, time ranges), scans each
bucket in its own task, and stitches buckets together through a per-bucket
summary whose size is bounded by the number of buckets, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def prefix_aggregate(
    df: DataFrame,
    partition_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
    value: Column,
    how: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Running ``sum``/``max``/``min`` of ``value`` in ``order_by`` order per group.

    ``bucket`` must not decrease along ``order_by`` within a group (for
    example ``offset // 100000`` for offset order). With ``inclusive=False``
    the current row is left out. A sum over no rows is 0; a max or min over no
    rows is null.
    """
    agg = _AGGS[how]
    pb = list(partition_by)
    d = df.withColumn("_pb", bucket).withColumn("_pv", value)
    totals = d.groupBy(*pb, "_pb").agg(agg("_pv").alias("_tot"))
    earlier = Window.partitionBy(*pb).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(*pb, "_pb", agg("_tot").over(earlier).alias("_base"))
    upto = 0 if inclusive else -1
    inside = Window.partitionBy(*pb, "_pb").orderBy(*_cols(order_by)).rowsBetween(
        Window.unboundedPreceding, upto
    )
    scanned = d.withColumn("_win", agg("_pv").over(inside)).join(base, [*pb, "_pb"], "left")
    if how == "sum":
        result = F.coalesce(F.col("_base"), F.lit(0)) + F.coalesce(F.col("_win"), F.lit(0))
    elif how == "max":
        result = F.greatest(F.col("_base"), F.col("_win"))
    else:
        result = F.least(F.col("_base"), F.col("_win"))
    return scanned.withColumn(out, result).drop("_pb", "_pv", "_win", "_base")


def neighbor(
    df: DataFrame,
    partition_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value: Column,
    out: str,
    direction: str = "next",
) -> DataFrame:
    """``value`` of the next (or previous) row in ``order_by`` order per group.

    ``order_by`` must be a total order within a group and ``bucket`` must not
    decrease along it. The first (or last) row of a group gets null.
    """
    pb = list(partition_by)
    order = list(order_by)
    d = df.withColumn("_pb", bucket).withColumn("_pv", value)
    key = F.struct(*[F.col(c) for c in order], F.col("_pv").alias("_pv"))
    if direction == "next":
        edge = d.groupBy(*pb, "_pb").agg(F.min(key).alias("_edge"))
        across = F.lead("_edge").over(Window.partitionBy(*pb).orderBy("_pb"))
        inside_w = Window.partitionBy(*pb, "_pb").orderBy(*order)
        inside = F.lead(F.struct(F.col("_pv").alias("v")), 1).over(inside_w)
    elif direction == "prev":
        edge = d.groupBy(*pb, "_pb").agg(F.max(key).alias("_edge"))
        across = F.lag("_edge").over(Window.partitionBy(*pb).orderBy("_pb"))
        inside_w = Window.partitionBy(*pb, "_pb").orderBy(*order)
        inside = F.lag(F.struct(F.col("_pv").alias("v")), 1).over(inside_w)
    else:
        raise ValueError("direction must be 'next' or 'prev'")
    links = edge.select(*pb, "_pb", across["_pv"].alias("_across"))
    scanned = d.withColumn("_in", inside).join(links, [*pb, "_pb"], "left")
    result = F.when(F.col("_in").isNotNull(), F.col("_in.v")).otherwise(F.col("_across"))
    return scanned.withColumn(out, result).drop("_pb", "_pv", "_in", "_across")


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
    out: str,
) -> DataFrame:
    """0-based position of each row in ``order_by`` order within its group."""
    return prefix_aggregate(
        df, partition_by, bucket, order_by, F.lit(1).cast("long"), "sum", out, inclusive=False
    )
