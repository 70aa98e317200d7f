"""Offsets, positions and commits: where each partition and group stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PARTITION = ["topic", "partition"]
GROUP_PARTITION = ["group_id", "topic", "partition"]
COMMIT_IDENTITY = ["group_id", "topic", "partition", "commit_ts", "committed_offset"]
# Offset ranges scanned in one task by the ordered per-partition scans.
OFFSET_BUCKET = 1 << 14


def offset_bucket(offset: Column | str = "offset", size: int = OFFSET_BUCKET) -> Column:
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(o / F.lit(size)).cast("long")


def partition_bounds(records: DataFrame) -> DataFrame:
    """First offset, end offset (last + 1) and distinct stored offsets per
    partition. Copies of one offset count once."""
    return records.groupBy(*PARTITION).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct("offset").alias("records"),
    )


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Commits with exact repeats removed."""
    return commits.select(*COMMIT_IDENTITY).distinct()


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's current position per partition: the committed offset of
    its latest commit (ties: the larger offset). A backward commit that is the
    latest counts as is."""
    latest = commits.groupBy(*GROUP_PARTITION).agg(
        F.max(F.struct("commit_ts", "committed_offset")).alias("c")
    )
    return latest.select(*GROUP_PARTITION, F.col("c.committed_offset").alias("committed_offset"))


def start_positions(
    records: DataFrame,
    commits: DataFrame,
    group_id: str,
    topics: list[str],
    reset: str = "earliest",
) -> DataFrame:
    """Where group ``group_id`` starts reading each partition of ``topics``.

    A committed position wins. Without one, ``reset`` decides: ``earliest``
    starts at the partition's first stored offset, ``latest`` at its end
    (nothing stored is read), and ``none`` fails the job.
    """
    if reset not in ("earliest", "latest", "none"):
        raise ValueError("reset must be 'earliest', 'latest' or 'none'")
    parts = records.where(F.col("topic").isin(topics)).groupBy(*PARTITION).agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end")
    )
    committed = latest_commits(
        commits.where((F.col("group_id") == group_id) & F.col("topic").isin(topics))
    ).drop("group_id")
    joined = parts.join(committed, PARTITION, "left")
    if reset == "earliest":
        fallback = F.col("_first")
    elif reset == "latest":
        fallback = F.col("_end")
    else:
        fallback = F.raise_error(
            F.concat(
                F.lit(f"group {group_id} has no committed position for "),
                F.col("topic"),
                F.lit("-"),
                F.col("partition").cast("string"),
                F.lit(" and its reset policy is none"),
            )
        ).cast("long")
    return joined.select(*PARTITION, F.coalesce(F.col("committed_offset"), fallback).alias("start_offset"))


def records_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset.

    ``starts`` has one row per partition, so it grows only with the number
    of partitions; the join lets adaptive execution broadcast it when small.
    """
    return records.join(starts, PARTITION, "inner").where(F.col("offset") >= F.col("start_offset")).drop(
        "start_offset"
    )


def offsets_below(
    offsets: DataFrame, points: DataFrame, identity: list[str], at: str, out: str
) -> DataFrame:
    """For each row of ``points``, how many distinct stored offsets of its
    partition lie below ``points[at]``.

    ``offsets`` holds (topic, partition, offset), copies allowed;
    ``identity`` names columns that identify a row of ``points`` (it must
    include topic and partition). Whole offset ranges are counted from
    per-range totals and a running sum over the ranges of a partition (one
    row per range, so bounded by offsets / range size). Inside its own range
    a point is sorted in among the stored offsets and a running count gives
    the offsets before it, so the cost is a sort, never points x offsets.
    """
    d = offsets.select(*PARTITION, "offset").distinct().withColumn("_ob", offset_bucket("offset"))
    p = points.withColumn("_ob", offset_bucket(at))
    ladder = (
        d.groupBy(*PARTITION, "_ob")
        .agg(F.count(F.lit(1)).alias("_n"))
        .unionByName(p.select(*PARTITION, "_ob").distinct().withColumn("_n", F.lit(0).cast("long")))
        .groupBy(*PARTITION, "_ob")
        .agg(F.sum("_n").alias("_n"))
    )
    earlier = Window.partitionBy(*PARTITION).orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)
    before = ladder.select(*PARTITION, "_ob", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_below"))

    others = [c for c in identity if c not in PARTITION]
    pid = F.struct(*[F.col(c) for c in others]) if others else F.lit(None)
    pid_type = p.select(pid.alias("x")).schema["x"].dataType
    # only ranges that hold a point need sorting
    near = d.join(p.select(*PARTITION, "_ob").distinct(), [*PARTITION, "_ob"], "left_semi")
    stream = near.select(
        *PARTITION, "_ob", F.col("offset").alias("_o"), F.lit(1).alias("_stored"), F.lit(None).cast(pid_type).alias("_pid")
    ).unionByName(
        p.select(*PARTITION, "_ob", F.col(at).alias("_o"), F.lit(0).alias("_stored"), pid.alias("_pid"))
    )
    upto = Window.partitionBy(*PARTITION, "_ob").orderBy("_o", "_stored").rowsBetween(Window.unboundedPreceding, 0)
    inside = (
        stream.withColumn("_inside", F.sum("_stored").over(upto))
        .where(F.col("_stored") == 0)
        .select(*PARTITION, *[F.col("_pid")[c].alias(c) for c in others], "_inside")
    )
    return (
        p.join(before, [*PARTITION, "_ob"], "left")
        .join(inside, identity, "left")
        .withColumn(out, (F.coalesce("_below", F.lit(0)) + F.coalesce("_inside", F.lit(0))).cast("long"))
        .drop("_ob", "_inside", "_below")
    )
