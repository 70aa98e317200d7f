"""Turning a keyed changelog into a table: latest values, snapshots, history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.timeutil import MICROS_PER_HOUR, micros
from tidelog.operators.scan import neighbor


def latest_by_key(changelog: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    """The current record of every key of a changelog.

    Within a log partition the highest offset is the key's newest record;
    across partitions (after a change of partition count a key can span
    several) the newest timestamp wins, ties to the higher partition. A null
    value is a tombstone and removes the key, unless ``keep_tombstones``.

    Both steps are maximum aggregates, so exact copies change nothing and no
    deduplication pass is needed; partial aggregation before each shuffle
    keeps a hot key cheap.
    """
    per_partition = (
        changelog.where(F.col("key").isNotNull())
        .groupBy("key", "partition")
        .agg(F.max(F.struct("offset", "timestamp", "value")).alias("c"))
    )
    winner = per_partition.groupBy("key").agg(
        F.max(
            F.struct(
                F.col("c.timestamp").alias("timestamp"),
                F.col("partition"),
                F.col("c.offset").alias("offset"),
                F.col("c.value").alias("value"),
            )
        ).alias("w")
    )
    out = winner.select(
        "key",
        F.col("w.value").alias("value"),
        F.col("w.partition").alias("partition"),
        F.col("w.offset").alias("offset"),
        F.col("w.timestamp").alias("timestamp"),
    )
    return out if keep_tombstones else out.where(F.col("value").isNotNull())


def table_as_of(changelog: DataFrame, as_of: Column) -> DataFrame:
    """The table as it stood at ``as_of``: per key, the record with the
    greatest (timestamp, offset, partition) at or before that time, tombstoned
    keys left out."""
    latest = (
        changelog.where(F.col("key").isNotNull() & (F.col("timestamp") <= as_of))
        .groupBy("key")
        .agg(F.max(F.struct("timestamp", "offset", "partition", "value")).alias("w"))
    )
    return latest.where(F.col("w.value").isNotNull()).select(
        "key",
        F.col("w.value").alias("value"),
        F.col("w.timestamp").alias("timestamp"),
        F.col("w.partition").alias("partition"),
        F.col("w.offset").alias("offset"),
    )


def validity_history(changelog: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Each value of each key with the period it was current.

    A key's records are ordered by (timestamp, offset, partition); a value is
    valid from its record's timestamp until the key's next record (null if
    there is none). A tombstone ends the previous value and gives no row.
    Copies must be removed beforehand. The next-record lookup runs per key and
    time bucket, so a busy key is spread over many tasks.
    """
    keyed = changelog.where(F.col("key").isNotNull()).withColumn("_us", micros("timestamp"))
    linked = neighbor(
        keyed,
        ["key"],
        F.floor(F.col("_us") / F.lit(bucket_micros)).cast("long"),
        ["_us", "offset", "partition"],
        F.col("timestamp"),
        "valid_to",
        direction="next",
    )
    return linked.where(F.col("value").isNotNull()).select(
        "key",
        "value",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def compact(log: DataFrame) -> DataFrame:
    """Log compaction: the highest-offset record of every key in each partition.

    Records with a null key are dropped; a tombstone survives as its key's
    last record. Offsets are unchanged, so compacting twice changes nothing.
    """
    latest = (
        log.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max(F.struct("offset", "value", "timestamp")).alias("w"))
    )
    return latest.select(
        "topic",
        "partition",
        F.col("w.offset").alias("offset"),
        "key",
        F.col("w.value").alias("value"),
        F.col("w.timestamp").alias("timestamp"),
    )

