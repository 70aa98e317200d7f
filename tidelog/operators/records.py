"""Record-level operators: selection, copies, filters and routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.text import utf16_length

# A stored record is identified by where it sits in the log.
IDENTITY = ["topic", "partition", "offset"]
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def select_topics(records: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Records of the named topics (exact names); the filter reaches the scan."""
    if isinstance(topics, str):
        topics = [topics]
    return records.where(F.col("topic").isin(list(topics)))


def distinct_records(records: DataFrame, *columns: str | Column, together: Sequence[str] = IDENTITY) -> DataFrame:
    """One row per stored record (topic, partition, offset).

    The copier delivers at least once, so a record can be stored twice as an
    exact copy. Only the identity and ``columns`` travel through the shuffle:
    pass derived values (lengths, days) instead of whole payloads where a job
    does not need them. Hashing on the full identity spreads the work evenly
    whatever the key distribution. A job that goes on with neighbours in the
    log can name coarser columns as ``together``: rows with equal ones get into
    the same task, and it sorts them by their place in the log.

    Copies are equal in every column, so they are neighbours once a task has
    sorted its share; a row equal to the one before it is dropped. They are
    few, so nothing is gained by looking for them before the shuffle, where a
    hash table would hold all that a task reads of the log. ``columns`` must
    be functions of the stored record.
    """
    cols = [F.col(c) for c in IDENTITY]
    names = set(IDENTITY)
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        name = c if isinstance(c, str) else None
        if name in names:
            continue
        cols.append(col)
        if name:
            names.add(name)
    rows = records.select(*cols).repartition(*together)
    # identity first: joins on it and tables stored by topic need no other sort
    rest = [f"`{c}`" for c in rows.columns if c not in IDENTITY]
    equal = Window.partitionBy(*IDENTITY, *rest).orderBy("offset")
    return rows.withColumn("_copy", F.lag(F.lit(True), 1, False).over(equal)).where(~F.col("_copy")).drop("_copy")


def redelivered_copies(records: DataFrame) -> DataFrame:
    """Identities stored more than once, with their number of copies."""
    return (
        records.groupBy(*IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def keep_longer_than(records: DataFrame, min_length: int = 5, column: str = "value") -> DataFrame:
    """Records whose ``column`` is longer than ``min_length`` UTF-16 code units.

    This is the length a JVM producer measures: a character above U+FFFF
    counts twice. Null values are dropped.
    """
    v = F.col(column)
    return records.where(v.isNotNull() & (utf16_length(v) > F.lit(min_length)))


def route_by_value(
    records: DataFrame,
    rules: Sequence[tuple[Column, str]],
    default: str | None,
    out: str = "target_topic",
) -> DataFrame:
    """Attach the output topic of the first rule whose predicate holds.

    Rows that match no rule get ``default``; with ``default=None`` they are
    dropped. Every row goes to at most one topic.
    """
    target = None
    for predicate, topic in rules:
        cond = F.coalesce(predicate, F.lit(False))
        target = F.when(cond, F.lit(topic)) if target is None else target.when(cond, F.lit(topic))
    if target is None:
        target = F.lit(default)
    elif default is not None:
        target = target.otherwise(F.lit(default))
    routed = records.withColumn(out, target)
    return routed if default is not None else routed.where(F.col(out).isNotNull())


def producer_retries(
    records: DataFrame, same_send: Sequence[str] = ("partition", "key", "value")
) -> DataFrame:
    """Records stored again by a producer retry, each pointed at its original.

    Records sharing ``same_send`` exactly are one send; the smallest offset is
    the original. Returns the repeats with their ``timestamp``, ``first_offset``
    and ``delay_ms``.
    """
    group = list(same_send)
    first = records.groupBy(*group).agg(
        F.min(F.struct("offset", "timestamp")).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    joined = records.join(first, group, "inner").where(F.col("offset") != F.col("_first.offset"))
    return joined.select(
        *group,
        "offset",
        "timestamp",
        F.col("_first.offset").alias("first_offset"),
        (
            F.floor((F.unix_micros("timestamp") - F.unix_micros(F.col("_first.timestamp"))) / 1000)
        ).cast("long").alias("delay_ms"),
    )
