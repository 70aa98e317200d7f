"""When a consumer group had processed a record, from the group's commits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.timeutil import micros
from tidelog.session import ship_package

#: Offsets of a partition that are looked up together, beside all its commits.
BLOCK = 1 << 20


def first_commit_past(times: np.ndarray, offsets: np.ndarray, commit_times: np.ndarray, committed: np.ndarray) -> np.ndarray:
    """For each record the place of the first commit at or after its time that
    lies beyond its offset, or the number of commits if there is none. Commits
    come in order of time; their offsets can fall, as after a reset.

    The maxima of 1, 2, 4 ... commits in a row let all records skip those that
    don't reach their offset in few steps."""
    count = len(committed)
    highest = [committed]
    while 2 << (len(highest) - 1) <= count:
        step = 1 << (len(highest) - 1)
        highest.append(np.maximum(highest[-1][:-step], highest[-1][step:]))
    place = np.searchsorted(commit_times, times)
    for level in reversed(range(len(highest))):
        inside = np.flatnonzero(place + (1 << level) <= count)
        skips = inside[highest[level][place[inside]] <= offsets[inside]]
        place[skips] += 1 << level
    return place


def _finish_block(records: pa.Table, commits: pa.Table) -> pa.Table:
    offsets, times = (records.column(c).to_numpy() for c in ("offset", "us"))
    found = []
    for group in commits.column("group_id").unique().to_pylist():
        own = commits.filter(pc.equal(commits.column("group_id"), group)).drop_null().sort_by("commit_us")
        at = own.column("commit_us").to_numpy()
        place = first_commit_past(times, offsets, at, own.column("committed_offset").to_numpy()) if len(at) else np.zeros(len(times), int)
        missing = place >= len(at)
        finished = pa.array(np.append(at, 0)[np.minimum(place, len(at))], pa.int64(), mask=missing)
        columns = [records.column(c) for c in ("topic", "partition", "offset", "us")]
        found.append(pa.table([pa.array([group] * len(times), pa.string()), *columns, finished], ["group_id", "topic", "partition", "offset", "us", "finished_us"]))
    return pa.concat_tables(found)


def finished_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """One row for each of ``records`` (topic, partition, offset, timestamp) and
    each group with a commit on its topic: ``group_id``, the record's place,
    its time ``us`` and ``finished_us``, in microseconds: the group's earliest
    commit, not before the record's time, beyond the record's offset. It is
    null while the record waits."""
    ship_package(records.sparkSession)
    block = F.floor(F.col("offset") / BLOCK).alias("block")
    rows = records.select("topic", "partition", "offset", micros("timestamp").alias("us"), block)
    groups = commits.select("group_id", "topic").distinct()
    known = commits.select("group_id", "topic", "partition", "committed_offset", micros("commit_ts").alias("commit_us")).distinct()
    blocks = rows.select("topic", "partition", "block").distinct()
    beside = blocks.join(groups, "topic").join(known, ["group_id", "topic", "partition"], "left")
    beside = beside.select(*(F.col(c).alias(f"of_{c}") for c in ("topic", "partition", "block")), "group_id", "committed_offset", "commit_us")
    read = rows.join(groups.select("topic").distinct(), "topic", "left_semi")
    return read.groupBy("topic", "partition", "block").cogroup(beside.groupBy("of_topic", "of_partition", "of_block")).applyInArrow(
        _finish_block, "group_id string, topic string, partition int, offset long, us long, finished_us long"
    )
