"""Consumer groups and late address changes, on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from table_checks import data_dir
from tidelog.plans import corrections, groups
from tidelog.schemas import COMMIT_SCHEMA, RECORD_SCHEMA

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def _records(spark, rows):
    """Rows of (topic, offset, minute, key, value), all in partition 0."""
    return spark.createDataFrame([(t, 0, o, _at(m), k, v, None) for t, o, m, k, v in rows], RECORD_SCHEMA)


@pytest.mark.parametrize(
    "positions,status",
    [
        ([1, 2, 3, 4], "behind"),
        ([2, 2, 2, 2], "stalled"),
        ([3, 2, 3, 4], "rewound"),
        ([1, 12, 13, 14], "ok"),  # caught up a little once
        ([12, 13, 14, 15], "ok"),  # had read everything at its first commit
    ],
)
def test_health_of_a_group(spark, scratch, positions, status):
    # the log grows by two records a minute, the group commits every five minutes
    _records(spark, [("t", i, i // 2, None, "x") for i in range(40)]).write.parquet(f"{scratch}/records.parquet")
    commits = [("g", "t", 0, p, _at(5 * (i + 1)), None, None) for i, p in enumerate(positions)]
    spark.createDataFrame(commits, COMMIT_SCHEMA).write.parquet(f"{scratch}/commits.parquet")
    row = groups.group_health_report(spark, scratch).first()
    assert (row.current_lag, row.status) == (40 - positions[-1], status)


def test_group_reads_the_same_records_from_the_mirror(spark, scratch):
    base = data_dir("odd")
    positions = groups.write_mirror(spark, base, f"{scratch}/mirror").collect()
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    stored = spark.read.parquet(f"{base}/records.parquet").select(columns).distinct().collect()
    mirrored = spark.read.parquet(f"{scratch}/mirror/records").select(columns).collect()

    def from_offset(rows, topic, partition, start):
        own = sorted((r.offset, r.timestamp, r.key, r.value) for r in rows if (r.topic, r.partition) == (topic, partition))
        return [r[1:] for r in own if r[0] >= start]

    for p in positions:
        unread = from_offset(stored, p.topic, p.partition, p.committed_offset)
        assert from_offset(mirrored, p.topic, p.partition, p.mirror_offset) == unread
        assert len(unread) == p.unread
    assert spark.read.parquet(f"{scratch}/mirror/commits").count() == len(positions)


def test_late_address_changes(spark):
    addresses = _records(
        spark,
        [
            ("a", 0, 0, "k", "first"),
            ("a", 1, 100, "other", "x"),
            ("a", 2, 10, "k", "second"),  # arrives at minute 100
            ("a", 3, 110, "other", "x"),
            ("a", 4, 20, "k", None),  # arrives at minute 110
        ],
    )
    orders = _records(
        spark,
        [
            ("o", 0, 5, "k", "early"),
            ("o", 1, 15, "k", "before second came"),
            ("o", 2, 105, "k", "before the deletion came"),
            ("o", 3, 111, "k", "after all"),
            ("o", 4, 12, "k", "old order, stored last"),
        ],
    )
    found = corrections.misdirected_orders(orders, addresses).collect()
    assert {(r.offset, r.address_sent, r.address_due) for r in found} == {(1, "first", "second"), (2, "second", None)}


def test_punctual_addresses_need_no_correction(spark):
    addresses = _records(spark, [("a", i, 10 * i, "k", str(i)) for i in range(5)])
    orders = _records(spark, [("o", i, 7 * i, "k", "order") for i in range(8)])
    assert corrections.misdirected_orders(orders, addresses).count() == 0
