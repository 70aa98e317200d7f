"""Streaming jobs: several micro-batches, restarts, and equality with the
batch jobs over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import duckdb
import pyarrow.compute as pc
import pytest

from brute_force import decode, split_lines
from table_checks import data_dir
from streaming_inputs import  split_table
from tidelog.plans import records
from tidelog.session import run_folder

SCALE = "sf0.01"


def _split_records(scratch: str, chunk_of, n: int, start: int = 0, stop: int | None = None) -> str:
    split_table(os.path.join(data_dir(SCALE), "records.parquet"), scratch, "records", chunk_of, n, start, stop)
    return scratch


def _chain_lines(base: str) -> dict[tuple[str, int], str]:
    rows = duckdb.connect().execute(
        f"SELECT path, modification_time, content FROM '{base}/landed_files.parquet' ORDER BY path, modification_time"
    ).fetchall()
    per = defaultdict(list)
    for p, m, c in rows:
        if not per[p] or per[p][-1][0] != m:
            per[p].append((m, bytes(c)))
    expected = {}
    for p, states in per.items():
        last = states[0][1]
        for _, c in states[1:]:
            if not c.startswith(last):
                break
            last = c
        text = decode(last)
        lines = split_lines(text)
        if text and not (text.endswith("\n") or text.endswith("\r")):
            lines = lines[:-1]
        for i, line in enumerate(lines, start=1):
            expected[(p, i)] = line
    return expected


def _at(day: int) -> dt.datetime:
    return dt.datetime(2025, 3, day)


def test_addresses_in_play_are_merged_in_one_pass(spark):
    """Those since the 10th, with copies once, and the newest older one of each customer."""
    from tidelog.streaming.dispatch import DispatchJoin

    schema = "key string, timestamp timestamp, partition int, offset long, value string, bucket int"
    stored = [("k", _at(1), 0, 1, "a", 0), ("k", _at(11), 0, 3, "c", 0), ("m", _at(2), 0, 9, None, 0), ("n", None, 0, 5, "x", 0)]
    new = [("k", _at(11), 0, 3, "c", 0), ("k", _at(3), 0, 2, "b", 0), ("k", _at(3), 1, 2, None, 0), ("k", _at(12), 0, 4, None, 0)]
    join = DispatchJoin(spark, run_folder(spark, "in-play"), 0)
    merged = join._keep_in_play(int(_at(10).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)(
        spark.createDataFrame(stored, schema), spark.createDataFrame(new, schema)
    )
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    found = sorted((r.key, r.timestamp, r.partition, r.offset, r.value) for r in merged.collect())
    assert found == [
        ("k", _at(3), 1, 2, None), ("k", _at(11), 0, 3, "c"), ("k", _at(12), 0, 4, None), ("m", _at(2), 0, 9, None),
    ]


def test_dispatch_join_stores_only_orders_that_can_change(spark):
    from tidelog.streaming.dispatch import DispatchJoin

    folder = run_folder(spark, "open-orders")
    join = DispatchJoin(spark, folder, 2 * 86_400_000_000)
    schema = "key string, timestamp timestamp, partition int, offset long, value string"
    batches = [
        ([("k", _at(1), 0, 0, "first"), ("k", _at(8), 0, 1, "second"), ("k", None, 0, 2, "untimed")], [("k", _at(1), 0, 0, "old")]),
        ([("k", _at(10), 0, 3, "third")], [("k", _at(7), 0, 1, "new")]),
    ]
    found = []
    for number, sides in enumerate(batches):
        changes = join.process(*(spark.createDataFrame(rows, schema) for rows in sides), number)
        found.append(sorted(r.value for r in changes.collect()))
    assert found == [["first send to old", "second send to old"], ["second send to new", "third send to new"]]
    assert {r.value for r in spark.read.parquet(f"{folder}/orders").collect()} == {"second", "third"}
