"""The bucketed operators against brute force on small random inputs.

Bucket widths are tiny here so that keys spread over many buckets, with
empty buckets between them: the carry between buckets is what keeps a hot
key or a large partition from landing in one task, so it is what these
tests exercise. Inputs include ties, copies and null keys.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidelog.operators.records import distinct_records
from tidelog.operators.scan import neighbor, number_rows, prefix_aggregate

EPOCH = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", None])
seconds = st.integers(min_value=0, max_value=120)


def ts(s: int) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=s)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 300), st.integers(0, 50)), max_size=40, unique_by=lambda r: (r[0], r[1])))
def test_prefix_and_neighbors_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, o long, v long")
    bucket = F.floor(F.col("o") / 16)
    mx = {(r.g, r.o): r.m for r in prefix_aggregate(df, ["g"], bucket, ["o"], F.col("v"), "max", "m", inclusive=False).collect()}
    sm = {(r.g, r.o): r.s for r in prefix_aggregate(df, ["g"], bucket, ["o"], F.col("v"), "sum", "s").collect()}
    nx = {(r.g, r.o): r.n for r in neighbor(df, ["g"], bucket, ["o"], F.col("o"), "n", "next").collect()}
    pv = {(r.g, r.o): r.n for r in neighbor(df, ["g"], bucket, ["o"], F.col("v"), "n", "prev").collect()}
    rn = {(r.g, r.o): r.i for r in number_rows(df, ["g"], bucket, ["o"], "i").collect()}
    for g in ("p", "q"):
        items = sorted((o, v) for gg, o, v in rows if gg == g)
        for i, (o, v) in enumerate(items):
            before = [x for _, x in items[:i]]
            assert mx[(g, o)] == (max(before) if before else None)
            assert sm[(g, o)] == sum(x for _, x in items[: i + 1])
            assert nx[(g, o)] == (items[i + 1][0] if i + 1 < len(items) else None)
            assert pv[(g, o)] == (items[i - 1][1] if i > 0 else None)
            assert rn[(g, o)] == i


def test_first_commit_past_an_offset():
    """Against a plain search, with commits that fall back."""
    import numpy as np

    from tidelog.operators.progress import first_commit_past

    rng = np.random.default_rng(2)
    for count in (1, 2, 7, 64, 100):
        at, committed = np.sort(rng.integers(0, 50, count)), rng.integers(0, 40, count)
        times, offsets = rng.integers(-5, 55, 300), rng.integers(0, 42, 300)
        expected = [next((i for i in range(count) if at[i] >= t and committed[i] > o), count) for t, o in zip(times, offsets, strict=True)]
        assert first_commit_past(times, offsets, at, committed).tolist() == expected


def test_copies_are_removed_without_holding_what_a_task_reads(spark):
    rows = [
        ("t", 0, 1, "a", [("h", b"1")]),
        ("t", 0, 1, "a", [("h", b"1")]),
        ("t", 0, 2, None, None),
        ("t", 0, 2, None, None),
        ("t", 0, 2, None, None),
        ("t", 1, 2, None, []),
        ("u", 0, 1, "a", None),
    ]
    schema = "topic string, partition int, offset long, value string, headers array<struct<key:string,value:binary>>"
    found = distinct_records(spark.createDataFrame(rows, schema), "value", "headers")
    assert sorted((r.topic, r.partition, r.offset, r.value) for r in found.collect()) == [
        ("t", 0, 1, "a"), ("t", 0, 2, None), ("t", 1, 2, None), ("u", 0, 1, "a"),
    ]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan  # its hash table would grow with the rows of a file split
