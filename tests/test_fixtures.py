"""Small hand-built cases: the recorded transcripts and the edge cases of
the joins, offsets, text lines and windows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidelog.functions.text import print_or_null

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
REC = "topic string, partition int, offset long, timestamp timestamp, key string, value string"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def rows(spark, data):
    return spark.createDataFrame(data, REC)


def _hello_log(spark, n_keyless: int = 9):
    values = ["hello", "kafka"] + [str(i) for i in range(7)]
    data = [("hello.kafka", 0, i, at(i), None, v) for i, v in enumerate(values[:n_keyless])]
    data += [("hello.kafka", 0, 9, at(9), "k1", "v1"), ("hello.kafka", 0, 10, at(10), "k2", "v2")]
    return rows(spark, data)


def test_console_export_prints_null(spark):
    log = _hello_log(spark)
    lines = [r.l for r in log.orderBy("offset").select(F.concat(print_or_null("key"), F.lit("-"), print_or_null("value")).alias("l")).collect()]
    assert lines[:2] == ["null-hello", "null-kafka"] and lines[-2:] == ["k1-v1", "k2-v2"]
    assert lines[2:9] == [f"null-{i}" for i in range(7)]


MINUTE = 60_000_000


def _minutes(spark, minutes):
    return spark.createDataFrame([("k", at(60 * m)) for m in minutes], "key string, t timestamp")


def _start_minute(ts) -> int:
    return int((ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() // 60)


SCHEMA = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string()),
    ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())]))),
])


def _write_batches(folder: str, batches: list[list[tuple]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches):
        cols = list(zip(*batch)) if batch else [[] for _ in range(6)]
        table = pa.table([list(c) for c in cols] + [[None] * len(batch)], schema=SCHEMA)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
