"""Mapping between the Kafka connector's rows and log records."""

from __future__ import annotations

import datetime as dt

from tidelog.schemas import RECORD_SCHEMA
from tidelog.sources.kafka import kafka_rows_from_records, records_from_kafka_rows
from tidelog.sources.tables import check_schema

KAFKA_ROWS = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int, headers array<struct<key:string,value:binary>>"
)


def test_kafka_rows_become_records(spark):
    t = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    # made-up messages for the test, one with a malformed byte
    rows = spark.createDataFrame(
        [
            (b"k1", "v1".encode(), "hello.kafka", 0, 9, t, 0, [("trace-id", b"\x01")]),
            (None, "서울 😀".encode(), "hello.kafka", 0, 10, t, 0, None),
            (b"bad\xff", None, "hello.kafka", 1, 0, t, 0, []),
        ],
        KAFKA_ROWS,
    )
    records = records_from_kafka_rows(rows)
    check_schema(records, RECORD_SCHEMA, "records")
    got = sorted((r.partition, r.offset, r.key, r.value) for r in records.collect())
    assert got == [(0, 9, "k1", "v1"), (0, 10, None, "서울 😀"), (1, 0, "bad�", None)]
    back = kafka_rows_from_records(records, topic="copy").collect()
    assert {r.topic for r in back} == {"copy"} and sorted(r.partition for r in back) == [0, 0, 1]
