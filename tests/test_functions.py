"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute_force import  split_lines, utf16_length
from tidelog.functions.orders import has_integer_order_id, is_valid_order, order_field, parse_payload, valid_orders
from tidelog.functions.text import count_lines, split_lines as split_lines_col
from tidelog.functions.text import town_of, utf16_length as utf16_col
from tidelog.functions.timeutil import floor_time, ts_literal, utc_day, utc_hour

# Known hashes and partitions of the default partitioner.
HASH_TABLE = [
    ("key1", 28543940, 0, 2, 0, 0),
    ("key2", 1674751211, 1, 2, 1, 1),
    ("custom", 170575973, 1, 2, 3, 3),
    ("wonoo", 411331155, 1, 0, 0, 5),
    ("21", -973932308, 0, 0, 0, 0),
    ("abc", 479470107, 1, 0, 2, 7),
    ("foobar", -790332482, 0, 0, 1, 6),
    ("서울", -2063068724, 0, 0, 4, 4),
    ("", 275646681, 1, 0, 1, 1),
]


def test_utf16_length(spark):
    values = ["", "hello", "hello!", "안녕하세요", "😀😀😀", " a ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.n for r in df.select("v", utf16_col("v").alias("n")).collect()}
    for v in values:
        assert got[v] == (None if v is None else utf16_length(v))
    assert got["😀😀😀"] == 6 and got["안녕하세요"] == 5


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(["a", "b", "\r", "\n", " ", "é"]), max_size=20))
def test_split_lines_matches_python(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(split_lines_col("t").alias("l"), count_lines("t").alias("n")).first()
    assert r.l == split_lines(text)
    assert r.n == len(split_lines(text))


def test_split_lines_examples(spark):
    cases = {"a\r\nb\rc\n\nd": ["a", "b", "c", "", "d"], "": [], "a\n\nb": ["a", "", "b"], "a\r\n": ["a"]}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for r in df.select("t", split_lines_col("t").alias("l")).collect():
        assert r.l == cases[r.t]


def test_town_of(spark):
    cases = {
        "  170-8 Sandbar Rd, DALMORU 32506 ": "DALMORU",
        "12 Main St, north fenwick 11111": "NORTH FENWICK",
        "no comma here 123": "UNKNOWN",
        "street, 12345": "UNKNOWN",
        "a, b, Seoul 04524": "SEOUL",
        "": "UNKNOWN",
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    for r in df.select("a", town_of("a").alias("t")).collect():
        assert r.t == cases[r.a]


def test_order_payload_validation(spark):
    # made-up payloads for the test
    values = {
        '{"order_id": 1, "sku": "S", "qty": 2, "amount": 3.50, "currency": "EUR", "channel": "web"}': True,
        '  {"order_id": 1, "sku": "S", "qty": 2, "amount": 3, "currency": "EUR", "channel": "web", "x": 1}\n': True,
        '{"order_id": 1, "sku": "S", "qty": "two", "amount": 3.5, "currency": "EUR", "channel": "web"}': False,
        '{"order_id": 1.0, "sku": "S", "qty": 2, "amount": 3.5, "currency": "EUR", "channel": "web"}': False,
        '{"order_id": 1, "sku": 5, "qty": 2, "amount": 3.5, "currency": "EUR", "channel": "web"}': False,
        '{"order_id": 1, "sku": "S", "qty": 2, "amount": "3.5", "currency": "EUR", "channel": "web"}': False,
        '{"order_id": 1, "sku": "S", "qty": 2, "amount": 3.5, "channel": "web"}': False,
        '{"order_id": 1, "sku": "S", "qty": 2, "a': False,
        '{"order_id": 1, "sku": "S", "qty": 2, "amount": 3.5, "currency": "EUR", "channel": "web"} x': False,
        "[1, 2]": False,
        "": False,
    }
    df = spark.createDataFrame([(k,) for k in values] + [(None,)], "v string")
    p = parse_payload("v")
    rows = df.select("v", is_valid_order(p).alias("ok"), order_field(p, "amount").alias("amount")).collect()
    for r in rows:
        assert r.ok == values.get(r.v, False), r.v
    amounts = {r.v: r.amount for r in rows if r.ok}
    assert sorted(amounts.values()) == [3.0, 3.5]
    ids = df.select(has_integer_order_id(p).alias("ok")).collect()
    assert sum(r.ok for r in ids) == 6


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        df = spark.range(1).select(ts_literal("2025-03-15T23:30:00Z").alias("t"))
        r = df.select(
            utc_day("t").alias("d"), utc_hour("t").alias("h"), floor_time("t", 15 * 60 * 10**6).alias("q")
        ).select("d", F.unix_micros("h").alias("h"), F.unix_micros("q").alias("q")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    at = dt.datetime(2025, 3, 15, 23, 30, tzinfo=dt.timezone.utc)
    assert r.d == dt.date(2025, 3, 15)
    assert r.h == int((at.replace(minute=0) - epoch).total_seconds()) * 10**6
    assert r.q == int((at - epoch).total_seconds()) * 10**6


def test_orders_with_trailing_content_or_huge_numbers_are_invalid(spark):
    good = '{"order_id":1,"sku":"a","qty":2,"amount":1.5,"currency":"EUR","channel":"web"}'
    values = [good, f" {good} ", good + "}", good + " junk {}", good + ",{}", good.replace('"qty":2', '"qty":3000000000')]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    assert [r.i for r in df.select("i", F.size(valid_orders("v")).alias("n")).where("n = 1").collect()] == [0, 1]
