"""Weekly invoices of orders, by the time they reached the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.orders import valid_orders
from tidelog.functions.timeutil import MICROS_PER_DAY, micros
from tidelog.operators.asof import asof_join
from tidelog.operators.offsets import OFFSET_BUCKET
from tidelog.operators.records import distinct_records, select_topics
from tidelog.operators.scan import prefix_aggregate
from tidelog.session import store
from tidelog.sources.tables import read_table

BILLED = ["order_id", "amount", "currency"]


def _arrived(records: DataFrame) -> DataFrame:
    """Records with ``arrival``: the newest time in their partition up to them,
    in microseconds. It never falls, unlike the time that a producer sets."""
    d = distinct_records(records, "timestamp", "key", "value")
    bucket = F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))
    return prefix_aggregate(d, ["topic", "partition"], bucket, ["offset"], micros("timestamp"), "max", "arrival")


def unbillable_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order records without a key, or without an order id, amount or currency."""
    orders = distinct_records(select_topics(read_table(spark, base_dir, "records"), "purchase_orders"), "key", "value")
    return orders.where(F.col("key").isNull() | (F.coalesce(F.size(valid_orders("value", BILLED)), F.lit(0)) < 1)).select(
        "partition", "offset", "value"
    )


def weekly_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amount of each customer, currency and week (from Monday,
    UTC), with the customer's address at the end of the week.

    An order counts once, in the week in which it first reached the log, and an
    address counts from its own arrival on. Records that arrive later therefore
    change no invoice of an earlier week. Records that can't be billed are
    stored apart."""
    records = read_table(spark, base_dir, "records")
    store(unbillable_orders(spark, base_dir), "unbillable-orders")
    orders = _arrived(select_topics(records, "purchase_orders")).where(F.col("key").isNotNull())
    valid = orders.select("arrival", "partition", "offset", "key", F.inline(valid_orders("value", BILLED)))
    once = valid.groupBy("order_id").agg(F.min(F.struct("arrival", "partition", "offset", "key", "currency", "amount")).alias("o"))
    # day 0 was a Thursday
    monday = F.floor((F.floor(F.col("o.arrival") / MICROS_PER_DAY) + 3) / 7) * 7 - 3
    invoices = once.groupBy(monday.cast("int").alias("day"), "o.key", "o.currency").agg(
        F.count("*").alias("orders"), F.sum("o.amount").alias("amount")
    )
    last_moment = F.timestamp_micros((F.col("day") + 7) * F.lit(MICROS_PER_DAY) - 1)
    addresses = _arrived(select_topics(records, "ship_addresses")).withColumn("arrived", F.timestamp_micros("arrival"))
    found = asof_join(
        invoices.withColumn("until", last_moment),
        addresses,
        by=["key"],
        left_time="until",
        right_time="arrived",
        right_order=["offset", "partition"],
        right_values=["value"],
        prefer=["timestamp", "offset", "partition"],
        bucket_micros=7 * MICROS_PER_DAY,
    )
    return found.select(F.date_from_unix_date("day").alias("week_start"), "key", "currency", "orders", "amount", F.col("match.value").alias("address"))


WEEKLY_INVOICES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM records
           WHERE topic IN ('purchase_orders', 'ship_addresses')),
a AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS arrival,
             trim(value, E' \\t\\n\\r\\f') AS v FROM d),
j AS (SELECT *, CASE WHEN json_valid(v) THEN CAST(v AS JSON) END AS js FROM a WHERE topic = 'purchase_orders' AND key IS NOT NULL),
o AS (SELECT *, CAST(js->>'order_id' AS BIGINT) AS order_id, js->>'currency' AS currency, CAST(js->>'amount' AS DOUBLE) AS amount
      FROM j WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.order_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(js, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(js, '$.currency') = 'VARCHAR'),
f AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrival, "partition", "offset") AS rn FROM o),
w AS (SELECT CAST(date_trunc('week', arrival AT TIME ZONE 'UTC') AS DATE) AS week_start, key, currency, count(*) AS orders, sum(amount) AS amount
      FROM f WHERE rn = 1 GROUP BY ALL),
m AS (SELECT w.*, arg_max(struct_pack(v := a.value), (a."timestamp", a."offset", a."partition")) AS found
      FROM w LEFT JOIN a ON a.topic = 'ship_addresses' AND a.key = w.key AND CAST(a.arrival AT TIME ZONE 'UTC' AS DATE) < w.week_start + 7
      GROUP BY ALL)
SELECT week_start, key, currency, orders, amount, found.v AS address FROM m
"""
