"""What the log says about each customer: profiles, and sessions with their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.orders import order_ids
from tidelog.functions.timeutil import MICROS_PER_MINUTE, micros
from tidelog.operators.asof import asof_join
from tidelog.operators.changelog import latest_by_key
from tidelog.operators.records import distinct_records, select_topics
from tidelog.operators.windows import sessions
from tidelog.plans.windows import keyed_log
from tidelog.session import materialize
from tidelog.sources.tables import read_table

LOG = "app_events"
ORDERS = "purchase_orders"
ADDRESSES = "ship_addresses"
SESSION_GAP = 30 * MICROS_PER_MINUTE


def customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per key of the log: when it was active, its log records, its
    distinct orders and its current address (null if deleted or never set).

    Each part is reduced to one row per key before the joins, so a busy key
    costs them no more than any other."""
    records = select_topics(read_table(spark, base_dir, "records"), [LOG, ORDERS, ADDRESSES])
    keyed = records.where(F.col("key").isNotNull())
    active = (
        distinct_records(keyed, "key", "timestamp")
        .groupBy("key")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count_if(F.col("topic") == LOG).alias("log_records"),
        )
    )
    ordered = (
        select_topics(keyed, ORDERS)
        .select("key", F.explode(order_ids("value")).alias("order_id"))
        .distinct()
        .groupBy("key")
        .agg(F.count("order_id").alias("orders"))
    )
    addresses = latest_by_key(select_topics(keyed, ADDRESSES)).select("key", F.col("value").alias("address"))
    return (
        active.join(ordered, "key", "left")
        .join(addresses, "key", "left")
        .select("key", "first_seen", "last_seen", "log_records", F.coalesce("orders", F.lit(0)).alias("orders"), "address")
    )


_ORDER_IDS = """
j AS (
  SELECT "partition", "offset", "timestamp", key,
         CASE WHEN json_valid(trim(value, E' \\t\\n\\r\\f')) THEN CAST(trim(value, E' \\t\\n\\r\\f') AS JSON) END AS js
  FROM (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM records
        WHERE topic = 'purchase_orders' AND key IS NOT NULL)),
ids AS (
  SELECT "partition", "offset", "timestamp", key, js->>'order_id' AS order_id FROM j
  WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.order_id') IN ('BIGINT', 'UBIGINT'))"""

CUSTOMER_PROFILES_SQL = f"""
WITH {_ORDER_IDS},
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key FROM records
      WHERE key IS NOT NULL AND topic IN ('app_events', 'purchase_orders', 'ship_addresses')),
k AS (SELECT key, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
             count(*) FILTER (WHERE topic = 'app_events') AS log_records FROM r GROUP BY key),
o AS (SELECT key, count(DISTINCT order_id) AS orders FROM ids GROUP BY key),
cand AS (
  SELECT *, row_number() OVER (PARTITION BY key, "partition" ORDER BY "offset" DESC) AS rn FROM records
  WHERE topic = 'ship_addresses' AND key IS NOT NULL),
a AS (SELECT key, value AS address, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC) AS rn
      FROM cand WHERE rn = 1)
SELECT k.*, coalesce(o.orders, 0) AS orders, a.address
FROM k LEFT JOIN o ON o.key = k.key LEFT JOIN a ON a.key = k.key AND a.rn = 1
"""


def session_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer session in the log with the orders placed from its start
    until thirty minutes after its end.

    Sessions of a key are further apart than that, so the last session begun
    before an order is the only one it can belong to. An order id that was
    sent several times counts once, at its earliest record."""
    found = materialize(sessions(keyed_log(spark, base_dir), "key", "timestamp", SESSION_GAP))
    records = select_topics(read_table(spark, base_dir, "records"), ORDERS).where(F.col("key").isNotNull())
    placed = (
        records.select("key", "timestamp", "partition", "offset", F.explode(order_ids("value")).alias("order_id"))
        .groupBy("order_id")
        .agg(F.min(F.struct("timestamp", "partition", "offset", "key")).alias("o"))
        .select("o.key", "o.timestamp")
    )
    joined = asof_join(
        placed, found, by=["key"], left_time="timestamp", right_time="session_start",
        right_order=[], right_values=["session_start", "session_end"], match="_s",
    )
    bought = (
        joined.where(micros("timestamp") <= micros("_s.session_end") + SESSION_GAP)
        .groupBy("key", F.col("_s.session_start").alias("session_start"))
        .agg(F.count(F.lit(1)).alias("orders"), F.min("timestamp").alias("first_order"))
    )
    return found.join(bought, ["key", "session_start"], "left").select(
        "key", "session_start", "session_end", "records", F.coalesce("orders", F.lit(0)).alias("orders"), "first_order"
    )


SESSION_ORDERS_SQL = f"""
WITH {_ORDER_IDS},
r AS (SELECT DISTINCT "partition", "offset", key, "timestamp" FROM records WHERE topic = 'app_events' AND key IS NOT NULL),
g AS (SELECT key, "timestamp", CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM r WINDOW w AS (PARTITION BY key ORDER BY "timestamp")),
n AS (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY "timestamp", opens DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g),
s AS (SELECT key, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS records FROM n GROUP BY key, sid),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset") AS rn FROM ids)
SELECT s.*, count(o.order_id) AS orders, min(o."timestamp") AS first_order
FROM s LEFT JOIN o ON o.rn = 1 AND o.key = s.key AND o."timestamp" >= s.session_start
  AND o."timestamp" <= s.session_end + INTERVAL 30 MINUTE
GROUP BY ALL
"""
