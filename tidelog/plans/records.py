"""Reading, cleaning and exporting the record log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.orders import ORDER_FIELDS, valid_orders
from tidelog.functions.text import print_or_null
from tidelog.functions.timeutil import utc_hour
from tidelog.operators.records import (
    distinct_records,
    keep_longer_than,
    producer_retries,
    redelivered_copies,
    route_by_value,
    select_topics,
)
from tidelog.sources.tables import read_table

ORDERS = "purchase_orders"
ADDRESSES = "ship_addresses"
LOG = "app_events"


def read_records(
    spark: SparkSession, base_dir: str, topics: tuple[str, ...] = (ORDERS, ADDRESSES)
) -> DataFrame:
    """Subscribe to ``topics``: their records, each stored record once.

    The table is checked against the record schema before it is read.
    """
    records = select_topics(read_table(spark, base_dir, "records"), topics)
    return distinct_records(records, "timestamp", "key", "value")


READ_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM records
WHERE topic IN ('purchase_orders', 'ship_addresses')
"""


def dedupe_redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the at-least-once copier stored more than once, with their
    number of copies. :func:`deduplicated_records` gives the clean table."""
    return redelivered_copies(read_table(spark, base_dir, "records"))


def deduplicated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records table holding each stored record once, all columns."""
    records = read_table(spark, base_dir, "records")
    return distinct_records(records, "timestamp", "key", "value", "headers")


DEDUPE_REDELIVERED_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM records
GROUP BY ALL HAVING count(*) > 1
"""


def producer_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders a producer stored twice by retrying a send: same partition, key
    and value at a later offset, each pointed at its first copy."""
    orders = select_topics(read_table(spark, base_dir, "records"), ORDERS).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    orders = distinct_records(orders, "timestamp", "key", "value")
    return producer_retries(orders).select("partition", "offset", "key", "first_offset", "delay_ms")


PRODUCER_RETRY_DUPLICATES_SQL = """
WITH o AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM records
  WHERE topic = 'purchase_orders' AND key IS NOT NULL AND value IS NOT NULL),
f AS (
  SELECT *, first_value("offset") OVER w AS first_offset, first_value("timestamp") OVER w AS first_ts
  FROM o WINDOW w AS (PARTITION BY "partition", key, value ORDER BY "offset"))
SELECT "partition", "offset", key, first_offset,
       CAST(floor((epoch_us("timestamp") - epoch_us(first_ts)) / 1000) AS BIGINT) AS delay_ms
FROM f WHERE "offset" <> first_offset
"""


def first_records(spark: SparkSession, base_dir: str, topic: str = ORDERS, n: int = 100) -> DataFrame:
    """The first ``n`` records of ``topic`` by (offset, partition), as a
    console consumer with a message limit would show them, but repeatable."""
    records = select_topics(read_table(spark, base_dir, "records"), topic).select(
        "partition", "offset", "key", "value", "timestamp"
    )
    # The first n by (offset, partition) are among the first n distinct
    # offsets of each partition. dense_rank gives copies one rank, and a rank
    # filter lets Spark keep only those rows in every task before the shuffle,
    # so the topic is never deduplicated as a whole.
    per_partition = Window.partitionBy("partition").orderBy("offset")
    candidates = records.withColumn("_r", F.dense_rank().over(per_partition)).where(F.col("_r") <= n)
    return candidates.drop("_r").distinct().orderBy("offset", "partition").limit(n)


FIRST_RECORDS_SQL = """
SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM records
WHERE topic = 'purchase_orders' ORDER BY "offset", "partition" LIMIT 100
"""


# Routing rules of the log stream: value prefix and output topic, in order.
LOG_ROUTES = [("ERROR", "app_events_error"), ("WARN", "app_events_warn")]
LOG_DEFAULT_ROUTE = "app_events_other"


def route_log_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch the log into topics by value prefix, first matching rule winning."""
    records = select_topics(read_table(spark, base_dir, "records"), LOG)
    distinct = distinct_records(records, "value")
    rules = [(F.col("value").startswith(prefix), topic) for prefix, topic in LOG_ROUTES]
    routed = route_by_value(distinct, rules, LOG_DEFAULT_ROUTE)
    return routed.select("partition", "offset", "target_topic")


ROUTE_LOG_BY_VALUE_SQL = """
SELECT DISTINCT "partition", "offset",
  CASE WHEN starts_with(value, 'ERROR') THEN 'app_events_error'
       WHEN starts_with(value, 'WARN') THEN 'app_events_warn'
       ELSE 'app_events_other' END AS target_topic
FROM records WHERE topic = 'app_events'
"""


def _distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    records = select_topics(read_table(spark, base_dir, "records"), ORDERS)
    return distinct_records(records, "timestamp", "key", "value")


def typed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid JSON orders as typed columns (see :mod:`tidelog.functions.orders`)."""
    orders = _distinct_orders(spark, base_dir)
    typed = orders.select("partition", "offset", "key", F.inline(valid_orders("value")))
    return typed.select("partition", "offset", "key", *[name for name, _, _ in ORDER_FIELDS])


def quarantined_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose payload does not fit the schema, with position and raw value."""
    orders = _distinct_orders(spark, base_dir)
    flagged = orders.select("partition", "offset", "key", "value", F.size(valid_orders("value")).alias("_ok"))
    return flagged.where(F.col("_ok") == 0).drop("_ok")


TYPED_ORDERS_SQL = """
WITH o AS (
  SELECT DISTINCT "partition", "offset", key, trim(value, E' \\t\\n\\r\\f') AS v FROM records
  WHERE topic = 'purchase_orders' AND value IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(v) THEN CAST(v AS JSON) END AS js FROM o)
SELECT "partition", "offset", key,
       CAST(js->>'order_id' AS BIGINT) AS order_id, js->>'sku' AS sku, CAST(js->>'qty' AS INTEGER) AS qty,
       CAST(js->>'amount' AS DOUBLE) AS amount, js->>'currency' AS currency, js->>'channel' AS channel
FROM j
WHERE json_type(js) = 'OBJECT'
  AND json_type(js, '$.order_id') IN ('BIGINT', 'UBIGINT')
  AND json_type(js, '$.qty') IN ('BIGINT', 'UBIGINT')
  AND json_type(js, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(js, '$.sku') = 'VARCHAR' AND json_type(js, '$.currency') = 'VARCHAR'
  AND json_type(js, '$.channel') = 'VARCHAR'
"""


def hourly_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amount per UTC hour and currency, each order id counted
    once at its earliest (timestamp, partition, offset) record."""
    orders = _distinct_orders(spark, base_dir).select(
        "timestamp", "partition", "offset", F.inline(valid_orders("value"))
    )
    first = orders.groupBy("order_id").agg(
        F.min(F.struct("timestamp", "partition", "offset", "currency", "amount")).alias("o")
    )
    return first.groupBy(
        utc_hour(F.col("o.timestamp")).alias("window_start"), F.col("o.currency").alias("currency")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("o.amount")).alias("amount"))


HOURLY_ORDER_REVENUE_SQL = f"""
WITH t AS ({TYPED_ORDERS_SQL.replace('SELECT "partition", "offset", key,', 'SELECT "timestamp", "partition", "offset", key,').replace('SELECT DISTINCT "partition", "offset", key,', 'SELECT DISTINCT "timestamp", "partition", "offset", key,')}),
f AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset") AS rn FROM t)
SELECT to_timestamp(floor(epoch_ms("timestamp") / 3600000) * 3600) AS window_start, currency,
       count(*) AS orders, sum(amount) AS amount
FROM f WHERE rn = 1 GROUP BY ALL
"""


def console_export(spark: SparkSession, base_dir: str, topic: str = LOG, separator: str = "-") -> DataFrame:
    """A topic from the beginning as ``key<sep>value`` lines; nulls print as
    ``null`` and texts are otherwise unchanged."""
    records = select_topics(read_table(spark, base_dir, "records"), topic)
    distinct = distinct_records(records, "key", "value")
    return distinct.select(
        "partition",
        "offset",
        F.concat(print_or_null("key"), F.lit(separator), print_or_null("value")).alias("line"),
    )


CONSOLE_EXPORT_SQL = """
SELECT DISTINCT "partition", "offset", coalesce(key, 'null') || '-' || coalesce(value, 'null') AS line
FROM records WHERE topic = 'app_events'
"""


def long_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the log filter: app_events records whose value is longer
    than five UTF-16 code units, with their source position."""
    records = select_topics(read_table(spark, base_dir, "records"), LOG)
    kept = keep_longer_than(distinct_records(records, "timestamp", "key", "value"), 5)
    return kept.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        "value",
        "timestamp",
    )


LONG_LOG_RECORDS_SQL = """
SELECT DISTINCT "partition" AS source_partition, "offset" AS source_offset, key, value, "timestamp"
FROM records
WHERE topic = 'app_events' AND value IS NOT NULL
  AND octet_length(encode(value)) - length(value) >= 0
  AND (length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) > 5
"""


def write_deduplicated(spark: SparkSession, base_dir: str, table_dir: str) -> str:
    """Store the records table with each stored record once."""
    from tidelog.sources.sinks import write_version

    return write_version(deduplicated_records(spark, base_dir), table_dir, partition_by=["topic"])


def routed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log record, key and value unchanged, with the topic its value
    routes it to and its old offset ``src_offset``."""
    records = select_topics(read_table(spark, base_dir, "records"), LOG)
    distinct = distinct_records(records, "timestamp", "key", "value", "headers")
    rules = [(F.col("value").startswith(prefix), topic) for prefix, topic in LOG_ROUTES]
    return route_by_value(distinct, rules, LOG_DEFAULT_ROUTE).select(
        F.col("target_topic").alias("topic"), "partition", "key", "value", "timestamp", "headers",
        F.col("offset").alias("src_offset"),
    )


def append_routed(spark: SparkSession, base_dir: str, log_dir: str) -> DataFrame:
    """Append every log record to the topic its value routes it to, keeping its
    partition number."""
    from tidelog.sources.sinks import append_to_log

    return append_to_log(spark, routed_records(spark, base_dir), log_dir, ["src_offset"])


def write_quarantine(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the invalid order payloads with position and raw value."""
    quarantined_orders(spark, base_dir).write.mode("errorifexists").parquet(out_dir)


def write_console_export(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the console export as text, one file per partition in offset order."""
    from tidelog.sources.sinks import write_text_per_group

    write_text_per_group(console_export(spark, base_dir), out_dir, "partition", ["offset"], "line")


def retry_storm_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer retries per key and UTC hour (of the repeat): how many sends
    were stored again and the longest delay to the first copy, to find
    clients that resend in bursts."""
    orders = select_topics(read_table(spark, base_dir, "records"), ORDERS).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    orders = distinct_records(orders, "timestamp", "key", "value")
    return producer_retries(orders).groupBy("key", utc_hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("repeats"), F.max("delay_ms").alias("max_delay_ms")
    )


RETRY_STORM_REPORT_SQL = f"""
WITH r AS ({PRODUCER_RETRY_DUPLICATES_SQL}),
o AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM records WHERE topic = 'purchase_orders')
SELECT r.key, to_timestamp(floor(epoch_ms(o."timestamp") / 3600000) * 3600) AS hour_start,
       count(*) AS repeats, max(r.delay_ms) AS max_delay_ms
FROM r JOIN o USING ("partition", "offset") GROUP BY ALL
"""
