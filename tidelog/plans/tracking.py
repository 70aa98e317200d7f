"""How far consumer groups have come with orders and other records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.orders import order_ids
from tidelog.functions.timeutil import MICROS_PER_DAY, MICROS_PER_MINUTE
from tidelog.operators.asof import asof_join
from tidelog.operators.progress import finished_records
from tidelog.operators.records import distinct_records, select_topics
from tidelog.operators.scan import prefix_aggregate
from tidelog.session import store
from tidelog.sources.tables import read_table

DISPATCHED, BILLED = "dispatch-join", "order-billing"


def order_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order id with its time, the address it goes to, and when it was
    dispatched and billed. An order sent more than once stands at its earliest
    record; one without an address is never dispatched."""
    records = read_table(spark, base_dir, "records")
    sent = distinct_records(select_topics(records, "purchase_orders").where(F.col("key").isNotNull()), "timestamp", "key", "value")
    ids = sent.select(F.explode(order_ids("value")).alias("order_id"), "timestamp", "partition", "offset", "key")
    first = ids.groupBy("order_id").agg(F.min(F.struct("timestamp", "partition", "offset", "key")).alias("o"))
    orders = store(first.select("order_id", F.lit("purchase_orders").alias("topic"), "o.*"), "tracked-orders")
    addressed = asof_join(
        orders,
        select_topics(records, "ship_addresses"),
        by=["key"],
        left_time="timestamp",
        right_time="timestamp",
        right_order=["offset", "partition"],
        right_values=["value"],
    )
    commits = read_table(spark, base_dir, "commits").where(F.col("group_id").isin(DISPATCHED, BILLED))
    # an order is placed by its record, which can be the first of only one id
    done = finished_records(orders, commits).groupBy("partition", "offset").agg(
        *(F.max(F.when(F.col("group_id") == g, F.timestamp_micros("finished_us"))).alias(n) for g, n in ((DISPATCHED, "sent_at"), (BILLED, "billed_at")))
    )
    address = F.col("match.value")
    return addressed.join(done, ["partition", "offset"], "left").select(
        "order_id",
        "key",
        F.col("timestamp").alias("ordered_at"),
        address.alias("address"),
        F.when(address.isNotNull(), F.col("sent_at")).alias("dispatched_at"),
        "billed_at",
    )


_FINISHED_SQL = """
SELECT {columns}, min(c.commit_ts) AS finished
FROM {records} r LEFT JOIN commits c ON c.topic = r.topic AND c."partition" = r."partition"
 AND c.group_id = r.group_id AND c.commit_ts >= r."timestamp" AND c.committed_offset > r."offset"
GROUP BY ALL
"""

ORDER_TRACKING_SQL = f"""
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value, trim(value, E' \\t\\n\\r\\f') AS v FROM records
           WHERE topic IN ('purchase_orders', 'ship_addresses') AND key IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(v) THEN CAST(v AS JSON) END AS js FROM d WHERE topic = 'purchase_orders'),
o AS (SELECT *, CAST(js->>'order_id' AS BIGINT) AS order_id FROM j
      WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.order_id') IN ('BIGINT', 'UBIGINT')),
f AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset") = 1),
a AS (SELECT f.order_id, arg_max(struct_pack(v := d.value), (d."timestamp", d."offset", d."partition")) AS found
      FROM f JOIN d ON d.topic = 'ship_addresses' AND d.key = f.key AND d."timestamp" <= f."timestamp" GROUP BY ALL),
g AS (SELECT f.order_id, f.topic, f."partition", f."offset", f."timestamp", g.group_id
      FROM f, (VALUES ('{DISPATCHED}'), ('{BILLED}')) g(group_id)),
t AS ({_FINISHED_SQL.format(columns="r.order_id, r.group_id", records="g")})
SELECT f.order_id, f.key, f."timestamp" AS ordered_at, a.found.v AS address,
       CASE WHEN a.found.v IS NOT NULL THEN x.finished END AS dispatched_at, y.finished AS billed_at
FROM f LEFT JOIN a USING (order_id)
JOIN t x ON x.order_id = f.order_id AND x.group_id = '{DISPATCHED}' JOIN t y ON y.order_id = f.order_id AND y.group_id = '{BILLED}'
"""


def processing_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long the records of each topic and day waited until each group had
    processed them: number of records, of those still waiting, and the median,
    99th percentile and maximum in milliseconds.

    Records with equal delays are counted together, and the running count that
    gives the exact percentiles is taken by ranges of delay, so no group and
    day has to fit one task."""
    records = distinct_records(read_table(spark, base_dir, "records"), "timestamp")
    found = finished_records(records, read_table(spark, base_dir, "commits"))
    day = F.date_from_unix_date(F.floor(F.col("us") / MICROS_PER_DAY).cast("int")).alias("day")
    delay = F.floor((F.col("finished_us") - F.col("us")) / 1000).alias("delay")
    group = ["group_id", "topic", "day"]
    counts = store(found.groupBy("group_id", "topic", day, delay).agg(F.count("*").alias("n")), "processing-delays")
    done = F.col("delay").isNotNull()
    totals = counts.groupBy(*group).agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(~done, F.col("n"))), F.lit(0)).alias("waiting"),
        F.max("delay").alias("max_ms"),
    )
    minutes = F.floor(F.col("delay") * 1000 / (10 * MICROS_PER_MINUTE))
    running = prefix_aggregate(counts.where(done), group, minutes, ["delay"], F.col("n"), "sum", "upto")
    reached = running.join(totals, group).withColumn("finished", F.col("records") - F.col("waiting"))
    shares = reached.groupBy(*group).agg(
        *(F.min(F.when(F.col("upto") * 100 >= F.col("finished") * p, F.col("delay"))).alias(n) for p, n in ((50, "median_ms"), (99, "p99_ms")))
    )
    return totals.join(shares, group, "left").select(*group, "records", "waiting", "median_ms", "p99_ms", "max_ms")


PROCESSING_DELAY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records),
g AS (SELECT d.*, g.group_id FROM d JOIN (SELECT DISTINCT group_id, topic FROM commits) g USING (topic)),
t AS ({_FINISHED_SQL.format(columns='r.topic, r."partition", r."offset", r."timestamp", r.group_id', records="g")}),
w AS (SELECT *, CAST(floor((epoch_us(finished) - epoch_us("timestamp")) / 1000) AS BIGINT) AS delay FROM t)
SELECT group_id, topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE delay IS NULL) AS waiting, quantile_disc(delay, 0.5) AS median_ms,
       quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM w GROUP BY ALL
"""
