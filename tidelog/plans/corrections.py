"""Orders dispatched wrongly because an address change reached the log late.

A record arrives when the log's clock (the newest time stored in its partition
so far) stands at its arrival. An order was sent to the newest address that had
arrived by then; it should have gone to the newest one in force at its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timeutil import micros
from tidelog.operators.asof import asof_join
from tidelog.operators.joins import combine_values
from tidelog.operators.offsets import offset_bucket
from tidelog.operators.records import select_topics
from tidelog.operators.scan import prefix_aggregate
from tidelog.session import materialize
from tidelog.sources.tables import read_table

_PLACE = ["partition", "offset"]
_ADDRESS = ["offset", "partition"]


def _with_arrival(records: DataFrame) -> DataFrame:
    """``records`` of one topic with ``arrival``, in epoch microseconds."""
    rows = records.select(*_PLACE, "timestamp", "key", "value")
    return prefix_aggregate(
        rows, ["partition"], offset_bucket("offset"), ["offset"], micros("timestamp"), "max", "arrival"
    )


def _latest(left: DataFrame, addresses: DataFrame, match: str, identity: list[str]) -> DataFrame:
    return asof_join(
        left, addresses, by=["key"], left_time="timestamp", right_time="timestamp", right_order=_ADDRESS,
        right_values=["value", "arrival"], match=match, left_identity=identity, right_identity=_PLACE,
    )


def misdirected_orders(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders whose address due differs from the address they were sent to:
    partition, offset, key, value, address_sent and address_due.

    Only an order whose due address arrived after it can be wrong. For those
    few, the address sent is the newer of two: the latest address that was
    never late, and the latest late one that had arrived. Late addresses are
    looked up among those that follow the same punctual address, so an order
    meets only the late changes around its own time."""
    changes = _with_arrival(addresses).where(F.col("key").isNotNull())
    placed = _with_arrival(orders).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    doubtful = materialize(_latest(placed, changes, "due", _PLACE).where(F.col("due.arrival") > F.col("arrival")))
    late = F.col("arrival") > micros("timestamp")
    punctual = changes.where(~late)
    based = materialize(_latest(doubtful, punctual, "base", _PLACE))
    followers = _latest(changes.where(late), punctual, "base", _PLACE).select(
        F.col("key").alias("_key"),
        F.col("base._t").alias("_run"),
        F.struct(micros("timestamp").alias("_t"), *_ADDRESS, "value", "arrival").alias("late"),
    )
    arrived = (
        based.join(
            followers,
            (F.col("key") == F.col("_key"))
            & F.col("base._t").eqNullSafe(F.col("_run"))
            & (F.col("late._t") <= micros("timestamp"))
            & (F.col("late.arrival") <= F.col("arrival")),
        )
        .groupBy(*_PLACE)
        .agg(F.max("late").alias("late"))
    )
    sent = F.greatest("base", "late")["value"]
    return (
        based.join(arrived, _PLACE, "left")
        .select(*_PLACE, "key", "value", sent.alias("address_sent"), F.col("due.value").alias("address_due"))
        .where(~F.col("address_sent").eqNullSafe(F.col("address_due")))
    )


def dispatch_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`misdirected_orders` of the log."""
    records = read_table(spark, base_dir, "records")
    return misdirected_orders(select_topics(records, "purchase_orders"), select_topics(records, "ship_addresses"))


DISPATCH_CORRECTIONS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM records
           WHERE topic IN ('purchase_orders', 'ship_addresses')),
v AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS arrival FROM r),
o AS (SELECT * FROM v WHERE topic = 'purchase_orders' AND key IS NOT NULL AND value IS NOT NULL),
a AS (SELECT * FROM v WHERE topic = 'ship_addresses'),
p AS (
  SELECT o."partition" AS order_partition, o."offset" AS order_offset, o.key, a.value, a.arrival <= o.arrival AS arrived,
         row_number() OVER (PARTITION BY o."partition", o."offset"
                            ORDER BY a."timestamp" DESC, a."offset" DESC, a."partition" DESC) AS due,
         row_number() OVER (PARTITION BY o."partition", o."offset", a.arrival <= o.arrival
                            ORDER BY a."timestamp" DESC, a."offset" DESC, a."partition" DESC) AS sent
  FROM o JOIN a ON a.key = o.key AND a."timestamp" <= o."timestamp"),
x AS (SELECT order_partition, order_offset, key, max(value) FILTER (WHERE arrived AND sent = 1) AS address_sent,
             max(value) FILTER (WHERE due = 1) AS address_due
      FROM p GROUP BY ALL)
SELECT * FROM x WHERE address_sent IS DISTINCT FROM address_due
"""


def append_corrections(spark: SparkSession, corrections: DataFrame, log_dir: str) -> None:
    """Append a new dispatch record for every order that has an address due."""
    from tidelog.sources.sinks import append_to_log

    resent = corrections.where(F.col("address_due").isNotNull()).select(
        F.lit("order_dispatch").alias("topic"),
        "partition",
        "key",
        combine_values("value", "address_due").alias("value"),
        F.col("offset").alias("order_offset"),
    )
    append_to_log(spark, resent, log_dir, ["order_offset"])
