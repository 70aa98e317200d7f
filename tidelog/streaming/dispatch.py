"""Streaming point-in-time dispatch join, one as-of join per micro-batch.

Two stored tables carry the join from batch to batch: the addresses still in
play (those inside the grace period and the newest older one of each customer,
which holds until it is replaced) and the orders that can still be revised.
Each order is emitted as soon as it arrives, with the address current at its
time among those seen. An address that arrives late but within the grace period
re-emits the orders it changes, or withdraws them if it is a tombstone. Read as
an upserted table, the output therefore converges to the batch join. Orders
older than the grace period are final.

The join itself is the batch join, which spreads a customer with many orders
over time buckets. A micro-batch costs in proportion to its own orders, the
open orders of customers whose address it changes, and the addresses in play.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.timeutil import MICROS_PER_DAY, bucket_number, micros
from tidelog.operators.asof import asof_join
from tidelog.streaming.sinks import BATCH_COLUMN, write_batch
from tidelog.streaming.versions import VersionedTable

SEPARATOR = " send to "
#: Parts of the address table; a batch rewrites those whose customers moved.
BUCKETS = 32

_RECORD = ["key", "timestamp", "partition", "offset", "value"]
_ADDRESS = "key string, timestamp timestamp, partition int, offset long, value string"


class DispatchJoin:
    """The join's stored tables, below ``state``, and its step per micro-batch."""

    def __init__(self, spark, state: str, grace_micros: int):
        self.spark, self.grace = spark, grace_micros
        self.addresses = VersionedTable(spark, f"{state}/addresses", _ADDRESS, keep=1)
        self.orders = f"{state}/orders"

    def _open_orders(self, batch_id: int, since: int, moved: DataFrame) -> DataFrame | None:
        """Orders of earlier batches at or after ``since`` whose customer moved."""
        try:
            stored = self.spark.read.parquet(self.orders)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None  # no order came yet
        recent = stored.where(
            (F.col(BATCH_COLUMN) < batch_id) & (F.col("day") >= since // MICROS_PER_DAY) & (micros("timestamp") >= since)
        )
        return recent.join(moved, "key", "left_semi").select(*_RECORD)

    def _keep_in_play(self, since: int):
        def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
            rows = stored.unionByName(new).where(F.col("timestamp").isNotNull())
            record = F.struct("timestamp", "offset", "partition", "value")
            # each recent address is a group of its own, with its copies; a customer's older ones are one group
            recent = F.when(micros("timestamp") >= since, record).alias("recent")
            return rows.groupBy("bucket", "key", recent).agg(F.max(record).alias("a")).select("bucket", "key", "a.*")

        return merge

    def process(self, orders: DataFrame, addresses: DataFrame, batch_id: int) -> DataFrame:
        """Changes to the dispatch table from one micro-batch of ``orders`` and
        ``addresses``: ``order_partition``, ``order_offset``, ``key``,
        ``timestamp``, ``value``, ``address`` (the one used) and ``deleted``
        (true when an earlier dispatch row of that order is withdrawn)."""
        before = self.addresses.latest_time(batch_id)
        in_play = self.addresses.read(batch_id - 1).withColumn("known", F.lit(True))
        latest = orders.select("timestamp").union(addresses.select("timestamp")).agg(F.max(micros("timestamp"))).first()[0]
        latest = max((t for t in (before, latest) if t is not None), default=0)

        candidates = orders.select(*_RECORD, F.lit(False).alias("seen"))
        if before is not None:
            again = self._open_orders(batch_id, before - self.grace, addresses.select("key").distinct())
            if again is not None:
                candidates = candidates.union(again.withColumn("seen", F.lit(True)))
        # later batches look back from this time, so orders before it are final now
        still_open = orders.where(micros("timestamp") >= latest - self.grace)
        write_batch(still_open.select(*_RECORD, bucket_number("timestamp", MICROS_PER_DAY).cast("int").alias("day")), self.orders, batch_id, ["day"])
        # a redelivered address counts as known, so it changes nothing
        joined = asof_join(
            candidates,
            in_play.unionByName(addresses.select(*_RECORD, F.lit(False).alias("known"))),
            by=["key"],
            left_time="timestamp",
            right_time="timestamp",
            right_order=["offset", "partition"],
            right_values=["value", "known"],
            left_identity=["partition", "offset", "seen"],
        )
        live = F.col("match.value").isNotNull()
        changed = F.when(F.col("seen"), ~F.col("match.known")).otherwise(live)
        hashed = F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).cast("int").alias("bucket")
        self.addresses.update(batch_id, addresses.select(*_RECORD, hashed), self._keep_in_play(latest - self.grace), latest)
        return joined.where(changed).select(
            F.col("partition").alias("order_partition"),
            F.col("offset").alias("order_offset"),
            "key",
            "timestamp",
            F.concat("value", F.lit(SEPARATOR), "match.value").alias("value"),
            F.col("match.value").alias("address"),
            (~live).alias("deleted"),
        )
