"""Partition routing and the producer programs as batch appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.keyhash import key_partition
from tidelog.functions.timeutil import MICROS_PER_HOUR, micros, ts_literal
from tidelog.operators.joins import copartition_mismatches
from tidelog.operators.partitioning import (
    append_offsets,
    explicit_partition,
    pinned_partition,
    round_robin_partition,
)
from tidelog.operators.records import distinct_records, select_topics
from tidelog.operators.scan import number_rows
from tidelog.session import materialize
from tidelog.schemas import HEADER_TYPE
from tidelog.sources.tables import read_table

ORDERS = "purchase_orders"
ADDRESSES = "ship_addresses"
LOG = "app_events"
PRODUCE_DAY = "2025-03-15"
# Keys the custom partitioner pins to a fixed partition.
PINNED_KEYS = {"custom": 0}


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "records")


def partition_by_key(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Keyed orders sharded with the producers' default key hash into ``n``
    partitions, so the table lines up with data the producers write."""
    orders = select_topics(_records(spark, base_dir), ORDERS).where(F.col("key").isNotNull())
    d = distinct_records(orders, "key")
    return d.select("partition", "offset", "key", key_partition(F.col("key"), n).alias("new_partition"))


def partition_round_robin(spark: SparkSession, base_dir: str, n: int = 6) -> DataFrame:
    """Log records assigned to ``n`` partitions: keyless ones in turn, in
    (partition, offset) order, keyed ones by key hash."""
    logs = distinct_records(select_topics(_records(spark, base_dir), LOG), "key")
    return round_robin_partition(logs, n).select("partition", "offset", "new_partition")


def repartition_records(spark: SparkSession, base_dir: str, extra: int = 2) -> DataFrame:
    """Keyed orders re-sharded to ``extra`` more partitions than exist: the
    new partition by key hash, whether the record moves, and its offset in
    the new partition, numbered in (timestamp, partition, offset) order."""
    orders = select_topics(_records(spark, base_dir), ORDERS)
    n = orders.select((F.max("partition") + 1 + extra).cast("long")).scalar()
    d = distinct_records(orders.where(F.col("key").isNotNull()), "timestamp", "key")
    routed = d.withColumn("new_partition", key_partition(F.col("key"), n)).withColumn("_us", micros("timestamp"))
    numbered = number_rows(
        routed,
        ["new_partition"],
        F.floor(F.col("_us") / F.lit(MICROS_PER_HOUR)),
        ["_us", "partition", "offset"],
        "new_offset",
    )
    return numbered.select(
        "partition",
        "offset",
        "key",
        "new_partition",
        "new_offset",
        (F.col("new_partition") != F.col("partition")).alias("moved"),
    )


def copartition_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that the order stream and the address table place in different
    partitions, one row per mismatching pair of partitions."""
    records = _records(spark, base_dir)
    return copartition_mismatches(select_topics(records, ORDERS), select_topics(records, ADDRESSES))


COPARTITION_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT key, "partition" FROM records WHERE topic = 'purchase_orders' AND key IS NOT NULL),
r AS (SELECT DISTINCT key, "partition" FROM records WHERE topic = 'ship_addresses' AND key IS NOT NULL)
SELECT l.key, l."partition" AS left_partition, r."partition" AS right_partition
FROM l JOIN r ON l.key = r.key WHERE l."partition" <> r."partition"
"""


def _day_batch(records: DataFrame, topic: str, day: str) -> DataFrame:
    """Records of ``topic`` stamped on UTC ``day``, once each, as a batch to
    send again; ``src_partition``/``src_offset`` name the source record."""
    start = ts_literal(f"{day}T00:00:00Z")
    end = ts_literal(f"{day}T00:00:00Z") + F.expr("INTERVAL 1 DAY")
    batch = select_topics(records, topic).where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    d = distinct_records(batch, "key", "value")
    # one day of one topic, read by several branches of the append plan
    return materialize(d.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key", "value"
    ))


def _receipt(topic: str) -> F.Column:
    return F.concat(F.lit(f"{topic}-"), F.col("partition").cast("string"), F.lit("@"), F.col("offset").cast("string"))


def produce_values(spark: SparkSession, base_dir: str, topic: str = LOG, day: str = PRODUCE_DAY) -> DataFrame:
    """The plain producer: a day's log values appended again as keyless
    records. Each goes to the partition its source record came from (an
    existing partition) and gets the next offset there, in input order."""
    records = _records(spark, base_dir)
    batch = _day_batch(records, topic, day).where(F.col("value").isNotNull())
    routed = batch.withColumn("partition", F.col("src_partition"))
    existing = select_topics(records, topic).select("partition", "offset")
    appended = append_offsets(routed, existing, ["src_partition", "src_offset"])
    return appended.select("src_partition", "src_offset", "value", "partition", "offset")


PRODUCE_VALUES_SQL = """
WITH e AS (SELECT "partition", max("offset") + 1 AS end_offset FROM records WHERE topic = 'app_events' GROUP BY ALL),
b AS (SELECT DISTINCT "partition" AS src_partition, "offset" AS src_offset, value FROM records
      WHERE topic = 'app_events' AND value IS NOT NULL
        AND "timestamp" >= TIMESTAMPTZ '2025-03-15 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-03-16 00:00:00+00')
SELECT src_partition, src_offset, value, src_partition AS "partition",
       e.end_offset + row_number() OVER (PARTITION BY src_partition ORDER BY src_offset) - 1 AS "offset"
FROM b JOIN e ON e."partition" = b.src_partition
"""


def produce_keyed(spark: SparkSession, base_dir: str, topic: str = ORDERS, day: str = PRODUCE_DAY) -> DataFrame:
    """The keyed producer: a day's orders appended again, routed by the
    default key hash over the topic's partitions, with their receipts
    ``topic-partition@offset``. Keyless records take turns over the
    partitions."""
    records = _records(spark, base_dir)
    existing = select_topics(records, topic)
    n = existing.select((F.max("partition") + 1).cast("long")).scalar()
    batch = _day_batch(records, topic, day)
    routed = round_robin_partition(batch, n, order=("src_partition", "src_offset"), out="partition")
    appended = append_offsets(routed, existing.select("partition", "offset"), ["src_partition", "src_offset"])
    return appended.select(
        "src_partition", "src_offset", "key", "value", "partition", "offset", _receipt(topic).alias("receipt")
    )


def place_pinned(spark: SparkSession, base_dir: str, topic: str = ORDERS, day: str = PRODUCE_DAY) -> DataFrame:
    """The custom-partitioner producer: pinned keys to their partition, the
    rest by key hash; null keys are rejected (see :func:`rejected_null_keys`)."""
    records = _records(spark, base_dir)
    existing = select_topics(records, topic)
    n = existing.select((F.max("partition") + 1).cast("long")).scalar()
    batch = _day_batch(records, topic, day).where(F.col("key").isNotNull())
    routed = batch.withColumn("partition", pinned_partition(F.col("key"), n, PINNED_KEYS))
    return append_offsets(routed, existing.select("partition", "offset"), ["src_partition", "src_offset"])


def produce_pinned(spark: SparkSession, base_dir: str, topic: str = ORDERS, day: str = PRODUCE_DAY) -> DataFrame:
    """Where :func:`place_pinned` puts each record."""
    placed = place_pinned(spark, base_dir, topic, day)
    return placed.select("src_partition", "src_offset", "key", "partition", "offset")


def rejected_null_keys(spark: SparkSession, base_dir: str, topic: str = ORDERS, day: str = PRODUCE_DAY) -> DataFrame:
    """Records the custom partitioner rejects for having no key."""
    batch = _day_batch(_records(spark, base_dir), topic, day)
    return batch.where(F.col("key").isNull()).select("src_partition", "src_offset", "value")


def place_in_partition(
    spark: SparkSession, base_dir: str, target: int = 0, topic: str = ORDERS, day: str = PRODUCE_DAY
) -> DataFrame:
    """The explicit-partition producer: every record to partition ``target``,
    whatever its key; the job fails if that partition does not exist."""
    records = _records(spark, base_dir)
    existing = select_topics(records, topic)
    n = existing.select((F.max("partition") + 1).cast("long")).scalar()
    batch = _day_batch(records, topic, day)
    routed = batch.withColumn("partition", explicit_partition(target, n))
    return append_offsets(routed, existing.select("partition", "offset"), ["src_partition", "src_offset"])


def produce_to_partition(
    spark: SparkSession, base_dir: str, target: int = 0, topic: str = ORDERS, day: str = PRODUCE_DAY
) -> DataFrame:
    """Where :func:`place_in_partition` puts each record."""
    placed = place_in_partition(spark, base_dir, target, topic, day)
    return placed.select("src_partition", "src_offset", "key", "partition", "offset")


def write_partitioned_by_key(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the keyed orders laid out by their key-hash partition."""
    records = select_topics(_records(spark, base_dir), ORDERS).where(F.col("key").isNotNull())
    d = distinct_records(records, "timestamp", "key", "value", "headers")
    routed = d.withColumn("new_partition", key_partition(F.col("key"), 10))
    routed.write.mode("errorifexists").partitionBy("new_partition").parquet(out_dir)


def write_resharded(spark: SparkSession, base_dir: str, table_dir: str) -> str:
    """Store the re-sharded topic with its new partitions and offsets as a
    new version of the table."""
    from tidelog.sources.sinks import write_version

    resharded = repartition_records(spark, base_dir)
    records = distinct_records(select_topics(_records(spark, base_dir), ORDERS), "timestamp", "value", "headers")
    full = resharded.join(records, ["partition", "offset"]).select(
        F.lit(ORDERS).alias("topic"),
        F.col("new_partition").alias("partition"),
        F.col("new_offset").alias("offset"),
        "timestamp", "key", "value", "headers",
    )
    return write_version(full, table_dir, partition_by=["partition"])


def append_produced(produced: DataFrame, log_dir: str, topic: str) -> None:
    """Append records a producer job placed (``partition``, ``offset``,
    ``value`` and, unless they are keyless, ``key``) to ``topic`` of a log
    folder. The write either completes or leaves nothing, so a failed append
    fails the job."""
    out = produced.select(
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        (F.col("key") if "key" in produced.columns else F.lit(None).cast("string")).alias("key"),
        "value",
        F.lit(None).cast(HEADER_TYPE).alias("headers"),
    )
    out.write.mode("append").partitionBy("topic").parquet(log_dir)


def check_partition_exists(spark: SparkSession, base_dir: str, target: int, topic: str = ORDERS) -> None:
    """Fail before writing when ``target`` is not a partition of ``topic``."""
    top = select_topics(_records(spark, base_dir), topic).agg(F.max("partition")).first()[0]
    if top is None or not 0 <= target <= top:
        raise ValueError(f"partition {target} of {topic} does not exist")
