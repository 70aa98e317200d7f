"""The address table built from its changelog topic, now and in the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timeutil import ts_literal
from tidelog.operators.changelog import compact, latest_by_key, table_as_of, validity_history
from tidelog.operators.records import IDENTITY, distinct_records, select_topics
from tidelog.sources.tables import read_table

ADDRESSES = "ship_addresses"
SNAPSHOT_TIME = "2025-03-15T00:00:00Z"


def _addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_topics(read_table(spark, base_dir, "records"), ADDRESSES)


def address_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest address of every customer; deleted customers are absent."""
    return latest_by_key(_addresses(spark, base_dir))


ADDRESS_TABLE_SQL = """
WITH a AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM records
  WHERE topic = 'ship_addresses' AND key IS NOT NULL),
cand AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, "partition" ORDER BY "offset" DESC) AS rn FROM a)
  WHERE rn = 1),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC) AS rn2
                 FROM cand) WHERE rn2 = 1)
SELECT key, value, "partition", "offset", "timestamp" FROM latest WHERE value IS NOT NULL
"""


def address_table_as_of(
    spark: SparkSession, base_dir: str, as_of: str | dt.datetime = SNAPSHOT_TIME
) -> DataFrame:
    """The address table as it stood at ``as_of`` (default mid-March 2025)."""
    return table_as_of(_addresses(spark, base_dir), ts_literal(as_of))


ADDRESS_TABLE_AS_OF_SQL = """
WITH a AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM records
  WHERE topic = 'ship_addresses' AND key IS NOT NULL
    AND "timestamp" <= TIMESTAMPTZ '2025-03-15 00:00:00+00'),
w AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS rn
  FROM a)
SELECT key, value, "timestamp", "partition", "offset" FROM w WHERE rn = 1 AND value IS NOT NULL
"""


def address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity history: every address value with the period it was current."""
    addresses = distinct_records(_addresses(spark, base_dir), "timestamp", "key", "value")
    return validity_history(addresses)


ADDRESS_HISTORY_SQL = """
WITH a AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM records
  WHERE topic = 'ship_addresses' AND key IS NOT NULL),
h AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", "offset", "partition") AS valid_to
  FROM a)
SELECT key, value, "timestamp" AS valid_from, valid_to, "partition" AS source_partition,
       "offset" AS source_offset
FROM h WHERE value IS NOT NULL
"""


def compact_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compaction of every topic whose cleanup policy is ``compact``."""
    records = read_table(spark, base_dir, "records")
    configs = read_table(spark, base_dir, "topic_configs")
    compacted_topics = configs.where(F.col("cleanup_policy") == "compact").select("topic")
    # topic_configs holds one row per topic and does not grow with the log
    log = records.join(F.broadcast(compacted_topics), "topic", "left_semi")
    return compact(log)


COMPACT_TOPIC_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM records
  WHERE key IS NOT NULL AND topic IN (SELECT topic FROM topic_configs WHERE cleanup_policy = 'compact')),
w AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM r)
SELECT topic, "partition", "offset", key, value, "timestamp" FROM w WHERE rn = 1
"""


def write_address_history(spark: SparkSession, base_dir: str, table_dir: str) -> str:
    """Store the validity history, merged on source position, so a rerun
    over a longer log replaces changed periods and keeps the rest."""
    from tidelog.sources.sinks import merge_version

    return merge_version(spark, address_history(spark, base_dir), table_dir, ["source_partition", "source_offset"])


def write_compacted_topic(spark: SparkSession, base_dir: str, table_dir: str) -> str:
    """Store the compacted topics as a new version of the table, replacing
    the old one for readers."""
    from tidelog.sources.sinks import write_version

    headers = distinct_records(read_table(spark, base_dir, "records"), "headers")
    full = compact_topic(spark, base_dir).join(headers, IDENTITY)
    return write_version(full, table_dir, partition_by=["topic"])
