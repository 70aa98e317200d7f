"""A log stored by day, purged day by day.

A purge first looks for expired records, reading no payloads, and then writes
only the days that hold some. All other days keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timeutil import MICROS_PER_DAY, micros
from tidelog.operators.records import distinct_records
from tidelog.plans.offsets import RETENTION_AS_OF, mark_expired
from tidelog.schemas import TABLE_SCHEMAS
from tidelog.sources.tables import read_table
from tidelog.streaming.versions import VersionedTable


def log_by_day(spark: SparkSession, path: str) -> VersionedTable:
    """The log at ``path``, in one bucket for each UTC day of its record times."""
    fields = TABLE_SCHEMAS["records"].fields
    return VersionedTable(spark, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields))


def _day() -> Column:
    # records without a time lie in the bucket of day 0
    return F.coalesce(F.floor(micros("timestamp") / MICROS_PER_DAY), F.lit(0)).cast("int").alias("bucket")


def _next_version(log: VersionedTable) -> int:
    last = log.last_version()
    return 0 if last is None else last + 1


def load_records(log: VersionedTable, records: DataFrame) -> None:
    """Adds ``records`` to the log. A record delivered more than once, now or
    in an earlier load, is stored once."""
    columns = ["timestamp", "key", "value", "headers"]

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return distinct_records(stored.unionByName(new), *columns, "bucket")

    log.update(_next_version(log), records.select(*log.columns, _day()), merge)


def purge(log: VersionedTable, configs: DataFrame, deletions: DataFrame, as_of: str | dt.datetime = RETENTION_AS_OF) -> None:
    """Removes expired records (:func:`tidelog.plans.offsets.mark_expired`)."""
    expired = mark_expired(log.read(), configs, deletions, as_of).where("expired").select(_day())

    def survivors(stored: DataFrame, _: DataFrame) -> DataFrame:
        return mark_expired(stored, configs, deletions, as_of).where(~F.col("expired"))

    log.update(_next_version(log), expired, survivors)


def write_retained(spark: SparkSession, base_dir: str, path: str) -> VersionedTable:
    """Stores the records table by day at ``path`` and purges it."""
    log = log_by_day(spark, path)
    load_records(log, read_table(spark, base_dir, "records"))
    purge(log, read_table(spark, base_dir, "topic_configs"), read_table(spark, base_dir, "record_deletions"))
    return log
