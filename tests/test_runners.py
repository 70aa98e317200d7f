"""Jobs that write results: versioned tables, log appends, text files and
resumable runs (commits and file positions)."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir
from tidelog.plans import offsets, records, routing, stored
from tidelog.session import work_root

SCALE = "odd"


def test_group_consume_second_run_reads_nothing(spark, scratch):
    base = data_dir(SCALE)
    first = offsets.consume_group(spark, base, scratch).count()
    assert first == offsets.group_consume(spark, base).count()
    assert offsets.consume_group(spark, base, scratch).count() == 0


def test_appends_continue_offsets(spark, scratch):
    base = data_dir(SCALE)
    log = os.path.join(scratch, "log")
    first = records.append_routed(spark, base, log)
    second = records.append_routed(spark, base, log)
    stored = spark.read.parquet(log)
    assert stored.count() == 2 * first.count()
    assert stored.select("topic", "partition", "offset").distinct().count() == stored.count()
    ends = first.groupBy("topic", "partition").agg(F.max("offset").alias("m"), F.min("offset").alias("lo"))
    assert ends.where("lo <> 0").count() == 0
    assert second.groupBy("topic", "partition").agg(F.min("offset").alias("next_lo")).join(
        ends, ["topic", "partition"]
    ).where("next_lo <> m + 1").count() == 0


def test_missing_partition_fails_before_writing(spark):
    with pytest.raises(ValueError):
        routing.check_partition_exists(spark, data_dir(SCALE), 99)
    routing.check_partition_exists(spark, data_dir(SCALE), 0)


def test_pinned_producer_lists_rejected_records(spark):
    base = data_dir(SCALE)
    produced = stored.produce_pinned(spark, base)
    assert produced.where("key is null").count() == 0
    lists = glob.glob(os.path.join(work_root(spark), "tidelog", "rejected-records", "*"))
    listed = spark.read.parquet(max(lists, key=os.path.getmtime))
    assert_same_rows(listed.toPandas(), routing.rejected_null_keys(spark, base).toPandas())


def test_produced_records_keep_their_values(spark, scratch):
    base = data_dir(SCALE)
    for name, placed in (("a", routing.place_pinned(spark, base)), ("b", routing.place_in_partition(spark, base))):
        log = os.path.join(scratch, name)
        routing.append_produced(placed, log, "purchase_orders")
        got = spark.read.parquet(log).select("partition", "offset", "key", "value").toPandas()
        assert_same_rows(got, placed.select("partition", "offset", "key", "value").toPandas())
