"""Properties of the physical plans that matter on large logs."""

from __future__ import annotations

import re

import pytest

from table_checks import data_dir
from tidelog.plans import offsets, profiles, records, routing, search
from tidelog.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(profiles.topic_daily_volume(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("headers" not in s for s in schemas)
    plan = plan_of(offsets.partition_summary(spark, data_dir("sf0.01")))
    assert all("value" not in s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", plan))


def test_top_keys_limit_before_the_shuffle(spark):
    plan = plan_of(profiles.daily_top_keys(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_key_hash_runs_on_arrow_batches(spark):
    plan = plan_of(routing.partition_by_key(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_search_index_shuffles_records_once_and_lists_once(spark):
    plan = plan_of(search.index_lists(read_table(spark, data_dir("sf0.01"), "records")))
    assert len(re.findall(r"Exchange \w+partitioning", plan)) == 2
    assert len(re.findall(r"\bSort \[", plan)) == 2
