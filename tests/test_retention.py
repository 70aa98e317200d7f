"""The log stored by day: purges keep the files of days without expired records."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from table_checks import assert_same_rows, data_dir, duck
from tidelog.plans import offsets, retention, stored
from tidelog.schemas import TABLE_SCHEMAS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_purged_log_matches_sql(spark, scale):
    base = data_dir(scale)
    expected = duck(base).execute(offsets.APPLY_RETENTION_SQL).df()
    got = stored.apply_retention(spark, base).select("topic", "partition", "offset", "key", "value", "timestamp").toPandas()
    assert_same_rows(got, expected[list(got.columns)])


def test_purge_writes_only_days_with_expired_records(spark, scratch):
    def day(n):
        return dt.datetime(2025, 3, n, 12, tzinfo=dt.timezone.utc)

    # made-up records: one a day and topic
    rows = [(topic, 0, n, day(n), "k", "v", None) for n in range(1, 11) for topic in ("events", "table")]
    records = spark.createDataFrame([*rows, ("events", 1, 0, None, None, None, None)], TABLE_SCHEMAS["records"])
    configs = [("events", "delete", 5 * 86_400_000, "text", None), ("table", "compact", 1, "text", None)]
    configs = spark.createDataFrame(configs, TABLE_SCHEMAS["topic_configs"])
    deletions = spark.createDataFrame([("table", 0, 3, None, None)], TABLE_SCHEMAS["record_deletions"])
    log = retention.log_by_day(spark, f"{scratch}/log")
    retention.load_records(log, records)
    retention.load_records(log, records.where("offset > 8"))  # delivered again
    assert log.read().count() == 21

    def written(version):
        return {int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{scratch}/log/rows/version={version}/bucket=*")}

    retention.purge(log, configs, deletions, day(8))
    left = {(r.topic, r.offset) for r in log.read().where("timestamp is not null").collect()}
    assert left == {("events", n) for n in range(3, 11)} | {("table", n) for n in range(3, 11)}
    assert written(2) == set()  # both days are empty now
    retention.purge(log, configs, deletions, day(10))
    epoch = dt.date(1970, 1, 1)
    assert written(3) == {(dt.date(2025, 3, n) - epoch).days for n in (3, 4)}
    assert log.read().count() == 15
    retention.purge(log, configs, deletions, day(10))
    assert written(4) == set() and log.read().count() == 15
