"""Per-key event-time windows over the application log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE
from tidelog.operators.records import distinct_records, select_topics
from tidelog.operators.windows import (
    hopping_counts,
    periodic_running_counts,
    sessions,
    sliding_counts,
    tumbling_counts,
)
from tidelog.sources.tables import read_table

LOG = "app_events"


def keyed_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed application-log records, each stored record once."""
    logs = select_topics(read_table(spark, base_dir, "records"), LOG).where(F.col("key").isNotNull())
    return distinct_records(logs, "key", "timestamp")


def window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per key and hour."""
    return tumbling_counts(keyed_log(spark, base_dir), "key", "timestamp", MICROS_PER_HOUR)


_KEYED_LOG = """(SELECT DISTINCT "partition", "offset", key, "timestamp" FROM records
   WHERE topic = 'app_events' AND key IS NOT NULL)"""

WINDOW_TUMBLING_SQL = f"""
SELECT key, to_timestamp(floor(epoch_ms("timestamp") / 3600000) * 3600) AS window_start,
       to_timestamp(floor(epoch_ms("timestamp") / 3600000) * 3600 + 3600) AS window_end, count(*) AS records
FROM {_KEYED_LOG} GROUP BY ALL
"""


def window_hopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per key in one-hour windows advancing every fifteen minutes."""
    return hopping_counts(keyed_log(spark, base_dir), "key", "timestamp", MICROS_PER_HOUR, 15 * MICROS_PER_MINUTE)


WINDOW_HOPPING_SQL = f"""
WITH s AS (SELECT key, floor(epoch_ms("timestamp") / 900000) * 900 AS s0 FROM {_KEYED_LOG}),
x AS (SELECT key, s0 - k * 900 AS ws FROM s, (SELECT unnest([0, 1, 2, 3]) AS k))
SELECT key, to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, count(*) AS records
FROM x GROUP BY ALL
"""


def window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each key and instant with records, its records in the ten minutes
    up to and including that instant."""
    return sliding_counts(keyed_log(spark, base_dir), "key", "timestamp", 10 * MICROS_PER_MINUTE)


WINDOW_SLIDING_SQL = f"""
WITH r AS {_KEYED_LOG},
t AS (SELECT key, epoch_us("timestamp") AS us, count(*) AS n FROM r GROUP BY ALL),
w AS (SELECT key, us, sum(n) OVER (PARTITION BY key ORDER BY us RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS records FROM t)
SELECT key, make_timestamp(us - 600000000)::TIMESTAMPTZ AS window_start, make_timestamp(us)::TIMESTAMPTZ AS window_end,
       CAST(records AS BIGINT) AS records FROM w
"""


def window_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key sessions closed by thirty minutes without records."""
    return sessions(keyed_log(spark, base_dir), "key", "timestamp", 30 * MICROS_PER_MINUTE)


WINDOW_SESSION_SQL = f"""
WITH r AS {_KEYED_LOG},
g AS (SELECT key, "timestamp", CASE WHEN lag("timestamp") OVER w IS NULL
        OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000 THEN 1 ELSE 0 END AS opens
      FROM r WINDOW w AS (PARTITION BY key ORDER BY "timestamp")),
s AS (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY "timestamp", opens DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS records
FROM s GROUP BY key, sid
"""


def process_periodic(spark: SparkSession, base_dir: str) -> DataFrame:
    """At the end of every UTC day, each active key's running record count."""
    return periodic_running_counts(keyed_log(spark, base_dir), "key", "timestamp", MICROS_PER_DAY)


PROCESS_PERIODIC_SQL = f"""
WITH d AS (SELECT key, floor(epoch_ms("timestamp") / 86400000) * 86400 + 86400 AS e, count(*) AS n
           FROM {_KEYED_LOG} GROUP BY ALL)
SELECT key, to_timestamp(e) AS interval_end,
       CAST(sum(n) OVER (PARTITION BY key ORDER BY e) AS BIGINT) AS running_records FROM d
"""
