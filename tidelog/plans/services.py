"""Reports on services, from the request lines in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.timeutil import utc_day
from tidelog.operators.records import distinct_records, select_topics
from tidelog.sources.tables import read_table

#: Level, service, method, path, status and latency, with single spaces between them.
REQUEST_LINE = r"\A[^ ]* [^ ]* [^ ]* /[^ ]* [0-9]{3} [0-9]+(\.[0-9]+)?ms\z"


def endpoint_health_report(spark: SparkSession, base_dir: str, percent: int = 95) -> DataFrame:
    """Requests, server errors and slow responses per day, service and
    endpoint: the path without a number at its end.

    Equal latencies are counted together first, so the percentile is exact and
    a busy endpoint brings one row for each latency it has."""
    logs = select_topics(read_table(spark, base_dir, "records"), "app_events")
    lines = distinct_records(logs.where(F.col("value").rlike(REQUEST_LINE)), "timestamp", "value")
    parts = lines.select(utc_day("timestamp").alias("day"), F.split("value", " ").alias("p"))
    group = ["day", "service", "endpoint"]
    counted = (
        parts.select(
            "day",
            F.col("p")[1].alias("service"),
            F.regexp_replace(F.col("p")[3], r"/[0-9]+\z", "").alias("endpoint"),
            F.col("p")[4].startswith("5").cast("long").alias("failed"),
            F.expr("cast(left(p[5], length(p[5]) - 2) as double)").alias("latency"),
        )
        .groupBy(*group, "latency")
        .agg(F.count("*").alias("n"), F.sum("failed").alias("failed"))
    )
    upto = Window.partitionBy(*group).orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)
    enough = F.sum("n").over(upto) * 100 >= F.sum("n").over(Window.partitionBy(*group)) * percent
    return (
        counted.withColumn("slow", F.when(enough, F.col("latency")))
        .groupBy(*group)
        .agg(F.sum("n").alias("requests"), F.sum("failed").alias("failed"), F.min("slow").alias(f"p{percent}_ms"))
    )


ENDPOINT_HEALTH_REPORT_SQL = r"""
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp", string_split(value, ' ') AS p FROM records
           WHERE topic = 'app_events' AND value IS NOT NULL),
r AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, p[2] AS service, regexp_replace(p[4], '/[0-9]+$', '') AS endpoint,
             p[5] AS status, CAST(p[6][:-3] AS DOUBLE) AS latency
      FROM d WHERE len(p) = 6 AND starts_with(p[4], '/') AND regexp_full_match(p[5], '[0-9]{3}')
        AND regexp_full_match(p[6], '[0-9]+(\.[0-9]+)?ms'))
SELECT day, service, endpoint, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN '500' AND '599') AS failed,
       quantile_disc(latency, 0.95) AS p95_ms
FROM r GROUP BY ALL
"""
