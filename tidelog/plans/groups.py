"""Looking after consumer groups: their health, what may be deleted under them,
and moving them to a copy of the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.text import utf8_length
from tidelog.functions.timeutil import micros
from tidelog.operators.offsets import (
    GROUP_PARTITION,
    PARTITION,
    distinct_commits,
    latest_commits,
    offset_bucket,
    offsets_below,
)
from tidelog.operators.records import distinct_records
from tidelog.operators.scan import number_rows
from tidelog.plans.offsets import log_end_at_commits, reset_commits
from tidelog.session import materialize
from tidelog.sources.tables import read_table

#: Commits of a group partition that its health is judged by.
RECENT_COMMITS = 10


def group_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each group keeps up with each partition it commits for, judged by
    its last ten commits.

    ``stopped``: silent for longer than those commits span. ``rewound``,
    ``stalled``: the position fell, or never moved. ``behind``: the lag never
    shrinks. ``ok``: anything else, and always when a lag reached zero."""
    records = read_table(spark, base_dir, "records").select("topic", "partition", "offset", "timestamp")
    commits = distinct_commits(read_table(spark, base_dir, "commits"))
    newest = commits.agg(F.max(micros("commit_ts"))).first()[0]
    newest_first = Window.partitionBy(*GROUP_PARTITION).orderBy(F.desc("commit_ts"), F.desc("committed_offset"))
    recent = materialize(
        commits.withColumn("_n", F.row_number().over(newest_first)).where(F.col("_n") <= RECENT_COMMITS).drop("_n")
    )
    ends = records.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("_end"))
    commit = F.struct(
        micros("commit_ts").alias("us"),
        F.col("committed_offset").alias("at"),
        (F.col("end_at_commit") - F.col("committed_offset")).alias("lag"),
    )
    # ten commits at most for each group partition
    judged = (
        log_end_at_commits(recent, records)
        .groupBy(*GROUP_PARTITION)
        .agg(F.sort_array(F.collect_list(commit)).alias("c"))
        .join(ends, PARTITION)
    )
    first, last = F.element_at("c", 1), F.element_at("c", -1)
    steps = F.zip_with(
        F.slice("c", 1, F.size("c") - 1),
        F.slice("c", 2, F.size("c")),
        lambda a, b: F.struct((b["at"] - a["at"]).alias("moved"), (b["lag"] - a["lag"]).alias("grown")),
    )
    current_lag = F.col("_end") - last["at"]
    status = (
        F.when(current_lag <= 0, "ok")
        .when(F.lit(newest) - last["us"] > last["us"] - first["us"], "stopped")
        .when(F.exists("c", lambda x: x["lag"] <= 0), "ok")
        .when(F.exists(steps, lambda s: s["moved"] < 0), "rewound")
        .when(F.forall(steps, lambda s: s["moved"] == 0), "stalled")
        .when(F.forall(steps, lambda s: s["grown"] >= 0), "behind")
        .otherwise("ok")
    )
    return judged.select(*GROUP_PARTITION, current_lag.alias("current_lag"), status.alias("status"))


GROUP_HEALTH_REPORT_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM commits),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM records GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY commit_ts DESC, committed_offset DESC) AS rn FROM c),
l AS (
  SELECT w.*, b.hi, coalesce((SELECT max(r."offset") + 1 FROM records r WHERE r.topic = w.topic
      AND r."partition" = w."partition" AND r."timestamp" <= w.commit_ts), b.lo) - committed_offset AS lag
  FROM w JOIN b ON b.topic = w.topic AND b."partition" = w."partition" WHERE rn <= 10),
s AS (
  SELECT *, committed_offset - lag(committed_offset) OVER o AS moved, lag - lag(lag) OVER o AS grown
  FROM l WINDOW o AS (PARTITION BY group_id, topic, "partition" ORDER BY rn DESC)),
g AS (
  SELECT group_id, topic, "partition", max(hi) - arg_min(committed_offset, rn) AS current_lag, min(lag) AS least_lag,
         min(moved) AS least_move, max(moved) AS most_move, min(grown) AS least_growth,
         min(commit_ts) AS first_ts, max(commit_ts) AS last_ts
  FROM s GROUP BY ALL)
SELECT group_id, topic, "partition", current_lag,
       CASE WHEN current_lag <= 0 THEN 'ok'
            WHEN (SELECT max(commit_ts) FROM commits) - last_ts > last_ts - first_ts THEN 'stopped'
            WHEN least_lag <= 0 THEN 'ok'
            WHEN least_move < 0 THEN 'rewound'
            WHEN coalesce(most_move, 0) = 0 THEN 'stalled'
            WHEN coalesce(least_growth, 0) >= 0 THEN 'behind'
            ELSE 'ok' END AS status
FROM g
"""


def safe_delete_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each partition can be deleted without taking an unread record
    from any group, which group holds it back, and what that frees.

    Covers the topics under the ``delete`` policy that some group reads. A
    group that never committed for a partition still needs all of it."""
    records = read_table(spark, base_dir, "records")
    commits = read_table(spark, base_dir, "commits")
    configs = read_table(spark, base_dir, "topic_configs").where(F.col("cleanup_policy") == "delete")
    # topic settings: one row per topic, a table that does not grow with the log
    readers = commits.select("group_id", "topic").distinct().join(F.broadcast(configs.select("topic")), "topic", "left_semi")
    bounds = records.groupBy(*PARTITION).agg(F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end"))
    position = F.struct(F.coalesce("committed_offset", "_first").alias("at"), "group_id")
    plan = materialize(
        readers.join(bounds, "topic")
        .join(latest_commits(commits), GROUP_PARTITION, "left")
        .groupBy(*PARTITION, "_first", "_end")
        .agg(F.min(position).alias("p"))
        .select(
            *PARTITION,
            F.least(F.greatest("p.at", "_first"), "_end").alias("before_offset"),
            F.col("p.group_id").alias("slowest_group"),
        )
    )
    size = F.coalesce(utf8_length("key"), F.lit(0)) + F.coalesce(utf8_length("value"), F.lit(0))
    freed = (
        records.select("topic", "partition", "offset", size.alias("bytes"))
        .join(plan, PARTITION)
        .where(F.col("offset") < F.col("before_offset"))
        .select("topic", "partition", "offset", "bytes")
        .distinct()
        .groupBy(*PARTITION)
        .agg(F.count(F.lit(1)).alias("free_records"), F.sum("bytes").alias("free_bytes"))
    )
    return plan.join(freed, PARTITION, "left").select(
        *PARTITION,
        "before_offset",
        "slowest_group",
        F.coalesce("free_records", F.lit(0)).alias("free_records"),
        F.coalesce("free_bytes", F.lit(0)).alias("free_bytes"),
    )


SAFE_DELETE_PLAN_SQL = """
WITH b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM records GROUP BY ALL),
c AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY commit_ts DESC, committed_offset DESC) AS rn FROM commits),
g AS (SELECT DISTINCT group_id, topic FROM commits
      WHERE topic IN (SELECT topic FROM topic_configs WHERE cleanup_policy = 'delete')),
p AS (
  SELECT b.*, g.group_id, coalesce(c.committed_offset, b.lo) AS pos
  FROM g JOIN b ON b.topic = g.topic
  LEFT JOIN c ON c.rn = 1 AND c.group_id = g.group_id AND c.topic = b.topic AND c."partition" = b."partition"),
m AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY pos, group_id) AS rn FROM p),
d AS (SELECT topic, "partition", least(greatest(pos, lo), hi) AS before_offset, group_id AS slowest_group FROM m WHERE rn = 1),
r AS (SELECT DISTINCT topic, "partition", "offset", coalesce(strlen(key), 0) + coalesce(strlen(value), 0) AS bytes FROM records)
SELECT d.*, count(r."offset") AS free_records, CAST(coalesce(sum(r.bytes), 0) AS BIGINT) AS free_bytes
FROM d LEFT JOIN r ON r.topic = d.topic AND r."partition" = d."partition" AND r."offset" < d.before_offset
GROUP BY ALL
"""


def write_delete_requests(plan: DataFrame, requests_dir: str, requested_by: str = "retention") -> None:
    """Append a plan as requests to delete records."""
    plan.select(
        *PARTITION,
        "before_offset",
        F.current_timestamp().alias("requested_ts"),
        F.lit(requested_by).alias("requested_by"),
    ).write.mode("append").parquet(requests_dir)


def mirrored_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each group reads on in a copy of the log whose offsets start at 0
    and have no holes: the stored records before its position, and how many it
    has not read."""
    offsets = read_table(spark, base_dir, "records").select(*PARTITION, "offset")
    positions = materialize(latest_commits(read_table(spark, base_dir, "commits")))
    placed = offsets_below(offsets, positions, GROUP_PARTITION, "committed_offset", "mirror_offset")
    totals = offsets.groupBy(*PARTITION).agg(F.count_distinct("offset").alias("_n"))
    return placed.join(totals, PARTITION, "left").select(
        *GROUP_PARTITION,
        "committed_offset",
        "mirror_offset",
        (F.coalesce("_n", F.lit(0)) - F.col("mirror_offset")).alias("unread"),
    )


MIRRORED_POSITIONS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM records),
c AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY commit_ts DESC, committed_offset DESC) AS rn FROM commits)
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       count(o."offset") FILTER (WHERE o."offset" < c.committed_offset) AS mirror_offset,
       count(o."offset") FILTER (WHERE o."offset" >= c.committed_offset) AS unread
FROM c LEFT JOIN o ON o.topic = c.topic AND o."partition" = c."partition"
WHERE c.rn = 1 GROUP BY ALL
"""


def mirrored_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log with each partition's records numbered from 0 in offset order."""
    records = distinct_records(read_table(spark, base_dir, "records"), "timestamp", "key", "value", "headers")
    numbers = number_rows(records.select(*PARTITION, "offset"), PARTITION, offset_bucket("offset"), ["offset"], "_n")
    return records.join(numbers, [*PARTITION, "offset"]).withColumn("offset", F.col("_n")).drop("_n")


def write_mirror(spark: SparkSession, base_dir: str, mirror_dir: str) -> DataFrame:
    """Copy the log to ``mirror_dir/records`` and then store every group's
    translated position in ``mirror_dir/commits``; returns the positions."""
    from tidelog.sources.sinks import LOG_COLUMNS

    mirrored_records(spark, base_dir).select(*LOG_COLUMNS).write.partitionBy("topic").parquet(f"{mirror_dir}/records")
    positions = materialize(mirrored_positions(spark, base_dir))
    moved = positions.select("group_id", *PARTITION, F.col("mirror_offset").alias("offset"))
    reset_commits(moved, F.col("group_id"), dt.datetime.now(dt.timezone.utc)).write.parquet(f"{mirror_dir}/commits")
    return positions
