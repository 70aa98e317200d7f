"""Offsets and consumer groups: partition profiles, lag, replays, retention."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.timeutil import MICROS_PER_HOUR, micros, ts_literal, utc_hour
from tidelog.operators.asof import asof_join
from tidelog.operators.offsets import (
    COMMIT_IDENTITY,
    GROUP_PARTITION,
    PARTITION,
    distinct_commits,
    latest_commits,
    offset_bucket,
    offsets_below,
    partition_bounds,
    records_from,
    start_positions,
)
from tidelog.operators.records import distinct_records, select_topics
from tidelog.operators.scan import neighbor, prefix_aggregate
from tidelog.session import materialize
from tidelog.sources.tables import read_table

SEEK_TIME = "2025-03-20T00:00:00Z"
RETENTION_AS_OF = "2025-03-31T00:00:00Z"
INDEX_START = "2025-03-03T00:00:00Z"
INDEX_END = "2025-03-31T00:00:00Z"
LATE_AFTER_MS = 10 * 60 * 1000


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "records")


def _commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "commits")


def partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic description as a table: first offset, end offset and stored
    records of every partition."""
    return partition_bounds(_records(spark, base_dir).select("topic", "partition", "offset"))


PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS records
FROM records GROUP BY ALL
"""


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and partition of the topics it reads: committed offset, end
    offset and lag (null where the group never committed)."""
    records = _records(spark, base_dir)
    commits = _commits(spark, base_dir)
    ends = records.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("end_offset"))
    group_topics = commits.select("group_id", "topic").distinct()
    rows = group_topics.join(ends, "topic", "inner")
    current = latest_commits(commits)
    joined = rows.join(current, GROUP_PARTITION, "left")
    return joined.select(
        *GROUP_PARTITION,
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


CONSUMER_LAG_SQL = """
WITH e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM records GROUP BY ALL),
g AS (SELECT DISTINCT group_id, topic FROM commits),
c AS (SELECT group_id, topic, "partition", committed_offset,
             row_number() OVER (PARTITION BY group_id, topic, "partition"
                                ORDER BY commit_ts DESC, committed_offset DESC) AS rn FROM commits)
SELECT g.group_id, g.topic, e."partition", c.committed_offset, e.end_offset,
       e.end_offset - c.committed_offset AS lag
FROM g JOIN e ON e.topic = g.topic
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = g.topic AND c."partition" = e."partition" AND c.rn = 1
"""


def commit_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits pointing past the end or before the start of the stored log,
    or at a partition with no records."""
    bounds = _records(spark, base_dir).groupBy(*PARTITION).agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    c = distinct_commits(_commits(spark, base_dir)).join(bounds, PARTITION, "left")
    problem = (
        F.when(F.col("_lo").isNull(), F.lit("unknown_partition"))
        .when(F.col("committed_offset") > F.col("_hi") + 1, F.lit("beyond_end"))
        .when(F.col("committed_offset") < F.col("_lo"), F.lit("before_start"))
    )
    return (
        c.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("group_id", "topic", "partition", "commit_ts", "committed_offset", "problem")
    )


COMMIT_VALIDATION_SQL = """
WITH b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM records GROUP BY ALL),
c AS (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM commits),
p AS (
  SELECT c.*, CASE WHEN b.lo IS NULL THEN 'unknown_partition'
                   WHEN committed_offset > b.hi + 1 THEN 'beyond_end'
                   WHEN committed_offset < b.lo THEN 'before_start' END AS problem
  FROM c LEFT JOIN b ON b.topic = c.topic AND b."partition" = c."partition")
SELECT * FROM p WHERE problem IS NOT NULL
"""


def log_end_at_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """``commits`` with ``end_at_commit``, the end of the log at each: 1 + the
    largest offset whose record time is at or before the commit (record time
    stands in for append time), or the partition's first offset when there is
    none yet. Null where the partition has no records."""
    firsts = records.groupBy(*PARTITION).agg(F.min("offset").alias("_first"))
    looked = asof_join(
        commits,
        records,
        by=PARTITION,
        left_time="commit_ts",
        right_time="timestamp",
        right_order=["offset"],
        right_values=["offset"],
        match="_m",
        left_identity=COMMIT_IDENTITY,
        prefer=["offset"],
        prune_right=True,
    )
    end = F.coalesce(F.col("_m.offset") + 1, F.col("_first"))
    return looked.join(firsts, PARTITION, "left").select(*COMMIT_IDENTITY, end.alias("end_at_commit"))


def lag_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag of every group partition at each of its commits
    (:func:`log_end_at_commits`)."""
    records = _records(spark, base_dir).select("topic", "partition", "offset", "timestamp")
    commits = materialize(distinct_commits(_commits(spark, base_dir)))
    return log_end_at_commits(commits, records).withColumn("lag", F.col("end_at_commit") - F.col("committed_offset"))


LAG_TIMELINE_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM commits),
f AS (SELECT topic, "partition", min("offset") AS first_offset FROM records GROUP BY ALL),
m AS (
  SELECT c.group_id, c.topic, c."partition", c.commit_ts, c.committed_offset, max(r."offset") AS hi
  FROM c LEFT JOIN records r ON r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" <= c.commit_ts
  GROUP BY ALL)
SELECT m.group_id, m.topic, m."partition", m.commit_ts, m.committed_offset,
       coalesce(m.hi + 1, f.first_offset) AS end_at_commit,
       coalesce(m.hi + 1, f.first_offset) - m.committed_offset AS lag
FROM m LEFT JOIN f ON f.topic = m.topic AND f."partition" = m."partition"
"""


def _ordered_commits(commits: DataFrame) -> DataFrame:
    c = distinct_commits(commits)
    return c.withColumn("_us", micros("commit_ts"))


def reprocessed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewinds of committed positions and how many stored records each one
    makes the group read again."""
    c = _ordered_commits(_commits(spark, base_dir))
    scanned = prefix_aggregate(
        c,
        GROUP_PARTITION,
        F.floor(F.col("_us") / F.lit(24 * MICROS_PER_HOUR)),
        ["_us", "committed_offset"],
        F.col("committed_offset"),
        "max",
        "_prior_max",
        inclusive=False,
    )
    # a few rows, read three times below
    rewinds = materialize(
        scanned.where(F.col("committed_offset") < F.col("_prior_max")).select(
            *GROUP_PARTITION,
            "commit_ts",
            F.col("committed_offset").alias("from_offset"),
            F.col("_prior_max").alias("to_offset"),
        )
    )
    offsets = _records(spark, base_dir).select("topic", "partition", "offset")
    ident = [*GROUP_PARTITION, "commit_ts", "from_offset"]
    # both ends of every range in one lookup: records = below(to) - below(from)
    ends = rewinds.select(*ident, F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("to_offset").alias("at")),
        F.struct(F.lit(-1).alias("sign"), F.col("from_offset").alias("at")),
    )).alias("e")).select(*ident, "e.sign", "e.at")
    counted = offsets_below(offsets, ends, [*ident, "sign"], "at", "stored_below")
    totals = counted.groupBy(*ident).agg(F.sum(F.col("sign") * F.col("stored_below")).cast("long").alias("records"))
    return rewinds.join(totals, ident).select(*ident, "to_offset", "records")


REPROCESSED_RECORDS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM commits),
s AS (
  SELECT *, max(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
             ORDER BY commit_ts, committed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM c),
w AS (SELECT group_id, topic, "partition", commit_ts, committed_offset AS from_offset, prior_max AS to_offset
      FROM s WHERE committed_offset < prior_max),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM records)
SELECT w.group_id, w.topic, w."partition", w.commit_ts, w.from_offset, w.to_offset,
       count(o."offset") AS records
FROM w LEFT JOIN o ON o.topic = w.topic AND o."partition" = w."partition"
  AND o."offset" >= w.from_offset AND o."offset" < w.to_offset
GROUP BY ALL
"""


def group_consume_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets each group advanced per topic and UTC hour, from the movement
    of consecutive commits of each partition (negative for a rewind)."""
    c = _ordered_commits(_commits(spark, base_dir))
    linked = neighbor(
        c,
        GROUP_PARTITION,
        F.floor(F.col("_us") / F.lit(24 * MICROS_PER_HOUR)),
        ["_us", "committed_offset"],
        F.col("committed_offset"),
        "_prev",
        direction="prev",
    )
    moves = linked.where(F.col("_prev").isNotNull())
    return moves.groupBy("group_id", "topic", utc_hour("commit_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.sum(F.col("committed_offset") - F.col("_prev")).cast("long").alias("advanced"),
    )


GROUP_CONSUME_RATE_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY commit_ts, committed_offset) AS prev FROM c)
SELECT group_id, topic, to_timestamp(floor(epoch_ms(commit_ts) / 3600000) * 3600) AS hour_start,
       count(*) AS commits, sum(committed_offset - prev) AS advanced
FROM l WHERE prev IS NOT NULL GROUP BY ALL
"""


def offsets_for_times(spark: SparkSession, base_dir: str, at: str | dt.datetime = SEEK_TIME) -> DataFrame:
    """Per partition, the first offset whose record time is at or after
    ``at`` (late records with earlier times do not stop the search), or the
    partition's end when there is none: the positions a reset to that time
    commits."""
    t = ts_literal(at)
    return _records(spark, base_dir).groupBy(*PARTITION).agg(
        F.coalesce(
            F.min(F.when(F.col("timestamp") >= t, F.col("offset"))), F.max("offset") + 1
        ).alias("offset")
    )


OFFSETS_FOR_TIMES_SQL = """
SELECT topic, "partition",
       coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-20 00:00:00+00'),
                max("offset") + 1) AS "offset"
FROM records GROUP BY ALL
"""


def reset_commits(positions: DataFrame, group_id: str | Column, commit_ts: str | dt.datetime) -> DataFrame:
    """Commit rows that move ``group_id`` (a name, or a column of names) to
    ``positions`` (topic, partition, offset), ready to append to the commits
    table."""
    return positions.select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        F.col("offset").alias("committed_offset"),
        ts_literal(commit_ts).alias("commit_ts"),
        F.lit(None).cast("string").alias("client_id"),
        F.lit(None).cast("string").alias("metadata"),
    )


def hourly_time_index(
    spark: SparkSession,
    base_dir: str,
    start: str | dt.datetime = INDEX_START,
    end: str | dt.datetime = INDEX_END,
) -> DataFrame:
    """A seek index: per partition and UTC hour in [start, end), the first
    offset whose record time is at or after the hour's start, else the
    partition's end.

    Records are first reduced to the smallest offset per partition and hour
    (later hours beyond ``end`` collapse into one bucket), then a running
    minimum from the last hour backwards fills the grid; the grid is as large
    as the output.
    """
    s, e = ts_literal(start), ts_literal(end)
    r = _records(spark, base_dir).select("topic", "partition", "offset", "timestamp")
    ends = r.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("_end"))
    hour = F.when(F.col("timestamp") >= e, e).otherwise(utc_hour("timestamp"))
    per_hour = (
        r.where(F.col("timestamp") >= s)
        .groupBy(*PARTITION, hour.alias("hour_start"))
        .agg(F.min("offset").alias("_min"))
    )
    grid = ends.select(
        *PARTITION, "_end", F.explode(F.sequence(s, e, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    later = Window.partitionBy(*PARTITION).orderBy(F.col("hour_start").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = grid.join(per_hour, [*PARTITION, "hour_start"], "left").withColumn(
        "_next", F.min("_min").over(later)
    )
    return filled.where(F.col("hour_start") < e).select(
        *PARTITION, "hour_start", F.coalesce(F.col("_next"), F.col("_end")).alias("offset")
    )


HOURLY_TIME_INDEX_SQL = """
WITH p AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM records GROUP BY ALL),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-03 00:00:00+00', TIMESTAMPTZ '2025-03-30 23:00:00+00',
                                    INTERVAL 1 HOUR)) AS hour_start),
g AS (SELECT * FROM p CROSS JOIN h)
SELECT g.topic, g."partition", g.hour_start,
       coalesce((SELECT min(r."offset") FROM records r WHERE r.topic = g.topic AND r."partition" = g."partition"
                 AND r."timestamp" >= g.hour_start), g.end_offset) AS "offset"
FROM g
"""


def offset_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holes in each partition's offsets between its first and last stored
    offset. The successor lookup runs per offset range, so a large partition
    is spread over many tasks."""
    offsets = _records(spark, base_dir).select("topic", "partition", "offset").distinct()
    linked = neighbor(
        offsets, PARTITION, offset_bucket("offset"), ["offset"], F.col("offset"), "_next", "next"
    )
    return linked.where(F.col("_next") > F.col("offset") + 1).select(
        *PARTITION,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


OFFSET_GAP_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""


def late_arrival_report(spark: SparkSession, base_dir: str, late_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Records whose time lies more than ``late_ms`` behind the newest time
    already stored at a smaller offset of their partition."""
    d = distinct_records(_records(spark, base_dir), "timestamp").withColumn("_us", micros("timestamp"))
    scanned = prefix_aggregate(
        d, PARTITION, offset_bucket("offset"), ["offset"], F.col("_us"), "max", "_high", inclusive=False
    )
    lateness = F.floor((F.col("_high") - F.col("_us")) / 1000).cast("long")
    return (
        scanned.withColumn("lateness_ms", lateness)
        .where(F.col("lateness_ms") > late_ms)
        .select(*PARTITION, "offset", "timestamp", "lateness_ms")
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records),
h AS (SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM d)
SELECT topic, "partition", "offset", "timestamp", CAST(floor((high - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM h WHERE (high - epoch_us("timestamp")) / 1000 > 600000
"""


def replay_from_offsets(
    spark: SparkSession,
    base_dir: str,
    group_id: str = "audit-replay",
    topic: str = "ship_addresses",
    reset: str = "earliest",
) -> DataFrame:
    """Read ``topic`` for ``group_id`` from its committed positions, falling
    back to the ``reset`` policy where it has none."""
    records = select_topics(_records(spark, base_dir), topic)
    starts = start_positions(records, _commits(spark, base_dir), group_id, [topic], reset)
    d = distinct_records(records, "timestamp", "key", "value")
    return records_from(d, starts).select("partition", "offset", "key", "value", "timestamp")


REPLAY_FROM_OFFSETS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM records WHERE topic = 'ship_addresses'),
f AS (SELECT "partition", min("offset") AS first_offset FROM r GROUP BY ALL),
c AS (SELECT "partition", committed_offset,
             row_number() OVER (PARTITION BY "partition" ORDER BY commit_ts DESC, committed_offset DESC) AS rn
      FROM commits WHERE group_id = 'audit-replay' AND topic = 'ship_addresses'),
s AS (SELECT f."partition", coalesce(c.committed_offset, f.first_offset) AS start_offset
      FROM f LEFT JOIN c ON c."partition" = f."partition" AND c.rn = 1)
SELECT r.* FROM r JOIN s USING ("partition") WHERE r."offset" >= s.start_offset
"""


CONSUMER_GROUP = "search-indexer"
CONSUMED_TOPICS = ["app_events", "purchase_orders"]


def group_consume(
    spark: SparkSession,
    base_dir: str,
    group_id: str = CONSUMER_GROUP,
    topics: tuple[str, ...] = tuple(CONSUMED_TOPICS),
) -> DataFrame:
    """Batch form of the consumer programs: the records ``group_id`` reads
    next, from its committed positions (earliest where it has none)."""
    records = select_topics(_records(spark, base_dir), list(topics))
    starts = start_positions(records, _commits(spark, base_dir), group_id, list(topics), "earliest")
    d = distinct_records(records, "timestamp", "key", "value")
    return records_from(d, starts).select("topic", "partition", "offset", "key", "value", "timestamp")


def next_commits(consumed: DataFrame, group_id: str, commit_ts: str | dt.datetime) -> DataFrame:
    """The commits that follow processing ``consumed``: per partition read,
    its largest offset plus 1."""
    ends = consumed.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("offset"))
    return reset_commits(ends, group_id, commit_ts)


GROUP_CONSUME_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM records
           WHERE topic IN ('app_events', 'purchase_orders')),
f AS (SELECT topic, "partition", min("offset") AS first_offset FROM r GROUP BY ALL),
c AS (SELECT topic, "partition", committed_offset,
             row_number() OVER (PARTITION BY topic, "partition" ORDER BY commit_ts DESC, committed_offset DESC) AS rn
      FROM commits WHERE group_id = 'search-indexer'),
s AS (SELECT f.topic, f."partition", coalesce(c.committed_offset, f.first_offset) AS start_offset
      FROM f LEFT JOIN c ON c.topic = f.topic AND c."partition" = f."partition" AND c.rn = 1)
SELECT r.* FROM r JOIN s ON s.topic = r.topic AND s."partition" = r."partition" WHERE r."offset" >= s.start_offset
"""


def mark_expired(
    log: DataFrame, configs: DataFrame, deletions: DataFrame, as_of: str | dt.datetime = RETENTION_AS_OF
) -> DataFrame:
    """``log`` with a column ``expired``: records of ``delete``-policy topics
    older than their retention, and records below the highest requested cutoff
    of their partition (the record at the cutoff survives)."""
    # topic settings: one row per topic, a table that does not grow with the log
    horizon = configs.where((F.col("cleanup_policy") == "delete") & F.col("retention_ms").isNotNull()).select(
        "topic", (micros(ts_literal(as_of)) - F.col("retention_ms") * 1000).alias("_min_us")
    )
    cutoffs = deletions.groupBy(*PARTITION).agg(F.max("before_offset").alias("_cutoff"))
    old = F.coalesce(micros("timestamp") < F.col("_min_us"), F.lit(False))
    below = F.coalesce(F.col("offset") < F.col("_cutoff"), F.lit(False))
    judged = log.join(F.broadcast(horizon), "topic", "left").join(cutoffs, PARTITION, "left")
    return judged.select(*log.columns, (old | below).alias("expired"))


def retained_records(spark: SparkSession, base_dir: str, as_of: str | dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """The log after time retention and delete requests (:func:`mark_expired`).
    Offsets are unchanged."""
    log = distinct_records(_records(spark, base_dir), "key", "value", "timestamp")
    tables = (read_table(spark, base_dir, name) for name in ("topic_configs", "record_deletions"))
    return mark_expired(log, *tables, as_of).where(~F.col("expired")).drop("expired")


def apply_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that survive (:func:`retained_records`), without headers."""
    return retained_records(spark, base_dir)


APPLY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM records),
h AS (SELECT topic, epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - retention_ms * 1000 AS min_us
      FROM topic_configs WHERE cleanup_policy = 'delete' AND retention_ms IS NOT NULL),
c AS (SELECT topic, "partition", max(before_offset) AS cutoff FROM record_deletions GROUP BY ALL)
SELECT d.* FROM d LEFT JOIN h USING (topic) LEFT JOIN c ON c.topic = d.topic AND c."partition" = d."partition"
WHERE (h.min_us IS NULL OR epoch_us(d."timestamp") >= h.min_us) AND (c.cutoff IS NULL OR d."offset" >= c.cutoff)
"""


def append_reset_commits(
    spark: SparkSession, base_dir: str, commits_dir: str, group_id: str = "audit-replay",
    at: str | dt.datetime = SEEK_TIME, commit_ts: str | dt.datetime | None = None,
) -> DataFrame:
    """Reset ``group_id`` to time ``at``: append the per-partition offsets as
    new commits."""
    positions = offsets_for_times(spark, base_dir, at)
    commits = reset_commits(positions, group_id, commit_ts or dt.datetime.now(dt.timezone.utc))
    commits.write.mode("append").parquet(commits_dir)
    return commits


def consume_group(
    spark: SparkSession,
    base_dir: str,
    work_dir: str,
    group_id: str = CONSUMER_GROUP,
    topics: tuple[str, ...] = tuple(CONSUMED_TOPICS),
    process=None,
) -> DataFrame:
    """One run of a consumer group: read its topics from its committed
    positions (the commits table plus the commits of earlier runs under
    ``work_dir/commits``), hand the records to ``process`` (default: store
    them under ``work_dir/output``), and only then commit the next position
    of every partition read. A run that fails before its commit is repeated
    from the last commit; a run right after a successful one reads nothing.
    """
    from tidelog.sources.sinks import read_log

    records = select_topics(_records(spark, base_dir), list(topics))
    commits = _commits(spark, base_dir)
    own = read_log(spark, f"{work_dir}/commits")
    if own is not None:
        commits = commits.select(*own.columns).unionByName(own)
    starts = start_positions(records, commits, group_id, list(topics), "earliest")
    d = distinct_records(records, "timestamp", "key", "value")
    batch = records_from(d, starts).select("topic", "partition", "offset", "key", "value", "timestamp")
    # The batch is stored first so that processing and the commit see the
    # same records even if the log grows meanwhile.
    run_dir = f"{work_dir}/runs/run-{uuid.uuid4().hex}"
    batch.write.parquet(run_dir)
    consumed = spark.read.parquet(run_dir)
    if process is None:
        consumed.write.mode("append").parquet(f"{work_dir}/output")
    else:
        process(consumed)
    next_commits(consumed, group_id, dt.datetime.now(dt.timezone.utc)).write.mode("append").parquet(
        f"{work_dir}/commits"
    )
    return consumed


def consumer_lag_hourly(
    spark: SparkSession,
    base_dir: str,
    start: str | dt.datetime = INDEX_START,
    end: str | dt.datetime = INDEX_END,
) -> DataFrame:
    """Lag of every group partition at the end of each UTC hour in
    [start, end): the group's latest commit before the hour's end against the
    log's end then (1 + the largest offset with record time before the hour's
    end, or the partition's first offset). Lag is null before the group's
    first commit.

    The hour grid (group partitions x hours) is as large as the output; both
    lookups are bucketed point-in-time joins, the one into the log pruned to
    the buckets that hold hour ends.
    """
    s, e = ts_literal(start), ts_literal(end)
    records = _records(spark, base_dir).select("topic", "partition", "offset", "timestamp")
    commits = materialize(distinct_commits(_commits(spark, base_dir)))
    firsts = records.groupBy(*PARTITION).agg(F.min("offset").alias("_first"))
    group_topics = commits.select("group_id", "topic").distinct()
    grid = materialize(
        group_topics.join(firsts, "topic")
        .select(
            *GROUP_PARTITION, "_first",
            F.explode(F.sequence(s, e - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
        )
        .withColumn("_before", F.timestamp_micros(micros("hour_start") + F.lit(MICROS_PER_HOUR - 1)))
    )
    with_commit = asof_join(
        grid, commits, by=GROUP_PARTITION, left_time="_before", right_time="commit_ts",
        right_order=["committed_offset"], right_values=["committed_offset"], match="_c",
    )
    with_end = asof_join(
        materialize(with_commit), records, by=PARTITION, left_time="_before", right_time="timestamp",
        right_order=["offset"], right_values=["offset"], match="_r", prefer=["offset"], prune_right=True,
    )
    end_offset = F.coalesce(F.col("_r.offset") + 1, F.col("_first"))
    return with_end.select(
        *GROUP_PARTITION,
        "hour_start",
        F.col("_c.committed_offset").alias("committed_offset"),
        end_offset.alias("end_offset"),
        (end_offset - F.col("_c.committed_offset")).alias("lag"),
    )


CONSUMER_LAG_HOURLY_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM commits),
f AS (SELECT topic, "partition", min("offset") AS first_offset FROM records GROUP BY ALL),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-03 00:00:00+00', TIMESTAMPTZ '2025-03-30 23:00:00+00',
                                    INTERVAL 1 HOUR)) AS hour_start),
g AS (SELECT gt.group_id, gt.topic, f."partition", f.first_offset, h.hour_start
      FROM (SELECT DISTINCT group_id, topic FROM c) gt JOIN f ON f.topic = gt.topic CROSS JOIN h),
lc AS (
  SELECT g.group_id, g.topic, g."partition", g.hour_start,
         (SELECT c.committed_offset FROM c WHERE c.group_id = g.group_id AND c.topic = g.topic
            AND c."partition" = g."partition" AND c.commit_ts < g.hour_start + INTERVAL 1 HOUR
          ORDER BY c.commit_ts DESC, c.committed_offset DESC LIMIT 1) AS committed_offset,
         coalesce((SELECT max(r."offset") + 1 FROM records r WHERE r.topic = g.topic AND r."partition" = g."partition"
                     AND r."timestamp" < g.hour_start + INTERVAL 1 HOUR), g.first_offset) AS end_offset
  FROM g)
SELECT group_id, topic, "partition", hour_start, committed_offset, end_offset, end_offset - committed_offset AS lag
FROM lc
"""
