"""Traffic profiles of the log: volume, skew, headers, heavy keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.text import utf8_length
from tidelog.functions.timeutil import utc_day, utc_hour
from tidelog.functions.unicode import folded_key
from tidelog.operators.records import distinct_records, select_topics
from tidelog.session import ship_package
from tidelog.sources.tables import read_table

LOG = "app_events"


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "records")


def topic_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and UTC day: records, keyless records, null values and the
    UTF-8 bytes of keys and values. Only lengths travel through the shuffle."""
    d = distinct_records(
        _records(spark, base_dir),
        utc_day("timestamp").alias("day"),
        F.col("key").isNull().alias("_nokey"),
        F.col("value").isNull().alias("_noval"),
        utf8_length("value").alias("_vb"),
        utf8_length("key").alias("_kb"),
    )
    return d.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_nokey").alias("keyless"),
        F.count_if("_noval").alias("null_values"),
        F.coalesce(F.sum("_vb"), F.lit(0)).cast("long").alias("value_bytes"),
        F.coalesce(F.sum("_kb"), F.lit(0)).cast("long").alias("key_bytes"),
    )


TOPIC_DAILY_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM records)
SELECT topic, CAST(to_timestamp(floor(epoch_ms("timestamp") / 86400000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS keyless,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(encode(value))), 0) AS value_bytes,
       coalesce(sum(octet_length(encode(key))), 0) AS key_bytes
FROM r GROUP BY ALL
"""


def header_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and header key: records carrying it, occurrences and
    distinct non-null values. A null header key is its own group."""
    d = distinct_records(_records(spark, base_dir), "headers")
    h = d.select("topic", "partition", "offset", F.explode("headers").alias("h")).select(
        "topic", "partition", "offset", F.col("h.key").alias("header_key"), F.col("h.value").alias("hv")
    )
    per_record = h.groupBy("topic", "header_key", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    counts = per_record.groupBy("topic", "header_key").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").cast("long").alias("occurrences")
    )
    values = (
        h.where(F.col("hv").isNotNull())
        .select("topic", "header_key", "hv")
        .distinct()
        .groupBy("topic", "header_key")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .withColumnRenamed("topic", "_vt")
        .withColumnRenamed("header_key", "_vk")
    )
    joined = counts.join(
        values,
        (counts.topic == values._vt) & counts.header_key.eqNullSafe(values._vk),
        "left",
    )
    return joined.select(
        "topic",
        "header_key",
        "records",
        "occurrences",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
    )


HEADER_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", headers FROM records),
h AS (SELECT topic, "partition", "offset", unnest(headers) AS h FROM r WHERE headers IS NOT NULL),
x AS (SELECT topic, "partition", "offset", h.key AS header_key, h.value AS hv FROM h)
SELECT topic, header_key, count(DISTINCT ("partition", "offset")) AS records, count(*) AS occurrences,
       count(DISTINCT hv) AS distinct_values
FROM x GROUP BY ALL
"""


def _top_keys(counts: DataFrame, group: list[str], k: int) -> DataFrame:
    # row_number <= k lets Spark keep only the top k per group in each task
    # before the shuffle (a partial window group limit).
    w = Window.partitionBy(*group).orderBy(F.col("records").desc(), F.col("key").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def key_skew_report(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Per topic, the ``top`` keys with most records and their share of the
    topic's keyed records; ties go to the smaller key."""
    d = distinct_records(_records(spark, base_dir), "key").where(F.col("key").isNotNull())
    counts = d.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    ranked = _top_keys(counts, ["topic"], top)
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("_total")).alias("share"),
    )


KEY_SKEW_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM records WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS records FROM r GROUP BY ALL),
t AS (SELECT topic, sum(records) AS total FROM c GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM c)
SELECT k.topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share
FROM k JOIN t USING (topic) WHERE rank <= 5
"""


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct keys per partition, and the partition's records
    relative to its topic's mean per present partition."""
    d = distinct_records(_records(spark, base_dir), "key")
    per = d.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("distinct_keys")
    )
    mean = Window.partitionBy("topic")
    # one row per partition: this window is as small as the topic list
    return per.withColumn("skew", F.col("records") / F.avg("records").over(mean))


PARTITION_SKEW_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM records),
p AS (SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS distinct_keys FROM r GROUP BY ALL)
SELECT topic, "partition", records, distinct_keys, records / avg(records) OVER (PARTITION BY topic) AS skew FROM p
"""


def daily_top_keys(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """For each UTC day, the ``top`` keys with the most log records."""
    logs = select_topics(_records(spark, base_dir), LOG).where(F.col("key").isNotNull())
    d = distinct_records(logs, "key", utc_day("timestamp").alias("day"))
    counts = d.groupBy("day", "key").agg(F.count(F.lit(1)).alias("records"))
    return _top_keys(counts, ["day"], top).select(
        "day", F.col("rank").cast("int").alias("rank"), "key", "records"
    )


DAILY_TOP_KEYS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, "timestamp" FROM records
           WHERE topic = 'app_events' AND key IS NOT NULL),
c AS (SELECT CAST(to_timestamp(floor(epoch_ms("timestamp") / 86400000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
             key, count(*) AS records FROM r GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY records DESC, key) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, key, records FROM k WHERE rank <= 3
"""


def heavy_hitter_keys(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's keyed records.

    Counts are exact: per-key counting is a partially aggregated group-by,
    so its cost does not depend on how skewed the keys are.
    """
    d = distinct_records(_records(spark, base_dir), "key").where(F.col("key").isNotNull())
    counts = d.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("topic").agg(F.sum("n").alias("_total"))
    return (
        counts.join(totals, "topic")
        .where(F.col("n") >= F.lit(share) * F.col("_total"))
        .select("topic", "key", F.col("n").cast("double").alias("records_estimate"))
    )


HEAVY_HITTER_KEYS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM records WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT topic, sum(n) AS total FROM c GROUP BY ALL)
SELECT c.topic, key, CAST(n AS DOUBLE) AS records_estimate FROM c JOIN t USING (topic) WHERE n >= 0.01 * total
"""


def approx_distinct_keys_daily(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per topic and UTC day (HyperLogLog++).

    Copies cannot change a set of keys, so no deduplication pass is needed;
    each task ships one sketch per group instead of its keys.
    """
    r = _records(spark, base_dir).select("topic", utc_day("timestamp").alias("day"), "key")
    return r.groupBy("topic", "day").agg(F.approx_count_distinct("key", rsd).cast("double").alias("keys_estimate"))


def approx_value_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the UTF-8 payload
    size per topic; every returned value is a size that occurs."""
    d = distinct_records(_records(spark, base_dir), utf8_length("value").alias("n")).where(F.col("n").isNotNull())
    q = d.groupBy("topic").agg(F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(
        "topic",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def key_collision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct keys that look the same after Unicode normalization,
    trimming and lower-casing, with each exact key's record count."""
    ship_package(spark)
    d = distinct_records(_records(spark, base_dir), "key").where(F.col("key").isNotNull())
    per_key = d.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    folded = per_key.withColumn("normal_key", folded_key("key"))
    shared = Window.partitionBy("normal_key")
    return (
        folded.withColumn("_n", F.count(F.lit(1)).over(shared))
        .where(F.col("_n") > 1)
        .select("normal_key", "key", "records")
    )


KEY_COLLISION_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM records WHERE key IS NOT NULL),
k AS (SELECT key, count(*) AS records FROM r GROUP BY ALL),
n AS (SELECT lower(trim(nfc_normalize(key))) AS normal_key, key, records FROM k)
SELECT normal_key, key, records FROM n
WHERE normal_key IN (SELECT normal_key FROM n GROUP BY ALL HAVING count(*) > 1)
"""


def topic_hourly_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, partition and UTC hour: records, keyless records and the
    UTF-8 bytes of keys and values, for sizing partitions and consumers."""
    d = distinct_records(
        _records(spark, base_dir),
        utc_hour("timestamp").alias("hour_start"),
        F.col("key").isNull().alias("_nokey"),
        utf8_length("value").alias("_vb"),
        utf8_length("key").alias("_kb"),
    )
    return d.groupBy("topic", "partition", "hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_nokey").alias("keyless"),
        (F.coalesce(F.sum("_vb"), F.lit(0)) + F.coalesce(F.sum("_kb"), F.lit(0))).cast("long").alias("bytes"),
    )


TOPIC_HOURLY_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM records)
SELECT topic, "partition", to_timestamp(floor(epoch_ms("timestamp") / 3600000) * 3600) AS hour_start,
       count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS keyless,
       coalesce(sum(octet_length(encode(value))), 0) + coalesce(sum(octet_length(encode(key))), 0) AS bytes
FROM r GROUP BY ALL
"""


#: A word of ASCII letters and digits that holds a digit.
NUMBERED_WORD = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def error_pattern_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error lines of the log grouped by what stays the same in them: the first
    line of each, with ``#`` for every word that holds a digit. Per pattern: its
    records, distinct keys, and first and last time."""
    errors = select_topics(read_table(spark, base_dir, "records"), "app_events").where(F.col("value").startswith("ERROR"))
    pattern = F.regexp_replace(F.substring_index("value", "\n", 1), NUMBERED_WORD, "#")
    return distinct_records(errors, pattern.alias("pattern"), "key", "timestamp").groupBy("pattern").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("keys"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


ERROR_PATTERN_REPORT_SQL = """
WITH e AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM records
           WHERE topic = 'app_events' AND starts_with(value, 'ERROR'))
SELECT regexp_replace(split_part(value, chr(10), 1), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern,
       count(*) AS records, count(DISTINCT key) AS keys, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM e GROUP BY ALL
"""
