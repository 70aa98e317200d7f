"""Jobs that store what they compute.

Each runs a job's write step (append to a log, replace a table, write text or
commit) into a fresh folder below the session's work folder, then returns the
job's rows, read back from there where the stored form has them. The write steps
themselves take any folder; use them directly to keep a table or a log going.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.plans import changelog, corrections, dispatch, erasure, files, groups, offsets, records, retention, routing
from tidelog.session import materialize, run_folder, store
from tidelog.sources.sinks import append_to_log, read_current

_RECORD = ["topic", "partition", "offset", "key", "value", "timestamp"]


def address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table, merged by source position."""
    table = f"{run_folder(spark, 'address-history')}/table"
    changelog.write_address_history(spark, base_dir, table)
    return read_current(spark, table)


def apply_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the log by day and purges it; returns the records left in it."""
    return retention.write_retained(spark, base_dir, f"{run_folder(spark, 'retention')}/records").read().select(*_RECORD)


def erase_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes log and landed files without deleted customers; reports what was erased."""
    return erasure.erase_customers(spark, base_dir, run_folder(spark, "erasure"))


def compact_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compacted topics as stored."""
    table = f"{run_folder(spark, 'compaction')}/records"
    changelog.write_compacted_topic(spark, base_dir, table)
    return read_current(spark, table).select(*_RECORD)


def dedupe_redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores each record once and reports the copies removed."""
    records.write_deduplicated(spark, base_dir, f"{run_folder(spark, 'dedupe')}/records")
    return records.dedupe_redelivered(spark, base_dir)


def partition_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the keyed orders by partition."""
    table = f"{run_folder(spark, 'partition-by-key')}/records"
    routing.write_partitioned_by_key(spark, base_dir, table)
    return spark.read.parquet(table).select("partition", "offset", "key", "new_partition")


def repartition_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the re-sharded topic and reports where each record moved."""
    routing.write_resharded(spark, base_dir, f"{run_folder(spark, 'reshard')}/records")
    return routing.repartition_records(spark, base_dir)


def typed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid orders with typed fields; the others go to a quarantine folder."""
    records.write_quarantine(spark, base_dir, f"{run_folder(spark, 'orders')}/quarantine")
    return records.typed_orders(spark, base_dir)


def route_log_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appends every log record to the topic its value names."""
    routed = store(records.routed_records(spark, base_dir), "routed-records")
    append_to_log(spark, routed, f"{run_folder(spark, 'route')}/log", ["src_offset"])
    return routed.select("partition", F.col("src_offset").alias("offset"), F.col("topic").alias("target_topic"))


def dispatch_by_town(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appends every dispatch record to the topic of its town."""
    sent = store(dispatch.town_dispatches(spark, base_dir), "town-dispatches")
    append_to_log(spark, sent, f"{run_folder(spark, 'dispatch-by-town')}/log", ["order_offset"])
    return sent.select(F.col("partition").alias("order_partition"), "order_offset", "key", "town")


def dispatch_console_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the printed dispatch lines as text."""
    dispatch.write_dispatch_console(spark, base_dir, f"{run_folder(spark, 'dispatch-console')}/text")
    return dispatch.dispatch_console_view(spark, base_dir)


def dispatch_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders sent to a wrong address; those with an address due are sent again."""
    found = materialize(corrections.dispatch_corrections(spark, base_dir))
    corrections.append_corrections(spark, found, f"{run_folder(spark, 'corrections')}/log")
    return found.select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), "key", "address_sent", "address_due"
    )


def safe_delete_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plan, also written as requests to delete records."""
    plan = materialize(groups.safe_delete_plan(spark, base_dir))
    groups.write_delete_requests(plan, f"{run_folder(spark, 'delete-plan')}/record_deletions")
    return plan


def mirror_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies the log with new offsets and moves every group to the copy."""
    return groups.write_mirror(spark, base_dir, run_folder(spark, "mirror"))


def console_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the console export as text."""
    records.write_console_export(spark, base_dir, f"{run_folder(spark, 'console-export')}/text")
    return records.console_export(spark, base_dir)


def topic_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes one text file for each partition of the log topic, and counts the
    values that were null."""
    files.write_topic_files(spark, base_dir, f"{run_folder(spark, 'topic-files')}/text")
    return files.topic_file_lines(spark, base_dir)


def keyed_imports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appends the keyed lines of the inbox; lines without a key are stored apart."""
    folder = run_folder(spark, "keyed-imports")
    files.write_keyed_imports(spark, base_dir, f"{folder}/log", f"{folder}/rejects")
    return files.keyed_imports(spark, base_dir)


def new_landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run of the file source: appends new lines, then stores positions."""
    return files.run_file_source(spark, base_dir, run_folder(spark, "file-source"))


def file_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves landing-file lines through a topic into text files, and returns the
    lines of those files."""
    return files.written_lines(spark, files.run_file_relay(spark, base_dir, run_folder(spark, "file-relay")))


def offsets_for_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resets a group to a point in time by appending commits."""
    offsets.append_reset_commits(spark, base_dir, f"{run_folder(spark, 'reset')}/commits")
    return offsets.offsets_for_times(spark, base_dir)


def group_consume(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a group has not read yet; its new positions are committed afterwards."""
    return offsets.consume_group(spark, base_dir, run_folder(spark, "group-consume"))


def _produced(spark: SparkSession, placed: DataFrame, topic: str, columns: list[str]) -> DataFrame:
    """Appends placed records and returns where the log has them."""
    log = f"{run_folder(spark, 'produce')}/log"
    placed = materialize(placed)
    routing.append_produced(placed, log, topic)
    stored = spark.read.parquet(log).select("partition", "offset", "key", "value")
    sources = placed.drop("key", "value")
    return sources.join(stored, ["partition", "offset"]).select(*columns)


def produce_values(spark: SparkSession, base_dir: str) -> DataFrame:
    placed = routing.produce_values(spark, base_dir)
    return _produced(spark, placed, routing.LOG, placed.columns)


def produce_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    placed = routing.produce_keyed(spark, base_dir)
    return _produced(spark, placed, routing.ORDERS, placed.columns)


def produce_pinned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appends the accepted records; those without a key are listed apart."""
    columns = ["src_partition", "src_offset", "key", "partition", "offset"]
    store(routing.rejected_null_keys(spark, base_dir), "rejected-records")
    return _produced(spark, routing.place_pinned(spark, base_dir), routing.ORDERS, columns)


def produce_to_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    routing.check_partition_exists(spark, base_dir, 0)
    columns = ["src_partition", "src_offset", "key", "partition", "offset"]
    return _produced(spark, routing.place_in_partition(spark, base_dir), routing.ORDERS, columns)
