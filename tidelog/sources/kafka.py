"""Reading and writing live topics through Spark's Kafka connector.

Where the connector is installed, topics map onto the record schema the
jobs use: key and value decoded from UTF-8 (as the string deserializer
does, malformed bytes becoming U+FFFD) and headers kept as they come. Every
job then runs on live topics unchanged, in batch or as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import decode_utf8


def records_from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Rows of the Kafka source (binary key and value) as log records."""
    headers = F.col("headers") if "headers" in rows.columns else F.lit(None).cast(
        "array<struct<key:string,value:binary>>"
    )
    return rows.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        headers.alias("headers"),
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    streaming: bool = True,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Records of ``topics`` read from a cluster, as a stream (default) or a
    bounded batch from ``starting_offsets`` to the current end."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return records_from_kafka_rows(reader.load())


def kafka_rows_from_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records as rows for the Kafka sink: string key and value (a null key
    stays null), the record's topic unless ``topic`` overrides it, and the
    partition when the records carry one."""
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    cols.append(F.lit(topic).alias("topic") if topic else F.col("topic"))
    if "partition" in records.columns:
        cols.append(F.col("partition"))
    return records.select(*cols)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Append records to their topics on a cluster (batch); a failed send
    fails the job."""
    (
        kafka_rows_from_records(records, topic)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
