"""Schemas of the tables the jobs read."""

from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

# A stored record of the log, with the column names of Spark's Kafka source
# plus decoded string key and value.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("metadata", T.StringType()),
    ]
)

LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SOURCE_POSITION_SCHEMA = T.StructType(
    [
        T.StructField("connector", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("stored_ts", T.TimestampType()),
    ]
)

TOPIC_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("cleanup_policy", T.StringType()),
        T.StructField("retention_ms", T.LongType()),
        T.StructField("value_format", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
    ]
)

RECORD_DELETION_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("before_offset", T.LongType()),
        T.StructField("requested_ts", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "records": RECORD_SCHEMA,
    "commits": COMMIT_SCHEMA,
    "landed_files": LANDED_FILE_SCHEMA,
    "source_positions": SOURCE_POSITION_SCHEMA,
    "topic_configs": TOPIC_CONFIG_SCHEMA,
    "record_deletions": RECORD_DELETION_SCHEMA,
}
