"""Reading the log tables, batch or streaming, with a schema check."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidelog.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table does not carry the columns and types a job needs."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``.

    A table is either a single Parquet file ``<name>.parquet`` or a folder of
    that name holding Parquet parts; both read the same way.
    """
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str = "table") -> DataFrame:
    """Fail early when ``df`` lacks a column of ``expected`` or types it differently.

    Extra columns are allowed; nullability is not checked because Parquet
    files written by other tools mark every column nullable.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Batch read of a log table, checked against its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    if check and name in TABLE_SCHEMAS:
        check_schema(df, TABLE_SCHEMAS[name], name)
    return df


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a log table with its declared schema.

    New Parquet parts that land in the table folder become new micro-batches.
    A table stored as one file is streamed through its parent folder with a
    file-name filter, since a file stream needs a folder to watch.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        parent, leaf = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)
