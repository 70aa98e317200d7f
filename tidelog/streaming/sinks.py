"""Idempotent micro-batch sinks and the readers of what they store.

Every micro-batch is written to its own folder ``<table>/batch_id=<n>``,
replacing whatever a failed earlier attempt of the same batch left there, so
a batch that runs twice (as ``foreachBatch`` allows after a failure) is
stored once. Spark's file commit protocol makes each folder appear whole or
not at all.

A table whose rows can change (upserts, deletions) is read as the newest row
per key across batches; an append-only table is read with repeated keys
collapsed, which also absorbs records the source delivered twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(batch: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store one micro-batch under its batch id, replacing an earlier attempt."""
    batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def batch_writer(
    table: str, transform: Callable[[DataFrame, int], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each (optionally transformed)
    micro-batch with :func:`write_batch`."""

    def run(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        write_batch(out, table, batch_id)

    return run


def read_appended(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """An append-only batch table, one row per key."""
    return spark.read.parquet(table).drop(BATCH_COLUMN).dropDuplicates(list(keys))


def read_upserted(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    deleted: str | None = None,
    within_batch: Sequence[str] = (),
) -> DataFrame:
    """The current state of an upserted batch table: per key, the row of the
    newest batch (ties inside a batch broken by ``within_batch``), with keys
    whose newest row is flagged ``deleted`` left out."""
    rows = spark.read.parquet(table)
    order = F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in within_batch])
    payload = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_r"))
    out = latest.select(*keys, *[F.col("_r")[c].alias(c) for c in payload])
    if deleted:
        out = out.where(~F.col(deleted)).drop(deleted)
    return out

