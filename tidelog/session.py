"""Session defaults and the shared work folder used by jobs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import weakref
import zipfile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_SHIPPED: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(master: str | None = None, app_name: str = "tidelog", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Times are computed in UTC by the jobs themselves; the session time zone is
    pinned to UTC as well so that printed and collected timestamps read the
    same everywhere. Adaptive execution re-plans joins and coalesces shuffle
    partitions at run time; skew-join splitting handles hot join keys.
    Streaming state is kept in RocksDB so that it can exceed memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # streaming state (order dispatch, dedupe, windows) lives in RocksDB on
        # local disk instead of executor memory, checkpointed as changelogs
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Pandas UDFs and stateful stream processors run in Python workers on the
    executors; the package is zipped once and distributed with
    ``addPyFile``, unless it was already shipped to this context.
    """
    context = spark.sparkContext
    if context in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tidelog-pkg-"), "tidelog.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("tidelog", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(context)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sink tables of one-off runs and lineage cuts go
    below it. The folder must be visible to every executor (HDFS, S3, a shared
    mount). Only a session in local mode, whose tasks all share one machine,
    may leave it unset; it then gets a fresh folder of its own.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tidelog-work-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    return f"{work_root(spark)}/tidelog/{job}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used for small intermediate results that several branches of a plan
    read: they are computed once instead of once per branch, and the saved
    copy survives the loss of the executors that computed it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, job: str) -> DataFrame:
    """Like :func:`materialize`, but as a table in a fresh folder of ``job``:
    smaller, and Spark knows its size, so that joins with it are broadcast
    exactly when it is below the session's limit for that."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
