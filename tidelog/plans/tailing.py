"""Following text files where they lie: each run passes on what was added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.scan import number_rows
from tidelog.session import materialize
from tidelog.sources.growing_files import STRETCH, examine_files, read_added_lines
from tidelog.streaming.sinks import BATCH_COLUMN, write_batch
from tidelog.streaming.versions import VersionedTable

TOPIC = "landed_lines"
_POSITION = "filename string, generation int, end long, seen long, head string, tail string, lines long"
_LINES = "topic string, key string, value string, filename string, generation int, position long"


def follow_files(spark: SparkSession, folder: str, work_dir: str) -> int:
    """One run over the files below ``folder``: every line completed since the
    last run is appended as a keyless record to the lines topic under
    ``work_dir/lines``, with its file, generation and line number. Then each
    file's position is stored. Returns the number of the run.

    A run that stops before it stored positions is done again by the next, in
    place of what it wrote, so no line is lost or repeated. A file must be seen
    after its last lines were written and before it is rotated."""
    positions = VersionedTable(spark, f"{work_dir}/positions", _POSITION, keep=1)
    last = positions.last_version()
    run = 0 if last is None else last + 1
    files = materialize(examine_files(spark, folder, positions.read()))
    numbered = number_rows(read_added_lines(files), ["filename", "generation"], F.floor(F.col("byte") / STRETCH), ["byte"], "_i")
    records = numbered.join(files.select("filename", "lines"), "filename").select(
        F.lit(TOPIC).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        "value",
        "filename",
        "generation",
        (F.col("lines") + F.col("_i") + 1).alias("position"),
    )
    write_batch(records, f"{work_dir}/lines", run)
    written = spark.read.schema(_LINES).parquet(f"{work_dir}/lines/{BATCH_COLUMN}={run}")
    counts = written.groupBy("filename").agg(F.max("position").alias("now"))
    moved = files.join(counts, "filename", "left").withColumn("lines", F.coalesce("now", "lines"))
    bucket = F.pmod(F.xxhash64("filename"), F.lit(16)).cast("int").alias("bucket")

    def replace(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.join(new.select("filename"), "filename", "left_anti").unionByName(new)

    positions.update(run, moved.select(*positions.columns, bucket), replace)
    return run


def followed_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """All lines passed on so far."""
    return spark.read.schema(_LINES).parquet(f"{work_dir}/lines").select("filename", "generation", "position", "value")
