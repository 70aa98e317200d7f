"""Erasing deleted customers: their records leave the log, and their names
become unreadable in other records and in landed files."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.changelog import latest_by_key
from tidelog.operators.records import IDENTITY, distinct_records, select_topics
from tidelog.plans.changelog import ADDRESSES
from tidelog.session import ship_package, store
from tidelog.sources.tables import read_table, table_path

MENTION = b"user="
#: A mentioned key ends before one of these or at the end of the text.
_END = re.compile(rb"[ \n\r]|\Z")
_FILE_ROW = ["file", "row"]


def named_spans(text: bytes, separators: set[int]) -> list[dict]:
    """Every stretch of ``text`` that may be a mentioned key: it follows
    ``user=``, stops where a key can end, and holds as many spaces and line
    ends as one of ``separators`` says."""
    found = []
    for place in re.finditer(MENTION, text):
        start = place.end()
        for inside, end in enumerate(_END.finditer(text, start)):
            if inside in separators:
                found.append({"start": start, "end": end.start(), "key": bytes(text[start : end.start()])})
            if inside >= max(separators):
                break
    return found


def hide_spans(text: bytes, spans: list[tuple[int, int]], mask: bytes) -> bytes:
    """``text`` with ``mask`` in place of each span; spans that overlap count as one."""
    out, done = [], -1
    for start, end in sorted(spans):
        if start >= done:
            out += [text[max(done, 0) : start], mask]
        done = max(done, end)
    return b"".join([*out, text[max(done, 0) :]])


def _mentions(texts: DataFrame, text: str, ids: list[str], erased: DataFrame, separators: set[int]) -> DataFrame:
    """Where the column ``text`` (binary) mentions erased keys: ids, key, start and end in bytes."""

    @F.pandas_udf("array<struct<start:int,end:int,key:binary>>")
    def spans(column: pd.Series) -> pd.Series:
        return column.map(lambda t: named_spans(t, separators))

    candidates = texts.where(F.contains(text, F.lit(MENTION))).select(*ids, F.explode(spans(text)).alias("m"))
    return candidates.select(*ids, F.col("m.key").cast("string").alias("key"), "m.start", "m.end").join(
        erased.select("key"), "key"
    )


def _hidden(texts: DataFrame, text: str, ids: list[str], mentions: DataFrame, mask: str) -> DataFrame:
    """``texts`` with the mentioned keys masked in the column ``text``."""

    @F.pandas_udf("binary")
    def hide(column: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(column, starts, ends, strict=True)
        return pd.Series([None if t is None else hide_spans(t, list(zip(a, b, strict=True)), mask.encode()) for t, a, b in rows])

    places = mentions.groupBy(*ids).agg(F.collect_list(F.struct("start", "end")).alias("places"))
    named = F.col("places").isNotNull()
    # texts without a mention stay in the JVM
    masked = hide(F.when(named, F.col(text).cast("binary")), "places.start", "places.end")
    return texts.join(places, ids, "left").withColumn(
        text, F.when(named, masked.cast(texts.schema[text].dataType)).otherwise(F.col(text))
    ).select(*texts.columns)


def _longest_run(text: Column, char: str) -> Column:
    return F.array_max(F.transform(F.regexp_extract_all(text, F.lit(f"[{char}]+"), F.lit(0)), F.length))


def erase_customers(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Writes the tables ``records`` and ``landed_files`` to ``out_dir`` without
    the customers that the address table has deleted, and reports what was
    found of each: records removed, and mentions in the records that stay and
    in all landed files.

    The record that deleted a customer stays, so that readers of the log drop
    the customer too. A mention is ``user=`` and the exact key, then a space, a
    line end or the end of the text. The mask is longer than any run of its
    character in an erased key, so no masked text mentions a key again: the job
    run on its own output finds the same customers and nothing to erase."""
    ship_package(spark)
    records = read_table(spark, base_dir, "records")
    current = latest_by_key(select_topics(records, ADDRESSES), keep_tombstones=True)
    erased = store(
        current.where(F.col("value").isNull()).select(
            "key", F.struct(F.lit(ADDRESSES).alias("topic"), "partition", "offset").alias("deleted_by")
        ),
        "erased-customers",
    )
    shape = erased.agg(
        F.collect_set(F.length(F.regexp_replace("key", r"[^ \n\r]", ""))).alias("separators"),  # a few small numbers
        F.max(_longest_run(F.col("key"), "*")).alias("stars"),
    ).first()
    separators, mask = set(shape.separators) or {0}, "*" * max(8, 1 + (shape.stars or 0))

    def judged(*columns: str) -> DataFrame:
        leaves = F.col("deleted_by").isNotNull() & (F.col("deleted_by") != F.struct(*IDENTITY))
        return distinct_records(records, "key", *columns).join(erased, "key", "left").withColumn("leaves", leaves)

    texts = judged("value").where(~F.col("leaves")).select(*IDENTITY, F.col("value").cast("binary").alias("value"))
    in_records = store(_mentions(texts, "value", IDENTITY, erased, separators), "record-mentions")
    stay = judged("timestamp", "value", "headers").where(~F.col("leaves")).select(*records.columns)
    _hidden(stay, "value", IDENTITY, in_records, mask).write.parquet(table_path(out_dir, "records"))

    files = read_table(spark, base_dir, "landed_files")
    # file states can repeat, so a row is known by its place in the table
    rows = files.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    in_files = store(_mentions(rows, "content", _FILE_ROW, erased, separators), "file-mentions")
    changed = _hidden(rows.withColumn("before", F.length("content")), "content", _FILE_ROW, in_files, mask)
    size = F.coalesce(F.col("length") + F.length("content") - F.col("before"), "length")
    changed.withColumn("length", size).select(*files.columns).write.parquet(table_path(out_dir, "landed_files"))

    counts = {
        "removed_records": judged().where("leaves"),
        "record_mentions": in_records,
        "file_mentions": in_files,
    }
    report = erased.select("key")
    for name, found in counts.items():
        report = report.join(found.groupBy("key").agg(F.count("*").alias(name)), "key", "left")
    return report.na.fill(0, list(counts))
