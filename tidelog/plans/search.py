"""A search index of log lines and orders."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.unicode import nfc
from tidelog.operators.records import IDENTITY, distinct_records, select_topics
from tidelog.session import run_folder
from tidelog.sources.tables import read_table

TOPICS = ["app_events", "purchase_orders"]
#: Parts of the index by the hash of the word, and offsets that are indexed together.
PARTS, RANGE = 64, 1 << 13

_SCHEMA = "topic string, partition int, word string, offsets array<long>, part int"
_LISTS = "topic string, partition int, word string, range long, offsets array<long>"


def words(text: Column) -> Column:
    """The distinct words of a text, in lower case: runs of letters, numbers
    and the marks that follow them."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"), F.lit(0)))


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def list_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The offsets of each word in a batch of records (topic, partition, range,
    offset, words), so that frequent words leave it as one row."""
    for batch in batches:
        record = pc.list_parent_indices(batch["words"])
        found = {name: batch[name].take(record) for name in ("topic", "partition", "range", "offset")}
        found["word"] = pc.list_flatten(batch["words"])
        groups = pa.table(found).group_by(["topic", "partition", "word", "range"], use_threads=False)
        lists = groups.aggregate([("offset", "list")]).rename_columns({"offset_list": "offsets"})
        yield from lists.select(["topic", "partition", "word", "range", "offsets"]).to_batches()


def index_lists(records: DataFrame) -> DataFrame:
    """The index entries of ``records``, dealt by part and sorted by word.

    Neighbours in the log are indexed by one task, which lists a word's offsets
    among them, so only these lists travel on. Lists of a word don't overlap."""
    block = F.floor(F.col("offset") / RANGE).alias("range")
    d = distinct_records(records.where(F.col("value").isNotNull()), block, "value", together=["topic", "partition", "range"])
    d = d.sortWithinPartitions(*IDENTITY)  # already so, which the plan knows
    ascii_only = F.length("value") == F.octet_length("value")
    composed = F.when(ascii_only, F.col("value")).otherwise(nfc(F.when(~ascii_only, F.col("value"))))
    lists = d.select(*IDENTITY, "range", words(composed).alias("words")).mapInArrow(list_offsets, _LISTS)
    lists = lists.select("topic", "partition", "word", "offsets", _part(F.col("word")).alias("part"))
    return lists.hint("rebalance", F.col("part")).sortWithinPartitions("part", "word")


def write_index(records: DataFrame, folder: str) -> None:
    """Index ``records`` into ``folder``. A word's offsets are stored in lists
    by range of the topic partition, so no list grows with the log, and words
    are sorted inside the parts, so a lookup reads few row groups of one part."""
    index_lists(records).write.partitionBy("part").parquet(folder)


def read_index(spark: SparkSession, folder: str, word: str | None = None) -> DataFrame:
    """Index entries (topic, partition, word, offsets) of one word, or of all."""
    lists = spark.read.schema(_SCHEMA).parquet(folder)
    if word is not None:
        wanted = F.lit(unicodedata.normalize("NFC", word).lower())
        lists = lists.where((F.col("part") == _part(wanted)) & (F.col("word") == wanted))
    offsets = F.flatten(F.array_sort(F.collect_list("offsets"))).alias("offsets")  # no two lists overlap
    return lists.groupBy("word", "partition", "topic").agg(offsets).select("topic", "partition", "word", "offsets")


def search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the index of log lines and orders and returns all its entries."""
    folder = run_folder(spark, "search-index")
    write_index(select_topics(read_table(spark, base_dir, "records"), TOPICS), folder)
    return read_index(spark, folder)
