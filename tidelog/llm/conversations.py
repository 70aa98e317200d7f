"""The tree of shared beginnings in a table of conversations.

Conversations that start with the same turns share the nodes of those turns, so
that a trainer computes each shared beginning once. A turn's id has 16 bytes, a
conversation's key is the ids of its turns in a row, and a node is a beginning
that ends with a whole turn.

The work is spread by ranges of sorted keys, so a beginning that a third of all
conversations share is split over many tasks. Each task puts blocks of keys
into a radix tree. All nodes of a block are complete but those on the way to
its first and its last key, which neighbouring blocks can have as well: these
few (twice the depth for each block) are joined in one pass in the order of the
keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidelog.llm.radix_tree import RadixTree
from tidelog.session import materialize, run_folder, ship_package

#: Bytes of a turn's id.
WIDTH = 16
#: Distinct conversations put into one radix tree.
BLOCK = 1 << 15
#: Conversation ids are hashed in ranges of this size.
ID_RANGE = 1 << 14

_NO_ENDS = hashlib.sha256().hexdigest()

_NODE = {
    "place": pa.int64(),  # number of the block, for nodes that others can have as well
    "side": pa.int64(),  # 0 on the way to the block's first key, 1 to its last
    "node": pa.binary(),  # digest of the beginning, for the same nodes
    "parent": pa.binary(),  # the same of the parent
    "conv_id": pa.int64(),
    "depth": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "size": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends_sha256": pa.string(),
}
_SCHEMA = pa.schema(list(_NODE.items()))
_SQL_TYPES = {pa.int64(): "bigint", pa.binary(): "binary", pa.string(): "string"}
_DDL = ", ".join(f"{name} {_SQL_TYPES[kind]}" for name, kind in _NODE.items())


def ordered_turns(table: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place in the conversation,
    from 1, and without nulls in role and text. A null turn comes first; equal
    ones are ordered by role and text. Turns without a conversation go."""
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return table.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *text).select(
        "conv_id", "role", "text", F.row_number().over(order).alias("place")
    )


def rebuild(turns: DataFrame, source: Column, length: Column, most: int) -> DataFrame:
    """Conversations (conv_id, part, place, role, text) that start with the
    first ``length`` turns, ``most`` at most, of the conversation that
    ``source`` names, and go on with their own turns after as many. Both are
    computed from conv_id. A conversation left without turns has one row with
    a null place."""
    plans = turns.select("conv_id").distinct().select("conv_id", source.alias("source"), length.alias("length"))
    starts = turns.where(F.col("place") <= most).withColumnRenamed("conv_id", "source")
    sources = plans.select("source").distinct()
    borrowed = plans.join(starts.join(sources, "source", "left_semi"), "source").where("place <= length")
    own = turns.withColumn("length", length).where("place > length")
    both = borrowed.select("conv_id", F.lit(0).alias("part"), "place", "role", "text").union(
        own.select("conv_id", F.lit(1), "place", "role", "text")
    )
    return plans.select("conv_id").join(both, "conv_id", "left")


def sequences(turns: DataFrame) -> DataFrame:
    """Distinct conversations in ``turns`` (conv_id, part, place, role, text):
    ``key``, ``sizes`` (characters of each turn), number of conversations, the
    least conv_id and ``ends``, the SHA-256 of all their ids in ascending
    order. Ids are joined in ranges first, so a group of any size passes
    through memory in small parts."""
    turn_id = F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))
    turn = F.when(F.col("place").isNotNull(), F.struct("part", "place", turn_id.alias("id"), F.length("text").cast("long").alias("size")))
    keyed = (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.size").alias("sizes"))
    )
    ranges = (
        keyed.groupBy("key", "sizes", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
        .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
        .select("key", "sizes", "range", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("least"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    )
    return ranges.repartition("key").sortWithinPartitions("key", "range").mapInArrow(
        _join_ranges, "key binary, sizes array<bigint>, n bigint, least bigint, ends string"
    )


def _join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "sizes", "n", "least", "ends"]
    types = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    last = digest = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if last and last[0] == row["key"]:
                last[2] += row["n"]
                digest.update(b",")
            else:
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = [row["key"], row["sizes"], row["n"], row["least"]], hashlib.sha256()
            digest.update(row["ids"].encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*done, strict=True), types, strict=True)], names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*last, digest.hexdigest()), types, strict=True)], names)


class _Beginning:
    """What is known of the keys below a point of the tree."""

    __slots__ = ("children", "first", "last", "leaves", "least", "n", "pending", "saved")

    def __init__(self, number: int, n: int, least: int):
        self.first = self.last = number
        self.n, self.least = n, least
        self.children = self.leaves = self.saved = 0
        self.pending: list[dict] = []  # nodes that wait for their parent

    def add(self, other: _Beginning) -> None:
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.n += other.n
        self.least = min(self.least, other.least)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.pending += other.pending


def tree_nodes(rows: list[dict], place: int = 0) -> Iterator[dict]:
    """Nodes of the tree over ``rows`` (``sequences``), which are sorted by key.
    Those that a row before or after them could share have a ``node`` and count
    only what lies below them outside of other such nodes."""
    tree = RadixTree()
    for number, row in enumerate(rows):
        tree[row["key"]] = number
    found: dict[int, _Beginning] = {}
    for node, end in tree.bottom_up():
        parts = [found.pop(id(child)) for child in node]
        if node.value is not None:
            row = rows[node.value]
            parts.append(_Beginning(node.value, row["n"], row["least"]))
        below = max(parts, key=lambda part: len(part.pending))
        for part in parts:
            if part is not below:
                below.add(part)
        key, sizes = rows[below.first]["key"], rows[below.first]["sizes"]
        start = end - len(node.prefix)
        # whole turns that end in this node's bytes; the root ends none
        for at in range(end - end % WIDTH, start, -WIDTH) if end else [0]:
            ends_here = at == end and node.value is not None
            shared = below.first == 0 or below.last == len(rows) - 1
            size = sizes[at // WIDTH - 1] if at else 0
            found_here = {
                "place": place,
                "side": int(below.first > 0),
                "node": hashlib.md5(key[:at]).digest() if shared else None,
                "parent": None,
                "conv_id": below.least,
                "depth": at // WIDTH,
                "parent_conv_id": None,
                "n_convs": below.n,
                "n_children": below.children,
                "n_leaves": below.leaves if shared or below.children else 1,
                "size": size,
                "saved_tokens": below.saved + (0 if shared else (below.n - 1) * size),
                "ends_sha256": rows[node.value]["ends"] if ends_here else _NO_ENDS,
            }
            for child in below.pending:
                child["parent"], child["parent_conv_id"] = found_here["node"], below.least
                yield child
            below.pending = [found_here]
            if shared:
                below.children = below.leaves = below.saved = 0
            else:
                below.children, below.leaves, below.saved = 1, found_here["n_leaves"], found_here["saved_tokens"]
        found[id(node)] = below
    yield from found[id(tree.root)].pending


def _batches(rows: Iterator[dict], size: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting, _SCHEMA)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, _SCHEMA)


def _build_trees(block: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for row in batch.to_pylist():
                waiting.append(row)
                if len(waiting) == block:
                    yield from _batches(tree_nodes(waiting, place))
                    place, waiting = place + 1, []
        if waiting:
            yield from _batches(tree_nodes(waiting, place))

    return run


def join_shared(rows: Iterator[dict]) -> Iterator[dict]:
    """Joins the shared nodes of all blocks, given in order of block, side and
    depth. The open nodes are the way to the key last seen."""
    way: list[dict] = []

    def close() -> dict:
        node = way.pop()
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if way:
            above = way[-1]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
        return node

    for row in rows:
        depth = row["depth"]
        if depth < len(way) and way[depth]["node"] == row["node"]:
            node = way[depth]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += row[name]
            if row["ends_sha256"] != _NO_ENDS:
                node["ends_sha256"] = row["ends_sha256"]
        else:
            while len(way) > depth:
                yield close()
            way.append(row)
    while way:
        yield close()


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(join_shared(row for batch in batches for row in batch.to_pylist()))


def prefix_tree(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Nodes of the tree of beginnings of ``turns`` (conv_id, part, place, role,
    text), one row each: the least conversation that starts so, ``depth`` in
    turns, the parent's least conversation, the number of conversations, of
    child nodes and of childless nodes from here on, the characters that
    sharing saves from here on, and the SHA-256 of the ids of conversations
    that end here. The root has depth 0; an empty table has no nodes."""
    spark = turns.sparkSession
    ship_package(spark)
    rows = materialize(sequences(turns))
    path = run_folder(spark, "conversations")
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_build_trees(block), _DDL).write.parquet(path)
    nodes = spark.read.parquet(path)
    # two ways for each block, whatever the number of conversations in it
    shared = materialize(
        nodes.where("node is not null").repartition(1).sortWithinPartitions("place", "side", "depth").mapInArrow(_join_blocks, _DDL)
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.where("node is null").union(shared)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return whole.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*columns)
