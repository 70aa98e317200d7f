"""The tree of shared beginnings against brute force. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tidelog.llm import conversations
from tidelog.llm.radix_tree import RadixTree


def sha(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def plain_tree(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for start, convs in members.items():
        below = [s for s in members if s[: len(start)] == start]
        children = [s for s in below if len(s) == len(start) + 1]
        leaves = [s for s in below if not any(t[: len(s)] == s and len(t) == len(s) + 1 for t in below)]
        saved = sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s)
        parent = min(members[start[:-1]]) if start else None
        ends = [c for c in convs if len(talks[c]) == len(start)]
        out.add((min(convs), len(start), parent, len(convs), len(children), len(leaves), saved, sha(ends)))
    return out


def made_up_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv in [*range(40), *range(100, 160), *range(205, 230)]:
        for turn in range(rng.randint(1, 8)):
            rows.append((conv, None if rng.random() < 0.1 else turn, rng.choice(["user", "assistant", None]), rng.choice(["", None, "yes", "no ß", "a" * 300])))
    return rows + rows[:7]


@pytest.mark.parametrize("block", [1, 3, 1 << 15])
def test_prefix_tree(spark, block):
    rows = made_up_rows(block)
    talks: dict[int, list] = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    length = {c: zlib.crc32(str(c).encode()) % 6 for c in talks}
    rebuilt = {c: talks.get(c - c % 100, [])[: length[c]] + talks[c][length[c] :] for c in talks}
    assert any(not turns for turns in rebuilt.values())
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("key", F.lit(1))
    turns = conversations.ordered_turns(table.repartition(5))
    conv = F.col("conv_id")
    turns = conversations.rebuild(turns, conv - conv % 100, F.crc32(conv.cast("string")) % 6, 5)
    found = [tuple(r) for r in conversations.prefix_tree(turns, block).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(rebuilt)


def test_no_conversations(spark):
    table = spark.createDataFrame([(None, 1, "user", "lost")], "conv_id long, turn int, role string, text string")
    turns = conversations.ordered_turns(table).withColumn("part", F.lit(0))
    assert conversations.prefix_tree(turns).count() == 0


def test_radix_tree_keeps_every_key():
    """Also where a node has more children than each of the smaller layouts holds."""
    rng = random.Random(1)
    keys = {bytes([b]) + rng.randbytes(rng.randint(0, 3)) for b in range(256)}
    keys |= {b"shared" + rng.randbytes(n % 4) for n in range(300)} | {b""}
    tree = RadixTree()
    for number, key in enumerate(sorted(keys)):
        tree[key] = number
    assert [tree.get(key) for key in sorted(keys)] == list(range(len(keys)))
    assert tree.get(b"sharex") is None
    assert sum(node.value is not None for node, _ in tree.bottom_up()) == len(keys)
