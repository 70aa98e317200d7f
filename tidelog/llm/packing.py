"""Packing texts into training sequences of several permitted lengths.

Texts are dealt at random into partitions of bounded size, and each partition
is packed by itself: longest piece first, each into the open sequence that it
fills best. Where none has room, the sequence length that costs least for each
token it can be expected to hold is opened. In the end every sequence shrinks to
the shortest permitted length that holds its contents. Sizes are the tokens of
each piece under the vocabulary that the sequences are meant for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tidelog.llm.keys import row_key
from tidelog.llm.tokens import run_sizes
from tidelog.session import ship_package

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Cost of a sequence of n tokens: OVERHEAD + n + n * n / QUADRATIC.
OVERHEAD = 64
QUADRATIC = 16384
#: Bytes of text packed together.
PARTITION_BYTES = 32 << 20


def cost(capacity: int) -> float:
    return OVERHEAD + capacity + capacity * capacity / QUADRATIC


def best_fit(sizes: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray]:
    """Packs pieces of ``sizes`` tokens (none above the largest capacity):
    the sequence of each piece, and the capacity of each sequence."""
    capacities = tuple(sorted(capacities))
    owner = np.zeros(len(sizes), np.int64)
    used: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    rooms = 0  # bit r is set if an open sequence has room for exactly r tokens
    waiting = int(sizes.sum())
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: cost(c) / min(c, waiting))
            sequence = len(used)
            used.append(0)
        owner[piece] = sequence
        used[sequence] += size
        waiting -= size
        if room > size:
            by_room[room - size].append(sequence)
            rooms |= 1 << (room - size)
    return owner, np.array(capacities)[np.searchsorted(capacities, used)] if used else np.zeros(0, np.int64)


def _pack(capacities: tuple[int, ...], id_type: pa.DataType, definition):
    longest = max(capacities) - 1  # one more token ends each piece

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = run_sizes(definition.value)
        ids, starts, texts, tokens = [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for start, end, size in known.cut(text, longest):
                    ids.append(doc_id)
                    starts.append(start)
                    texts.append(text[start:end])
                    tokens.append(size + 1)
        if not ids:
            return
        sizes = np.array(tokens)
        owner, capacity = best_fit(sizes, capacities)
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(len(capacity) + 1))
        first = TaskContext.get().partitionId() << 32
        for a in range(0, len(capacity), 256):
            b = min(a + 256, len(capacity))
            own = order[bounds[a] : bounds[b]].tolist()
            offsets = pa.array((bounds[a : b + 1] - bounds[a]).astype(np.int32))
            lists = [
                pa.ListArray.from_arrays(offsets, pa.array([values[i] for i in own], kind))
                for values, kind in ((ids, id_type), (starts, pa.int64()), (texts, pa.string()))
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(a, b) + first),
                    pa.array(capacity[a:b].astype(np.int32)),
                    pa.array(np.bincount(owner, sizes, len(capacity))[a:b].astype(np.int32)),
                    *lists,
                ],
                ["sequence_id", "capacity", "n_tokens", "doc_ids", "starts", "texts"],
            )

    return run


def pack_texts(docs: DataFrame, vocabulary_path: str, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Sequences that hold every character of ``docs`` (doc_id, text) once:
    sequence_id, its capacity and size in tokens, and for each piece in it the
    doc_id, the offset in the text and the characters. Texts too long for any
    sequence are cut between tokens; null and empty texts give an empty piece."""
    ship_package(docs.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = (
        docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartition(1 + size // PARTITION_BYTES, "key")
        .select("doc_id", "text")
    )
    id_type = pa.from_numpy_dtype(np.int64) if doc_type == "bigint" else {"int": pa.int32(), "string": pa.string()}[doc_type]
    return dealt.mapInArrow(
        _pack(capacities, id_type, definition),
        f"sequence_id bigint, capacity int, n_tokens int, doc_ids array<{doc_type}>, starts array<bigint>, texts array<string>",
    )
