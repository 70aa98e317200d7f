"""Near-duplicate texts by SimHash and bit-sliced comparison.

Each text becomes a 64-bit fingerprint. Two fingerprints that differ in few
bits agree in most of their bytes, so fingerprints are dealt into groups that
share those bytes. Inside a group the remaining bits are stored vertically,
one plane for each bit position: a single bitwise operation then compares one
fingerprint with 64 others, and carry-save counters add up the differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tidelog.llm.components import connected_components
from tidelog.llm.keys import row_key
from tidelog.session import materialize, ship_package

SHINGLE = 3
RADIUS = 2
SEED = 42

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACES = b" \t\n\r\x0b\x0c"
#: Bytes of text that are split into words at a time.
_BLOCK = 1 << 20
#: Of each byte value, its bits, the lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Comparisons (of one fingerprint with 64 others) held in memory at a time.
_AT_ONCE = 1 << 19


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of ``data``, some at a time; no word is cut."""
    at = 0
    while at < len(data):
        end = at + _BLOCK
        while end < len(data) and data[end] not in _SPACES:
            end += 1
        yield data[at:end].split()
        at = end


def simhash(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a UTF-8 text: a bit is 1 if more than half of the hashes
    of its word shingles (repeats included) have it. ASCII capitals count as
    small letters. Fewer words than a shingle holds are hashed as they are; no
    words give zero."""
    ones, total, words = np.zeros((8, 8), np.int64), 0, []
    for block in _word_blocks((text or b"").translate(_LOWER)):
        words += block
        if len(words) >= shingle:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
            lanes = hashes.view(np.uint8).reshape(-1, 8)
            ones += np.stack([np.bincount(lanes[:, k], minlength=256) for k in range(8)]) @ _BITS
            total += len(hashes)
            words = words[len(words) - shingle + 1 :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, shingle) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], ["key", "doc_id", "print"]
            )

    return run


def close_pairs(prints: np.ndarray, ends: np.ndarray, bits: list[int], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of fingerprints that differ in at most ``radius`` of
    ``bits``, where j is compared with i only if j < ends[i]."""
    count = len(prints)
    padded = np.zeros(-(-count // 64) * 64, np.uint64)
    padded[:count] = prints
    planes = {
        b: np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), bitorder="little").view("<u8")
        for b in bits
    }
    first = np.arange(1, count + 1) // 64
    blocks = np.where(ends > np.arange(1, count + 1), (ends - 1) // 64 - first + 1, 0)
    found_i, found_j = [], []
    upto = np.cumsum(blocks)
    start = 0
    while start < count:
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + _AT_ONCE, "right")))
        n = blocks[start:stop]
        i = np.repeat(np.arange(start, stop), n)
        block = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + first[i]
        start = stop
        # lanes of the block that stand after i and before its end
        low = np.clip(i + 1 - block * 64, 0, 63).astype(np.uint64)
        high = np.clip(64 - (ends[i] - block * 64), 0, 63).astype(np.uint64)
        wanted = (_ALL << low) & (_ALL >> high)
        counters = [np.zeros(len(i), np.uint64) for _ in range(int(radius).bit_length())]
        over = np.zeros(len(i), np.uint64)
        for k, b in enumerate(bits):
            flip = np.where((prints[i] >> np.uint64(b)) & np.uint64(1), _ALL, np.uint64(0))
            carry = planes[b][block] ^ flip
            for c in range(len(counters)):
                counters[c], carry = counters[c] ^ carry, counters[c] & carry
            over |= carry
            if k % 4 == 3 or k == len(bits) - 1:
                # abandon the blocks in which every lane differs too much
                wanted &= ~_exceeds(counters, over, radius)
                alive = wanted != 0
                i, block, wanted, over = i[alive], block[alive], wanted[alive], over[alive]
                counters = [c[alive] for c in counters]
        at, lane = np.nonzero(np.unpackbits(wanted.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found_i.append(i[at])
        found_j.append(block[at] * 64 + lane)
    return np.concatenate(found_i or [np.zeros(0, np.int64)]), np.concatenate(found_j or [np.zeros(0, np.int64)])


def _exceeds(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count is above ``radius``, compared bit by bit."""
    above, equal = over.copy(), ~over
    for c in reversed(range(len(counters))):
        if radius >> c & 1:
            equal &= counters[c]
        else:
            above |= equal & counters[c]
            equal &= ~counters[c]
    return above


def _shared_bytes(radius: int) -> list[int]:
    """Masks of bytes: fingerprints within ``radius`` agree under one of them."""
    return [sum(0xFF << 8 * k for k in kept) for kept in combinations(range(8), 8 - radius)]


def _links(radius: int):
    masks = _shared_bytes(radius)
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def compare(which: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in np.unique(which):
            own = prints[which == k]
            group = own & np.uint64(masks[k])
            last = np.flatnonzero(np.append(group[1:] != group[:-1], True)) + 1
            ends = np.repeat(last, np.diff(last, prepend=0))
            paired = (ends - np.repeat(np.append(0, last[:-1]), np.diff(last, prepend=0))) > 1
            own, ends = own[paired], (np.cumsum(paired)[ends - 1])[paired]
            if len(own):
                bits = [b for b in range(64) if not masks[k] >> b & 1]
                i, j = close_pairs(own, ends, bits, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[i].view(np.int64)), pa.array(own[j].view(np.int64))], schema=schema
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by mask and group; the last group of a batch may go on in the next."""
        which, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            which = np.concatenate([which, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if not len(which):
                continue
            mask = np.uint64(masks[which[-1]])
            open_ = (which == which[-1]) & (prints & mask == prints[-1] & mask)
            yield from compare(which[~open_], prints[~open_])
            which, prints = which[open_], prints[open_]
        yield from compare(which, prints)

    return run


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (u, v) of the distinct values in ``prints`` (print) that differ in
    at most ``radius`` bits; a pair may repeat. A group shares all but
    ``radius`` bytes, so it holds 256**radius fingerprints at most."""
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in _shared_bytes(radius)))
    group = F.col("print").bitwiseAND(F.get(masks, F.col("which")))
    dealt = (
        prints.select("print")
        .distinct()
        .select(F.explode(F.sequence(F.lit(0), F.size(masks) - 1)).alias("which"), "print")
        .repartition(F.col("which"), group)
        .sortWithinPartitions("which", group)
        .select(F.col("which").cast("long"), "print")
    )
    return dealt.mapInArrow(_links(radius), "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``key`` (``row_key`` of
    both), doc_id, ``print``, ``root``, a fingerprint that stands for the
    component, and ``component_id``, the smallest doc_id in it. Null, empty and blank texts share fingerprint
    zero and so one component. Null doc_ids are grouped but never name one."""
    ship_package(docs.sparkSession)
    texts = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "doc_id", F.col("text").cast("binary"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    prints = materialize(
        texts.mapInArrow(
            _fingerprints(shingle), f"key struct<h64:bigint,h32:int>, doc_id {doc_type}, print bigint"
        )
    )
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(prints, radius))
    rooted = materialize(
        distinct.join(roots, distinct["print"] == roots["node"], "left").select(
            "print", "first_id", F.coalesce("root", "print").alias("root")
        )
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("print", "root", "component_id"), "print").select(
        "key", "doc_id", "print", "root", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each component of near-duplicates, the one with
    the smallest doc_id, with all its columns unchanged."""
    groups = near_duplicates(docs, shingle, radius)
    first_row = F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    chosen = groups.groupBy("root").agg(first_row.alias("key"))
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    # rows that repeat as a whole share a key
    first = Window.partitionBy("key").orderBy("key")
    return (
        rows.join(chosen.select("key"), "key")
        .withColumn("rank", F.row_number().over(first))
        .where("rank = 1")
        .select("row.*")
    )
