"""Passages that repeat anywhere in a table of texts, byte for byte.

A repeat is a string of ``length`` bytes or more that starts at two or more
places. The table is reduced step by step to the texts worth comparing:

1. Every window of ``length`` bytes is assigned to its anchor, the byte group
   in it with the least hash. Equal windows have equal anchors, so only runs of
   windows with a common anchor need be compared.
2. Runs that are equal as a whole are found by counting their hashes.
3. A window reaches over at least half of its free bytes on one side of the
   anchor. So two different runs can only share a window if they agree on that
   side, and runs that agree with no other on either side are left out. Common
   phrases, which become anchors in very many texts, end here.
4. The others, mostly the edges of repeated passages, are compared by an
   enhanced suffix array: a stack scan over the common prefixes of neighbours
   gives the tree of prefix intervals, and the intervals whose occurrences
   don't all follow the same byte are the maximal repeats, with every place
   where they occur.
5. An anchor that still has very many different runs isn't gathered: its
   windows are counted one by one.

Several lengths can be searched at once: the texts are then moved only once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tidelog.llm.keys import row_key
from tidelog.session import materialize, ship_package, store

#: Bytes hashed for an anchor.
GRAM = 32
#: Bytes of text examined at a time; positions inside take 20 bits.
BLOCK = 1 << 20
#: Anchors with more different runs than this are counted window by window.
MAX_RUNS = 4096
#: Bytes put into one suffix array, unless a single anchor needs more.
ARRAY_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_POSITION = np.uint64((1 << 20) - 1)
_OF_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEY = "key struct<h64:bigint,h32:int>"


class _Hasher:
    """Hashes of any parts of a byte array, from running sums."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(self.powers):
            size = max(len(data) + 1, BLOCK + 1)
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("powers", _BASE), ("inverses", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(_Hasher, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_OF_BYTE[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverses[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(29)
        return h


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _blocks(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into blocks: the bytes, and for each piece of a text its
    place as (row, offset in the text, offset in the block, size). Pieces of
    one text overlap so that no window is cut."""
    parts, places, size = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while text and len(text) - at >= length:
            piece = text[at : at + BLOCK]
            if size + len(piece) > BLOCK:
                yield np.frombuffer(b"".join(parts), np.uint8), np.array(places).T
                parts, places, size = [], [], 0
            parts.append(piece)
            places.append((row, at, size, len(piece)))
            size += len(piece)
            at += len(piece) - length + 1
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(places).T


def window_runs(texts: list[bytes], length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of neighbouring windows with a common anchor: row of the text,
    start of the first window, number of windows, hash of the anchor, hash of
    all bytes in the run, and short hashes of the anchor with the bytes to its
    left and to its right that each window on that side of it has."""
    for data, (row, at, offset, size) in _blocks(texts, length):
        hasher = _Hasher(data)
        grams = len(data) - GRAM + 1
        hashes = hasher.of(slice(0, grams), slice(GRAM, GRAM + grams))
        order = (hashes & ~_POSITION) | np.arange(grams, dtype=np.uint64)
        anchor = (_sliding_min(order, length - GRAM + 1) & _POSITION).astype(np.int64)
        whole = np.zeros(len(anchor) + 1, bool)
        for a, n in zip(offset, size, strict=True):
            whole[a : a + n - length + 1] = True
        new = whole[:-1].copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-2]
        start = np.flatnonzero(new)
        end = np.flatnonzero(whole[:-1] & np.append(new[1:] | ~whole[1:-1], True)) + 1
        piece = np.searchsorted(offset, start, "right") - 1
        content = hasher.of(start, end - 1 + length)
        at_anchor, half = anchor[start], (length - GRAM) // 2
        # a run that doesn't reach so far has no window on that side: its own hash agrees with no other run
        on_left, on_right = at_anchor - half >= start, at_anchor + GRAM + half <= end - 1 + length
        left = hasher.of(np.where(on_left, at_anchor - half, start), np.where(on_left, at_anchor + GRAM, end - 1 + length))
        right = hasher.of(np.where(on_right, at_anchor, start), np.where(on_right, at_anchor + GRAM + half, end - 1 + length))
        yield {
            "row": row[piece],
            "start": start - offset[piece] + at[piece],
            "n": end - start,
            "anchor": hashes[anchor[start]].view(np.int64),
            "content": content.view(np.int64),
            "left": left.astype(np.uint32).view(np.int32),
            "right": right.astype(np.uint32).view(np.int32),
        }


def _find_runs(lengths: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for length in lengths:
                for found in window_runs(texts, length):
                    rows = pa.array(found.pop("row"))
                    found["anchor"] ^= length  # each length has its own anchors
                    found["length"] = np.full(len(rows), length)
                    columns = [batch.column(0).take(rows), *(pa.array(v) for v in found.values())]
                    yield pa.RecordBatch.from_arrays(columns, ["key", *found])

    return run


def prefix_intervals(common: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """Maximal repeats in a suffix array, by a stack scan of its tree of common
    prefixes. ``common`` has the common prefix of each suffix with the one
    before it (the first has 0), ``before`` the byte before each suffix.

    Yields (length, first, last, new): the suffixes from first to last start
    with the same ``length`` bytes, ``least`` or more, follow different bytes,
    and differ after them; ``new`` are those that no longer repeat has.
    """
    # open intervals, outermost first: length, first suffix, its own suffixes, byte before or None if they differ
    stack: list[list] = []
    total = len(common)
    for i in range(1, total + 1):
        depth = int(common[i]) if i < total else 0
        first, own, left = i - 1, [i - 1], before[i - 1]
        while stack and stack[-1][0] > depth:
            length, start, members, side = stack.pop()
            members += own
            side = side if side == left else None
            if side is None:
                yield length, start, i - 1, members
                members = []
            first, own, left = start, members, side
        if depth >= least:
            if stack and stack[-1][0] == depth:
                stack[-1][2] += own
                stack[-1][3] = stack[-1][3] if stack[-1][3] == left else None
            else:
                stack.append([depth, first, own, left])


class SuffixArray:
    """Sorted suffixes of several strings, as far as ``length`` bytes from
    their start remain; only suffixes of equal ``group`` have anything in common."""

    def __init__(self, strings: list[bytes], groups: np.ndarray, length: int):
        sizes = np.array([len(s) for s in strings])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
        total = int(ends[-1])
        of = np.repeat(np.arange(len(strings)), sizes)
        self.left = ends[of] - np.arange(total)  # bytes that remain in the string
        # ranks of the first 1, 2, 4 ... bytes, where what goes beyond the string is not compared
        rank = np.unique(groups[of] * 256 + data[:total], return_inverse=True)[1]
        self.ranks = [rank]
        width = 1
        while width < sizes.max():
            beyond = np.zeros(total, np.int64)
            inside = np.flatnonzero(self.left > width)
            beyond[inside] = rank[inside + width] + 1
            rank = np.unique(rank * (total + 1) + beyond, return_inverse=True)[1]
            self.ranks.append(rank)
            width *= 2
        starts = np.flatnonzero(self.left >= length)
        self.suffixes = starts[np.argsort(rank[starts], kind="stable")]
        self.string = of[self.suffixes]
        self.start = self.suffixes - (ends - sizes)[self.string]
        # the start of a string follows a byte of its own, unlike any other
        self.before = np.where(self.start > 0, data[self.suffixes - 1].astype(np.int64), -1 - self.string)
        self.common = self._common_prefixes()

    def _common_prefixes(self) -> np.ndarray:
        a, b = self.suffixes[:-1], self.suffixes[1:]
        room = np.minimum(self.left[a], self.left[b])
        common = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            fits = np.flatnonzero(common + (1 << k) <= room)
            at = common[fits]
            same = self.ranks[k][a[fits] + at] == self.ranks[k][b[fits] + at]
            common[fits[same]] += 1 << k
        return np.append(0, common) if len(self.suffixes) else common


def maximal_repeats(strings: list[bytes], groups: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Maximal repeats of ``length`` bytes or more among strings of one group:
    (bytes, string of each occurrence, its start, which of them lie in no longer repeat)."""
    array = SuffixArray(strings, groups, length)
    if not len(array.suffixes):
        return
    # suffixes that share a window and all follow the same byte go on to the left: another interval has them
    family = np.cumsum(array.common < length) - 1
    heads = np.flatnonzero(array.common < length)
    differs = array.before != array.before[heads][family]
    wanted = np.bincount(family, differs) > 0
    keep = np.flatnonzero(wanted[family])
    common, before = array.common[keep], array.before[keep]
    string, start = array.string[keep], array.start[keep]
    common[np.isin(keep, heads)] = 0
    for size, first, last, new in prefix_intervals(common, before.tolist(), length):
        yield size, string[first : last + 1], start[first : last + 1], np.array(new, np.int64) - first


def _shared_parts(strings: list[bytes], groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings with a window that occurs twice in their group, by the windows'
    hashes: number of the string, and start and end of the part that has them."""
    sizes = np.array([len(s) for s in strings])
    starts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    of = np.repeat(np.arange(len(strings)), counts)
    at = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    hasher = _Hasher(np.frombuffer(b"".join(strings), np.uint8))
    hashes = hasher.of(starts[of] + at, starts[of] + at + length) ^ (groups[of].astype(np.uint64) << np.uint64(32))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(of), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    found = np.flatnonzero(twice)
    string, first = np.unique(of[found], return_index=True)
    last = np.append(first[1:], len(found)) - 1
    return string, at[found[first]], at[found[last]] + length


def _compare(lengths: tuple[int, ...]):
    names = ["key", "length", "start", "end"]

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for length in lengths:
            yield from found_of(length, table.filter(pc.equal(table.column("length"), length)))

    def found_of(length: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        groups = np.unique(table.column("anchor").to_numpy(), return_inverse=True)[1]
        strings = table.column("bytes").to_pylist()
        kept, first, last = _shared_parts(strings, groups, length)
        if not len(kept):
            return
        strings = [strings[i][a:b] for i, a, b in zip(kept.tolist(), first.tolist(), last.tolist(), strict=True)]
        table = table.take(pa.array(kept))
        offsets = table.column("start").to_numpy() + first
        rows, starts, ends = [], [], []
        for size, string, start, new in maximal_repeats(strings, groups[kept], length):
            rows.append(string[new])
            starts.append(start[new] + offsets[string[new]])
            ends.append(starts[-1] + size)
        if rows:
            keys = table.column("key").combine_chunks().take(pa.array(np.concatenate(rows)))
            spans = [pa.array(np.concatenate(v)) for v in (starts, ends)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.full(len(keys), length)), *spans], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor. Whole anchors are put together until they fill a suffix array."""
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            sizes = np.cumsum(np.diff(np.asarray(batch.column("bytes").cast(pa.large_binary()).buffers()[1]).view(np.int64)[: len(anchors) + 1])) if len(anchors) else []
            at = 0
            for change in np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors)):
                # rows from ``at`` to ``change`` belong to one anchor
                if waiting and size >= ARRAY_BYTES and waiting[-1].column("anchor")[-1].as_py() != anchors[at]:
                    yield from found(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
                waiting.append(batch.slice(at, change - at))
                size += int(sizes[change - 1] - (sizes[at - 1] if at else 0))
                at = change
        if waiting:
            yield from found(pa.Table.from_batches(waiting))

    return run


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted run; of a hot anchor's run, a hash of each window instead."""
    for batch in batches:
        rows, lengths, anchors, contents, starts, parts = [], [], [], [], [], []
        texts = batch.column("row").field("text").to_pylist()
        for row, (text, runs) in enumerate(zip(texts, batch.column("runs").to_pylist(), strict=True)):
            for r in runs:
                length = r["length"]
                part = text[r["start"] : r["start"] + r["n"] - 1 + length]
                if r["hot"]:
                    hasher, at = _Hasher(np.frombuffer(part, np.uint8)), np.arange(r["n"])
                    starts.append(at + r["start"])
                    anchors.append(hasher.of(at, at + length).view(np.int64))
                    contents.append(hasher.of(at, at + length // 2).view(np.int64))
                    parts += [None] * r["n"]
                else:
                    starts.append([r["start"]])
                    anchors.append([r["anchor"]])
                    contents.append([0])
                    parts.append(part)
                rows += [row] * len(starts[-1])
                lengths += [length] * len(starts[-1])
        if rows:
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(lengths, pa.int64()),
                    *(pa.array(np.concatenate(v).astype(np.int64)) for v in (anchors, contents, starts)),
                    pa.array(parts, pa.binary()),
                ],
                ["key", "length", "anchor", "content", "start", "bytes"],
            )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``row``, the columns of ``docs`` with the text in bytes, and its ``key``."""
    columns = [F.col(c).cast("binary").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return docs.select(F.struct(*columns).alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"))


def kinds_with_repeats(runs: DataFrame) -> DataFrame:
    """The different runs (anchor, content, n) that may hold a repeat: their
    ``copies``, whether they are to be compared with others (``mixed``) and
    whether too many are to be compared at their anchor (``hot``)."""
    kinds = runs.groupBy("anchor", "content", "n", "left", "right").agg(F.count("*").alias("copies")).repartition("anchor")
    # runs that agree on a side are compared, unless each of them repeats anyway
    mixed = F.lit(False)
    for side in ("left", "right"):
        alike = Window.partitionBy("anchor", side)
        kinds = kinds.withColumn(f"{side}_mixed", (F.count("*").over(alike) > 1) & (F.min("copies").over(alike) == 1))
        mixed |= F.col(f"{side}_mixed")
    kinds = kinds.select("anchor", "content", "n", "copies", mixed.alias("mixed")).where("copies > 1 or mixed")
    return kinds.withColumn("hot", F.count_if("mixed").over(Window.partitionBy("anchor")) > MAX_RUNS)


def find_repeats(rows: DataFrame, *lengths: int) -> DataFrame:
    """Repeated passages of each of ``lengths`` in ``rows`` (``keyed_rows``):
    ``key`` and ``spans``, an array of (length, start, end) in bytes, which may
    overlap, for the rows that have any.

    Joined back to the same ``rows`` as a whole, the result lets Spark use one
    shuffle of the texts for both joins."""
    ship_package(rows.sparkSession)
    # saved as tables, which take a quarter of a checkpoint's room: most columns repeat or are small
    runs = store(
        rows.select("key", F.col("row.text").alias("text"))
        .where(F.length("text") >= min(lengths))
        .mapInArrow(_find_runs(lengths), f"{_KEY}, start bigint, n bigint, anchor bigint, content bigint, left int, right int, length bigint"),
        "repeats",
    )
    run = ["anchor", "content", "n"]
    marked = store(runs.drop("left", "right").join(kinds_with_repeats(runs), run), "repeats")
    equal = marked.where("copies > 1").select("key", "length", "start", (F.col("start") + F.col("n") - 1 + F.col("length")).alias("end"))

    each = marked.where("mixed").groupBy(*run).agg(F.min(F.struct("key", "start", "n", "length", "anchor", "hot")).alias("first"))
    wanted = each.groupBy("first.key").agg(F.collect_list("first").alias("runs"))
    parts = (
        rows.join(wanted, "key")
        .select("key", "row", "runs")
        .mapInArrow(_cut_runs, f"{_KEY}, length bigint, anchor bigint, content bigint, start bigint, bytes binary")
    )
    found = equal.union(
        parts.where("bytes is not null")
        .select("key", "length", "anchor", "start", "bytes")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(lengths), f"{_KEY}, length bigint, start bigint, end bigint")
    )
    if not marked.where("mixed and hot").isEmpty():
        windows = materialize(parts.where("bytes is null").select("key", "length", "anchor", "content", "start"))
        twice = windows.groupBy("anchor", "content").count().where("count > 1").select("anchor", "content")
        found = found.union(
            windows.join(twice, ["anchor", "content"]).select("key", "length", "start", (F.col("start") + F.col("length")).alias("end"))
        )
    return found.groupBy("key").agg(F.collect_list(F.struct("length", "start", "end")).alias("spans"))


def _merged(spans: list[dict], length: int) -> list[tuple[int, int]]:
    """The spans found for ``length``; overlapping and adjoining ones as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans if s["length"] == length):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


_WORD = re.compile(rb"[^ \t-\r]+")


def _whole_words(text: bytes, spans: list[tuple[int, int]], least: int) -> list[tuple[int, int]]:
    """From the first to the last whole word of each span that holds ``least`` words or more."""
    found = []
    for start, end in spans:
        words = [m.span() for m in _WORD.finditer(text, start, end)]
        if words and start and _WORD.match(text, words[0][0] - 1):
            del words[0]
        if words and _WORD.match(text, words[-1][1]):
            del words[-1]
        if len(words) >= least:
            found.append((words[0][0], words[-1][1]))
    return found


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(e for _, e in spans)]
    starts = [*(s for s, _ in spans), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends, starts, strict=True))


def _summarize(length: int, passage_length: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, passages, digests = [], [], [], [], []
            row = batch.column("row")
            for text, found in zip(row.field("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                text, found = text or b"", found or []
                spans = _merged(found, length)
                sizes.append(len(text))
                removed.append(sum(e - s for s, e in spans))
                counts.append(len(spans))
                digests.append(hashlib.sha256(_without(text, spans)).hexdigest())
                passages.append(sum(e - s for s, e in _whole_words(text, _merged(found, passage_length), words)))
            yield pa.RecordBatch.from_arrays(
                [
                    row.field("doc_id"),
                    *(pa.array(v, pa.int64()) for v in (sizes, removed, counts)),
                    pa.array(digests, pa.string()),
                    pa.array(passages, pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "n_passage_bytes"],
            )

    return run


def summarize_repeats(docs: DataFrame, length: int, passage_length: int, passage_words: int) -> DataFrame:
    """What removing every copy of each repeat of ``length`` bytes leaves of
    ``docs`` (doc_id, text), one row per row: bytes of the text, bytes removed,
    number of removed stretches and SHA-256 of the rest. A null text is empty.
    ``n_passage_bytes`` counts the bytes in repeated passages of at least
    ``passage_words`` words and ``passage_length`` bytes."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    rows = keyed_rows(docs.select("doc_id", "text"))
    found = rows.join(find_repeats(rows, length, passage_length), "key", "left")
    return found.select("row", "spans").mapInArrow(
        _summarize(length, passage_length, passage_words),
        f"doc_id {doc_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, n_passage_bytes bigint",
    )


def remove_repeats(docs: DataFrame, length: int, words: int = 0) -> DataFrame:
    """``docs`` with every copy of each repeat of ``length`` bytes and at least
    ``words`` whole words cut out of ``text``; other columns are unchanged, and
    no row is dropped. Where a number of words is given, only whole words go;
    else a character of which a repeat covers only some bytes goes too. Null
    texts stay null."""

    def left(text, spans):
        if text is None or spans is None:
            return None
        spans = _merged(list(spans), length)
        return _without(text, _whole_words(text, spans, words) if words else spans).decode("utf-8", "ignore")

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, left)

    text = F.when(F.col("spans").isNull(), F.col("row.text").cast("string")).otherwise(cut("row.text", "spans"))
    rows = keyed_rows(docs)
    rows = rows.join(find_repeats(rows, length), "key", "left").select("row", text.alias("text"))
    return rows.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
