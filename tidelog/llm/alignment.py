"""Which tokens of two tokenizers cover the same bytes of a text.

Both token lists of a text are lists of ascending end offsets. The shorter list
drives a galloping search into the longer one, which gives for each of its ends
the number of smaller ends on the other side. Equal ends cut the text into
groups; differences of these ranks tell which tokens overlap.

How often two tokens meet is counted over the whole corpus: each block of texts
lists its pairs once, the counts of those pairs come back to the block, and the
texts refer to pairs by their place in that list.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidelog.llm.tokens import byte_symbols
from tidelog.session import ship_package, store

#: Bytes of text in a block, and bytes of text aligned at a time; one text can be longer.
BLOCK = 16 << 20
PART = 1 << 20
#: Words whose tokens are remembered, and the longest of them.
KNOWN_WORDS = 1 << 17
KNOWN_LENGTH = 64
#: Distinct chunks of text that are encoded at a time.
SOME = 1 << 14
#: Ids take this many bits; a pair of tokens is one number of twice as many.
ID_BITS = 20


def gallop(driver: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each value of ``driver`` the number of smaller values in ``longer``;
    both ascend.

    Values are searched from coarse to fine: every 2^k-th first, then those in
    between, each from the place of its left neighbour on in steps that double,
    and last by halving the step that went too far. All values of a level move
    together."""
    ranks = np.zeros(len(driver) + 1, np.int64)  # the last place serves as a start for the first value
    stride = 1 << max(len(driver) - 1, 0).bit_length()
    padded = np.append(longer, np.iinfo(np.int64).max)
    top = len(longer)
    while stride:
        at = np.arange(stride - 1, len(driver), 2 * stride)
        value = driver[at]
        low = np.where(at >= stride, ranks[at - stride], 0)
        step = np.ones(len(at), np.int64)
        going = np.flatnonzero(padded[low] < value)
        # invariant: all before ``low`` is smaller; ``high`` isn't
        high = low.copy()
        while len(going):
            low[going] = high[going] + 1
            high[going] = np.minimum(low[going] + step[going] - 1, top)
            step[going] *= 2
            going = going[padded[high[going]] < value[going]]
        going = np.flatnonzero(low < high)
        while len(going):
            middle = (low[going] + high[going]) // 2
            smaller = padded[middle] < value[going]
            low[going[smaller]] = middle[smaller] + 1
            high[going[~smaller]] = middle[~smaller]
            going = going[low[going] < high[going]]
        ranks[at] = low
        stride //= 2
    return ranks[:-1]


def overlaps(ends: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token that ends at ``ends``: the first and the last token of
    ``others`` that it overlaps, and whether both lists have this end."""
    rank = gallop(ends, others)
    common = others[np.minimum(rank, len(others) - 1)] == ends
    first = np.append(0, (rank + common)[:-1])
    return first, rank, common


class TokenTable:
    """The bytes and the printed ids of a vocabulary, by id."""

    def __init__(self, pieces: list[bytes]):
        self.bytes = pa.array(pieces, pa.large_binary())
        self.sizes = np.array([len(p) for p in pieces], np.int64)



def joined(parts: pa.Array, places: np.ndarray) -> bytes:
    """The chosen parts in a row."""
    taken = parts.take(pa.array(places))
    size = np.frombuffer(taken.buffers()[1], np.int64)[len(taken)]
    return taken.buffers()[2].slice(0, size).to_pybytes() if size else b""


class WordTokens(dict):
    """The byte-level tokens of each word, as 32-bit ids, found when first asked
    for. No token reaches over the end of a word, so a text's tokens are those
    of its words in a row."""

    _LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r\x20\x85\xa0"
    #: How byte-level vocabularies split texts, for characters up to U+00FF.
    split = re.compile(
        f"'(?:s|t|re|ve|m|ll|d)|\x20?[{_LETTER}]+|\x20?[{_NUMBER}]+|\x20?[^{_SPACE}{_LETTER}{_NUMBER}]+"
        f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    ).findall
    beyond = re.compile("[^\x00-ÿ]").search

    def __init__(self, tokenizer, definition: str):
        rules = json.loads(definition)
        before = rules["pre_tokenizer"] or {}
        #: Whether the vocabulary splits texts in this way, and in no other.
        self.usual = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
            and not rules["normalizer"] and all(t["special"] for t in rules["added_tokens"])
        )
        self.merge = tokenizer.model.tokenize
        self.symbols = dict(enumerate(byte_symbols()))

    def __missing__(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        ids = array("i", [t.id for t in self.merge(symbols)]).tobytes()
        if len(word) <= KNOWN_LENGTH and len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.int32)


class Aligner:
    """Both tokenizers: a byte-level vocabulary file and a ``sentencepiece`` model."""

    def __init__(self, byte_level: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.words = WordTokens(self.first, byte_level)
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = [self._piece(i) for i in range(self.second.get_piece_size())]
        of_symbol = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = set(self.first.get_added_tokens_decoder())
        tokens = {i: t for t, i in self.first.get_vocab().items()}
        self.tables = (
            TokenTable([tokens.get(i, "").encode() if i in special else bytes(map(of_symbol.__getitem__, tokens.get(i, ""))) for i in range(max(tokens) + 1)]),
            TokenTable(pieces),
        )
        #: Whether no token reaches over the end of a chunk. Pieces must be ranked
        #: by whole numbers, as sums of weights could depend on what comes before.
        self.apart = (
            self.words.usual
            and not any(re.search(rb"\S ", piece) for piece in pieces)
            and all(self.second.get_score(i).is_integer() for i in range(len(pieces)))
        )
        # ids as they are printed inside a group, and at the end of its first and second half
        self.printed = pa.array(
            [f"{i}{mark}".encode() for t, marks in zip(self.tables, (",|", ",;"), strict=True) for mark in marks for i in range(len(t.sizes))],
            pa.large_binary(),
        )

    def _piece(self, number: int) -> bytes:
        if self.second.is_byte(number):
            return bytes([int(self.second.id_to_piece(number)[3:-1], 16)])
        return self.second.id_to_piece(number).replace("▁", " ").encode()

    #: Chunks end where a space follows another character. Both vocabularies read
    #: a space before a text, so that one is left out; one that ends the text stays.
    chunks = re.compile(r" (?<=\S )(?=.)", re.DOTALL).split

    def encode(self, texts: list[str]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        """Ids of both tokenizers for each text, in the stretches that ``_parts``
        gives. Texts repeat most of their chunks, so each distinct one is encoded once."""
        sizes, chunks = [], []
        for start, end in _parts(texts, PART):
            split = [(self.chunks(text) if self.apart else [text]) if text else [] for text in texts[start:end]]
            sizes.append([*map(len, split)])
            chunks.append(pa.array([*chain.from_iterable(split)], pa.large_string()).dictionary_encode())
        coded = pa.chunked_array(chunks).unify_dictionaries()
        del chunks, split
        sides = self._encode_distinct(coded.chunk(0).dictionary)
        for size, places in zip(sizes, coded.chunks, strict=True):
            bounds = np.cumsum([0, *size])
            taken = [side.take(places.indices) for side in sides]
            cuts = [side.offsets.to_numpy()[bounds].tolist() for side in taken]
            ids = [side.values.to_numpy() for side in taken]
            yield [*zip(*([i[a:b] for a, b in zip(c, c[1:], strict=False)] for i, c in zip(ids, cuts, strict=True)), strict=True)]

    def _encode_distinct(self, chunks: pa.Array) -> tuple[pa.LargeListArray, pa.LargeListArray]:
        """The ids of each chunk by both tokenizers."""
        first, second = [], []
        for start in range(0, len(chunks), SOME):
            some = chunks.slice(start, SOME).to_pylist()
            ids = [self._byte_level(" " + chunk) for chunk in some]
            first.append(pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, ids)]), np.concatenate(ids)))
            second.append(pa.array(self.second.encode(some, num_threads=1), first[0].type))
        return pa.concat_arrays(first), pa.concat_arrays(second)

    def _proven(self, texts: list[str], ids: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text; none where the bytes of either tokenizer don't give the text back."""
        none = np.zeros(0, np.int32)
        wholes = [(" " + text).encode() if text else b"" for text in texts]
        if self._gives(ids, b"".join(wholes)):
            return ids
        return [i if self._gives([i], whole) else (none, none) for i, whole in zip(ids, wholes, strict=True)]

    def _byte_level(self, text: str) -> np.ndarray:
        if self.words.usual and not self.words.beyond(text):
            return self.words.encode(text)
        return np.array(self.first.encode(text, add_special_tokens=False).ids, np.int32)

    def _gives(self, ids: list[tuple[np.ndarray, np.ndarray]], text: bytes) -> bool:
        return all(joined(t.bytes, np.concatenate(side)) == text for t, side in zip(self.tables, zip(*ids, strict=True), strict=True))

    def align(self, texts: list[str], ids: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Aligns some texts and their ids together, as one: where a text ends, so do both
        token lists. For each text: the numbers of tokens of both kinds and of
        groups, and the SHA-256 of the groups. For all: pairs of ids that are
        linked in a text, the number of the text and how often they are."""
        found = self._proven(texts, ids)
        ids = [np.concatenate(side).astype(np.int64) for side in zip(*found, strict=True)]
        starts = [np.cumsum([0, *(len(i) for i in side)]) for side in zip(*found, strict=True)]
        ends = [np.cumsum(t.sizes[i]) for t, i in zip(self.tables, ids, strict=True)]
        none = np.zeros(0, np.int64)
        if not len(ids[0]):
            return [np.zeros(len(texts), np.int64)] * 3, [""] * len(texts), none, none, none
        short = int(len(ends[1]) < len(ends[0]))
        first, last, common = overlaps(ends[short], ends[1 - short])
        theirs = np.zeros(len(ends[1 - short]), bool)
        theirs[last[common]] = True
        both = (common, theirs) if short == 0 else (theirs, common)
        groups = np.append(0, np.cumsum(both[0]))[starts[0]]
        counts = [np.diff(starts[0]), np.diff(starts[1]), np.diff(groups)]

        links = last - first + 1
        driver = np.repeat(np.arange(len(links)), links)
        other = np.arange(len(driver)) + np.repeat(first - np.cumsum(links) + links, links)
        a, b = (driver, other) if short == 0 else (other, driver)
        number = np.repeat(np.arange(len(texts)), counts[0])[a]
        pairs, times = np.unique((number << 2 * ID_BITS) | (ids[0][a] << ID_BITS) | ids[1][b], return_counts=True)
        number, pairs = pairs >> 2 * ID_BITS, pairs & ((1 << 2 * ID_BITS) - 1)
        return counts, self._digests(ids, starts, both), pairs, number, times

    def _digests(self, ids: list[np.ndarray], starts: list[np.ndarray], common: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """SHA-256 of ``a1,a2|b1;a3|b2,b3``, the ids of each group by tokenizer, for each text."""
        group = [np.cumsum(c) - c for c in common]
        before = [np.append(0, np.flatnonzero(c) + 1) for c in common]
        places = [np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + before[0][group[1] + 1]]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        offset = 0
        for place, numbers, ends_group, table in zip(places, ids, common, self.tables, strict=True):
            order[place] = offset + numbers + ends_group * len(table.sizes)
            offset += 2 * len(table.sizes)
        taken = self.printed.take(pa.array(order))
        text = memoryview(taken.buffers()[2])
        cuts = np.frombuffer(taken.buffers()[1], np.int64)[starts[0] + starts[1]].tolist()
        return [hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(1)
def _aligner(byte_level: str, model: bytes) -> Aligner:
    return Aligner(byte_level, model)


def _parts(texts: list[str | None], size: int) -> Iterator[tuple[int, int]]:
    """Stretches of the list with about ``size`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text or "") > size:
            yield start, i
            start, held = i, 0
        held += len(text or "")
    if texts:
        yield start, len(texts)


_COUNTS = ["n_a", "n_b", "n_groups"]


def _align_blocks(byte_level, model, doc_type: pa.DataType):
    schema = pa.schema(
        [("block", pa.int64()), ("doc_id", doc_type), *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string())]
        + [("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("texts", pa.list_(pa.int32()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of texts, and after those of each block one with its pairs and
        the number of its texts that have each."""
        aligner = _aligner(byte_level.value, model.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in _parts(texts, BLOCK):
                counts, digests, found, numbers, times = [], [], [], [], []
                own = [t or "" for t in texts[start:end]]
                for (a, b), ids in zip(_parts(own, PART), aligner.encode(own), strict=True):
                    of_texts, hashes, pairs, number, often = aligner.align(own[a:b], ids)
                    counts.append(of_texts)
                    digests += hashes
                    found.append(pairs)
                    numbers.append((number + a).astype(np.int32))
                    times.append(often.astype(np.int32))
                offsets = pa.array(np.searchsorted(np.concatenate(numbers), np.arange(end - start + 1, dtype=np.int32)).astype(np.int32))
                del ids, numbers
                pairs, places, holders = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
                count = end - start
                columns = [pa.array(np.concatenate(c)) for c in zip(*counts, strict=True)]
                none = pa.nulls(count, pa.list_(pa.int64())), pa.nulls(count, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(count, block)),
                        batch.column(0).slice(start, count),
                        *columns,
                        pa.array(digests),
                        pa.ListArray.from_arrays(offsets, pa.array(places.astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(times))),
                        *none,
                    ],
                    schema=schema,
                )
                last = {"block": block, "pairs": pairs, "texts": holders.astype(np.int32)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([last[f.name]], f.type) if f.name in last else pa.nulls(1, f.type) for f in schema], schema=schema
                )
                block += 1
                del found, times, pairs, places, holders, columns, last  # the next block needs the memory

    return run


def _score(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds up the counts of the links of each text in a block; ``pairs`` has those of the block's pairs."""
    place = pairs.column("place").to_numpy()
    counts, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    counts[place] = pairs.column("count").to_numpy()
    best[place] = pairs.column("best").to_numpy()
    links = texts.column("places").combine_chunks(), texts.column("times").combine_chunks()
    places, times = (part.flatten().to_numpy().astype(np.int64) for part in links)
    ends = np.cumsum(np.append(0, links[0].value_lengths().to_numpy()))
    sums = [times, times * best[places], times * counts[places]]
    totals = [np.diff(np.append(0, np.cumsum(s))[ends]) for s in sums]
    return pa.table(
        [texts.column(c) for c in ("doc_id", *_COUNTS)] + [pa.array(t) for t in totals] + [texts.column("groups_sha256")],
        ["doc_id", *_COUNTS, "n_links", "n_best", "count_sum", "groups_sha256"],
    )


def align_tokens(docs: DataFrame, byte_level_path: str, model_path: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each text of ``docs``
    (doc_id, text), one row per row.

    ``n_a`` and ``n_b`` count the tokens of the byte-level vocabulary, which
    reads a space before the text, and of the ``sentencepiece`` model, which
    adds one itself. ``n_groups`` counts the stretches between common ends and
    ``groups_sha256`` is a digest of their ids; ``n_links`` counts pairs of
    tokens that overlap. A pair of ids counts as often as there are texts with
    such a link: ``count_sum`` adds this up over the links, and ``n_best``
    counts the links to a partner that no other partner of the first token
    beats. Null and empty texts, and those that either vocabulary can't give
    back byte for byte, have no tokens and an empty digest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = spark.sparkContext.broadcast(file.read())
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    aligned = store(
        docs.select("doc_id", "text").mapInArrow(
            _align_blocks(byte_level, model, to_arrow_type(kind)),
            f"block bigint, doc_id {kind.simpleString()}, {counts}, groups_sha256 string, "
            "places array<int>, times array<int>, pairs array<bigint>, texts array<int>",
        ),
        "alignment",
    )
    pairs = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "texts")).alias("place", "p"))
    pairs = pairs.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.texts").alias("texts"))
    totals = pairs.groupBy("pair").agg(F.sum("texts").alias("count"))
    first = F.shiftright("pair", ID_BITS)
    best = F.col("count") == F.max("count").over(Window.partitionBy("first"))
    totals = store(totals.withColumn("first", first).select("pair", "count", best.cast("int").alias("best")), "pair-counts")
    counted = pairs.join(totals, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")
    texts = aligned.where("pairs is null").drop("pairs", "texts")
    return texts.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(
        _score,
        f"doc_id {kind.simpleString()}, {counts}, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
    )
