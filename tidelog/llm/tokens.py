"""Encoding whole texts with a byte-pair vocabulary, and decoding them again.

The vocabulary is a ``tokenizers`` file of the kind that lower-cases texts,
splits them into words and marks the end of each. The most frequent words of
the texts are merged once and compiled into an automaton (see ``lexicon``) that
every worker memory-maps; other words are merged where they occur.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from tidelog.llm.lexicon import Lexicon, build_lexicon
from tidelog.session import materialize, ship_package

#: Words in the automaton.
LEXICON_WORDS = 200_000
#: Characters split into words at a time, and words encoded at a time.
BLOCK = 1 << 20
WORDS = 1 << 19

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\x20\p{L}\p{N}]+")
#: The same for lower-case texts of characters up to U+00FF, where white space may be any.
_LATIN_WORD = re.compile(
    r"[a-zªµºß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9²³¹¼-¾]|[^\t-\r\x20\x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼-¾]+"
)
_BEYOND_LATIN = re.compile("[^\x00-ÿ]")
#: No token reaches over a space or a line's end.
_RUN = re.compile("[^ \n]+")
#: Runs whose number of tokens is remembered, and the longest of them.
KNOWN_RUNS = 1 << 19
KNOWN_LENGTH = 64


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if it can be printed, else the next one from U+0100."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printed else chr(next(others)) for b in range(256)]


class Vocabulary:
    """A vocabulary file's contents, and the exact merging of words by it."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        model = json.loads(definition)
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        vocabulary = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.token = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)
        }
        end = model["model"]["end_of_word_suffix"]
        self.inner = [vocabulary[s] for s in byte_symbols()]
        self.last = [vocabulary[s + end] for s in byte_symbols()]
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word: the first pair that the vocabulary merges earliest
        becomes one symbol, again and again."""
        ids = [*(self.inner[b] for b in word[:-1]), self.last[word[-1]]]
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        pairs = zip(ids, ids[1:], strict=False)
        waiting = [(self.merges[pair][0], i) for i, pair in enumerate(pairs) if pair in self.merges]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            found = self.merges.get((ids[i], ids[j])) if j >= 0 else None
            if found is None or found[0] != rank:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j] = found[1], -1
            after[i], after[j] = after[j], -1
            if after[i] >= 0:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] >= 0 and (pair := self.merges.get((ids[a], ids[after[a]]))):
                    heappush(waiting, (pair[0], a))
        return [i for i in ids if i >= 0]

    def pieces(self, text: str) -> Iterator[list[str] | int]:
        """The words of a text, some at a time, and the ids of special tokens
        that it spells out, in order."""
        at = 0
        for found in self.split_special.finditer(text) if "<" in text else ():
            yield from self._words(text[at : found.start()])
            yield self.special[found[0]]
            at = found.end()
        yield from self._words(text[at:] if at else text)

    def _words(self, text: str) -> Iterator[list[str]]:
        if _BEYOND_LATIN.search(text):
            text, word = self.normalize(text), _WORD
        else:
            text, word = text.lower(), _LATIN_WORD
        at = 0
        while at < len(text):
            end = text.find(" ", at + BLOCK)
            end = len(text) if end < 0 else end
            yield word.findall(text, at, end)
            at = end


class Encoder:
    """Encodes lists of texts by lexicon and merges."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        #: What is read from the lexicon, by number of the word.
        self.read: list[tuple[bytes, str] | None] = [None] * (len(lexicon.bounds) - 1)
        self.merge = lru_cache(1 << 17)(lambda word: self._spell(vocabulary.merge(word)))

    def _spell(self, ids: list[int]) -> tuple[bytes, str]:
        """Ids as bytes, and their tokens joined by spaces."""
        return struct.pack(f"<{len(ids)}I", *ids), " ".join([self.vocabulary.token[i] for i in ids])

    def _known(self, words: list[str]) -> tuple[dict[str, bytes], dict[str, str]]:
        """For each distinct word its ids, as bytes, and its tokens."""
        distinct = [*set(words)]
        coded = [w.encode() for w in distinct]
        ids, tokens = {}, {}
        for word, code, number in zip(distinct, coded, self.lexicon.find(coded).tolist(), strict=True):
            if number < 0:
                spelled = self.merge(code)
            else:
                spelled = self.read[number]
                if spelled is None:
                    spelled = self.read[number] = self._spell(self.lexicon.ids_of(number).tolist())
            ids[word], tokens[word] = spelled
        return ids, tokens

    def encode(self, texts: list[str | None]) -> Iterator[tuple[int, bytes, str]]:
        """For each text some rows, in order: its place in ``texts``, ids as
        little-endian 32-bit integers, and the tokens joined by spaces."""
        waiting: list[tuple[int, list[str] | int]] = []
        size = 0
        for row, text in enumerate(texts):
            for piece in self.vocabulary.pieces(text or ""):
                waiting.append((row, piece))
                size += len(piece) if isinstance(piece, list) else 1
                if size >= WORDS:
                    yield from self._flush(waiting)
                    waiting, size = [], 0
        yield from self._flush(waiting)

    def _flush(self, waiting: list[tuple[int, list[str] | int]]) -> Iterator[tuple[int, bytes, str]]:
        ids, tokens = self._known([w for _, piece in waiting if isinstance(piece, list) for w in piece])
        for row, piece in waiting:
            if isinstance(piece, list):
                if piece:
                    yield row, b"".join(map(ids.__getitem__, piece)), " ".join(map(tokens.__getitem__, piece))
            else:
                yield row, piece.to_bytes(4, "little"), self.vocabulary.token[piece]


class RunSizes(dict):
    """Tokens of each run of characters, counted when first asked for."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.vocabulary = Vocabulary(definition)
        self.library = Tokenizer.from_str(definition)
        self.merge = self.library.model.tokenize
        self.symbols = dict(enumerate(byte_symbols()))

    def __missing__(self, run: str) -> int:
        size = 0
        for piece in self.vocabulary.pieces(run):
            for word in piece if isinstance(piece, list) else ():
                if not (word.isascii() and word.isprintable()):
                    word = word.encode().decode("latin-1").translate(self.symbols)
                size += len(self.merge(word))
            size += not isinstance(piece, list)  # a special token
        if len(run) <= KNOWN_LENGTH and len(self) < KNOWN_RUNS:
            self[run] = size
        return size

    def cut(self, text: str, most: int) -> Iterator[tuple[int, int, int]]:
        """Start, end and number of tokens of the pieces of a text, each of
        ``most`` tokens at most. A text that fits is one piece; others are cut
        before a run, or between the tokens of a run that is too long itself."""
        total = sum(map(self.__getitem__, _RUN.findall(text)))
        if total <= most:
            yield 0, len(text), total
            return
        start = filled = 0
        for run in _RUN.finditer(text):
            size = self[run[0]]
            if filled + size > most:
                if filled:
                    yield start, run.start(), filled
                    start = run.start()
                *full, (_, size) = self._cut_run(run[0], most) if size > most else [(0, size)]
                for end, filled in full:
                    yield start, run.start() + end, filled
                    start = run.start() + end
                filled = 0
            filled += size
        yield start, len(text), filled

    def _cut_run(self, run: str, most: int) -> Iterator[tuple[int, int]]:
        """End and number of tokens of each part of a run. A part can have more
        tokens by itself than it had in the run, so it is counted again."""
        places = [start for start, _ in self.library.encode(run, add_special_tokens=False).offsets]
        places.append(len(run))
        start = 0
        while start < len(run):
            token = min(bisect_left(places, start) + most, len(places) - 1)
            while (size := self[run[start : places[token]]]) > most:
                token -= size - most
            if places[token] <= start:
                raise ValueError(f"a character has more than {most} tokens")
            start = places[token]
            yield start, size


@lru_cache(1)
def run_sizes(definition: str) -> RunSizes:
    """The counts of a vocabulary file's contents, kept between tasks."""
    return RunSizes(definition)


def _encode(definition, lexicon_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(
            Vocabulary(definition.value), Lexicon(np.load(SparkFiles.get(lexicon_name), mmap_mode="r"))
        )
        for batch in batches:
            rows = batch.num_rows
            counts, ids, texts = [0] * rows, [hashlib.sha256() for _ in range(rows)], [hashlib.sha256() for _ in range(rows)]
            for row, code, tokens in encoder.encode(batch.column(1).to_pylist()):
                texts[row].update((" " + tokens if counts[row] else tokens).encode())
                ids[row].update(code)
                counts[row] += len(code) // 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array([h.hexdigest() for h in ids]),
                    pa.array([h.hexdigest() for h in texts]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def frequent_words(docs: DataFrame, most: int) -> list[str]:
    """The most frequent words of letters in all of ``docs`` (text), ``most``
    at most. Words are taken by levels of frequency, so that no task sends
    more than its share of them to the driver."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    level = F.floor(F.log2("count") * 8).alias("level")
    counts = materialize(words.groupBy("word").count().where(F.col("count") > 1).select("word", level))
    chosen, least = 0, None
    for row in counts.groupBy("level").count().orderBy(F.desc("level")).collect():  # a few hundred levels
        chosen += row["count"]
        if chosen > most:
            break
        least = row["level"]
    return [] if least is None else [r["word"] for r in counts.where(F.col("level") >= least).select("word").collect()]


def digest_tokens(docs: DataFrame, vocabulary_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encodes and decodes every text of ``docs`` (doc_id, text): number of
    tokens, SHA-256 of the ids and of the decoded text. Tokens are decoded to
    their spelling in the vocabulary, joined by spaces. A null text is empty."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_path, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = Vocabulary(definition)
    words = {w.encode() for w in frequent_words(docs, lexicon_words)}
    # the driver's copy only feeds addFile, which brings it to every executor
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="tidelog-lexicon-")), name)
    np.save(path, build_lexicon(words, vocabulary.merge))
    spark.sparkContext.addFile(path)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _encode(spark.sparkContext.broadcast(definition), name),
        f"doc_id {doc_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
