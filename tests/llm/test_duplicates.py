"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tidelog.llm import near_dups, repeats
from tidelog.llm.components import connected_components


def plain_simhash(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^ \t-\r]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(count: int, links: list[tuple[int, int]]) -> list[int]:
    parent = list(range(count))
    for a, b in links * 1:
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        parent[max(a, b)] = min(a, b)
    return [next(a for a in iter_up(parent, i) if parent[a] == a) for i in range(count)]


def iter_up(parent: list[int], i: int):
    while True:
        yield i
        i = parent[i]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_pairs(radius):
    rng = np.random.default_rng(radius)
    prints = set()
    for base in rng.integers(0, 1 << 63, 30).tolist():
        for _ in range(8):
            for bit in rng.integers(0, 64, rng.integers(0, 4)).tolist():
                base ^= 1 << bit
            prints.add(base)
    prints = np.array(sorted(prints), np.uint64)
    i, j = near_dups.close_pairs(prints, np.full(len(prints), len(prints)), list(range(64)), radius)
    expected = {
        (a, b)
        for a in range(len(prints))
        for b in range(a + 1, len(prints))
        if (int(prints[a]) ^ int(prints[b])).bit_count() <= radius
    }
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == expected


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(900, 901), (5, 5)], "u long, v long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {901: 900}


def covered_bytes(texts: list[bytes], length: int) -> list[bytearray]:
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(gone)
    return out


def plain_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    return [[m.span() for m in re.finditer(b"\1+", gone)] for gone in covered_bytes(texts, length)]


def passage_bytes(text: bytes, spans: list[tuple[int, int]], words: int) -> int:
    """Bytes from the first to the last whole word in the spans that hold at least ``words`` of them."""
    places = [m.span() for m in re.finditer(rb"[^ \t-\r]+", text)]
    inside = [[(s, e) for s, e in places if a <= s and e <= b] for a, b in spans]
    return sum(found[-1][1] - found[0][0] for found in inside if len(found) >= words)


def plain_repeats(texts: list[bytes], length: int) -> list[tuple]:
    out = []
    for text, gone in zip(texts, covered_bytes(texts, length), strict=True):
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_only_passages_of_enough_words_go(spark):
    """A passage of 51 words under 400 bytes goes; one of 20 long words stays."""
    passage = " ".join(f"w{i}" for i in range(100, 151))
    phrase = " ".join(f"longerword{i:03}" for i in range(20))
    texts = [f"first {passage} one {phrase} a", f"{phrase} b second {passage} two", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    left = {r.doc_id: r.text for r in repeats.remove_repeats(docs, 200, 50).collect()}
    assert left[2] is None and left[3] == ""
    assert left[0].split() == ["first", "one", *phrase.split(), "a"]
    assert left[1].split() == [*phrase.split(), "b", "second", "two"]


def test_maximal_repeats_name_every_occurrence():
    strings = [b"__" + b"repeated passage" + b"!", b"a repeated passage?", b"xx repeated pas", b"unrelated"]
    found = {
        (size, tuple(sorted(zip(s.tolist(), at.tolist(), strict=True))))
        for size, s, at, _ in repeats.maximal_repeats(strings, np.zeros(4, np.int64), 8)
    }
    assert found == {
        (16, ((0, 2), (1, 2))),
        (13, ((1, 1), (2, 2))),
        (12, ((0, 2), (1, 2), (2, 3))),
    }


def test_runs_that_only_share_a_phrase_are_not_compared(spark):
    """Texts made up for the test: one phrase in all of them, and one passage in two."""
    rng = np.random.default_rng(5)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz ", np.uint8)

    def noise(size: int) -> bytes:
        return rng.choice(letters, size).tobytes()

    phrase, passage = noise(60), noise(150)
    texts = [noise(200) + phrase + noise(200) for _ in range(60)]
    texts += [noise(100) + passage + noise(90) for _ in range(2)]
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    runs = repeats.keyed_rows(docs).select("key", "row.text").mapInArrow(
        repeats._find_runs((100,)),
        "key struct<h64:bigint,h32:int>, start bigint, n bigint, anchor bigint, content bigint, left int, right int, length bigint",
    )
    assert runs.groupBy("anchor").count().where("count > 2").count() > 0  # the phrase is an anchor
    found = repeats.kinds_with_repeats(runs).where("mixed").groupBy("anchor").count().collect()
    assert found and all(r["count"] == 2 for r in found)
