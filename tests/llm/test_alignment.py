"""Token alignment against brute force over single bytes."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from tidelog.llm import alignment
from tidelog.llm.tokens import byte_symbols

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("sizes", [(0, 5), (1, 1), (7, 9), (300, 2000), (1000, 1000)])
def test_gallop_gives_ranks(sizes):
    rng = np.random.default_rng(sizes[0])
    driver, longer = (np.sort(rng.choice(3000, n, replace=False)).astype(np.int64) for n in sizes)
    assert alignment.gallop(driver, longer).tolist() == np.searchsorted(longer, driver).tolist()


def test_tokens_of_words_are_those_of_the_text():
    """Texts are made up from all characters that are split here, and one beyond."""
    with open(FILES[0], encoding="utf-8") as definition, open(FILES[1], "rb") as model:
        aligner = alignment.Aligner(definition.read(), model.read())
    rng = np.random.default_rng(5)
    parts = [*map(chr, range(256)), *["<|endoftext|>", "'s", "'re", "don't", " the", "12", "  ", "\n"] * 20]
    texts = ["".join(rng.choice(parts, rng.integers(1, 15))) for _ in range(5000)]
    assert aligner.words.usual
    for text in [*texts, "x" * 200, "caf\u00e9 \u4e2d 12"]:
        assert aligner._byte_level(text).tolist() == aligner.first.encode(text, add_special_tokens=False).ids
    assert 1000 < len(aligner.words) <= alignment.KNOWN_WORDS
    assert max(map(len, aligner.words)) <= alignment.KNOWN_LENGTH


def test_each_distinct_chunk_is_encoded_once(monkeypatch):
    """Texts are made up, with white space of all kinds, quotes, marks and empty ones."""
    monkeypatch.setattr(alignment, "PART", 4000)
    monkeypatch.setattr(alignment, "SOME", 100)
    with open(FILES[0], encoding="utf-8") as definition, open(FILES[1], "rb") as model:
        aligner = alignment.Aligner(definition.read(), model.read())
    assert aligner.apart
    rng = np.random.default_rng(7)
    parts = [*" " * 12, "  ", "   ", "\n", "\r\n", "\t", "\u00a0", "\u2003", "\x1f", "a", "the", "don't", "'rest", "12", ");", "{", "“no”", "—", "слово", "中文", "<s>", "\x00"]
    texts = ["", " ", "  ", "a ", " a", *("".join(rng.choice(parts, rng.integers(1, 40))) for _ in range(2000)), ""]
    asked: list[str] = []

    class Model:
        def encode(self, chunks, **options):
            asked.extend(chunks)
            return second.encode(chunks, **options)

    second, aligner.second = aligner.second, Model()
    for apart in (True, False):
        aligner.apart = apart
        found = [ids for stretch in aligner.encode(texts) for ids in stretch]
        assert len(found) == len(texts)
        for text, (a, b) in zip(texts, found, strict=True):
            assert a.tolist() == (aligner.first.encode(" " + text, add_special_tokens=False).ids if text else [])
            assert b.tolist() == second.encode(text)
        assert len(asked) == len(set(asked))
        asked.clear()


def plain_tokens(text: str | None, first, second) -> tuple[list, list]:
    """(id, bytes) of both vocabularies' tokens."""
    if not text:
        return [], []
    symbols = {s: b for b, s in enumerate(byte_symbols())}
    a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])


def plain_row(a: list, b: list) -> tuple[int, list[tuple[int, int]], str]:
    """Groups, links and digest by naming the token that each byte belongs to."""
    of_a, of_b = ([n for n, (_, t) in enumerate(side) for _ in t] for side in (a, b))
    links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(of_a, of_b, strict=True)))]
    groups, start = [], 0
    for at in range(1, len(of_a) + 1):
        if at == len(of_a) or (of_a[at] != of_a[at - 1] and of_b[at] != of_b[at - 1]):
            ids = [",".join(str(side[n][0]) for n in dict.fromkeys(of[start:at])) for side, of in ((a, of_a), (b, of_b))]
            groups.append("|".join(ids))
            start = at
    return len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
