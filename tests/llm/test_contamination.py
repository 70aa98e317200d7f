"""Test passages in a corpus against brute force."""

from __future__ import annotations

import random
import re

import pytest

from tidelog.llm import contamination


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text: str | None, items: list[tuple[int | None, str | None]], width: int) -> tuple[int, int, list[str]]:
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        test = words_of(item)
        size = min(width, len(test))
        windows = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if test else set()
        places = [i for i in range(len(words) - size + 1) if windows and tuple(words[i : i + size]) in windows]
        hit.update(p for i in places for p in range(i, i + size))
        if places and name is not None:
            names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_words_near_their_place(spark):
    """With a slack of one word, a passage is found with a word put in."""
    texts = {
        "same": "- one two three four five six seven eight y",
        "longer": "x one two three more four five six seven eight",
        "turned": "eight seven six five four three two one",
    }
    docs = spark.createDataFrame(list(texts.items()), "key string, text string")
    items = spark.createDataFrame([("i", "one two three four five six seven eight")], "item string, text string")
    found = contamination.find_passages(docs, items, 8, slack=1).collect()
    assert {(r.key, r.exact) for r in found} == {("same", True), ("same", False), ("longer", False)}
    assert {(r.start, r.end) for r in found if r.exact} == {(0, 7)}
