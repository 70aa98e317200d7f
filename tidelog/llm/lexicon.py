"""A lexicon that maps words to token ids: a minimal acyclic automaton.

Words with equal endings share states. Each transition knows how many words
come before those that use it, so a walk adds up the number of the word, under
which its ids are stored. All tables lie in one array of integers that can be
memory-mapped, and many words are looked up at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


def build_lexicon(words: Iterable[bytes], ids_of: Callable[[bytes], list[int]]) -> np.ndarray:
    """The tables for distinct, non-empty ``words``, in any order."""
    # a state is a dict of byte -> state; equal states are kept once, as numbers
    register: dict[tuple, int] = {}
    edges: list[tuple] = []
    ends: list[bool] = []
    counts: list[int] = []

    def settle(state: tuple[dict, bool]) -> int:
        key = (state[1], *state[0].items())
        if key not in register:
            register[key] = len(edges)
            edges.append(tuple(state[0].items()))
            ends.append(state[1])
            counts.append(state[1] + sum(counts[t] for t in state[0].values()))
        return register[key]

    ordered = sorted(words)
    path: list[list] = [[{}, False]]  # states of the last word that may still change
    last = b""
    for word in [*ordered, b""]:
        common = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        for i in range(len(last), common, -1):
            path[i - 1][0][last[i - 1]] = settle(tuple(path.pop()))
        path += [[{}, False] for _ in word[common:]]
        path[-1][1] |= bool(word)
        last = word
    start = settle(tuple(path[0]))

    keys, targets, skips = [], [], []
    for state, out in enumerate(edges):
        before = int(ends[state])
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += counts[target]
    ids = [ids_of(w) for w in ordered]
    bounds = np.cumsum([0, *map(len, ids)])
    parts = [np.array(x, np.int64) for x in (keys, targets, skips, ends, bounds, [i for x in ids for i in x])]
    return np.concatenate([[start], [len(p) for p in parts], *parts]).astype(np.uint32)


class Lexicon:
    """Reads the array made by ``build_lexicon``."""

    def __init__(self, table: np.ndarray):
        self.start, sizes = int(table[0]), table[1:7].astype(np.int64)
        cuts = np.cumsum([7, *sizes])
        self.keys, self.targets, self.skips, self.ends, self.bounds, self.ids = (
            table[a:b] for a, b in zip(cuts, cuts[1:], strict=False)
        )

    def find(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, -1 for those that aren't in the lexicon."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        number = np.full(len(words), -1, np.int64)
        if not len(self.keys):
            return number
        at = np.cumsum(sizes) - sizes
        own = np.arange(len(words))  # words still under way
        state = np.full(len(words), self.start, np.uint32)
        passed = np.zeros(len(words), np.int64)
        for step in range(int(sizes.max(initial=0)) + 1):
            done = sizes[own] == step
            final = done & (self.ends[state] > 0)
            number[own[final]] = passed[final]
            own, state, passed = own[~done], state[~done], passed[~done]
            if not len(own):
                break
            key = state << np.uint32(8) | data[at[own] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            own, edge = own[known], edge[known]
            state, passed = self.targets[edge], passed[known] + self.skips[edge]
        return number

    def ids_of(self, number: int) -> np.ndarray:
        return self.ids[self.bounds[number] : self.bounds[number + 1]]
