"""Plain-Python statements of the rules the jobs implement, used as
brute-force expectations in tests."""

from __future__ import annotations

import re

SEED = 0x9747B28C
M = 0x5BD1E995
MASK = 0xFFFFFFFF


def murmur2(data: bytes) -> int:
    """Signed 32-bit murmur2 with the producers' seed."""
    n = len(data)
    h = (SEED ^ n) & MASK
    words = n // 4
    for i in range(words):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * M) & MASK
        k ^= k >> 24
        k = (k * M) & MASK
        h = ((h * M) & MASK) ^ k
    rest = data[4 * words :]
    if rest:
        h ^= int.from_bytes(rest, "little")
        h = (h * M) & MASK
    h ^= h >> 13
    h = (h * M) & MASK
    h ^= h >> 15
    return h - (1 << 32) if h >= (1 << 31) else h


def key_partition(key: str, n: int) -> int:
    return (murmur2(key.encode("utf-8")) & 0x7FFFFFFF) % n


def split_lines(text: str) -> list[str]:
    if text == "":
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if text.endswith("\n") or text.endswith("\r"):
        parts = parts[:-1]
    return parts


def decode(content: bytes) -> str:
    return content.decode("utf-8", "replace")


def utf16_length(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2
