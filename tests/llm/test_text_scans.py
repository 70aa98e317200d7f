"""Secrets, personal data and quality statistics against plain Python."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidelog.llm import pii, quality, secret_scan
from tidelog.llm.spans import overlaps


def rows_by_text(frame, docs):
    return frame(docs.withColumn("doc_id", F.col("text"))).collect()


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_random_strings_are_found_and_allowed_ones_left_out(spark):
    # made-up strings; the second to fourth are a UUID, a digest of public data and a word
    texts = [
        "x Zx9Qw3Lm7Tp2Vb8Nc5Rk1 y",
        "id 123e4567-e89b-12d3-a456-426614174000",
        "sha256: Zx9Qw3Lm7Tp2Vb8Nc5Rk1Yd",
        "antidisestablishmentarianism",
        "key qzjxkvbwpfmghyuclrtdnaoeis and a-slug-of-many-quick-brown-words",
        "my_secret=Zx9Qw3Lm7Tp2Vb8Nc5Rk1 Zx9Qw3Lm7Tp2Vb8Nc5Rk2",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [f.text for f in r.findings] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {
        0: ["Zx9Qw3Lm7Tp2Vb8Nc5Rk1"],
        1: [],
        2: [],
        3: [],
        4: ["qzjxkvbwpfmghyuclrtdnaoeis"],
        5: ["secret=Zx9Qw3Lm7Tp2Vb8Nc5Rk1", "Zx9Qw3Lm7Tp2Vb8Nc5Rk2"],
    }


def test_overlaps_are_those_of_a_full_comparison(spark):
    spans = [(2, 4), (4, 5), (9, 20), (30, 31), (40, 50)]
    queries = [(a, b) for a in range(55) for b in (a + 1, a + 3, a + 30)]
    rows = [(spans[:n], q) for n in range(6) for q in queries]
    frame = spark.createDataFrame(rows, "spans array<struct<start:int,end:int>>, q struct<start:int,end:int>")
    for row in frame.withColumn("hit", overlaps(F.col("spans"), F.col("q"))).collect():
        assert row.hit == any(s.start < row.q.end and row.q.start < s.end for s in row.spans)


def test_a_long_text_of_keys_takes_time_by_its_length(spark):
    # made-up keys, every second one with a name
    def seconds(n):
        keys = ("token=" * (i % 2) + hashlib.sha256(str(i).encode()).hexdigest().upper()[:30] for i in range(n))
        docs = spark.createDataFrame([(0, " ".join(keys))], "doc_id long, text string")
        start = time.monotonic()
        assert secret_scan.scan_secrets(docs).select(F.size("findings")).first()[0] >= n
        return time.monotonic() - start

    seconds(1000)
    assert seconds(16000) < 3 * seconds(8000) + 1


def test_window_entropy(spark):
    from math import log2

    text = "abcabcdefghij0123aaaa"
    expected = max(
        -sum(n / 8 * log2(n / 8) for n in Counter(text[i : i + 8]).values()) for i in range(len(text) - 7)
    )
    got = spark.createDataFrame([(text,)], "t string").select(secret_scan.window_entropy(F.col("t"), 8)).first()[0]
    assert got == pytest.approx(expected)


def test_checksums_context_and_masking(spark):
    # made-up account and social security numbers; the second account fails its check
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE88 3704 0044 0532 0130 00.", "ssn 123-45-6789", "part 123-45-6789", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    masked = [r[0] for r in docs.select(pii.mask(F.col("text"), pii.find_personal_data(F.col("text")))).collect()]
    assert masked == ["IBAN [iban].", texts[1], "ssn [ssn]", texts[3], None]


def test_many_matches_keep_their_places(spark):
    text = "a@b.c " * 1500
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    findings = pii.scan_personal_data(docs).first().findings
    assert [(f.start, f.end) for f in findings] == [(6 * i, 6 * i + 5) for i in range(1500)]


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    import random

    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
        rows.append((i, " ".join(w + "###" for w in words) if i % 20 == 0 else " ".join(words), "en", "s"))
    judged = quality.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(0, 600, 20))


def test_sources_of_nearly_half_junk_keep_only_ordinary_texts(spark):
    import random

    # made-up texts; two in five hold symbols at every word
    rng = random.Random(5)
    rows = []
    for i in range(1000):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
        rows.append((i, " ".join(w + "###" for w in words) if i % 5 < 2 else " ".join(words), "en", "s"))
    judged = quality.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {i for i in range(1000) if i % 5 < 2}


def test_small_junk_sources_are_judged_by_their_language(spark):
    import random

    # made-up texts; every text of the small source holds symbols at every word
    rng = random.Random(6)
    rows = []
    for i in range(700):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
        rows.append((i, " ".join(w + "###" for w in words) if i < 80 else " ".join(words), "en", "junk" if i < 80 else f"s{i % 2}"))
    judged = quality.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(80))
