"""Erasing deleted customers, against a plain count and on its own output."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from table_checks import data_dir
from tidelog.plans.erasure import erase_customers, hide_spans
from tidelog.schemas import TABLE_SCHEMAS

LOG = 'DISTINCT topic, "partition", "offset", epoch_us("timestamp"), key, value'


def _rows(base: str, name: str, columns: str) -> list[tuple]:
    path = f"{base}/{name}.parquet"
    return duckdb.sql(f"SELECT {columns} FROM '{path}{'/*.parquet' if os.path.isdir(path) else ''}'").fetchall()


def _mentions(text: bytes, key: bytes) -> int:
    """Places where ``text`` mentions ``key``, overlapping ones included."""
    found, at = 0, text.find(b"user=" + key)
    while at >= 0:
        end = at + 5 + len(key)
        found += text[end : end + 1] in (b"", b" ", b"\n", b"\r")
        at = text.find(b"user=" + key, at + 1)
    return found


def _expected(base: str) -> tuple[dict, list]:
    """The report by key, and the records that stay."""
    records = _rows(base, "records", LOG)
    newest: dict = {}
    for r in records:
        if r[0] == "ship_addresses" and r[4] is not None:
            newest[r[4], r[1]] = max(newest.get((r[4], r[1]), r), r, key=lambda x: x[2])
    current: dict = {}
    for (key, _), r in newest.items():
        current[key] = max(current.get(key, r), r, key=lambda x: (x[3], x[1]))
    erased = {k: r for k, r in current.items() if r[5] is None}
    removed = Counter(r[4] for r in records if r[4] in erased and r != erased[r[4]])
    stay = [r for r in records if r[4] not in erased or r == erased[r[4]]]
    values = [r[5].encode() for r in stay if r[5] and "user=" in r[5]]
    contents = [c for (c,) in _rows(base, "landed_files", "content") if c]
    everything = b"\n".join([*values, *contents])
    report = {}
    for key in erased:
        k = key.encode()
        texts = (values, contents) if b"user=" + k in everything else ([], [])
        report[key] = (removed[key], *(sum(_mentions(t, k) for t in found) for found in texts))
    return report, stay


def _report(rows) -> dict:
    return {r.key: (r.removed_records, r.record_mentions, r.file_mentions) for r in rows.collect()}


def _check(spark, base: str, scratch: str) -> dict:
    report, stay = _expected(base)
    assert _report(erase_customers(spark, base, f"{scratch}/once")) == report
    left = _rows(f"{scratch}/once", "records", LOG)
    assert sorted(r[:4] for r in left) == sorted(r[:4] for r in stay)
    before = {r[:3]: r[5] for r in stay}
    changed = [r for r in left if r[5] != before[r[:3]]]
    assert all("*" * 8 in r[5] for r in changed)
    assert bool(changed) == any(n for _, n, _ in report.values())
    assert _report(erase_customers(spark, f"{scratch}/once", f"{scratch}/twice")) == dict.fromkeys(report, (0, 0, 0))
    return report


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deleted_customers_leave_log_and_files(spark, scratch, scale):
    assert _check(spark, data_dir(scale), scratch)


def test_keys_that_hold_spaces_masks_and_mentions(spark, scratch):
    # made-up customers and log lines
    keys = ["", " ", "mina", "mina b", "b", "*" * 8, "a user=b", "x\n", "한", "kept"]
    at = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows = [("ship_addresses", 0, i, at, k, "Seoul" if k == "kept" else None, None) for i, k in enumerate(keys)]
    texts = [f"user={k}{end}" for k in keys for end in ("", " x", "\nuser=", "\r", ".")]
    texts += ["user=user=b user=mina b user=b", "user=a user=b user=a user=b", "user=minab", None, ""]
    rows += [("app_events", 1, i, at, "kept", t, None) for i, t in enumerate(texts)]
    rows += [("app_events", 2, i, at, k, "gone", None) for i, k in enumerate(keys)] * 2
    contents = [t.encode() + b"\xff user=mina\xff user=mina" for t in texts if t] * 2
    files = [("f", at, len(c), c) for c in contents] + [("g", at, 0, None)]
    base = f"{scratch}/tables"
    spark.createDataFrame(rows, TABLE_SCHEMAS["records"]).write.parquet(f"{base}/records.parquet")
    spark.createDataFrame(files, TABLE_SCHEMAS["landed_files"]).write.parquet(f"{base}/landed_files.parquet")
    report = _check(spark, base, scratch)
    assert set(report) == set(keys) - {"kept"}
    left = _rows(f"{scratch}/once", "landed_files", "content, length")
    assert b"user=minab\xff user=mina\xff user=" + b"*" * 9 in [c for c, _ in left]
    assert all(size == len(c or b"") for c, size in left)


def test_overlapping_spans_are_hidden_as_one():
    assert hide_spans(b"abcdef", [(3, 5), (1, 4)], b"*") == b"a*f"
    assert hide_spans(b"ab", [(0, 0), (2, 2)], b"*") == b"*ab*"
