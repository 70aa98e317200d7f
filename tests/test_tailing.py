"""Following files that grow and rotate. All contents are made up."""

from __future__ import annotations

import os

import pytest

from tidelog.plans.tailing import follow_files, followed_lines
from tidelog.sources import growing_files


@pytest.mark.parametrize("stretch", [1, 3, 7, 1 << 20])
def test_stretches_give_every_line_once(tmp_path, stretch):
    data = b"\xef\xbb\xbfone\r\n\r\ntwo\rthree\n\n\r\xff four\r\n" + "五\n".encode() + b"open"
    path = tmp_path / "a.log"
    path.write_bytes(data)
    end = len(data) - 4
    lines = [x for at in range(0, end, stretch) for x in growing_files.read_stretch(str(path), at, min(at + stretch, end), end)]
    assert [v for _, v in sorted(lines)] == ["\ufeffone", "", "two", "three", "", "", "\ufffd four", "五"]


def test_lines_pass_once_through_growth_and_rotation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing_files, "STRETCH", 5)
    folder, work = tmp_path / "logs", str(tmp_path / "work")
    os.makedirs(folder / "host")
    expected = set()
    steps = [
        (b"a\nb", b"x\r", [("a", 1, 1, "a"), ("b", 1, 1, "x")]),
        (b"a\nbc\n", b"x\r\ny\r\n", [("a", 1, 2, "bc"), ("b", 1, 2, "y")]),
        (b"new\nlong line here\n", b"x\r\ny\r\n", [("a", 2, 1, "new"), ("a", 2, 2, "long line here")]),
        (b"", b"x\r\ny\r\nz", []),
        (b"again\n", b"x\r\ny\r\nzz\n\n", [("a", 3, 1, "again"), ("b", 1, 3, "zz"), ("b", 1, 4, "")]),
    ]
    for first, second, new in steps:
        (folder / "host/a.log").write_bytes(first)
        (folder / "host/b.log").write_bytes(second)
        follow_files(spark, str(folder), work)
        expected |= {(f"host/{f}.log", g, n, v) for f, g, n, v in new}
        rows = [tuple(r) for r in followed_lines(spark, work).collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == expected
