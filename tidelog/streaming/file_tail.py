"""Tailing growing text files from a stream of observed file states.

One stateful group per path keeps how far the file has been read (bytes of
complete lines and the line count), whether the last byte read was a lone
CR (so that a following LF belongs to the same line break), and the length
and SHA-256 digest of the previous state. A new state continues the file
when it starts with all bytes of the previous one; otherwise the file was
rotated or truncated, which is reported once and ends the path's output.
Only bytes past the read position are split, and a line is emitted once its
terminator has arrived.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("byte_position", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("consumed", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("pending_cr", T.BooleanType()),
        T.StructField("prev_length", T.LongType()),
        T.StructField("prev_digest", T.StringType()),
        T.StructField("rotated", T.BooleanType()),
    ]
)
LF = 0x0A
LINE_END = re.compile(rb"\r\n?|\n")


def complete_lines(data: bytes, start: int, pending_cr: bool) -> tuple[list[bytes], int, bool]:
    """Complete lines of ``data`` from byte ``start``.

    Returns the lines (without terminators), the byte position after the
    last complete line, and whether that position follows a lone CR at the
    very end of ``data`` (its LF may still come).
    """
    i = start
    if pending_cr and i < len(data):
        if data[i] == LF:
            i += 1
        pending_cr = False
    lines = []
    for end in LINE_END.finditer(data, i):
        lines.append(data[i : end.start()])
        i = end.end()
        pending_cr = i == len(data) and end[0] == b"\r"
    return lines, i, pending_cr


def _tail_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    path = key[0]
    if state.exists:
        consumed, count, pending_cr, prev_length, prev_digest, rotated = state.get
    else:
        consumed, count, pending_cr, prev_length, prev_digest, rotated = 0, 0, False, None, None, False
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    states = pd.concat(frames).drop_duplicates(subset=["modification_time"]).sort_values("modification_time")
    out = []
    for mtime, content in states[["modification_time", "content"]].itertuples(index=False):
        if rotated:
            break
        data = bytes(content)
        if prev_length is not None and (
            len(data) < prev_length or hashlib.sha256(data[:prev_length]).hexdigest() != prev_digest
        ):
            rotated = True
            out.append(("rotated", path, count, None, consumed, mtime))
            break
        lines, consumed, pending_cr = complete_lines(data, consumed, pending_cr)
        for raw in lines:
            count += 1
            out.append(("line", path, count, raw.decode("utf-8", "replace"), None, mtime))
        prev_length, prev_digest = len(data), hashlib.sha256(data).hexdigest()
        out.append(("position", path, count, None, consumed, mtime))
    state.update((consumed, count, pending_cr, prev_length, prev_digest, rotated))
    if out:
        frame = pd.DataFrame(out, columns=[f.name for f in OUTPUT_SCHEMA.fields])
        frame["modification_time"] = pd.to_datetime(frame["modification_time"], utc=True)
        yield frame.astype({"position": "int64", "byte_position": "Int64"})


def tail_files(file_states: DataFrame) -> DataFrame:
    """Stream of ``line``, ``position`` and ``rotated`` rows from a stream of
    file states (``path``, ``modification_time``, ``content``)."""
    return (
        file_states.select("path", "modification_time", "content")
        .groupBy("path")
        .applyInPandasWithState(_tail_group, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )
