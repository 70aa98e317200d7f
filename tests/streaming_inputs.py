"""Building streaming inputs for tests: a table split into several files
that a file stream reads one per micro-batch, in a chosen order."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_table(
    source: str, target_dir: str, name: str, chunk_of, n: int, start: int = 0, stop: int | None = None,
    prefix: str = "part",
) -> str:
    """Write the rows of parquet ``source`` into ``n`` files of
    ``<target_dir>/<name>.parquet/``; ``chunk_of(table) -> int array`` picks
    each row's file. Files ``start``..``stop`` are written, with increasing
    modification times, so a stream reads them in chunk order."""
    table = pq.read_table(source)
    chunks = chunk_of(table)
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 10_000 + (100 if prefix != "part" else 0)
    for k in range(start, n if stop is None else stop):
        part = table.filter(pc.equal(chunks, pa.scalar(k, chunks.type)))
        path = os.path.join(folder, f"{prefix}-{k:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (base + k, base + k))
    return folder


def by_offset_modulo(n: int):
    """Arbitrary split: offset modulo n."""
    return lambda t: pc.cast(pc.divide_checked(pc.subtract(t["offset"], pc.multiply(pc.divide(t["offset"], n), n)), 1), pa.int64())


def by_time(n: int, column: str = "timestamp"):
    """Split by event time into n ranges of equal width, earliest first."""

    def chunk(t):
        us = pc.cast(pc.cast(t[column], pa.timestamp("us", tz="UTC")), pa.int64())
        lo, hi = pc.min(us).as_py(), pc.max(us).as_py()
        width = max(1, (hi - lo) // n + 1)
        return pc.cast(pc.divide(pc.subtract(us, lo), width), pa.int64())

    return chunk
