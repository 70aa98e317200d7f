"""Reading what was added to text files that grow and rotate where they lie.

Files are examined and read by Spark tasks, by their path, so the folder must be
reachable from every executor, as on a shared mount.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import ship_package

#: Bytes that a task reads of a file, but for the end of its last line.
STRETCH = 32 << 20
#: Bytes at a file's begin, and before its last known end, by which it is known again.
KNOWN = 4096
_CHUNK = 1 << 20
_END = re.compile(rb"\r\n|\r|\n")
_LINE = re.compile(rb"([^\r\n]*)(?:\r\n|\r|\n)")


def _digest(file, start: int, end: int) -> str:
    file.seek(max(start, 0))
    return xxhash.xxh64_hexdigest(file.read(end - max(start, 0)))


def _complete_end(file, start: int, size: int) -> int:
    """Where the last complete line after ``start`` ends, searched from the end backwards."""
    end = size
    while end > start:
        at = max(start, end - _CHUNK)
        file.seek(at)
        data = file.read(end - at)
        last = max(data.rfind(b"\r"), data.rfind(b"\n"))
        if last >= 0:
            return at + last + 1
        end = at
    return start


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            with open(row["path"], "rb") as file:
                size = file.seek(0, 2)
                seen = row["seen"]
                grown = seen is not None and size >= seen and (
                    _digest(file, 0, min(seen, KNOWN)) == row["head"] and _digest(file, seen - KNOWN, seen) == row["tail"]
                )
                start = row["end"] if grown else 0
                found.append(
                    {
                        "filename": row["filename"],
                        "path": row["path"],
                        "generation": (row["generation"] or 0) + (not grown),
                        "start": start,
                        "end": _complete_end(file, start, size),
                        "seen": size,
                        "head": _digest(file, 0, min(size, KNOWN)),
                        "tail": _digest(file, size - KNOWN, size),
                        "lines": row["lines"] if grown else 0,
                    }
                )
        yield pa.RecordBatch.from_pylist(found, _STATE)


_STATE = pa.schema(
    [("filename", pa.string()), ("path", pa.string()), ("generation", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
    + [("seen", pa.int64()), ("head", pa.string()), ("tail", pa.string()), ("lines", pa.int64())]
)


def examine_files(spark: SparkSession, folder: str, known: DataFrame) -> DataFrame:
    """Each file below ``folder`` with its ``generation`` and the bytes from
    ``start`` to ``end`` that are new complete lines. ``known`` has the result
    of the last time, with the number of ``lines`` read. A file that no longer
    begins as it did, or was cut, starts a new generation."""
    ship_package(spark)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    path = F.regexp_replace("path", "^file:/+", "/")
    root = re.sub("^file:/+", "/", folder).rstrip("/")
    files = listed.select(path.alias("path")).withColumn("filename", F.expr(f"substring(path, {len(root) + 2})"))
    return files.join(known.select("filename", "generation", "end", "seen", "head", "tail", "lines"), "filename", "left").mapInArrow(
        _examine,
        "filename string, path string, generation int, start long, end long, seen long, head string, tail string, lines long",
    )


def read_stretch(path: str, start: int, end: int, stop: int) -> Iterator[tuple[int, str]]:
    """The lines that begin from byte ``start`` to before ``end``, each with its
    first byte. All are complete before ``stop``; only ``start`` of the whole
    range, and a stretch's other borders, may lie inside a line."""
    with open(path, "rb") as file:
        at = start
        if start:
            # what belongs to the line before
            file.seek(start - 1)
            before, after = file.read(1), file.read(1)
            if before == b"\r" and after == b"\n":
                at = start + 1
            elif before not in (b"\r", b"\n"):
                file.seek(start)
                while data := file.read(_CHUNK):
                    if found := _END.search(data):
                        at += found.end()
                        break
                    at += len(data)
                file.seek(at - 1)
                at += file.read(2) == b"\r\n"  # the break lay across two chunks
        file.seek(at)
        data = file.read(max(end - at, 0))
        while data and file.tell() < stop and data[-1:] != b"\n":
            more = file.read(min(_CHUNK, stop - file.tell()))
            ended = _END.search(more)
            data += more[: ended.end()] if ended else more
            if ended:
                break
    for line in _LINE.finditer(data):
        if at + line.start() < end:
            yield at + line.start(), line[1].decode("utf-8", "replace")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["filename", "generation", "byte", "value"]
    for batch in batches:
        for row in batch.to_pylist():
            lines = [*read_stretch(row["path"], row["from"], min(row["from"] + STRETCH, row["end"]), row["end"])]
            for at in range(0, len(lines), 10_000):
                starts, values = zip(*lines[at : at + 10_000], strict=True)
                same = pa.array([row["filename"]] * len(starts)), pa.array([row["generation"]] * len(starts), pa.int32())
                yield pa.RecordBatch.from_arrays([*same, pa.array(starts, pa.int64()), pa.array(values, pa.string())], names)


def read_added_lines(files: DataFrame) -> DataFrame:
    """The new lines of ``files`` (:func:`examine_files`): filename, generation,
    ``byte`` where the line starts, and value without its end. Long files are
    read by several tasks."""
    stretches = files.where("end > start").select("filename", "path", "generation", "end", F.explode(F.expr(f"sequence(start, end - 1, {STRETCH}L)")).alias("from"))
    return stretches.repartition("filename", "from").mapInArrow(_read, "filename string, generation int, byte long, value string")
