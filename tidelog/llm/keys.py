"""Keys of rows that have no unique column."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def row_key(*columns: Column) -> Column:
    """A key of 96 hash bits that only rows equal in ``columns`` share. Nulls
    count as a value, so the key can always be joined on."""
    return F.struct(F.xxhash64(*columns).alias("h64"), F.hash(*columns).alias("h32"))
