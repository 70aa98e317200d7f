"""String measures and edits that must match the record producers' languages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units, the length a JVM string reports.

    Spark's ``length`` counts code points, so a character above U+FFFF counts
    once there and twice here: three emoji give 6.
    """
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("long")


def utf8_length(s: Column | str) -> Column:
    """Length in bytes of the UTF-8 encoding."""
    return F.octet_length(_col(s)).cast("long")


def decode_utf8(b: Column | str) -> Column:
    """Decode UTF-8 bytes, turning each invalid sequence into U+FFFD.

    A byte-order mark is kept as U+FEFF.
    """
    return F.make_valid_utf8(_col(b).cast("string"))


# Line terminators of text files: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"


def split_lines(text: Column | str) -> Column:
    """Array of the lines of ``text``.

    A final line without terminator counts; text ending in a terminator has
    no empty line after it, and empty text has no lines: ``'a\\n\\nb'`` gives
    ``['a', '', 'b']`` and ``'a\\r\\n'`` gives ``['a']``.
    """
    t = _col(text)
    parts = F.split(t, LINE_BREAK, -1)
    ends_with_break = t.endswith("\n") | t.endswith("\r")
    return (
        F.when(t.isNull() | (t == ""), F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def count_lines(text: Column | str) -> Column:
    """Number of lines of ``text`` by the rules of :func:`split_lines`."""
    t = _col(text)
    breaks = F.regexp_count(t, F.lit(LINE_BREAK))
    ends_with_break = t.endswith("\n") | t.endswith("\r")
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t == "", F.lit(0))
        .when(ends_with_break, breaks)
        .otherwise(breaks + 1)
    ).cast("long")


def trim_space(s: Column | str) -> Column:
    """Remove white space (space, tab, line breaks, form feed) at both ends."""
    return F.regexp_replace(_col(s), r"^\s+|\s+$", "")


def print_or_null(s: Column | str) -> Column:
    """The text, or ``'null'`` where it is null, as a console prints it."""
    return F.coalesce(_col(s), F.lit("null"))


def town_of(address: Column | str) -> Column:
    """Town of a one-line address ``'<street>, <town> <postcode>'``.

    The text after the last comma, trimmed, without its last space-separated
    token, upper-cased; ``'UNKNOWN'`` without a comma or when nothing remains.
    """
    a = _col(address)
    tail = trim_space(F.substring_index(a, ",", -1))
    without_postcode = trim_space(F.regexp_replace(tail, r"\S+$", ""))
    town = F.upper(without_postcode)
    return F.when(a.contains(",") & (town != ""), town).otherwise(F.lit("UNKNOWN"))


def town_topic(town: Column | str) -> Column:
    """Name of the topic that takes the dispatch records of a town."""
    return F.concat(F.lit("order_dispatch."), F.regexp_replace(F.lower(_col(town)), r"\s+", "_"))
