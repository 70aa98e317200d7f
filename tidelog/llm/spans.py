"""Positions of regular-expression matches, as SQL expressions.

Spark's regular-expression functions return matched strings but not where
they stand. ``match_spans`` recovers the positions from the text between the
matches, so that everything stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPAN = "struct<start:int,end:int,text:string,before:string>"
#: Matches whose positions are summed up together; keeps the work linear.
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def match_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` (never empty ones) in
    ``text``: an array of structs with ``start``, ``end`` (code points, end
    exclusive), the matched ``text`` and up to ``context`` characters
    ``before`` it. A null text gives an empty array."""
    none = F.expr(f"cast(array() as array<{SPAN}>)")

    def located(gaps: Column, hits: Column) -> Column:
        pieces = F.zip_with(
            F.slice(gaps, 1, F.size(hits)),
            hits,
            lambda gap, hit: F.struct(
                F.length(gap).alias("gap"),
                F.length(hit).alias("size"),
                hit.alias("text"),
                (F.right(gap, F.lit(context)) if context else F.lit("")).alias("before"),
            ),
        )

        def place(state: Column, piece: Column) -> Column:
            start = state["at"] + piece["gap"]
            span = F.struct(
                start.alias("start"), (start + piece["size"]).alias("end"), piece["text"], piece["before"]
            )
            return F.struct((start + piece["size"]).alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

        def place_block(pieces: Column) -> Callable[[Column, Column], Column]:
            return lambda state, block: let(
                F.aggregate(
                    F.slice(pieces, block * _BLOCK + 1, F.lit(_BLOCK)),
                    F.struct(state["at"].alias("at"), none.alias("out")),
                    place,
                ),
                lambda inner: F.struct(
                    inner["at"].alias("at"), F.concat(state["done"], F.array(inner["out"])).alias("done")
                ),
            )

        return let(
            pieces,
            lambda p: F.aggregate(
                F.sequence(F.lit(0), F.floor((F.size(p) - 1) / _BLOCK).cast("int")),
                F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<{SPAN}>>)").alias("done")),
                place_block(p),
                lambda state: F.flatten(state["done"]),
            ),
        )

    text = F.coalesce(text, F.lit(""))
    return let(
        F.split(text, pattern, -1),
        lambda gaps: F.when(
            F.size(gaps) > 1,
            let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: located(gaps, hits)),
        ).otherwise(none),
    )


def overlaps(spans: Column, span: Column) -> Column:
    """Whether ``span`` shares a character with any of ``spans``, which are in
    order and apart from each other. A binary search finds the last that
    begins before the end of ``span``; no other can reach further."""
    steps = F.when(F.size(spans) > 0, F.sequence(F.floor(F.log2(F.size(spans))).cast("int"), F.lit(0))).otherwise(
        F.expr("cast(array() as array<int>)")
    )

    def advance(passed: Column, step: Column) -> Column:
        further = passed + F.call_function("shiftleft", F.lit(1), step)
        return F.when(F.get(spans, further - 1)["start"] < span["end"], further).otherwise(passed)

    before = F.aggregate(steps, F.lit(0), advance)
    return F.coalesce(F.get(spans, before - 1)["end"] > span["start"], F.lit(False))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
