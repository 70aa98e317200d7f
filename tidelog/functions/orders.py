"""Typed reading of the JSON order payloads.

A payload is valid when, ignoring white space around it, it is a JSON object
holding ``order_id`` (integer), ``sku`` (string), ``qty`` (integer),
``amount`` (any number), ``currency`` and ``channel`` (strings); extra fields
are ignored. Type checks are strict: a quoted number is a string, and ``1.0``
is not an integer. The payload is parsed once into a VARIANT, so every check
runs as a JVM expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelog.functions.text import trim_space

INTEGER = "BIGINT"
STRING = "STRING"

# Field name, required JSON type, Spark type of the typed column.
ORDER_FIELDS = [
    ("order_id", "integer", "bigint"),
    ("sku", "string", "string"),
    ("qty", "integer", "int"),
    ("amount", "number", "double"),
    ("currency", "string", "string"),
    ("channel", "string", "string"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(value: Column | str) -> Column:
    """The payload as a VARIANT, or null when it is not one whole JSON object."""
    text = trim_space(_col(value))
    # the parser ignores what follows a value, but not inside a list
    listed = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("v"))
    alone = F.filter(listed, lambda v: F.try_variant_get(v, "$[1]", "variant").isNull())
    payload = F.get(F.transform(alone, lambda v: F.try_variant_get(v, "$[0]", "variant")), F.lit(0))
    return F.when(text.startswith("{") & text.endswith("}"), payload)


def valid_orders(value: Column | str, names: Sequence[str] | None = None) -> Column:
    """A zero- or one-element array holding the typed order fields of
    ``value`` when it is a valid order payload. With ``names``, only those
    fields are needed and returned.

    Use it with ``inline``: the payload is parsed once per row inside the
    generator, whereas a filter on a parsed column would be rewritten to
    parse again for every check.
    """
    parsed = F.array(parse_payload(value).alias("v"))
    names = names or [name for name, _, _ in ORDER_FIELDS]
    kept = F.filter(parsed, lambda v: is_valid_order(v, names))
    return F.transform(kept, lambda v: F.struct(*[order_field(v, name).alias(name) for name in names]))


def order_ids(value: Column | str) -> Column:
    """A zero- or one-element array with the integer ``order_id`` of a JSON
    object payload (see :func:`valid_orders` for why it is an array)."""
    parsed = F.array(parse_payload(value).alias("v"))
    kept = F.filter(parsed, lambda v: has_integer_order_id(v))
    return F.transform(kept, lambda v: order_field(v, "order_id"))


def _field_type(payload: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(payload, f"$.{name}", "variant"))


def _has_type(payload: Column, name: str, kind: str) -> Column:
    t = _field_type(payload, name)
    if kind == "integer":
        return t == F.lit(INTEGER)
    if kind == "string":
        return t == F.lit(STRING)
    if kind == "number":
        return (t == F.lit(INTEGER)) | t.startswith("DECIMAL") | (t == F.lit("DOUBLE")) | (t == F.lit("FLOAT"))
    raise ValueError(kind)


def is_valid_order(payload: Column, names: Sequence[str] | None = None) -> Column:
    """True when the parsed payload has every order field (or each of
    ``names``) with its type."""
    cond = payload.isNotNull() & F.schema_of_variant(payload).startswith("OBJECT")
    for name, kind, _ in (f for f in ORDER_FIELDS if names is None or f[0] in names):
        # a number too large for its column makes the order invalid
        cond = cond & F.coalesce(_has_type(payload, name, kind), F.lit(False)) & order_field(payload, name).isNotNull()
    return F.coalesce(cond, F.lit(False))


def order_field(payload: Column, name: str) -> Column:
    """One order field of a valid payload, with its Spark type."""
    spark_type = {n: t for n, _, t in ORDER_FIELDS}[name]
    return F.try_variant_get(payload, f"$.{name}", spark_type)


def has_integer_order_id(payload: Column) -> Column:
    """True when the payload is a JSON object with an integer ``order_id``."""
    return F.coalesce(
        payload.isNotNull()
        & F.schema_of_variant(payload).startswith("OBJECT")
        & _has_type(payload, "order_id", "integer"),
        F.lit(False),
    )
