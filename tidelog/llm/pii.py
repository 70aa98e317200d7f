"""Personal data in texts: proposed by patterns, confirmed by checksums,
weighed by the words around them. Everything is a SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tidelog.llm.spans import let, match_spans

#: A part of an address that is at most 255.
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_card(text: Column) -> Column:
    number = digits(text)
    return F.length(number).between(16, 19) & F.call_function("luhn_check", number)


def _is_short_card(text: Column) -> Column:
    number = digits(text)
    return (F.length(number) == 15) & F.call_function("luhn_check", number)


def is_iban(text: Column) -> Column:
    """Whether an account number passes the mod-97 check: with its first four
    characters moved to the end and letters read as 10 to 35, it leaves 1."""
    code = F.regexp_replace(text, "\x20", "")
    turned = F.split(F.concat(F.substring(code, 5, 34), F.substring(code, 1, 4)), "")

    def add(rest: Column, char: Column) -> Column:
        value = F.ascii(char)
        return F.when(value < 65, (rest * 10 + value - 48) % 97).otherwise((rest * 100 + value - 55) % 97)

    return F.length(code).between(15, 34) & (F.aggregate(turned, F.lit(0), add) == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes it, what confirms it, its score
    without context, and the words before it that add ``CONTEXT_SCORE``."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    words: str


CONTEXT_SCORE = 0.4
#: Findings under this score are dropped.
LEAST_SCORE = 0.5
#: Characters before a finding that count as its context.
CONTEXT = 40

KINDS = (
    Kind(
        "email",
        # the look-behind and \G let a name start where a run of its characters does, or after a match
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        0.9,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda t: t.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        0.6,
        "ip|address|host|server|login",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.8, "card|visa|credit|debit|pay"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda t: F.length(digits(t)).between(8, 15),
        0.6,
        "phone|tel|call|mobile|fax",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        is_iban,
        0.8,
        "iban|bank|account|konto|compte|cuenta",
    ),
    Kind(
        "amex",
        r"(?<![0-9-])3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9-])",
        _is_short_card,
        0.5,
        "card|amex|credit|pay",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        None,
        0.2,
        "ssn|social|security",
    ),
)


def find_personal_data(text: Column) -> Column:
    """Personal data in ``text`` as an array of structs (rank, start, end,
    kind, text, score), ordered by kind as in ``KINDS``, then start. Findings
    of different kinds may overlap. A null text has none."""

    def of(rank: int, kind: Kind) -> Column:
        spans = match_spans(text, kind.pattern, CONTEXT)
        if kind.confirm:
            spans = F.filter(spans, lambda s: kind.confirm(s["text"]))
        scored = F.transform(
            spans,
            lambda s: F.struct(
                F.lit(rank).alias("rank"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                F.lit(kind.name).alias("kind"),
                s["text"].alias("text"),
                F.least(
                    F.lit(1.0),
                    F.lit(kind.score)
                    + F.when(s["before"].rlike(rf"(?i)\b(?:{kind.words})"), CONTEXT_SCORE).otherwise(0.0),
                ).alias("score"),
            ),
        )
        return F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)

    return F.concat(*(of(rank, kind) for rank, kind in enumerate(KINDS)))


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and ``findings``,
    see ``find_personal_data``. Repeated rows give repeated results."""
    return docs.select("doc_id", find_personal_data(F.col("text")).alias("findings"))


def mask(text: Column, findings: Column) -> Column:
    """``text`` with every finding replaced by its kind in brackets, such as
    ``[email]``. Findings that overlap become one, named for the first. A null
    text stays null."""

    def merge(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        span = F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
        return F.when(
            last["end"] > s["start"],
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        last["start"].alias("start"),
                        F.greatest(last["end"], s["end"]).alias("end"),
                        last["kind"].alias("kind"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(span)))

    ordered = F.array_sort(
        F.transform(findings, lambda s: F.struct(s["start"], s["end"], s["kind"])),
    )
    merged = F.aggregate(ordered, F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)"), merge)

    def cut(spans: Column) -> Column:
        def before(s: Column, i: Column) -> Column:
            """The text since the last finding, and what stands for this one."""
            at = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            return F.concat(F.substring(text, at + 1, s["start"] - at), F.lit("["), s["kind"], F.lit("]"))

        kept = F.transform(spans, before)
        rest = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(kept, ""), rest)

    return F.when(F.size(findings) > 0, let(merged, cut)).otherwise(text)
