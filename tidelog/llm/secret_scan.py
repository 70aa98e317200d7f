"""Secrets in texts: credential patterns plus high-entropy strings.

Three patterns find credentials by their form. Other random-looking strings
are found by entropy: a window slides over each candidate string, the counts
of its characters are updated by the one that enters and the one that leaves,
and the string is reported when any window is more random than its character
class allows for ordinary text. Everything is a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidelog.llm.spans import let, match_spans, overlaps

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

#: Character classes of candidates, the first that fits counts: pattern, and
#: the bits a character that a window must reach. Of letters in one case, only
#: one window of joined English words in a hundred reaches the limit, and half of all
#: random strings of 40 letters do. With signs between them such letters are
#: words, and digits alone are numbers: both are ignored.
CLASSES = (
    (r"^([a-z]+|[A-Z]+)$", 3.9),
    (r"^([a-z_=/+-]+|[A-Z_=/+-]+|[A-Z]?[a-z_=/+-]+|[0-9_=/+-]+)$", None),
    (r"^[0-9A-Fa-f]+$", 3.0),
    (r"^[A-Za-z0-9]+$", 3.7),
    (r"^.*$", 3.8),
)
#: Strings that look random but are no secrets.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)(example|sample|dummy|changeme|placeholder|xxxx|redacted)",
    r"(?i)(abcdefgh|0123456789|1234567890|qwertyuiop)",
)
#: What stands before a digest of public data.
ALLOWED_BEFORE = r"(?i)(sha-?(1|256|384|512)|md5|commit|checksum|integrity|base64,)[\s:=\"'-]*$"

#: Order of the kinds among findings that start together.
KINDS = ("assign", "access", "hex", "entropy")


def window_entropy(text: Column, window: int) -> Column:
    """Highest Shannon entropy (bits a character) of any ``window`` characters
    of ``text``, which holds at least so many. The sum of n*log2(n) over the
    character counts changes only by the characters entering and leaving."""

    def gain(n: Column) -> Column:
        """Growth of n*log2(n) when a count goes from n to n + 1."""
        return F.when(n > 0, (n + 1) * F.log2(n + 1) - n * F.log2(n)).otherwise(F.lit(0.0))

    def slide(codes: Column):
        def step(state: Column, i: Column) -> Column:
            moved = F.struct(
                F.get(codes, i - 1).alias("enter"),
                F.when(i > window, F.get(codes, i - 1 - window)).otherwise(F.lit(0)).alias("leave"),
            )

            def update(m: Column) -> Column:
                def count(code: Column) -> Column:
                    return F.get(state["counts"], code - 1)

                same = m["enter"] == m["leave"]
                lost = F.when(m["leave"] > 0, gain(count(m["leave"]) - 1)).otherwise(F.lit(0.0))
                total = state["total"] + F.when(same, F.lit(0.0)).otherwise(gain(count(m["enter"])) - lost)
                counts = F.transform(
                    state["counts"],
                    lambda n, k: n + F.when(k + 1 == m["enter"], 1).otherwise(0)
                    - F.when(k + 1 == m["leave"], 1).otherwise(0),
                )
                return F.struct(F.when(same, state["counts"]).otherwise(counts).alias("counts"), total.alias("total"))

            return let(
                let(moved, update),
                lambda now: F.struct(
                    now["counts"].alias("counts"),
                    now["total"].alias("total"),
                    F.when(i >= window, F.least(state["least"], now["total"]))
                    .otherwise(state["least"])
                    .alias("least"),
                ),
            )

        return step

    def over(chars: Column) -> Column:
        return let(
            F.array_distinct(chars),
            lambda alphabet: let(
                F.transform(chars, lambda c: F.array_position(alphabet, c).cast("int")),
                lambda codes: F.aggregate(
                    F.sequence(F.lit(1), F.size(codes)),
                    F.struct(
                        F.transform(alphabet, lambda _: F.lit(0)).alias("counts"),
                        F.lit(0.0).alias("total"),
                        F.lit(float("inf")).alias("least"),
                    ),
                    slide(codes),
                    lambda state: F.log2(F.lit(float(window))) - state["least"] / window,
                ),
            ),
        )

    return let(F.split(text, ""), over)


def find_secrets(text: Column, window: int = 20) -> Column:
    """Secrets in ``text`` as an array of structs (start, rank, end, kind,
    text), ordered by start; ``rank`` is the place of the kind in ``KINDS``.

    ``assign`` is a name such as ``token`` with a value of 12 characters or
    more, ``access`` a cloud access key, ``hex`` a run of 16 or more hex
    digits. ``entropy`` is any other string of ``window`` characters or more
    that has a window too random for its class; it is left out if it matches
    the allow-list or lies inside another finding. A null text has none."""

    def found(spans: Column, kind: str) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                s["end"].alias("end"),
                F.lit(kind).alias("kind"),
                s["text"].alias("text"),
            ),
        )

    def random_looking(s: Column) -> Column:
        value = s["text"]
        allowed = s["before"].rlike(ALLOWED_BEFORE)
        for pattern in ALLOWED:
            allowed = allowed | value.rlike(pattern)
        least = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            least = F.when(value.rlike(pattern), F.lit(bits).cast("double")).otherwise(least)
        return F.when(least.isNull() | allowed, F.lit(False)).otherwise(window_entropy(value, window) >= least)

    base = F.concat(
        found(
            F.filter(
                match_spans(text, ASSIGNED),
                lambda s: F.length(F.regexp_extract(s["text"], ASSIGNED, 1)) >= 12,
            ),
            "assign",
        ),
        found(match_spans(text, ACCESS_KEY), "access"),
        found(match_spans(text, HEX_RUN), "hex"),
    )
    def unknown(candidates: Column, assigned: Column) -> Column:
        """Candidates apart from other findings. A candidate holds any access key
        or hex run that it meets whole, so only assignments are looked up."""
        return F.filter(
            candidates,
            lambda s: ~s["text"].rlike(f"{ACCESS_KEY}|{HEX_RUN}") & ~overlaps(assigned, s) & random_looking(s),
        )

    return let(
        base,
        lambda base: F.sort_array(
            F.concat(
                base,
                let(
                    F.filter(base, lambda b: b["kind"] == "assign"),
                    lambda assigned: found(unknown(match_spans(text, CANDIDATE, context=24), assigned), "entropy"),
                ),
            )
        ),
    )


def scan_secrets(docs: DataFrame, window: int = 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and ``findings``,
    see ``find_secrets``. Repeated rows give repeated results."""
    return docs.select("doc_id", find_secrets(F.col("text"), window).alias("findings"))
