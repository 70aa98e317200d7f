"""Quality rules: fixed limits plus robust multivariate outliers.

Each text is reduced to a few statistics. Two fixed limits reject texts that
are too short or mostly repeat themselves. The others are compared with the
texts of their language and source: a minimum-covariance-determinant estimate
gives the centre and spread of the ordinary majority, which outliers cannot
shift, and texts at a large Mahalanobis distance from it are rejected. The
estimate and the distances are DataFrame aggregates and SQL expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tidelog.llm.spans import let
from tidelog.session import materialize

_SPACE = r"[\x20\x09-\x0D]+"
_WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: A text's distance from its source is mixed with that from its whole language,
#: which weighs as much as this many texts of the source.
LANGUAGE_WEIGHT = 200
#: Share of a group that its estimate rests on; the others may be outliers.
MAJORITY = 0.5
#: Concentration steps; each lowers the determinant, and a few suffice.
STEPS = 4
#: Texts this many times the limit of a normal distribution away are rejected.
TAIL = 1e-6
SLACK = 1.5
#: Group tables up to this many rows (some 300 bytes each) are broadcast.
BROADCAST_GROUPS = 10_000

#: Features of a text and the least spread assumed for each, so that a
#: statistic that is zero nearly everywhere doesn't reject its first exception.
FEATURES = {
    "word_length": (lambda s: F.log(s["word_chars"] / s["n_words"]), 0.08),
    "symbols": (lambda s: F.sqrt(s["n_symbols"] / s["n_words"]), 0.07),
    "repeats": (lambda s: F.sqrt(s["n_repeat_words"] / s["n_words"]), 0.12),
    "dup_lines": (lambda s: F.sqrt(s["n_dup_lines"] / s["n_lines"]), 0.12),
}
_N = len(FEATURES)


def repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``words``.
    Windows are compared by a 64-bit hash."""

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def twice(ranked: Column) -> Column:
            def same(r: Column, k: Column) -> Column:
                return F.coalesce(F.get(ranked, k - 1)["hash"] == r["hash"], F.lit(False)) | F.coalesce(
                    F.get(ranked, k + 1)["hash"] == r["hash"], F.lit(False)
                )

            return F.transform(F.filter(ranked, same), lambda r: r["at"])

        return let(
            let(ranked, twice),
            lambda at: F.size(
                F.array_distinct(
                    F.concat(at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2))
                )
            ),
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(
        F.size(words) > 3,
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))),
    ).otherwise(F.lit(0))


def text_statistics(text: Column) -> Column:
    """Counts over the whole text, as a struct. Words are runs of characters
    other than ASCII white space; a null text has none."""
    text = F.coalesce(text, F.lit(""))

    def counts(t: Column) -> Column:
        return F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(t["words"], "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            repeat_words(t["words"]).cast("long").alias("n_repeat_words"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
        )

    return let(
        F.struct(
            F.array_remove(F.split(text, _SPACE), "").alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR)).alias("lines"),
        ),
        counts,
    )


def base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (s["n_repeat_words"] * 100 > s["n_words"] * MAX_REPEAT_PERCENT)


def _chi_square(x: float, degrees: int) -> float:
    """Distribution function of chi-square, for an even number of degrees."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(degrees // 2))


def _chi_square_quantile(p: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_square(mid, degrees) < p else (low, mid)
    return high


#: The majority's spread times this is that of the whole, were it normal.
_SCALE = MAJORITY / _chi_square(_chi_square_quantile(MAJORITY, _N), _N + 2)
LIMIT = SLACK**2 * _chi_square_quantile(1 - TAIL, _N)


def _features(stats: Column) -> Column:
    return F.array(*(f(stats).cast("double") for f, _ in FEATURES.values()))


def _distance(x: Column, group: Column) -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky
    factor of the group's covariance."""

    def next_part(parts: Column, i: Column) -> Column:
        row = F.get(group["factor"], i)
        known = F.aggregate(
            F.zip_with(parts, F.slice(row, 1, F.size(parts)), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
        )
        part = (F.get(x, i) - F.get(group["centre"], i) - known) / F.get(row, i)
        return F.concat(parts, F.array(part))

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_N - 1)),
        F.expr("cast(array() as array<double>)"),
        next_part,
        lambda parts: F.aggregate(parts, F.lit(0.0), lambda a, b: a + b * b),
    )


def _estimate(rows: DataFrame, weight: float) -> DataFrame:
    """Centre and Cholesky factor of the covariance of ``x`` for each group."""
    x = [F.get("x", F.lit(i)) for i in range(_N)]
    sums = rows.groupBy("group").agg(
        *(F.avg(x[i]).alias(f"m{i}") for i in range(_N)),
        *(F.avg(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(_N) for j in range(i + 1)),
    )
    least = [spread for _, spread in FEATURES.values()]
    for i in range(_N):
        for j in range(i + 1):
            spread = (F.col(f"p{i}_{j}") - F.col(f"m{i}") * F.col(f"m{j}")) * weight
            rest = reduce(lambda a, k: a - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}"), range(j), spread)
            if i == j:
                value = F.sqrt(F.greatest(rest, F.lit(0.0)) + least[i] ** 2)
            else:
                value = rest / F.col(f"l{j}_{j}")
            sums = sums.withColumn(f"l{i}_{j}", value)
    return sums.select(
        "group",
        F.struct(
            F.array(*(F.col(f"m{i}") for i in range(_N))).alias("centre"),
            F.array(*(F.array(*(F.col(f"l{i}_{j}") for j in range(i + 1))) for i in range(_N))).alias("factor"),
        ).alias("estimate"),
    )


def _with_group(rows: DataFrame, table: DataFrame, size: int) -> DataFrame:
    """``rows`` with the columns of the saved group table, which is broadcast
    if its ``size`` allows."""
    return rows.join(F.broadcast(table) if size <= BROADCAST_GROUPS else table, "group", "left")


def _group(lang: Column, source: Column | None = None) -> Column:
    """Key of a group; null languages and sources are groups of their own."""
    return F.to_json(F.struct(lang.alias("l"), *([source.alias("s")] if source is not None else [])))


class OrdinaryTexts:
    """What texts of each language and source look like.

    ``statistics`` has the columns lang, source and stats (``text_statistics``)
    of every text. Each language is estimated from all its texts, and each of
    its sources by itself.
    """

    def __init__(self, statistics: DataFrame):
        judged = statistics.where(~base_failed(F.col("stats")))
        groups = F.array(_group(F.col("lang"), F.col("source")), _group(F.col("lang")))
        rows = materialize(judged.select(F.explode(groups).alias("group"), _features(F.col("stats")).alias("x")))
        # start from the texts near the medians of their group, each feature by itself
        medians = materialize(
            rows.groupBy("group").agg(
                F.array(*(F.percentile_approx(F.get("x", F.lit(i)), 0.5) for i in range(_N))).alias("medians"),
                F.count("*").alias("size"),
            )
        )
        self.n_groups = medians.count()
        least = [spread for _, spread in FEATURES.values()]
        far = reduce(
            lambda a, i: a + F.pow((F.get("x", F.lit(i)) - F.get("medians", F.lit(i))) / least[i], F.lit(2.0)),
            range(_N),
            F.lit(0.0),
        )
        near = _with_group(rows, medians, self.n_groups).select("group", "x", far.alias("far"))
        for _ in range(STEPS):
            bounds = near.groupBy("group").agg(F.percentile_approx("far", MAJORITY).alias("bound"))
            chosen = _with_group(near, materialize(bounds), self.n_groups).where(F.col("far") <= F.col("bound"))
            self.estimates = materialize(_estimate(chosen, _SCALE))
            near = _with_group(rows, self.estimates, self.n_groups).select(
                "group", "x", _distance(F.col("x"), F.col("estimate")).alias("far")
            )
        self.groups = materialize(_with_group(self.estimates, medians.select("group", "size"), self.n_groups))

    def judge(self, rows: DataFrame) -> DataFrame:
        """``rows`` (lang, source, stats and more) with ``distance``, the
        squared distance from the ordinary texts of the source and its
        language, and ``kept``. A small source is judged mostly by its
        language, a large one mostly by itself."""
        x = _features(F.col("stats"))
        judged = _with_group(rows.withColumn("group", _group(F.col("lang"), F.col("source"))), self.groups, self.n_groups)
        judged = judged.withColumnsRenamed({"estimate": "of_source", "size": "source_size"})
        judged = _with_group(judged.withColumn("group", _group(F.col("lang"))), self.groups, self.n_groups)
        mixed = (_distance(x, F.col("of_source")) * F.col("source_size") + _distance(x, F.col("estimate")) * LANGUAGE_WEIGHT) / (
            F.col("source_size") + LANGUAGE_WEIGHT
        )
        return (
            judged.withColumn("distance", F.when(~base_failed(F.col("stats")), mixed))
            .withColumn("kept", ~base_failed(F.col("stats")) & (F.coalesce("distance", F.lit(0.0)) <= LIMIT))
            .drop("group", "of_source", "source_size", "estimate", "size")
        )


def judge_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): doc_id, lang,
    source, stats, distance and kept. Null and empty texts are not kept."""
    statistics = materialize(
        docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("stats"))
    )
    return OrdinaryTexts(statistics).judge(statistics)


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged."""
    own = docs.select("lang", "source", text_statistics(F.col("text")).alias("stats"))
    rows = docs.select(F.struct("*").alias("row"), "lang", "source", text_statistics(F.col("text")).alias("stats"))
    return OrdinaryTexts(materialize(own)).judge(rows).where("kept").select("row.*")
