"""Passages of a test set in a corpus, by a positional inverted index.

The index holds a posting (term, text, position) for every word of the corpus
that the test set uses. Each window of test words is looked up from its rarest
word: the postings of that word say where the window could start, those of the
next rarest word strike out most of these places, and the lists of all other
words are read only for what is left. A posting counts at its place moved back
by the word's place in the test item, so that equal values mean a match.

Everything runs on DataFrame functions. Tables of places are never gathered
in one task: a frequent word's postings stay spread over all tasks, as they
were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidelog.llm.keys import row_key
from tidelog.session import store

#: Words are what these characters leave: letters and digits, and all beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """Words of a text, with A-Z in lower case. The first and the last can be empty."""
    only_ascii = F.length(text) == F.octet_length(text)
    lower = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.split(lower, _BETWEEN_WORDS)


def count_words(text: Column) -> Column:
    """Number of words of a text; a null has none."""
    words = split_words(text)
    blank = (F.get(words, F.lit(0)) == "").cast("long") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("long")
    return F.coalesce(F.size(words) - blank, F.lit(0))


def _positions(texts: DataFrame) -> DataFrame:
    """One row per word: ``key`` of the text, ``at`` and ``term``."""
    words = texts.select("key", split_words(F.col("text")).alias("words"))
    blank = (F.get("words", F.lit(0)) == "").cast("int").alias("blank")
    return (
        words.select("key", blank, F.posexplode("words").alias("at", "term"))
        .where("term <> ''")
        .select("key", (F.col("at") - F.col("blank")).alias("at"), "term")
    )


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (key, at, term) of all words of ``docs`` (key, text) that
    ``terms`` (term) lists, stored in the shared work folder. Every task writes
    the postings of its own texts."""
    return store(_positions(docs).join(terms, "term", "left_semi"), "postings")


def _search_plan(words: DataFrame, postings: DataFrame, width: int) -> DataFrame:
    """The two rarest words of each window of ``words`` (item, at, term), with
    their places. A window has ``width`` words, or all of a shorter item; one
    with a word that the corpus lacks is left out."""
    counts = postings.groupBy("term").agg(F.count("*").alias("uses"))
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, width - 1)
    all_words = Window.partitionBy("item")
    return (
        words.join(counts, "term", "left")
        .select(
            "item",
            F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "at", "term")).over(ahead)).alias("window"),
            F.least(F.count("*").over(all_words), F.lit(width)).alias("size"),
        )
        .where((F.size("window") == F.col("size")) & (F.col("window")[0]["uses"] > 0))
        .select("item", F.col("window")[0].alias("first"), F.coalesce(F.get("window", F.lit(1)), F.col("window")[0]).alias("second"))
        .select("item", "first.term", "first.at", F.col("second.term").alias("term2"), F.col("second.at").alias("at2"))
        .distinct()
    )


def _runs(matched: DataFrame, sizes: DataFrame, exact: bool) -> DataFrame:
    """Stretches of neighbouring test words found in place that hold a whole window."""
    place = ["key", "item", "shift"]
    order = Window.partitionBy(*place).orderBy("at")
    return (
        matched.select(*place, "at").distinct()
        .withColumn("run", F.col("at") - F.row_number().over(order))
        .groupBy(*place, "run")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .join(sizes, "item")
        .where("last - first + 1 >= size")
        .select("key", "item", (F.col("first") + F.col("shift")).alias("start"), (F.col("last") + F.col("shift")).alias("end"), F.lit(exact).alias("exact"))
    )


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """Places in ``docs`` (key, text) where windows of ``width`` words of
    ``items`` (item, text) occur: ``key``, ``item``, and the words ``start`` to
    ``end`` (from 0, both included) that they cover. An item with fewer words
    is one window; one without any is never found. Null texts have no words.

    Rows with ``exact`` are phrases, word for word. With ``slack``, further
    rows tell where each word of a window lies within that many words of its
    place, counted from the window's rarest word. Both tables may hold equal
    rows; each place is reported once.
    """
    words = store(_positions(items.select(F.col("item").alias("key"), "text")).withColumnRenamed("key", "item").distinct(), "test-words")
    # places in the item without gaps, from 0
    words = words.withColumn("at", F.row_number().over(Window.partitionBy("item").orderBy("at")) - 1)
    postings = build_index(docs, words.select("term").distinct())
    plan = store(_search_plan(words, postings, width), "search-plan")

    starts = plan.join(postings.withColumnRenamed("at", "found"), "term").select(
        "key", "item", (F.col("found") - F.col("at")).alias("shift"), "term2", "at2"
    )
    moves = F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("move")
    near = starts.distinct().select("*", moves) if slack else starts.distinct().withColumn("move", F.lit(0))
    second = postings.join(plan.select(F.col("term2").alias("term")).distinct(), "term", "left_semi")
    likely = store(
        near.select("key", "item", "shift", F.col("term2").alias("term"), (F.col("shift") + F.col("at2") + F.col("move")).alias("at"))
        .join(second, ["key", "term", "at"])
        .select("key", "item", "shift")
        .distinct(),
        "likely-places",
    )
    expected = likely.join(words, "item")
    expected = expected.select("*", moves) if slack else expected.withColumn("move", F.lit(0))
    matched = (
        expected.select("key", "item", "shift", "at", "term", "move", (F.col("shift") + F.col("at") + F.col("move")).alias("found"))
        .join(
            postings.join(likely.select("key").distinct(), "key", "left_semi").withColumnRenamed("at", "found"),
            ["key", "term", "found"],
        )
        .select("key", "item", "shift", "at", "move")
    )
    sizes = words.groupBy("item").agg(F.least(F.count("*"), F.lit(width)).alias("size"))
    if not slack:
        return _runs(matched, sizes, True)
    matched = store(matched, "matched-words")
    return _runs(matched.where("move = 0"), sizes, True).union(_runs(matched, sizes, False))


def contaminated_texts(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """How much of each of ``docs`` (doc_id, text) lies in passages of ``items``
    (item_id, text): one row per row with the number of words, the number that
    windows of ``width`` words cover, and the ids of the items found, sorted as
    strings. Items without an id count as found words but aren't listed."""
    keyed = docs.select("doc_id", "text", row_key(F.col("doc_id"), F.col("text")).alias("key"))
    tests = items.select("item_id", "text", row_key(F.col("item_id"), F.col("text")).alias("item"))
    found = store(find_passages(keyed.select("key", "text"), tests.select("item", "text"), width), "passages")
    hits = found.select("key", F.explode(F.sequence("start", "end")).alias("at")).distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    names = found.select("key", "item").distinct().join(tests.select("item", F.col("item_id").cast("string").alias("name")).distinct(), "item")
    names = names.groupBy("key").agg(F.array_sort(F.collect_set("name")).alias("items"))
    return (
        keyed.select("doc_id", "key", count_words(F.col("text")).cast("long").alias("n_words"))
        .join(hits.join(names, "key"), "key", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
