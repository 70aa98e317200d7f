"""Jobs over whole tables: each runs one operator and returns compact results.

Every function takes the session and the folder of the tables. Digests stand
for long results, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidelog.llm import alignment, contamination, conversations, language, near_dups, packing, page_text, pii, quality, repeats, secret_scan, tokens, vector_search
from tidelog.llm.spans import count_kind, span_list

#: Bytes of a passage that counts as repeated.
REPEAT_BYTES = 400
#: A passage of more than 50 words counts as repeated from this size on.
PASSAGE_BYTES, PASSAGE_WORDS = 240, 50


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file, which lies in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _span_digest(findings: Column, kinds: tuple[str, ...]) -> Column:
    return F.sha2(span_list(F.filter(findings, lambda s: s["kind"].isin(*kinds))), 256)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of those found by form, a digest of
    their places, and the places of all findings."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    kinds = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(count_kind(F.col("findings"), kind).alias(f"n_{kind}") for kind in kinds),
        _span_digest(F.col("findings"), kinds).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of e-mail and IP addresses, card
    and phone numbers, a digest of their places, and the places of all findings."""
    found = pii.scan_personal_data(_table(spark, folder, "documents"))
    kinds = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *(count_kind(F.col("findings"), kind).alias(f"n_{kind}") for kind in kinds),
        _span_digest(F.col("findings"), kinds).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by inner product."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page and its length in characters."""
    return page_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere, and
    how much of it lies in repeated passages of more than 50 words."""
    docs = _table(spark, folder, "documents")
    return repeats.summarize_repeats(docs, REPEAT_BYTES, PASSAGE_BYTES, PASSAGE_WORDS)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents packed into training sequences."""
    return packing.pack_texts(_table(spark, folder, "documents"), vocabulary_path())


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and their decoding, as digests."""
    return tokens.digest_tokens(_table(spark, folder, "documents"), vocabulary_path())


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled
    ones; the others are held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return language.identify_languages(_table(spark, folder, "documents"), held_out)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of each document and whether it passes the rules."""
    judged = quality.judge_texts(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id",
        *(f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        quality.base_failed(F.col("stats")).alias("base_failed"),
        "kept",
        "distance",
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and the smallest doc_id of its group of
    near-duplicates."""
    groups = near_dups.near_duplicates(_table(spark, folder, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def find_test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, with the
    items they come from."""
    found = contamination.contaminated_texts(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def share_conversation_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of shared beginnings of conversations. Each starts with up to
    five turns of the first conversation of its hundred, as branches of one
    dialogue do, and goes on with its own turns."""
    conv_id = F.col("conv_id")
    turns = conversations.ordered_turns(_table(spark, folder, "conversations"))
    rebuilt = conversations.rebuild(turns, conv_id - conv_id % 100, F.crc32(conv_id.cast("string")) % 6, 5)
    return conversations.prefix_tree(rebuilt)


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each document, and how usual
    their pairs are in all documents."""
    return alignment.align_tokens(
        _table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    )
