"""Tokens, packing, languages, pages and vector search."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tidelog.llm import language, packing, page_text, tokens, vector_search
from tidelog.llm.lexicon import Lexicon, build_lexicon

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")


def test_lexicon_shares_endings():
    words = [b"running", b"sunning", b"run", b"sun", "é".encode()]
    lexicon = Lexicon(build_lexicon(words, lambda w: [len(w), w[0]]))
    numbers = lexicon.find([*words, b"ru", b"runningx", b"z"])
    assert numbers[5:].tolist() == [-1, -1, -1]
    assert [lexicon.ids_of(n).tolist() for n in numbers[:5]] == [[len(w), w[0]] for w in words]
    assert len(lexicon.ends) == 9  # "r" and "s" lead to the same states
    assert Lexicon(build_lexicon([], len)).find([b"a"]).tolist() == [-1]


@pytest.fixture()
def small_vocabulary(scratch):
    """A vocabulary file of single bytes and a few made-up merges."""
    letters = tokens.byte_symbols()
    merges = [("t", "h"), ("th", "e</w>"), ("i", "n"), ("in", "g</w>"), ("a", "b"), ("ab", "ab"), ("abab", "abab")]
    entries = [*letters, *(x + "</w>" for x in letters), *(a + b for a, b in merges)]
    word = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    library = Tokenizer(models.BPE({t: i for i, t in enumerate(entries)}, merges, end_of_word_suffix="</w>"))
    library.normalizer = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()]
    )
    library.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(word), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    path = os.path.join(scratch, "vocabulary.json")
    library.save(path)
    return path


def test_best_fit_fills_sequences():
    sizes = np.random.default_rng(1).integers(1, 900, 3000)
    owner, capacity = packing.best_fit(sizes, (256, 512, 1024))
    used = np.bincount(owner, sizes)
    assert (used <= capacity).all()
    assert used.sum() / capacity.sum() > 0.98


def test_languages_are_told_apart(spark):
    # made-up languages: words of different syllables
    rng = random.Random(3)
    syllables = {"aa": "ka to mi ru".split(), "bb": "sch ung ver lich".split()}
    rows = []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(rng.randint(5, 120))]
        rows.append((i, " ".join(words), lang))
    rows += [(400, None, "aa"), (401, "12 34", "bb"), (402, "", None), (403, "katomi katoru", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, F.col("doc_id") % 5 == 0, sample=150).collect()
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == len(rows)
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in held) >= 0.95 * len(held)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {400, 401, 402}
    assert all(0 <= r.score <= 1 for r in found)
    none = language.identify_languages(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def page(i: int, body: str) -> str:
    return (
        f"<!DOCTYPE html><html><head><title>t{i}</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav>"
        f"<div class='top'>Welcome to our site</div><!-- x -->{body}<div class=\"side-bar sidebar\">links {i}</div><footer>f{i}</footer>"
    )


def test_main_text_of_pages(spark):
    bodies = [
        f"<div class=story><h1>Title {i}</h1><p>First <b>bold</b>&amp; text {i}<br>more {i}<p>Second {i}</div>" for i in range(20)
    ]
    rows = [(i, f"http://one.example/{i}", page(i, b)) for i, b in enumerate(bodies)]
    rows += [
        (100, "http://two.example/", page(0, "<article><p>Only\n one</p><section id=comments>me too</section></article>")),
        (101, None, page(0, "<main>No host</main>")),
        (102, "http://one.example/x", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    # the greeting is the same on every page of the first host
    assert found == {i: f"Title {i} First bold& text {i} more {i} Second {i}" for i in range(20)} | {
        100: "Only one",
        101: "No host",
        102: "",
    }
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_ids_made_from_headings_stay(spark):
    body = (
        '<article><h2 id="search-algorithms">Search {0}</h2><p class="notice">Take care {0}</p><section id="menu-design"><p>Menus {0}</p></section>'
        '<h2 id="related">Related</h2><p>Work {0}</p><div class="share-links">Share {0}</div></article>'
    )
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page(i, body.format(i))) for i in range(12)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert found == {i: f"Search {i} Take care {i} Menus {i} Related Work {i}" for i in range(12)}


@pytest.mark.parametrize("html", ["<a ", "<div>", "<p>x<b>y", "<!x", "</a ", "<a title='", "<p class=x>"])
def test_odd_pages_take_time_in_proportion(html):
    def seconds(size: int) -> float:
        start = time.process_time()
        page_text.main_text(html * (size // len(html)), {})
        return time.process_time() - start

    seconds(1 << 17)
    assert seconds(1 << 20) < 30 * seconds(1 << 17) + 1


def test_long_words_are_merged_in_time(small_vocabulary):
    with open(small_vocabulary, encoding="utf-8") as file:
        definition = file.read()
    word = "thethinganda" * 20_000
    ids = tokens.Vocabulary(definition).merge(word.encode())
    assert ids == Tokenizer.from_str(definition).encode(word, add_special_tokens=False).ids


def test_articles_keep_what_recurs_in_them(spark):
    # made-up recipes with standing subheadings, and a host where most pages are copies of one
    body = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Salt {0}</p><div><h2>Method</h2></div><p>Stir {0}</p><div class=box><p>Made with love</p></div></article>"
    rows = [(i, f"http://food.example/{i}", page(i, body.format(i))) for i in range(40)]
    story = "<div class=story><h1>Title {0}</h1><p>Text {0}</p></div>"
    rows += [(100 + i, f"http://copies.example/{i}", page(i, story.format(max(i, 90)))) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert found == {i: f"Dish {i} Ingredients Salt {i} Method Stir {i}" for i in range(40)} | {
        100 + i: f"Title {max(i, 90)} Text {max(i, 90)}" for i in range(100)
    }


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.3, 8).tolist()) for i in range(3000)]
    rows += [(7, rows[7][1]), (10, rows[10][1]), (3001, rows[10][1]), (3002, []), (3010, [1.0, 2.0])]
    rows += [(3003, None), (3004, [0.1, None]), (3005, [float("nan")] * 8), (None, rows[1][1]), (3020, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = [
        (i, [int(np.floor(256 * x)) for x in v] + [0] * (8 - len(v)))
        for i, v in rows
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    matrix, ids = np.array([v for _, v in usable]), [i for i, _ in usable]
    expected = []
    for q, query_id in enumerate(ids):
        if query_id % 10 == 0:
            best = sorted((-int(s), ids[j]) for j, s in enumerate(matrix @ matrix[q]) if j != q)[:5]
            expected += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert vector_search.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest_vectors(vectors.limit(1), F.lit(True)).count() == 0
