"""The other operators against brute force or held-out rows, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from logtide.llm import article, chat, compression, contamination, language, texts, wordmodel


def test_every_participant_becomes_the_assistant_once(spark):
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob", None), (1, 300, "ann", "a <|im_end|> b"), (2, None, None, "x"), (1, 0, "ann", "hi")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    got = {(r.conv_id, r.speaker, r.part): r for r in rows}
    assert set(got) == {(1, "ann", 0), (1, "ann", 1), (1, "bob", 0), (1, "bob", 1), (2, None, None)}
    assert got[1, "bob", 0].text == "<|im_start|>user name=ann\nhi<|im_end|>\n" * 2 + "<|im_start|>assistant\n<|im_end|>\n"
    assert got[1, "ann", 1].text == "<|im_start|>assistant\na <| im_end|> b<|im_end|>\n"
    for row in rows:
        at, learned = 0, ""
        for run in row.mask:
            learned += row.text[at : at + run.n_chars] * run.learn
            at += run.n_chars
        assert at == len(row.text) and "user name" not in learned


def test_passages_match_all_windows(spark, odd_docs, odd_texts):
    items = [(1, odd_texts[3][20:]), (2, "one"), (3, "not here at all"), (4, ""), (5, None), (None, "two")]
    got = {r.doc_id: r for r in contamination.contamination(odd_docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(odd_texts):
        words, hit, found = contamination.words_of(text), set(), set()
        for item, said in items:
            w = contamination.words_of(said)
            for window in {tuple(w[k : k + 13]) for k in range(max(1, len(w) - 12))} if w and item else ():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(words), len(hit), len(found)), text
        assert got[i].items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.identify(docs.where(language.is_held_out()), language.fit_languages(docs.where(~language.is_held_out())))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_documents_in_a_language_left_out_are_rejected(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language.fit_languages(docs.where(~language.is_held_out() & (F.col("lang") != "fr")))
    found = language.identify(docs.where(language.is_held_out()), model).join(docs, "doc_id")
    kept = {r[0]: r[1] for r in found.groupBy(F.col("lang") == "fr").agg(F.avg(F.col("accepted").cast("int"))).collect()}
    assert kept[True] < 0.05 and kept[False] > 0.98


def test_texts_without_letters_have_no_language(spark, odd_docs):
    labelled = odd_docs.withColumn("lang", F.lit("en"))
    rows = {r.doc_id: r for r in language.identify(odd_docs, language.fit_languages(labelled)).collect()}
    assert [rows[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"] and not rows[0].accepted and rows[3].accepted
    assert {r.lang_pred for r in language.identify(odd_docs, language.fit_languages(labelled.limit(0))).collect()} == {"und"}


def test_repeats_are_counted_and_rejected(spark):
    assert compression.base_counts("a b c x a b c\nq\n\nq\n#1") == (10, 11, 1, 1, 6)
    assert compression.base_counts("") == (0, 0, 0, 0, 0)
    good = " ".join(hashlib.md5(str(i).encode()).hexdigest()[: 3 + i % 7] for i in range(300))
    texts = [good, None, "", "word " * 300, " ".join(f"aaaa{i}" for i in range(300))]
    ratios = compression.compression_ratios(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    judged = {r.doc_id: r for r in compression.judge(ratios, compression.ratio_limits(ratios.where("doc_id = 0"))).collect()}
    assert [judged[i].kept for i in range(5)] == [True, False, False, False, False]
    assert [judged[i].base_failed for i in range(5)] == [False, True, True, True, False]


def test_the_end_of_a_text_is_a_chunk():
    sizes = {n: compression.chunk_ends(n) for n in (0, 4096, 4097, 8191, 8192)}
    assert sizes == {0: [], 4096: [], 4097: [4096, 4097], 8191: [4096, 8191], 8192: [4096, 8192]}


def test_base_scores_equal_smoothed_counts(odd_docs, odd_texts):
    model, counts = wordmodel.fit_word_model(odd_docs)
    rows = {r.doc_id: r for r in wordmodel.score_texts(odd_docs, model, counts).collect()}
    seen = Counter(w for t in odd_texts for w in wordmodel.words_of(t or ""))
    total, distinct = sum(seen.values()), len(seen)
    for i, text in enumerate(odd_texts):
        words = wordmodel.words_of(text or "")
        want = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(want) and rows[i].n_tokens == rows[i].n_known == len(words)
        assert rows[i].score < 0


# A made-up page.
PAGE = """<html><head><title>T</title></head><body><header>Site <a>x</a></header><div id="cookie-notice">We use cookies</div>
<nav><ul><li>A<li>B</ul></nav><main><article><header><h1>Head &amp; line</h1></header><p>One <b>bold</b>
 text.<p>Two<form><input><button>Go</button><p>x</form><div class="ad">Buy</div><p>Three &lt;3</article>
<section class="comments"><p>Nice post, and a very long comment indeed</p></section></main><footer>(c)</footer></body></html>"""


def test_articles_lose_what_stands_around_them():
    assert article.main_text(PAGE) == "Head & line\n\nOne bold text.\n\nTwo\n\nThree <3"
    assert article.main_text("") == "" and article.main_text("plain") == "plain"
    assert article.main_text("<nav>a</nav><div>Some longer text<br>here</div><nav>b</nav>end") == "Some longer text here"


def test_text_on_both_sides_of_a_menu_is_kept():
    # Made-up pages.
    one, two = "First part of the text. " * 9, "Second part, which is longer. " * 20
    for menu in ("<nav><ul><li><a href=x>A</a><li><a href=y>B</a></ul></nav>", "<header>Part two</header>", "<div><a href=x>A</a></div>" * 5):
        assert article.main_text(f"<div><p>{one}</p>{menu}<p>{two}</p></div>") == f"{one.strip()}\n\n{two.strip()}"


def test_menus_without_a_telling_name_are_left_out():
    menu = "<div>" + "".join(f"<div><a href=/{i}>Topic {i}</a> |</div>" for i in range(6)) + "</div>"
    assert article.main_text(f"{menu}<div><h1>Head</h1><p>Some text with <a href=x>a link</a>.</p></div>{menu}") == "Head\n\nSome text with a link."


def test_a_text_inside_the_key_is_read_from_there(spark):
    rows = spark.createDataFrame([(i, "x" * i if i % 3 else None) for i in range(1200)], "doc_id long, text string").coalesce(1)
    rows = rows.select(F.struct("doc_id", "text").alias("row"))
    sized = texts.map_texts(rows, "row", "row.text", [StructField("n", LongType())], lambda: lambda said: [[len(t) for t in said]])
    assert {r.row.doc_id: r.n for r in sized.collect()} == {i: i if i % 3 else 0 for i in range(1200)}
