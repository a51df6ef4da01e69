"""Names, letters and page layouts that once misled the text operators; all inputs are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtide.llm import chat
from logtide.llm.article import main_text
from logtide.llm.language import has_letter

LONG = "The river rose for three days before anyone in the village thought of leaving the houses by the bridge. " * 3
ARTICLE = f"<p>{LONG}</p><p>{LONG}</p>"
TEXT = f"{LONG.strip()}\n\n{LONG.strip()}"


@pytest.mark.parametrize("attributes", ['class="content with-sidebar"', 'class="long-form"', 'id="commentFreeArea"'])
def test_an_element_with_most_of_the_text_stays(attributes):
    assert main_text(f"<body><div {attributes}>{ARTICLE}</div><div class='menu'>Home</div></body>") == TEXT


@pytest.mark.parametrize("name", ["site-header", "pageFooter", "commentList", "sidebar"])
def test_names_are_read_word_by_word(name):
    assert main_text(f"<body><div class='{name}'><p>Not this, please.</p></div><div>{ARTICLE}</div></body>") == TEXT


def test_names_of_paragraphs_do_not_count():
    assert main_text(f"<article>{ARTICLE}<p class='share-price'>It fell.</p></article>") == f"{TEXT}\n\nIt fell."


def test_a_short_end_behind_a_menu_stays():
    menu = "<nav><a href='/'>Home</a></nav>"
    assert main_text(f"<body><div>{ARTICLE}</div>{menu}<p>Then it was over.</p></body>") == f"{TEXT}\n\nThen it was over."
    assert main_text(f"<body><div>{ARTICLE}</div>{menu}<p><a href='/x'>Read on.</a></p></body>") == TEXT


def test_signs_and_numerals_are_no_letters():
    assert not any(map(has_letter, ["", "½", "²", "Ⅷ 12", "١٢", "_-"])) and all(map(has_letter, ["1a", "é", "语"]))


def test_speakers_keep_different_names(spark):
    roles = ["a b", "a_b", "a|b", "unknown", None, "me"]
    turns = spark.createDataFrame([(1, i, role, "x") for i, role in enumerate(roles)], "conv_id long, turn long, role string, text string")
    text = chat.rotate_perspectives(turns).where(F.col("speaker") == "me").first().text
    names = [line for line in text.splitlines() if "name=" in line]
    assert len(set(names)) == 5 and "<|im_start|>user name=a_b" in names
