"""The shared session of the other tests, with small documents that hold odd cases."""

from __future__ import annotations

import os

import pytest

PROSE = "the quick brown fox jumps over the lazy dog while seven other foxes look on from the edge of a quiet wood near town"


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, white space, repeats, long words, many scripts and a special token."""
    return [
        None, "", "  ", PROSE, PROSE, PROSE.upper(), PROSE + " indeed", "one", "one two", "a  b\n\n c d ", "a" * 2000 + " b",
        "x\x1c y\x1f z　 q\x85 r", "it's  I'm 'll x", "a <|endoftext|> b", "日本語 " * 50, "😀 1234 ½ héé", "\n" + PROSE + "\n" + PROSE,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, "en", 1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, size int").repartition(3)
