"""Near duplicates and repeated lines against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from logtide.llm import groups, jaccard


def _roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (205, 203), (204, 205)]
    got = {r.node: r.root for r in groups.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _roots({n for link in links for n in link}, links)


@pytest.mark.parametrize(("n", "tenths"), [(3, 9), (5, 8)])
def test_similar_documents_match_all_pairs(spark, odd_docs, odd_texts, n, tenths):
    pick = random.Random(3)
    base = [f"w{pick.randrange(500)}" for _ in range(120)]
    texts = list(odd_texts)
    for _ in range(40):  # made-up copies with up to six other words
        copy = list(base[: pick.choice((20, 60, 120))])
        for _ in range(pick.randrange(7)):
            copy[pick.randrange(len(copy))] = f"x{pick.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 10 * len(sets[a] & sets[b]) >= tenths * len(sets[a] | sets[b])]
    want = _roots(range(len(sets)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, n, tenths / 10).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def _within(x: str, y: str) -> bool:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1] <= int(0.2 * max(len(x), len(y)) + 1e-9)
