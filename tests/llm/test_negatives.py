"""Hard negatives against scores of all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from logtide.llm import negatives


def _vectors(n: int, seed: int) -> list[tuple]:
    """Clusters, many copies of one vector, zeros, and rows that take no part."""
    deal = np.random.default_rng(seed)
    middles = deal.integers(-90, 90, (8, 6))
    rows = []
    for i in range(n):
        vector = middles[deal.integers(8)] + deal.integers(-30, 30, 6) if i % 3 else middles[0]
        rows.append((i, int(deal.integers(3)), [float(x) for x in vector]))
    return [*rows, (n, 1, [0.0] * 6), (n + 1, None, [1.0] * 6), (n + 2, 1, None), (n + 3, 1, [1.0, None]), (n + 4, 1, [math.nan] * 6), (n + 5, 2, [40.0, -3.0]), (n + 6, 2, [])]


def _brute_force(rows: list[tuple], step: int) -> set[tuple]:
    rows = [(i, label, np.pad(v, (0, 6 - len(v)))) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, own, vector in rows:
        if anchor % step:
            continue
        scored = sorted((-int(v @ vector), i, label) for i, label, v in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == own][:5]:
            hard = [s for s in scored if s[2] != own and -30 * positive <= -100 * s[0] <= -90 * positive][:10]
            out |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(hard, 1)}
    return out


def test_negatives_equal_scores_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROOTS", 5)
    for n, seed in ((2500, 1), (40, 2)):
        rows = _vectors(n, seed)
        frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<double>, rank string").repartition(5)
        got = negatives.hard_negatives(frame, F.col("id") % 20 == 0)
        assert {tuple(r) for r in got.collect()} == _brute_force(rows, 20)


def test_no_rows_have_no_negatives(spark):
    frame = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert negatives.hard_negatives(frame, F.col("id") % 20 == 0).count() == 0


def test_a_tree_covers_its_vectors_and_splits_large_nodes():
    deal = np.random.default_rng(4)
    vectors = np.r_[deal.normal(size=(3000, 5)) * 50, np.ones((1500, 5))]
    tree = negatives.cover_tree(vectors)
    leaves = [r for r in tree.rows if len(r)]
    assert sorted(np.concatenate(leaves)) == list(range(len(vectors)))
    lifted = np.column_stack([vectors, np.sqrt(tree.length2 - (vectors**2).sum(axis=1))])
    for center, radius, rows in zip(tree.centers, tree.radii, tree.rows, strict=True):
        if len(rows):
            assert np.sqrt(((lifted[rows] - center) ** 2).sum(axis=1)).max() <= radius + 1e-9
            assert len(rows) <= negatives.LEAF
