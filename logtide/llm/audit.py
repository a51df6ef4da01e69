"""What each filter of a chain removes, in every order of the filters.

Documents that fail the same filters meet the same fate, so only the counts of
each combination matter. For k filters there are at most 2^k combinations and k!
orders. The step at which an order removes a combination is a matrix product in
which products are sums and sums are minima: the positions of the filters in the
order (the inverse permutation), plus nothing where a combination fails a filter
and infinity where it passes.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField

from logtide.llm.groups import stored
from logtide.llm.texts import map_texts
from logtide.sources.tables import read_table

#: Filters on single texts, each worth one bit in this order, and the one on copies.
TEXT_FILTERS, COPY_FILTER = "ABCD", "E"
#: Columns of counts that rows carry besides their number.
WEIGHTS = ("good", "toxic")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SIGNS = b"#$%&*|"


def text_failures(text: str) -> int:
    """One bit for each filter that a text fails.

    A: under 100 words; B: under 80% of the words are different; C: over 10% of the
    characters are capitals A-Z; D: one of ``#$%&*|`` occurs. Words are what ASCII
    white space separates.
    """
    data = text.encode("utf-8", "replace")
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    fails = (
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text),
        len(data.translate(None, _SIGNS)) < len(data),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (a bit for each filter of ABCDE), ``n``, ``good`` and ``toxic``: documents in each combination.

    The part of a document is its ``lang``, '' if null. A null text counts as empty.
    E fails a document whose text a smaller ``doc_id`` has too; of rows equal in both,
    one passes. ``good`` and ``toxic`` count documents of which a row of ``labels``
    says so. Copies are counted as failed all at once, and the first of each
    text is moved back, so no row has to be joined with the copies of its text.
    """

    def make():
        return lambda texts: [[text_failures(t) for t in texts], [hashlib.blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() for t in texts]]

    rows = docs.select(F.struct("doc_id", F.coalesce("lang", F.lit("")).alias("part")).alias("row"), "text")
    flags = map_texts(rows, "row", "text", [StructField("failed", IntegerType()), StructField("digest", BinaryType())], make)
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    flags = flags.select("row.*", "failed", "digest").join(known, "doc_id", "left").fillna(0, list(WEIGHTS))
    flags = stored(flags, "filter-flags")

    copied = 1 << len(TEXT_FILTERS)
    first = flags.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", *WEIGHTS)).alias("first")).select("first.*")
    as_copy = (F.col("failed") + copied).alias("failed")
    moved = first.select("part", "failed", F.lit(1).alias("n"), *WEIGHTS).union(
        first.select("part", as_copy, F.lit(-1), *(-F.col(w) for w in WEIGHTS))
    )
    counted = flags.select("part", as_copy, F.lit(1).alias("n"), *WEIGHTS).union(moved)
    return counted.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", *WEIGHTS)))


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each removes each combination; ``n_filters`` if it never does."""
    orders = np.array(list(itertools.permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1).astype(float)
    passes = np.where(np.arange(2**n_filters)[:, None] >> np.arange(n_filters) & 1, 0.0, np.inf)
    steps = (positions[:, None, :] + passes[None, :, :]).min(axis=2)
    return orders, np.minimum(steps, n_filters).astype(int)


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """For each part, order of the filters and step (from 1): what the step keeps and removes.

    ``counts`` is as :func:`failure_counts` gives it, with a bit for each letter of
    ``filters``. Returned are ``kept``, ``removed``, ``redundant`` (failing the step's
    filter but removed before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (of those removed), and ``shapley``, what the
    filter removes over all orders. A part without rows has none here either.
    """
    k = len(filters)

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        orders, steps = removal_steps(k)
        weights = np.zeros((2**k, 1 + len(WEIGHTS)), np.int64)
        weights[part["failed"]] = part[["n", *WEIGHTS]]
        removed = np.zeros((len(orders), k + 1, weights.shape[1]), np.int64)
        np.add.at(removed, (np.arange(len(orders))[:, None], steps), weights)
        removed = removed[:, :k]
        failing = np.array([weights[np.arange(2**k) >> f & 1 == 1, 0].sum() for f in range(k)])
        over_orders = np.bincount(orders.ravel(), removed[:, :, 0].ravel(), k).astype(np.int64)
        return pd.DataFrame({
            "part": part["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], k),
            "step": np.tile(np.arange(1, k + 1), len(orders)),
            "kept": (weights[:, 0].sum() - removed[:, :, 0].cumsum(axis=1)).ravel(),
            "removed": removed[:, :, 0].ravel(),
            "redundant": (failing[orders] - removed[:, :, 0]).ravel(),
            "unique_fails": weights[1 << orders, 0].ravel(),
            "good_lost": removed[:, :, 1].ravel(), "toxic_lost": removed[:, :, 2].ravel(),
            "shapley": over_orders[orders].ravel(),
        })

    longs = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {longs}")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of the five filters over all documents, by language."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality", "toxic")
    return audit_orders(failure_counts(docs, labels), TEXT_FILTERS + COPY_FILTER)
