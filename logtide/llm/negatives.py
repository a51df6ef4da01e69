"""Hard negatives for contrastive training: rows of other labels that score close to, but below, a positive.

The score is the inner product. All vectors of a block get one more component that
brings them to the same length, after which a larger inner product means a smaller
distance. A cover tree over them knows, for each node, its centre and the largest
distance from it to a vector below, and thereby the highest and lowest score that
the node can hold. A search opens its most promising node first, skips nodes whose
scores lie outside its window or below what it has found, and scores the vectors of
leaves exactly.

Anchors and candidates are dealt into blocks, and each pair of blocks is one task, so
neither side has to fit into one place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.groups import stored
from logtide.sources.tables import read_table

#: Rows of a block at most, on average. Blocks of smaller tables have this many times the root of the table's rows.
BLOCK, ROOTS = 65_536, 32
#: Vectors of a leaf, and children of a node, at most.
LEAF, FAN = 512, 16
#: Searches that a task runs at once; bounds its memory.
SEARCHES = 2_048


@dataclass
class CoverTree:
    """Nodes of a block of vectors; a node without children is a leaf that holds ``rows``."""

    centers: np.ndarray
    radii: np.ndarray
    children: list[np.ndarray]
    rows: list[np.ndarray]
    length2: float


def cover_tree(vectors: np.ndarray) -> CoverTree:
    """Split nodes around some of their vectors, chosen far from each other, until few are left."""
    length2 = (vectors**2).sum(axis=1)
    spare = np.sqrt(length2.max() - length2)
    points, deal = np.column_stack([vectors, spare]), np.random.default_rng(0)
    centers, radii, children, rows, waiting = [], [], [], [], []

    def add(members: np.ndarray, center: np.ndarray) -> int:
        distance = np.sqrt(((points[members] - center) ** 2).sum(axis=1))
        centers.append(center)
        radii.append(distance.max())
        children.append(np.empty(0, int))
        rows.append(members)
        if len(members) > LEAF:
            waiting.append(len(centers) - 1)
        return len(centers) - 1

    add(np.arange(len(points)), points.mean(axis=0))
    while waiting:
        node = waiting.pop()
        members = rows[node]
        own, nearest, home = points[members], np.full(len(members), np.inf), np.zeros(len(members), int)
        picked: list[int] = []
        while len(picked) < min(FAN, 2 * len(members) // LEAF + 1) and nearest.max() > 0 < radii[node]:
            far = np.where(np.isinf(nearest), 1.0, nearest)
            picked.append(int(np.searchsorted(far.cumsum(), deal.random() * far.sum(), side="right").clip(0, len(far) - 1)))
            distance = ((own - own[picked[-1]]) ** 2).sum(axis=1)
            home[distance < nearest] = len(picked) - 1
            nearest = np.minimum(nearest, distance)
        if picked:
            below = [add(members[home == i], own[p]) for i, p in enumerate(picked) if (home == i).any()]
        else:  # equal vectors
            below = [add(part, own[0]) for part in np.array_split(members, math.ceil(len(members) / LEAF))]
        children[node] = np.array(below)
        rows[node] = members[:0]
    return CoverTree(np.array(centers), np.array(radii), children, rows, length2.max())


def _first(k: int, search: np.ndarray, score: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Places of the ``k`` highest scores of each search, ties by smaller key."""
    order = np.lexsort((key, -score, search))
    begins = np.flatnonzero(np.r_[True, np.diff(search[order]) != 0])
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)]))
    return order[rank < k]


def search_tree(
    tree: CoverTree, vectors: np.ndarray, keys: np.ndarray, labels: np.ndarray, asked: np.ndarray, own_key: np.ndarray,
    own_label: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search, score and key of the ``k`` best rows of each search.

    Rows count whose label is the search's own (``same_label``) or another, whose key is
    not its own and whose score is from ``low`` to ``high``.
    """
    asked2, slack = (asked**2).sum(axis=1), 1e-9 * (tree.length2 + (asked**2).sum(axis=1)) + 0.5
    reach = np.full((len(asked), len(tree.centers)), -np.inf)
    reach[:, 0] = np.inf
    least = low.copy()
    found = (np.empty(0, int), np.empty(0), np.empty(0, np.int64))
    while True:
        node = reach.argmax(axis=1)
        most = reach[np.arange(len(asked)), node]
        active = np.flatnonzero((most >= least) & (most > -np.inf))
        if not len(active):
            return found
        new = [found]
        for each in np.unique(node[active]):
            who = active[node[active] == each]
            reach[who, each] = -np.inf
            if len(below := tree.children[each]):
                centers = tree.centers[below]
                apart = np.sqrt(np.maximum(0, asked2[who, None] + (centers**2).sum(axis=1) - 2 * asked[who] @ centers[:, :-1].T))
                both = asked2[who, None] + tree.length2
                best = (both - np.maximum(0, apart - tree.radii[below]) ** 2) / 2 + slack[who, None]
                worst = (both - (apart + tree.radii[below]) ** 2) / 2 - slack[who, None]
                reach[who[:, None], below] = np.where(worst <= high[who, None], best, -np.inf)
                continue
            rows = tree.rows[each]
            scores = asked[who] @ vectors[rows].T
            fits = (scores >= least[who, None]) & (scores <= high[who, None]) & (keys[rows] != own_key[who, None])
            search, row = np.nonzero(fits & ((labels[rows] == own_label[who, None]) == same_label))
            new.append((who[search], scores[search, row], keys[rows[row]]))
        search, score, key = (np.concatenate(x) for x in zip(*new, strict=True))
        kept = _first(k, search, score, key)
        found = search[kept], score[kept], key[kept]
        # A full search goes on only where scores can reach its last one.
        full = np.flatnonzero(np.bincount(found[0], minlength=len(asked)) == k)
        worst = np.full(len(asked), np.inf)
        np.minimum.at(worst, found[0], found[1])
        least[full] = worst[full]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; missing components of shorter ones are 0."""
    column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(int)
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


_FOUND = pa.schema({"id": pa.int64(), "search": pa.int64(), "key": pa.int64(), "score": pa.float64()})


def _compare(same_label: bool, k: int):
    """The search of one block of anchors in one block of rows."""

    def compare(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        out = [_FOUND.empty_table()]
        if not mine.num_rows or not theirs.num_rows:
            return out[0]
        asked, vectors = _matrix(mine["asked"]), _matrix(theirs["vector"])
        wide = max(asked.shape[1], vectors.shape[1])
        asked, vectors = (np.pad(m, ((0, 0), (0, wide - m.shape[1]))) for m in (asked, vectors))
        tree, keys, labels = cover_tree(vectors), theirs["id"].to_numpy(), theirs["label"].to_numpy()
        own_key, own_label = mine["own"].to_numpy(), mine["own_label"].to_numpy()
        searches = mine["searches"].combine_chunks()
        owner = pc.list_parent_indices(searches).to_numpy()
        name, low, high = (x.to_numpy(zero_copy_only=False) for x in searches.flatten().flatten())
        for at in range(0, len(owner), SEARCHES):
            part = slice(at, at + SEARCHES)
            who = owner[part]
            search, score, key = search_tree(
                tree, vectors, keys, labels, asked[who], own_key[who], own_label[who], low[part], high[part], same_label, k
            )
            out.append(pa.table([own_key[who][search], name[part][search], key, score], schema=_FOUND))
        return pa.concat_tables(out)

    return compare


def best_rows(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """``id``, ``search``, ``rank``, ``key`` and ``score``: the best ``k`` rows for each search of each anchor.

    ``rows`` has ``id``, ``label`` and ``vector``; ``anchors`` has also ``searches``, an
    array with the ``search``, ``low`` and ``high`` of each. ``sizes`` are their numbers of rows.
    """
    n_anchors, n_rows = sizes
    n_blocks = max(1, math.ceil(n_rows / max(1, min(BLOCK, ROOTS * math.isqrt(n_rows)))))
    n_groups = max(1, math.ceil(n_anchors / BLOCK))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64(df.columns[0]), F.lit(n_own)))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))).groupBy("group", "block")

    # Other names, as the anchors are often rows of the same frame.
    anchors = anchors.select(F.col("id").alias("own"), F.col("label").alias("own_label"), F.col("vector").alias("asked"), "searches")
    asked, told = dealt(anchors, "group", n_groups, "block", n_blocks), dealt(rows, "block", n_blocks, "group", n_groups)
    found = asked.cogroup(told).applyInArrow(_compare(same_label, k), "id long, search long, key long, score double")
    rank = F.row_number().over(Window.partitionBy("id", "search").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the negatives that are hard for it.

    ``rows`` has ``id`` (a unique long), ``label`` (a number) and ``vector``, whose
    components should be whole numbers, so that scores are exact. Rows with a null or a
    component that is no finite number take no part; missing components of shorter
    vectors count as 0. An anchor's positives are its first ``positives`` other rows of
    its label by score, ties by smaller ``id``. Returned are the first ``negatives`` rows
    of other labels whose score is from ``least`` to ``most`` percent of the positive's.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = stored(rows.select("id", "label", "vector").where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable), "vectors")
    anchors = rows.where(is_anchor)
    sizes = anchors.count(), rows.count()

    def search(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("search"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    anything = F.array(search(F.lit(0), F.lit(-math.inf), F.lit(math.inf)))
    near = best_rows(anchors.withColumn("searches", anything), rows, sizes, True, positives)
    near = stored(near.select("id", F.col("key").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Whole hundredths: scores are whole, so the ends of the window are too.
    window = search(F.col("positive_id"), F.ceil(F.col("positive_score") * least / 100), F.floor(F.col("positive_score") * most / 100))
    asked = anchors.join(near.groupBy("id").agg(F.collect_list(window).alias("searches")), "id")
    found = best_rows(asked, rows, sizes, False, negatives).withColumnRenamed("search", "positive_id")
    return found.join(near, ["id", "positive_id"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Components are cut to whole 256ths. A seventh of the rows take the next label, as
    label noise that makes some of the closest rows negatives.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label").where(finite)
    return hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector")), F.col("id") % 100 == 0)
