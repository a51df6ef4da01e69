"""Documents linked by the Jaccard similarity of their word n-grams, exactly and without comparing all pairs.

Two sets of a and b n-grams with similarity t differ in at most
(a + b)(1 - t)/(1 + t) elements. So if all n-grams are dealt into more parts
than that by their hash, one part at least is the same in both sets. Documents
of a size band use the same number of parts, and those that share a part are
candidates. Groups of candidates are cut into tiles of documents of similar
size. In a tile, bitmaps of hashed n-grams bound the overlap from above: each bit
that differs stands for an element that only one of the sets has. Pairs that pass
are intersected exactly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from logtide.llm.groups import components, first_of_bucket, join_ids, stored
from logtide.llm.texts import map_texts
from logtide.sources.tables import read_table

#: Growth of sizes from one band to the next.
BAND_RATIO = 1.4
#: Bits of a document's bitmap.
BITMAP_BITS = 1024
#: N-grams of the documents of a tile, on average.
TILE_GRAMS = 500_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct word n-grams of each text.

    Words are what white space (space, tab to carriage return) separates, with
    A-Z lower-cased. A text of fewer words is one n-gram; one of none has none.
    """
    words = [t.encode("utf-8", "replace").lower().split() for t in texts]
    hashes = pd.util.hash_array(np.array(list(itertools.chain(*words)), dtype=object))
    out, at = [], 0
    for size in map(len, words):
        own = hashes[at : at + size]
        at += size
        grams = np.full(max(0, size - n + 1) or min(size, 1), min(size, n), np.uint64)
        for i in range(min(size, n)):
            grams = _mix(grams * np.uint64(0x9E3779B97F4A7C15) + own[i : i + len(grams)])
        out.append(np.unique(grams))
    return out


def band_parts(low: int, high: int, similarity: float) -> tuple[int, int]:
    """Parts for sets of ``low`` to below ``high`` elements and their larger partners, and how many may be empty.

    Empty parts agree between unrelated documents, so there are as many parts more
    as a set has empty ones, but for rare exceptions.
    """
    differing = math.floor(high * (1 - similarity) / similarity + 1e-9)
    for spare in range(differing + 1):
        parts = differing + 1 + spare
        empty = parts * math.exp(-low / parts)
        if spare >= empty + 3 * math.sqrt(empty) - 0.5:
            return parts, spare
    return differing + 1, 0  # a few elements: too small to spare any


def part_keys(grams: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of which a document shares at least one with every document that is similar enough."""
    size, keys = len(grams), []
    band = int(math.log(size) / math.log(BAND_RATIO) + 1e-9)
    for b in (band - 1, band):
        low, high = math.ceil(BAND_RATIO**b - 1e-9), math.ceil(BAND_RATIO ** (b + 1) - 1e-9)
        # A document belongs to the band of its size and to the one below if partners may be there.
        if b < 0 or high <= low or b < band and size * similarity >= high:
            continue
        parts, spare = band_parts(low, high, similarity)
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # ascending, as the hashes are
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        sums = np.zeros(parts, np.uint64)
        sums[part[starts].astype(np.int64)] = np.add.reduceat(_mix(grams), starts)
        salted = _mix(sums + np.uint64((b + 1) * 0x9E3779B97F4A7C15 % 2**64) + np.arange(parts, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        keys.append(salted if parts - len(starts) > spare else salted[sums != 0])
    return np.concatenate(keys)


def tile_links(ids: list[int], sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect the documents of a tile as all pairs of at least this similarity would."""
    order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
    sets, ids = [sets[i] for i in order], np.array([ids[i] for i in order])
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.zeros((len(sets), BITMAP_BITS), bool)
    for row, grams in zip(bitmaps, sets, strict=True):
        row[(grams % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
    bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        end = np.searchsorted(sizes, sizes[i] / similarity + 1e-9, side="right")
        others = np.arange(i + 1, end)
        others = others[group[others] != group[i]]
        most = (sizes[others] + sizes[i] - np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)) // 2
        others = others[most * (1 + similarity) >= similarity * (sizes[others] + sizes[i]) - 1e-9]
        for j in others:
            if group[j] != group[i]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9:
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def _verified(docs: DataFrame, clusters: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links between documents of a cluster, which ``clusters`` gives as ``node``, ``root`` and ``size``."""
    band = F.floor(F.log(F.col("size")) / -math.log(similarity))
    placed = clusters.withColumn("band", band)
    loads = placed.groupBy("root", "band").agg(F.ceil(F.sum("size") / TILE_GRAMS).alias("slots"))
    # Documents meet those of their own band and of the next one, slot by slot.
    near = loads.select("root", F.col("band").alias("low"), F.col("slots").alias("low_slots")).join(
        loads.select("root", (F.col("band") - 1).alias("low"), F.col("slots").alias("high_slots")), ["root", "low"], "left"
    ).fillna(0)
    slot = F.pmod(F.xxhash64("node"), F.when(F.col("low") == F.col("band"), F.col("low_slots")).otherwise(F.col("high_slots")))
    mine = placed.select("node", "root", "band", F.explode(F.array("band", F.col("band") - 1)).alias("low")).join(near, ["root", "low"]).withColumn("slot", slot)
    is_low = F.col("low") == F.col("band")
    all_slots = F.col("low_slots") + F.col("high_slots")
    own = F.when(is_low, F.col("slot")).otherwise(F.col("low_slots") + F.col("slot"))
    # Tiles are pairs of slots; two slots of the higher band meet elsewhere.
    first_other = F.lit(0).cast("long")
    last_other = F.when(is_low, all_slots - 1).otherwise(F.col("low_slots") - 1)
    tiles = mine.select(
        F.col("node").alias("id"), F.explode(F.transform(
            F.sequence(first_other, last_other), lambda other: F.xxhash64("root", "low", F.least(own, other), F.greatest(own, other))
        )).alias("tile"),
    )
    tiles = tiles.groupBy("id").agg(F.collect_set("tile").alias("tiles"))
    wanted = stored(tiles, "tiles")
    sets = map_texts(
        join_ids(docs, wanted.select("id"), "id", "left_semi"), "id", "said", [StructField("grams", BinaryType())],
        lambda: lambda texts: [[g.tobytes() for g in gram_sets(texts, n)]],
    )
    dealt = join_ids(sets, wanted, "id").select("id", "grams", F.explode("tiles").alias("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, tile in itertools.groupby(rows, key=lambda row: row[2]):
            ids, grams, _ = zip(*tile, strict=True)
            if links := tile_links(list(ids), [np.frombuffer(g, np.uint64) for g in grams], similarity):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of each document.

    Two documents link when the Jaccard similarity of their sets of word n-grams
    is at least ``similarity``; a document's component is named by the smallest key
    that links lead to. Null texts and texts without words have no n-grams and no
    links. ``key`` must be a unique integer.
    """
    given = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("said"))

    def make():
        def compute(texts: list[str]) -> list[list]:
            sets = gram_sets(texts, n)
            return [
                [len(s) for s in sets],
                [int(_mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                [part_keys(s, similarity).view(np.int64) if len(s) else [] for s in sets],
            ]

        return compute

    fields = [StructField("size", LongType()), StructField("content", LongType()), StructField("keys", ArrayType(LongType()))]
    sketches = stored(map_texts(given, "id", "said", fields, make), "sketches")
    # Documents with the same n-grams are one from here on.
    classes = stored(sketches.where("size > 0").groupBy("content", "size").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    copied = classes.where("copies > 1").select("content", "size", "first")
    copies = stored(join_ids(sketches.select("id", "content", "size"), copied, ["content", "size"]).select("id", "first"), "copies")
    alone = sketches.select("id", "size", "keys").where("size > 0")
    alone = join_ids(alone, copies.where("id != first").select("id"), "id", "left_anti")
    clusters = components(first_of_bucket(alone.select(F.explode("keys").alias("key"), F.col("id").alias("node"))))
    clusters = stored(clusters.join(classes.select(F.col("first").alias("node"), "size"), "node"), "clusters")
    linked = components(_verified(given, clusters, n, similarity))
    named = copies.join(linked, F.col("first") == F.col("node"), "left").select("id", F.coalesce("root", "first").alias("root"))
    named = stored(named.union(linked.join(copies.select(F.col("id").alias("node")), "node", "left_anti").select("node", "root")), "components")
    return join_ids(sketches.select("id", "size"), named, "id", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word sequences are nine tenths alike."""
    return similar_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), n=3, similarity=0.9)
