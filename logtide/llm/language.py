"""Language identification by the nearest centroid of n-gram vectors.

A text becomes a TF-IDF vector over hashed byte trigrams of its lower-cased
words. Each language has several centroids, found by clustering, because one
language holds several kinds of text. A text gets the language of the centroid
with the highest cosine; if even that is lower than labelled texts of the language
and of that length reach, the text is far from everything known and is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from logtide.llm.texts import id_remainder, map_texts
from logtide.sources.tables import read_table

#: Hashed trigrams that a vector tells apart.
WIDTH = 4096
#: Labelled texts of each language that are clustered; document frequencies come from all of them.
SAMPLE = 300
CLUSTERS = 4
#: Cosine below which a text is always rejected; a text of one common word still reaches more.
LEAST_COSINE = 0.03
#: Share of labelled texts with lower cosines than the limit before it is eased by a factor.
BEYOND, EASE = 0.01, 0.5
#: Binary digits of the longest lengths with a limit of their own, and texts that a limit needs.
LENGTHS, ENOUGH = 14, 20

_TO_SPACE = bytes(32 if b < 97 or 122 < b < 128 else b for b in range(256))


def has_letter(text: str) -> bool:
    """Whether a text has a letter; digits, fractions and Roman numeral signs are none."""
    return any(map(str.isalpha, text))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams; digits, signs and white space all count as a space."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_TO_SPACE) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(WIDTH, np.int64)
    code = data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]
    code = code[(code & np.uint32(0xFFFF)) != 0x2020]
    return np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=WIDTH)


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors, one row for each text."""
    tf = np.empty((len(texts), WIDTH), np.float32)
    for row, text in zip(tf, texts, strict=True):
        row[:] = trigram_counts(text)
    tf = np.log1p(tf) * idf
    return tf / np.maximum(np.linalg.norm(tf, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of spherical k-means that starts from points far from each other."""
    centers = points[:1]
    while len(centers) < min(k, len(points)):
        centers = np.vstack([centers, points[np.argmin((points @ centers.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (points @ centers.T).argmax(axis=1)
        means = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centers)])
        centers = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    return centers


def least_cosines(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Lowest cosine to accept for each number of binary digits of a text's length.

    Half of the texts are clustered. The others, cut to the shortest length with as
    many digits, show how near unseen texts of the language come.
    """
    limits = np.full(LENGTHS + 1, LEAST_COSINE)
    centers = cluster(vectors(texts[::2], idf), CLUSTERS)
    for digits in range(1, LENGTHS + 1):
        size = 1 << (digits - 1)
        cut = [t[:size] for t in texts[1::2] if len(t) >= size and has_letter(t[:size])]
        limits[digits] = limits[digits - 1]
        if len(cut) >= ENOUGH:
            limits[digits] = max(LEAST_COSINE, EASE * np.quantile((vectors(cut, idf) @ centers.T).max(axis=1), BEYOND))
    return limits


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: dict[str, np.ndarray]

    def accepts(self, text: str, language: str, cosine: float) -> bool:
        """Whether the cosine is high enough for a text of this length."""
        return language in self.limits and cosine >= self.limits[language][min(len(text).bit_length(), LENGTHS)]

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Nearest language and its cosine; ``und`` and 0 for texts without a letter."""
        lettered = [has_letter(t) for t in texts]
        if not self.languages:
            return ["und"] * len(texts), [0.0] * len(texts)
        cosines = vectors(texts, self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        scores = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
        return (
            [self.languages[b] if ok else "und" for b, ok in zip(best, lettered, strict=True)],
            [float(s) if ok else 0.0 for s, ok in zip(scores, lettered, strict=True)],
        )


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the rows that have a text and a language.

    Document frequencies are counted over all of these rows. At most ``SAMPLE``
    rows of each language, chosen by a hash of their keys, are clustered, each
    language in a task of its own.
    """
    labelled = docs.select(F.col(key).alias("id"), F.col(text).alias("said"), F.col(lang).alias("lang")).dropna(subset=["said", "lang"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(WIDTH, np.int64), 0
        for batch in batches:
            for said in batch.column(0):
                total += trigram_counts(said.as_py()) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array([*range(WIDTH), WIDTH]), pa.array([*total, n])], names=["place", "n"])

    seen = np.zeros(WIDTH + 1)
    for row in labelled.select("said").mapInArrow(frequencies, "place long, n long").groupBy("place").sum("n").collect():
        seen[row[0]] = row[1]
    idf = np.log((1 + seen[WIDTH]) / (1 + seen[:WIDTH])).astype(np.float32) + 1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.sort_values("id").said.tolist()
        found, limits = cluster(vectors(texts, idf), CLUSTERS), least_cosines(texts, idf).tolist()
        return pd.DataFrame({
            "lang": rows.lang.iloc[0], "part": range(len(found)), "centroid": [c.astype("<f4").tobytes() for c in found], "limits": [limits] * len(found),
        })

    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= SAMPLE)
    # SAMPLE rows of an id for each language: small whatever the size of the table.
    sample = labelled.join(F.broadcast(chosen.select("id").distinct()), "id")
    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, part long, centroid binary, limits array<double>").orderBy("lang", "part").collect()
    table = np.stack([np.frombuffer(r.centroid, "<f4") for r in found]) if found else np.zeros((0, WIDTH), np.float32)
    return LanguageModel(idf, table, [r.lang for r in found], {r.lang: np.array(r.limits) for r in found})


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predicted language of each text, its cosine as ``score``, and whether it is near enough.

    Texts that are null or have no letter get ``und`` and are not near anything.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[list[str]], list[list]]:
        def compute(texts: list[str]) -> list[list]:
            names, scores = held.value.predict(texts)
            return [names, scores, [held.value.accepts(*x) for x in zip(texts, names, scores, strict=True)]]

        return compute

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]
    return map_texts(docs, key, text, fields, make)


def is_held_out(key: str = "doc_id") -> Column:
    """A repeatable quarter of the rows, on which accuracy can be measured."""
    return id_remainder(key, 4) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = fit_languages(docs.where(~is_held_out()))
    return identify(docs, model).withColumn("held_out", is_held_out())
