"""A log-bilinear language model over words, trained with noise-contrastive estimation.

Common words are classes of their own; the others are classed by their last
two bytes. The model predicts the class of a word from those of the two words
before it: each context class has a vector for each of the two places, and their
sum times the vector of a class, plus the bias of the class, is its score. Within
a class a word has its smoothed share of the training words.

Word counts and the neural part are learned from every training document.
Each task trains a copy of the parameters on its documents, and the copies are
averaged, as often as ``ROUNDS`` says.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from logtide.llm.groups import stored
from logtide.llm.texts import id_remainder, map_texts
from logtide.sources.tables import read_table

#: Words that are classes of their own, and classes of other words by their ending.
OWN_CLASSES, ENDINGS = 384, 127
CLASSES = 1 + OWN_CLASSES + ENDINGS  # class 0 is the end of a text
WIDTH = 16
#: Words whose counts every task holds; those of others are joined.
COMMON_WORDS = 100_000
ROUNDS = 2
#: Positions of one step, noise words they share, and the learning rate.
STEP, NOISE, RATE = 4096, 48, 0.1
END = b""  # no word is empty


def ending_class(word: bytes) -> int:
    return 1 + OWN_CLASSES + zlib.crc32(word[-2:]) % ENDINGS


def words_of(text: str) -> list[bytes]:
    """Words between white space (space, tab to carriage return), with A-Z lower-cased, and the end."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in the column ``said``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for said in batch.column(0):
                seen.update(words_of(said.as_py() or ""))
                if len(seen) > 300_000:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
                    seen = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return docs.select("said").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Parameters:
    """Vectors of classes as targets and in the two places of the context, and biases."""

    target: np.ndarray
    before: np.ndarray  # (2, CLASSES + 1, WIDTH); the last row stands for places ahead of the text
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([self.target.ravel(), self.before.ravel(), self.bias])

    @classmethod
    def of(cls, flat: np.ndarray) -> Parameters:
        flat, n = flat.astype(np.float32), CLASSES * WIDTH
        return cls(flat[:n].reshape(CLASSES, WIDTH), flat[n:-CLASSES].reshape(2, CLASSES + 1, WIDTH), flat[-CLASSES:])


def contexts(classes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class, the one before and the one before that, for every position of several texts."""
    all_classes = np.concatenate(classes)
    starts = np.cumsum([0, *map(len, classes[:-1])])
    last = np.r_[CLASSES, all_classes[:-1]]
    last[starts] = CLASSES
    second = np.r_[CLASSES, last[:-1]]
    second[starts] = CLASSES
    return all_classes, last, second


def _summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the values that belong to each of ``n`` rows."""
    return np.stack([np.bincount(rows, column, n) for column in np.ascontiguousarray(values.T)], axis=1).astype(np.float32)


class NoiseContrastiveTrainer:
    """Adagrad steps that tell the words of the texts from random ones."""

    def __init__(self, parameters: Parameters, noise: np.ndarray):
        self.parameters, self._random = parameters, np.random.default_rng(0)
        self._noise, self._log_noise = np.cumsum(noise), np.log(noise * NOISE).astype(np.float32)
        self._squares = [np.full_like(x, 1e-3) for x in (parameters.target, *parameters.before, parameters.bias)]

    def _ascend(self, which: int, values: np.ndarray, gradient: np.ndarray) -> None:
        self._squares[which] += gradient**2
        values += RATE * gradient / np.sqrt(self._squares[which])

    def learn(self, target: np.ndarray, last: np.ndarray, second: np.ndarray) -> None:
        p = self.parameters
        for at in range(0, len(target), STEP):
            w, places = target[at : at + STEP], (last[at : at + STEP], second[at : at + STEP])
            drawn = np.minimum(np.searchsorted(self._noise, self._random.random(NOISE)), CLASSES - 1)
            context = p.before[0][places[0]] + p.before[1][places[1]]
            true = (context * p.target[w]).sum(axis=1) + p.bias[w] - self._log_noise[w]
            false = context @ p.target[drawn].T + p.bias[drawn] - self._log_noise[drawn]
            miss = (1 / (1 + np.exp(np.clip(true, -30, 30)))) / len(w)
            taken = (-1 / (1 + np.exp(-np.clip(false, -30, 30)))) / len(w)
            pull = miss[:, None] * p.target[w] + taken @ p.target[drawn]
            for_target = _summed(w, miss[:, None] * context, CLASSES) + _summed(drawn, taken.T @ context, CLASSES)
            for_bias = (np.bincount(w, miss, CLASSES) + np.bincount(drawn, taken.sum(axis=0), CLASSES)).astype(np.float32)
            for i, place in enumerate(places):
                self._ascend(1 + i, p.before[i], _summed(place, pull, CLASSES + 1))
            self._ascend(0, p.target, for_target)
            self._ascend(3, p.bias, for_bias)


@dataclass
class WordModel:
    parameters: Parameters
    common: dict[bytes, int]  # counts of the most frequent words, in descending order
    words_in: np.ndarray  # training words of each class
    distinct_in: np.ndarray
    n_words: int
    n_distinct: int

    def __post_init__(self):
        self.own = {END: 0} | {w: i for i, w in enumerate([w for w in self.common if w != END][:OWN_CLASSES], 1)}

    def classes(self, words: list[bytes]) -> np.ndarray:
        own = self.own.get
        return np.array([ending_class(w) if (c := own(w)) is None else c for w in words], np.int64)

    @functools.cached_property
    def log_norms(self) -> np.ndarray:
        """Logarithm of the sum over all classes for every context, by batched matrix products."""
        p, out = self.parameters, np.empty((CLASSES + 1, CLASSES + 1), np.float32)
        for last in range(CLASSES + 1):
            scores = (p.before[0][last] + p.before[1]) @ p.target.T + p.bias
            top = scores.max(axis=1, keepdims=True)
            out[last] = top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))
        return out

    def class_log_probabilities(self, target: np.ndarray, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        p = self.parameters
        context = p.before[0][last] + p.before[1][second]
        return np.einsum("ij,ij->i", context, p.target[target]) + p.bias[target] - self.log_norms[last, second]


def fit_word_model(docs: DataFrame, text: str = "text") -> tuple[WordModel, DataFrame]:
    """The model and the counts of all words, learned from every row."""
    said = docs.select(F.coalesce(F.col(text), F.lit("")).alias("said"))
    counts = stored(word_counts(said), "word-counts")
    common = {bytes(r.word): r.n for r in counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()}
    model = WordModel(None, common, np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64), 0, 0)
    ending = F.crc32(F.substring("word", -2, 2)) % ENDINGS + 1 + OWN_CLASSES
    for r in counts.groupBy(ending.cast("int").alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        model.words_in[r.c], model.distinct_in[r.c] = r.n, r.v
        model.n_words, model.n_distinct = model.n_words + r.n, model.n_distinct + r.v
    for word, c in model.own.items():
        n = common.get(word, 0)
        model.words_in[c], model.distinct_in[c] = n, 1
        model.words_in[ending_class(word)] -= n
        model.distinct_in[ending_class(word)] -= n > 0
    noise = (model.words_in + 1) / (model.words_in + 1).sum()
    random = np.random.default_rng(0)
    start = Parameters(
        random.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32), random.normal(0, 0.1, (2, CLASSES + 1, WIDTH)).astype(np.float32),
        np.log(noise).astype(np.float32),
    )
    for _ in range(ROUNDS):
        held = docs.sparkSession.sparkContext.broadcast((model.own, start.flat(), noise))

        def train(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            own, flat, noise = held.value
            trainer, n = NoiseContrastiveTrainer(Parameters.of(flat.copy()), noise), 0
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    texts = [words_of(t) for t in batch.column(0).slice(at, 500).to_pylist()]
                    classes = [np.array([ending_class(w) if (c := own.get(w)) is None else c for w in t]) for t in texts]
                    trainer.learn(*contexts(classes))
                    n += sum(map(len, texts))
            if n:
                learned = trainer.parameters.flat().astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(learned))), pa.array(learned * n), pa.array(np.full(len(learned), n))], names=["i", "x", "n"])

        learned = said.mapInArrow(train, "i long, x double, n long").groupBy("i").agg((F.sum("x") / F.sum("n")).alias("x")).orderBy("i").collect()
        start = Parameters.of(np.array([r.x for r in learned])) if learned else start
    model.parameters = start
    return model, counts


def score_texts(docs: DataFrame, model: WordModel, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text under the model (``score``) and under smoothed word counts (``base_score``).

    Also ``n_tokens``, the words and the end, and ``n_known``, those seen in training.
    ``key`` must be unique. A null text is empty: its only token is the end.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = held.value
        inside = np.log10(model.words_in + 0.5 * (model.distinct_in + 1))
        base = math.log10(model.n_words + 0.5 * (model.n_distinct + 1)) if model.n_words else math.log10(0.5)
        logs = {w: math.log10(n + 0.5) for w, n in model.common.items()}

        def compute(texts: list[str]) -> list[list]:
            words = [words_of(t) for t in texts]
            classes = [model.classes(w) for w in words]
            chances = model.class_log_probabilities(*contexts(classes)) / math.log(10)
            rows, at = [], 0
            for said, own in zip(words, classes, strict=True):
                found = [logs.get(w) for w in said]
                rare = [w for w, x in zip(said, found, strict=True) if x is None]
                known = np.array([x or 0.0 for x in found])
                shared = own > OWN_CLASSES
                score = chances[at : at + len(said)].sum(dtype=np.float64) + (known - inside[own])[shared].sum()
                at += len(said)
                rows.append((len(said), len(said) - len(rare), known.sum() - base * len(said), score, rare))
            return [list(c) for c in zip(*rows, strict=True)]

        return compute

    fields = [
        StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()),
        StructField("score", DoubleType()), StructField("rare", ArrayType(BinaryType())),
    ]
    scored = stored(map_texts(docs, key, text, fields, make), "scored")
    rare = scored.select(key, F.explode("rare").alias("word")).join(counts, "word", "left")
    share = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    added = rare.groupBy(key).agg(F.count("n").alias("known"), F.sum(share).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(added, key, "left").select(
        key, "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def is_held_out(key: str = "doc_id") -> Column:
    """A repeatable fifth of the rows, which the model does not learn from."""
    return id_remainder(key, 5) == 1


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    model, counts = fit_word_model(docs.where(~is_held_out()))
    return score_texts(docs, model, counts).withColumn("held_out", is_held_out()).withColumn("train_tokens", F.lit(model.n_words).cast("long"))
