"""Benchmark passages in documents, found with an Aho-Corasick automaton over words.

Documents and test items are reduced to lower-case words of letters and
digits. A window is ``window`` consecutive words of an item, or the whole item
if it is shorter. Each distinct word of the items becomes one symbol, so the
automaton has a node for each word of a window, reads a document once, and
reports word positions, which lead back to places in the original text.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sources.tables import read_table

#: Characters of test items behind one automaton; more items are scanned for in further passes.
ITEM_CHARS = 8_000_000
#: Documents scanned at once.
DOCS_AT_ONCE = 500

#: Lower-cases A-Z and turns every other ASCII byte but digits and a-z into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class WindowFinder:
    """Finds the windows of a set of test items in lists of words."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        import ahocorasick

        symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for word in words:
                # Symbols start behind the one for foreign words and step over the surrogates.
                code = 2 + len(symbols)
                symbols.setdefault(word, chr(code if code < 0xD800 else code + 0x800))
            line = "".join(symbols[w] for w in words)
            for at in range(max(1, len(line) - window + 1) if line else 0):
                owners.setdefault(line[at : at + window], set()).add(item)
        self._symbol = symbols.get
        self._automaton = ahocorasick.Automaton()
        for line, found in owners.items():
            self._automaton.add_word(line, (len(line), found))
        if owners:
            self._automaton.make_automaton()
        self._empty = not owners

    def find(self, words: list[bytes]) -> tuple[bytearray, set[str]] | None:
        """A mark for each word (1: inside a window) and the items found."""
        if self._empty or not words:
            return None
        marks, items = None, set()
        for end, (size, found) in self._automaton.iter("".join(map(self._symbol, words, itertools.repeat("\x01")))):
            marks = marks or bytearray(len(words))
            marks[end + 1 - size : end + 1] = b"\x01" * size
            items |= found
        return (marks, items) if marks else None


@functools.lru_cache(maxsize=2)
def _finder(items: tuple[tuple[str, str], ...], window: int) -> WindowFinder:
    return WindowFinder(items, window)


def _runs(marks: bytearray) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(rb"\x01+", marks)]


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 13,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``n_hit`` counts the document's words inside any window of an item, ``items``
    lists the items with such windows, sorted as text, and ``spans`` holds start
    and end of each run of hit words in the original text, in characters. Null
    texts have no words; items without a key or without words are never found.
    """
    items = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("said")).dropna().distinct()
    chars = items.agg(F.sum(F.length("said"))).first()[0] or 0
    blocks = 1 + chars // ITEM_CHARS
    spark = docs.sparkSession
    found = docs.select(
        F.col(key), F.col(text).alias("said"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit"), F.array().cast("array<string>").alias("items"),
        F.array().cast("array<array<int>>").alias("spans"),
    )
    schema = found.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        held = spark.sparkContext.broadcast(tuple(sorted((r.item, r.said) for r in rows)))

        def scan(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            finder = _finder(held.value, window)
            for batch in batches:
                for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                    part = batch.slice(at, DOCS_AT_ONCE)
                    sizes, (hits, names, spans) = [], (c.to_pylist() for c in part.columns[3:])
                    for i, said in enumerate(part.column(1).to_pylist()):
                        words = words_of(said)
                        sizes.append(len(words))
                        if new := finder.find(words):
                            marks, items_found = new
                            for start, end in zip(hits[i][::2], hits[i][1::2], strict=True):
                                marks[start:end] = b"\x01" * (end - start)
                            runs = _runs(marks)
                            places = [m.span() for m in _WORD.finditer(said)]
                            hits[i] = [x for run in runs for x in run]
                            names[i] = sorted(items_found | set(names[i]))
                            spans[i] = [[places[a][0], places[b - 1][1]] for a, b in runs]
                    arrays = [pa.array(x, f.type) for x, f in zip((sizes, hits, names, spans), list(part.schema)[2:], strict=True)]
                    yield pa.RecordBatch.from_arrays([*part.columns[:2], *arrays], schema=part.schema)

        found = found.mapInArrow(scan, schema)
    hit = F.aggregate("hit", F.lit(0), lambda total, x: x - total)  # ends less starts: e2 - (s2 - (e1 - s1))
    return found.select(key, "n_words", hit.cast("long").alias("n_hit"), "items", "spans")


def is_contaminated() -> Column:
    """Whether hit words make up a twentieth of a document or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document the words that benchmark items cover, and whether they make up a twentieth of it."""
    return find_passages(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), "spans",
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return contamination(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"))
