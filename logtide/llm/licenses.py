"""Short licence notices in documents, also misspelt ones.

A notice of n characters may have some edits. If it is cut into one piece more
than that, one piece at least is spelt right, so only the places around pieces
that occur can hold the notice. There, the regex library looks for the whole
notice with a bound on its edits.
"""

from __future__ import annotations

import functools
import itertools
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from logtide.llm.contamination import words_of
from logtide.llm.texts import map_texts
from logtide.sources.tables import read_table

#: Characters of a notice for each edit that it may have.
CHARS_PER_EDIT = 10
#: Notices that stand for a licence by themselves, as lower-case words.
EXACT_NOTICES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Further notices of these and other licences.
NOTICES = [
    *EXACT_NOTICES.items(),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("agpl", "gnu affero general public license"),
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2", "mozilla public license version 2"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software"),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
]

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NUMBER = re.compile(r"[0-9]+")


class Notice:
    """One notice: its label, its pieces with their places in it, and its pattern."""

    def __init__(self, label: str, words: str):
        import regex

        self.label, self.words, self.edits = label, words, len(words) // CHARS_PER_EDIT
        cuts = [len(words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.pieces = [(words[a:b], a) for a, b in itertools.pairwise(cuts)]
        self._pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(words)}){{e<={self.edits}}}(?= )")

    def _starts(self, line: str) -> list[int]:
        """Where the notice can begin, judged by each of its pieces that occurs."""
        starts = set()
        for piece, offset in self.pieces:
            at = line.find(piece)
            while at >= 0:
                starts.add(at - offset)
                at = line.find(piece, at + 1)
        return sorted(starts)

    def find(self, line: str) -> dict[tuple[int, int], int]:
        """Start and end of each place in a line of words between single spaces, with its edits.

        Numbers must be right, since another version is another licence. Every exact
        place counts; misspelt ones do not begin inside the place before.
        """
        size, found, done = len(self.words), {}, 0
        for start in self._starts(line):
            if start > 0 and line.startswith(self.words, start) and line[start - 1] == line[start + size] == " ":
                found[start, start + size], done = 0, start + size
            elif self.edits and start >= done:
                match = self._pattern.search(line, max(0, start - self.edits), start + size + self.edits + 1)
                if match and _NUMBER.findall(match.group()) == _NUMBER.findall(self.words):
                    found[match.span()], done = sum(match.fuzzy_counts), match.end()
        return found


@functools.lru_cache(maxsize=1)
def _notices() -> list[Notice]:
    return [Notice(*notice) for notice in NOTICES]


def notices_in(text: str) -> tuple[int, list[dict]]:
    """Number of words of a text, and its notices in order.

    ``first`` and ``last`` count words from 0, ``begin`` and ``end`` characters of the text.
    """
    words = words_of(text)
    line = b" ".join([b"", *words, b""]).decode("utf-8")
    found = []
    for notice in _notices():
        for (start, end), edits in notice.find(line).items():
            first = line.count(" ", 0, start) - 1
            found.append({
                "label": notice.label, "notice": notice.words, "edits": edits,
                "first": first, "last": first + line.count(" ", start, end),
            })
    if found:
        spans = [m.span() for m in _WORD.finditer(text)]
        for each in found:
            each |= {"begin": spans[each["first"]][0], "end": spans[each["last"]][1]}
    return len(words), sorted(found, key=lambda x: (x["first"], x["last"], x["notice"]))


_FOUND = StructType([
    StructField("label", StringType()), StructField("notice", StringType()), StructField("edits", IntegerType()),
    *(StructField(name, LongType()) for name in ("first", "last", "begin", "end")),
])


def find_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_words`` and ``notices`` of each document: label, words, edits and place of each.

    Texts are compared by their words of letters and digits, with A-Z lower-cased. A
    null text has no words. Each row is judged by itself, repeated rows too.
    """

    def make():
        return lambda texts: zip(*map(notices_in, texts), strict=True)

    return map_texts(docs, key, text, [StructField("n_words", LongType()), StructField("notices", ArrayType(_FOUND))], make)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all documents, those named word for word apart; ``score`` is the share of right characters in the best notice."""
    found = find_notices(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["notice"].isin(*EXACT_NOTICES.values()))
    found = found.withColumn("exact", exact)
    right = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["notice"]))
    return found.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.first").alias("first_word"), F.array_max("exact.first").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("exact.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("notices.label")), ",").alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"), "notices",
    )
