"""Byte-level BPE as a streaming transducer, and its inverse.

Merging can change tokens near the end of what has been read when more text
follows, but only up to a fixed distance, which depends on the merge list
alone. ``sufficient_lookahead`` computes it. ``BpeStream`` reads bytes, emits
tokens that lie further back than that, and holds a bounded number of bytes
however long the input is.

Why the distance is bounded: compare the merges of a text with those of a
longer one that begins with it, rule by rule. Both agree up to some boundary,
at first the end of the shorter text. A rule (u, v) moves that boundary only
if u ends there, and then by the length of u. The next rule (u', v') that moves
it must find v' starting where u started, so v' begins with u. The lengths of
u along such chains of rules, in merge order, add up to the distance.
"""

from __future__ import annotations

import array
import codecs
import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from logtide.llm.pieces import PieceEncoder
from logtide.llm.texts import map_texts
from logtide.sources.tables import read_table

#: The split pattern of byte-level BPE: contractions, letters, numbers, other signs, white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Bytes that a stream reads between two attempts to emit tokens.
STREAM_STEP = 256

_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1
_NO_RULE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letters by which the vocabulary file writes bytes: themselves if printable, else U+0100 and up."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes before the end of the input within which tokens may still change."""
    furthest: dict[bytes, int] = {}
    for left, right in merges:
        begun = max((furthest.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        furthest[left] = max(furthest.get(left, 0), begun + len(left))
    return max(furthest.values(), default=0)


class Merges:
    """The merge rules of a byte-level BPE vocabulary over token ids."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        made = {bytes([b]) for b in range(256)}
        for left, right in merges:
            if left not in made or right not in made:
                raise ValueError(f"merge of {left!r} and {right!r} comes before the merges that make them")
            made.add(left + right)
        self.single = [vocabulary.get(bytes([b]), -1) for b in range(256)]
        # Two ids make one number, and so do a rule's rank and the id that it makes.
        self.rules = {
            vocabulary[a] << _ID_BITS | vocabulary[b]: rank << _ID_BITS | vocabulary[a + b] for rank, (a, b) in enumerate(merges)
        }
        self.lookahead = sufficient_lookahead(merges)
        self.bytes_of = {i: b for b, i in vocabulary.items()}

    def apply(self, data: bytes) -> list[int]:
        """Token ids of one word: the rule of lowest rank applies first, and leftmost."""
        ids = [self.single[b] for b in data]
        rule = self.rules.get
        rules = [rule(a << _ID_BITS | b, _NO_RULE) for a, b in zip(ids, ids[1:])]
        while rules and (best := min(rules)) != _NO_RULE:
            at = rules.index(best)
            ids[at : at + 2] = [best & _ID_MASK]
            del rules[at]
            if at:
                rules[at - 1] = rule(ids[at - 1] << _ID_BITS | ids[at], _NO_RULE)
            if at < len(rules):
                rules[at] = rule(ids[at] << _ID_BITS | ids[at + 1], _NO_RULE)
        return ids


class BpeStream:
    """Reads the bytes of one word in parts and emits its tokens as soon as they are final."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._held = b""

    def push(self, data: bytes) -> list[int]:
        out = []
        for at in range(0, len(data), STREAM_STEP):
            self._held += data[at : at + STREAM_STEP]
            final = len(self._held) - self._merges.lookahead
            if final < STREAM_STEP:
                continue
            done = 0
            for token in self._merges.apply(self._held):
                if done + len(self._merges.bytes_of[token]) > final:
                    break
                out.append(token)
                done += len(self._merges.bytes_of[token])
            self._held = self._held[done:]
        return out

    def finish(self) -> list[int]:
        held, self._held = self._held, b""
        return self._merges.apply(held)


class TextStream:
    """Turns tokens into text, holding back the bytes of a character that is not complete."""

    def __init__(self, bytes_of: dict[int, bytes]):
        self._bytes_of = bytes_of
        self._decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: list[int]) -> str:
        return self._decoder.decode(b"".join(map(self._bytes_of.__getitem__, ids)))

    def finish(self) -> str:
        return self._decoder.decode(b"", final=True)


class Codec:
    """Encodes and decodes whole texts with a vocabulary file of the tokenizers library."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        model = spec["model"]
        vocabulary = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges(vocabulary, [(bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in pairs])
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = self.merges.bytes_of | {i: t.encode() for t, i in self.added.items()}
        self.code = "H" if max(self.bytes_of) < 2**16 else "I"
        self._words: dict[str, bytes] = {}
        self._split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._encode = PieceEncoder(lambda pieces: [self._piece(p) for p in pieces], tuple(self.added))

    def _word(self, word: str) -> bytes:
        """Packed ids: a list would hold an object for each."""
        if (ids := self._words.get(word)) is None:
            stream = BpeStream(self.merges)
            ids = array.array(self.code, stream.push(word.encode("utf-8", "replace")) + stream.finish()).tobytes()
            if len(word) <= 40:
                if len(self._words) >= 200_000:
                    self._words = {}
                self._words[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        out = array.array(self.code)
        for part in self._split_added.split(piece) if self._split_added else [piece]:
            if part in self.added:
                out.append(self.added[part])
            else:
                for match in WORDS.finditer(part):
                    out.frombytes(self._word(match[0]))
        return out.tobytes()

    def encode(self, texts: list[str]) -> list[array.array]:
        out = []
        for packed in self._encode(texts):
            out.append(ids := array.array(self.code))
            ids.frombytes(packed)
        return out

    def decode(self, ids: array.array, at_once: int = 65536) -> Iterator[str]:
        """The text of the ids, in parts."""
        stream = TextStream(self.bytes_of)
        for i in range(0, len(ids), at_once):
            yield stream.push(ids[i : i + at_once])
        yield stream.finish()


@functools.cache
def codec(tokenizer_file: str) -> Codec:
    """The codec of this Python worker, which keeps the words that it knows between tasks."""
    return Codec(tokenizer_file)


def round_trip(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Encode each text and decode it again: n_tokens, ids_sha256, decoded_sha256 and, if asked for, ids.

    Ids are little-endian unsigned 32-bit integers. A null text counts as empty.
    """

    def make():
        coder = codec(tokenizer_file)

        def compute(texts: list[str]) -> list[list]:
            ids = coder.encode(texts)
            packed = [np.asarray(x).astype("<u4").tobytes() for x in ids]
            decoded = []
            for x in ids:
                digest = hashlib.sha256()
                for part in coder.decode(x):
                    digest.update(part.encode())
                decoded.append(digest.hexdigest())
            out = [[len(x) for x in ids], [hashlib.sha256(x).hexdigest() for x in packed], decoded]
            return [*out, packed] if with_ids else out

        return compute

    fields = [StructField("n_tokens", LongType()), *(StructField(n, StringType()) for n in ("ids_sha256", "decoded_sha256"))]
    if with_ids:
        fields.append(StructField("ids", BinaryType()))
    return map_texts(docs, key, text, fields, make)


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
