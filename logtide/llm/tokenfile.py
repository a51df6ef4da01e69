"""Token files: raw ids of documents in shards, with constant-time access by key.

``write_token_shards`` encodes documents in ascending key order. Each task
writes shards of two files:

- ``<shard>.ids``: the ids of its documents one after the other, as
  little-endian unsigned integers of 2 bytes, or 4 for large vocabularies;
- ``<shard>.idx``: a minimal perfect hash of the keys and, in each key's
  slot, a 32-bit fingerprint, the first id and the number of ids.

The index holds no keys: the fingerprint tells an unknown key (a wrong answer
has a chance of one in four billion). The Parquet table ``manifest`` names
the shards of successful tasks, so files of lost or repeated attempts are
never read.

Files are written and read with Arrow's file systems (local, HDFS, S3, GCS);
the folder must be one that all executors share.
"""

from __future__ import annotations

import array
import functools
import io
import itertools
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.pieces import PieceEncoder
from logtide.llm.texts import TEXTS_AT_ONCE
from logtide.session import run_folder
from logtide.sources.tables import read_table

#: Words in each of the two tables of known ones; looking a rare word up is much cheaper than encoding it again.
KNOWN_WORDS = 1_000_000
#: New words that are encoded as one text.
WORDS_AT_ONCE = 1000
#: A task starts another shard beyond this many ids; bounds what it holds in memory.
SHARD_IDS = 32_000_000
MANIFEST = "path string, first_key long, last_key long, n_docs long, n_ids long, width int"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of 64-bit keys: the finalizer of SplitMix64."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n-1, in a few bits a key.

    Keys that are alone in their place of a bit array own that bit; the others
    go on to the next, smaller array. A key's slot is the number of set bits
    before its own.
    """

    def __init__(self, words: list[np.ndarray]):
        self.words = words
        self._before = []
        total = 0
        for level in words:
            counts = np.bitwise_count(level).astype(np.int64)
            self._before.append(total + np.cumsum(counts) - counts)
            total += int(counts.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        words = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = _mixed(keys, len(words)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place.astype(np.int64)]]
        return cls(words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; any slot or -1 for keys it was not built from."""
        out = np.full(len(keys), -1, np.int64)
        todo = np.arange(len(keys))
        for seed, (level, before) in enumerate(zip(self.words, self._before, strict=True)):
            place = _mixed(keys[todo], seed) % np.uint64(64 * len(level))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            hit = (level[word] >> bit) & np.uint64(1) == 1
            below = level[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[todo[hit]] = (before[word] + np.bitwise_count(below))[hit]
            todo = todo[~hit]
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)


def index_bytes(keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """The index file of distinct keys whose ids begin at ``starts``."""
    hashed = PerfectHash.build(keys)
    order = np.argsort(hashed.slots(keys))
    out = io.BytesIO()
    np.savez(
        out, fingerprints=_fingerprints(keys)[order], starts=starts[order], sizes=sizes[order],
        **{f"level{i:03}": words for i, words in enumerate(hashed.words)},
    )
    return out.getvalue()


class ShardIndex:
    """A read index file."""

    def __init__(self, data: bytes):
        with np.load(io.BytesIO(data)) as held:
            self._fingerprints, self._starts, self._sizes = held["fingerprints"], held["starts"], held["sizes"]
            self._hash = PerfectHash([held[name] for name in sorted(held.files) if name.startswith("level")])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of each key; -1 and 0 for unknown keys."""
        if not len(self._starts):
            return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        slots = self._hash.slots(keys)
        known = (slots >= 0) & (self._fingerprints[slots] == _fingerprints(keys))
        return np.where(known, self._starts[slots], -1), np.where(known, self._sizes[slots], 0)


@functools.cache
def _encoder(tokenizer_file: str) -> tuple[PieceEncoder, str]:
    """The encoder of this Python worker, which keeps the words that it knows between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    code = "H" if tokenizer.get_vocab_size() <= 2**16 else "I"

    def encode(pieces: list[str]) -> list[bytes]:
        return [array.array(code, e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    spaced[[i for token, i in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        """Words joined by spaces are encoded at once; each begins at a token that starts with a space."""
        out = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            packed = encode([" " + " ".join(some)])[0]
            starts = np.flatnonzero(spaced[np.frombuffer(packed, code)]) * array.array(code).itemsize
            if len(starts) == len(some):
                out += [packed[a:b] for a, b in itertools.pairwise([*starts.tolist(), len(packed)])]
            else:  # an added token took a space
                out += encode([" " + w for w in some])
        return out

    specials = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
    return PieceEncoder(encode, specials, encode_words, KNOWN_WORDS), code


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, in ascending key order.

    ``key`` is an integer column. A null text has no ids but the end. Documents
    without a key come first; they are stored but cannot be looked up. Of
    documents that share a key, a look-up finds one. The tokenizer must be a
    byte-level BPE in the format of the tokenizers library. Returns the manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, code = _encoder(tokenizer_file)
        end = array.array(code, [end_id]).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        payload, keys, sizes = None, [], []

        def close() -> pa.RecordBatch:
            payload.close()
            n = np.concatenate(sizes)
            starts, held = np.cumsum(n) - n, pa.concat_arrays(keys)
            valid = np.asarray(held.is_valid())
            known, first = np.unique(np.asarray(held.drop_null()), return_index=True)
            with store.open_output_stream(f"{root}/{name}.idx") as out:
                out.write(index_bytes(known, starts[valid][first], n[valid][first]))
            ends = [int(known[0]), int(known[-1])] if len(known) else [None, None]
            row = [name, *ends, len(n), int(n.sum()), len(end)]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                if payload is None:
                    name = uuid.uuid4().hex
                    payload, keys, sizes = store.open_output_stream(f"{root}/{name}.ids"), [], []
                ids = encode([t or "" for t in part.column(1).to_pylist()])
                payload.write(end.join(ids) + end)
                keys.append(part.column(0).cast(pa.int64()))
                sizes.append(np.array([len(x) // len(end) + 1 for x in ids], np.int64))
                if sum(map(np.sum, sizes)) > SHARD_IDS:
                    yield close()
                    payload = None
        if payload is not None:
            yield close()

    schema = pa.schema([("path", pa.string()), *((n, pa.int64()) for n in ("first_key", "last_key", "n_docs", "n_ids")), ("width", pa.int32())])
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    # Texts are dealt out by key before they are encoded: dealing out samples its input, which would encode twice.
    ordered = docs.select(key, text).repartitionByRange(F.col(key).asc_nulls_first()).sortWithinPartitions(F.col(key).asc_nulls_first())
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_tokens(keys: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """The stored ids of each key: ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. All three are null for
    keys that are not in the files. The manifest, of one row for each shard,
    goes to every task; documents and keys do not.
    """
    shards = (
        keys.sparkSession.read.parquet(f"{folder}/manifest")
        .orderBy(F.col("first_key").asc_nulls_first(), "last_key").toPandas()
    )
    before = (shards.n_ids.cumsum() - shards.n_ids).to_numpy()
    shards, before = shards[shards.first_key.notna()], before[shards.first_key.notna()]
    paths, width = shards.path.tolist(), int(shards.width.max()) if len(shards) else 2
    lasts = shards.last_key.to_numpy(np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened, index, payload = -1, None, None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                wanted = part.column(0).cast(pa.int64())
                valid = np.asarray(wanted.is_valid())
                wanted = np.asarray(wanted.fill_null(0))
                shard = np.searchsorted(lasts, wanted)
                out = [[None] * len(wanted) for _ in range(3)]
                for s in np.unique(shard[valid & (shard < len(paths))]):
                    if s != opened:
                        with store.open_input_stream(f"{root}/{paths[s]}.idx") as held:
                            index = ShardIndex(held.read())
                        payload, opened = store.open_input_file(f"{root}/{paths[s]}.ids"), s
                    rows = np.flatnonzero(valid & (shard == s))
                    for row, start, n in zip(rows, *index.find(wanted[rows]), strict=True):
                        if start >= 0:
                            ids = np.frombuffer(payload.read_at(int(n) * width, int(start) * width), f"<u{width}")
                            out[0][row], out[1][row], out[2][row] = int(before[s] + start), int(n), ids.astype("<u4").tobytes()
                arrays = [pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=[key, "start", "n_tokens", "ids"])

    # In key order a task reads few shards, each from front to back.
    near = keys.select(key).repartitionByRange(key).sortWithinPartitions(key)
    return near.mapInArrow(read, f"`{key}` {keys.schema[key].dataType.simpleString()}, start long, n_tokens long, ids binary")


def document_token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tokens of all documents, then look each document up: its place, size and checksum."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    folder = run_folder(spark, "token-shards")
    write_token_shards(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_tokens(docs, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
