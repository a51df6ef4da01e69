"""Token ids against the tokenizers library, streams against whole words, and look-ups by key."""

from __future__ import annotations

import array
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from logtide.llm import bpe, tokenfile
from logtide.llm.pieces import PieceEncoder


def _ids(tokenizer_file, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids


def _packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_round_trip_equals_the_library(odd_docs, odd_texts, tokenizer_file):
    rows = {r.doc_id: r for r in bpe.round_trip(odd_docs, tokenizer_file, with_ids=True).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        assert bytes(rows[i].ids) == _packed(_ids(tokenizer_file, text)), text
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_streams_emit_the_tokens_of_the_whole_word(monkeypatch):
    monkeypatch.setattr(bpe, "STREAM_STEP", 1)
    for seed in range(100):
        pick = random.Random(seed)
        tokens, merges = [b"a", b"b", b"c"], []
        for _ in range(12):
            pair = pick.choice(tokens), pick.choice(tokens)
            if b"".join(pair) not in tokens:
                merges.append(pair)
                tokens.append(b"".join(pair))
        names = {bytes([i]): i for i in range(256)} | {a + b: 256 + i for i, (a, b) in enumerate(merges)}
        rules = bpe.Merges(names, merges)
        word = bytes(pick.choice(b"abc") for _ in range(200))
        stream, got = bpe.BpeStream(rules), []
        for byte in word:
            got += stream.push(bytes([byte]))
        assert got and got + stream.finish() == rules.apply(word)


def test_text_waits_for_whole_characters():
    stream = bpe.TextStream({i: bytes([i]) for i in range(256)})
    assert [stream.push([b]) for b in "é!".encode()] == ["", "é", "!"] and stream.finish() == ""


def test_perfect_hash_fills_every_slot_once():
    keys = np.random.default_rng(1).integers(0, 2**62, 5000)
    assert sorted(tokenfile.PerfectHash.build(keys).slots(keys)) == list(range(5000))
    index = tokenfile.ShardIndex(tokenfile.index_bytes(keys, np.arange(5000), np.ones(5000, np.int64)))
    assert (index.find(keys)[0] == np.arange(5000)).all() and (index.find(keys + 2**62)[0] == -1).all()


def test_shards_give_every_document_back(spark, odd_docs, odd_texts, tokenizer_file, scratch_dir, monkeypatch):
    folder = f"file://{scratch_dir}/tokens"
    tokenfile.write_token_shards(odd_docs, folder, tokenizer_file, end_id=2)
    wanted = odd_docs.select("doc_id").union(spark.createDataFrame([(999,), (None,)], "doc_id long"))
    rows = {r.doc_id: r for r in tokenfile.read_tokens(wanted, folder).collect()}
    assert rows[999].ids is None and rows[None].ids is None
    start = 0
    for i, text in enumerate(odd_texts):
        ids = [*_ids(tokenizer_file, text), 2]
        assert (rows[i].start, rows[i].n_tokens, bytes(rows[i].ids)) == (start, len(ids), _packed(ids))
        start += len(ids)


def test_empty_tables(odd_docs, tokenizer_file, scratch_dir):
    none = odd_docs.where(F.lit(False))
    folder = f"file://{scratch_dir}/none"
    assert tokenfile.write_token_shards(none, folder, tokenizer_file, end_id=2).count() == 0
    assert tokenfile.read_tokens(none, folder).count() == 0
    assert bpe.round_trip(none, tokenizer_file).count() == 0
    assert array.array("H").itemsize == 2


def test_words_encoded_at_once_have_the_ids_of_single_words(tokenizer_file):
    words = ["the", "a\tb", "lighthouses", "日本語", "x<|endoftext|>y", "½", "it's", "the"]  # made up, one with an added token
    encoder, code = tokenfile._encoder(tokenizer_file)
    assert encoder._encode_words(words) == [array.array(code, _ids(tokenizer_file, " " + w)).tobytes() for w in words]


def test_words_stay_known_until_both_tables_are_full():
    encoded = []

    def encode_words(words):
        encoded.extend(words)
        return [w.encode() for w in words]

    encoder = PieceEncoder(lambda pieces: [p.encode() for p in pieces], encode_words=encode_words, known_pieces=2)
    for text in ("x a b c", "x d", "x a", "x e f", "x a"):  # a is found in the older table, then in the recent one
        encoder([text])
    assert sorted(encoded) == ["a", "b", "c", "d", "e", "f"]
    encoder(["x b"])
    assert encoded[-1] == "b" and len(encoded) == 7


def test_known_words_of_a_codec_are_packed(tokenizer_file):
    coder = bpe.Codec(tokenizer_file)
    ids = coder.encode(["the lighthouses, the"])[0]
    assert ids.tolist() == _ids(tokenizer_file, "the lighthouses, the")
    assert all(isinstance(x, bytes) for x in coder._words.values())
