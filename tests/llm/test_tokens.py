"""Encoding against the tokenizer libraries, exact round trips, and packing."""

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from quarterlake.llm.bpe import (PART_BYTES, SPLIT_PATTERN, BpeCodec, Utf8Stream, decode_documents, encode_documents,
                                 read_ranks)
from quarterlake.llm.packing import DeficitPacker, pack_documents

PARTS = ["a", "aa", " ", "  ", "\n", "\t", " \n", "é", "日本", "😀", "'s", "'", "1", "22", "-" * 12, "　", "\x1c",
         "\x85", "\xa0", "the", "ing", "A" * 40, " " * 9, "\r\n", ".", "!!"]


def test_codec_equals_library(tokenizers_dir):
    ranks = read_ranks(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, draw = BpeCodec(ranks), random.Random(1)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(15))) for _ in range(5000)] + ["a" * 30_000, "=" * 3000]
    for text in texts:
        packed = codec.encode(text)
        if len(text) < 10_000:
            assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode_bytes(packed).decode() == text


def test_stream_decoding_keeps_split_characters_whole():
    data = "a😀é日ࠀx".encode() + b"\xff\xe2\x28\xf0\x9f"
    for size in range(1, 6):
        stream = Utf8Stream()
        parts = [stream.feed(data[i:i + size]) for i in range(0, len(data), size)]
        assert "".join([*parts, stream.close()]) == data.decode("utf-8", "replace")


def test_odd_documents_round_trip(odd_docs):
    rows = encode_documents(odd_docs, decoded=True).collect()
    assert sorted(decode_documents(encode_documents(odd_docs)).collect()) == sorted((r.doc_id, r.data) for r in rows)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(rows) == len(texts) and all(bytes(r.data).decode() == texts[r.doc_id] for r in rows)
    assert encode_documents(odd_docs.limit(0)).count() == 0


def test_documents_are_decoded_in_parts(spark):
    texts = ["x" * k + "\U00013000\U0001F9FF" * 9000 for k in range(4)]  # characters of several tokens
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = encode_documents(docs, decoded=True).collect()
    assert {r.doc_id: bytes(r.data).decode() for r in rows} == dict(enumerate(texts)) and all(len(r.ids) > 2 * PART_BYTES for r in rows)


def check_packing(packed, docs, tokenizers_dir):
    own = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    pieces = {}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        have = pieces.setdefault(row.doc_id, [])
        assert row.start == len(have) and row.length == len(row.ids) // 4
        have += np.frombuffer(row.ids, "<u4").tolist()
    for row in docs:
        assert pieces[row.doc_id] == own.encode(row.text or "", add_special_tokens=False).ids + [1]
    at = 0
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.sequence_id * 2048 + row.offset == at and row.offset + row.length <= 2048
        at += row.length


def test_packing_places_every_token_once(odd_docs, documents, tokenizers_dir):
    for docs in (odd_docs, documents):
        check_packing(pack_documents(docs).collect(), docs.collect(), tokenizers_dir)
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_windows_keep_to_the_mix():
    packer = DeficitPacker(np.array([0.5, 0.3, 0.2]), np.zeros(3), 0, 1000, 50)
    queues = [0] * 50 + [1] * 30 + [2] * 20  # one queue after the other, as many tokens as their shares
    pieces = packer.pack(queues, [1000] * 100)
    for window in range(90):
        inside = [sum(n for k, _, n, at in pieces if queues[k] == q and at // 1000 == window) for q in range(3)]
        assert np.abs(np.array(inside) - [500, 300, 200]).max() <= 150


def tokens_by_window(packed):
    found = {}
    for row in packed.collect():
        own = found.setdefault(row.sequence_id, {})
        own[row.source] = own.get(row.source, 0) + row.length
    return [found[k] for k in sorted(found)]


def test_mix_holds_for_documents_stored_by_source(spark):
    rows = [(i, "one two three four " * 50, "a" if i < 600 else "b") for i in range(1200)]
    windows = tokens_by_window(pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert len(windows) > 100 and all(700 < own.get("a", 0) < 1350 for own in windows[:-1])


def test_unfinished_queues_wait_for_more_documents():
    packer, done = DeficitPacker(np.array([0.5, 0.5]), np.zeros(2), 0, 1000, 50), [0] * 20
    first = packer.pack([0] * 15 + [1] * 5, [1000] * 20, done, keep=10_000)
    assert packer.position == sum(done) == sum(n for _, _, n, _ in first) == 10_000
    rest = packer.pack([0] * 15 + [1] * 15, [1000] * 30, done + [0] * 10)
    assert packer.position == 30_000 and sum(n for k, _, n, at in rest if k >= 15 and at < 20_000) > 4500


def test_every_source_of_a_mixture_has_its_share(spark):
    rows = [(i, "one two three four " * 50, f"s{i % 70}") for i in range(700)]
    rows += [(1000 + i, "one two three four " * 10, "rare" if i % 2 else "other") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    packed = pack_documents(docs, mixture={"rare": 1, "s0": 1})
    first = tokens_by_window(packed)[0]
    assert set(first) == {"rare", "s0"} and min(first.values()) > 700
    assert pack_documents(docs, mixture={"none of them": 1}).selectExpr("sum(length)").first() \
        == packed.selectExpr("sum(length)").first()
