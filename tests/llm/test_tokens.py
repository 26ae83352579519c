"""Tokenizing, token files, packing and sharding: round trips and invariants."""

from __future__ import annotations

import os
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import jobs, packing, sharding, token_files
from millrace.llm.tokens import WordEncoder, encoder
from millrace.sources.lines import read_table
from tests.conftest import tables_dir

tokenizers = pytest.importorskip("tokenizers")


def _definition(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{os.environ['TOKENIZER_DIR']}/{name}", encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, f"{folder}/documents.parquet").select("doc_id", "text").collect()}


# Made-up text with every kind of white space, joined letters and signs.
ODD_TEXT = "  Two  spaces\n\n\ttab\x1c\x1fx don't DON'T it's' a'b \r\n nbsp　wide é é ﬁ 12345 6.7 (a)--b 😀👍🏽 日本語テスト <s></s> <|endoftext|>\x00 "


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(texts, name):
    definition = _definition(name)
    whole = tokenizers.Tokenizer.from_str(definition)
    samples = [ODD_TEXT, "", " ", "\n", *[ODD_TEXT[i:] for i in range(0, 60, 7)], *texts.values()]
    for text, ids in zip(samples, encoder(definition).encode(samples)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:200]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_on_any_text(name):
    definition = _definition(name)
    whole, remembered = tokenizers.Tokenizer.from_str(definition), encoder(definition)
    signs = st.text(st.sampled_from(list(" \n\t\r\x1c aAbé'’.,-!12日😀́İß<>|s/")), max_size=24)

    @settings(max_examples=1500, deadline=None)
    @given(st.one_of(signs, st.text(max_size=12)))
    def same(text):
        assert np.frombuffer(remembered.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids

    same()


def test_remembered_words_are_bounded_in_bytes():
    bounded = WordEncoder(_definition("byte_bpe_50k.json"), max_bytes=20_000)
    for i in range(40):
        bounded.encode([" ".join(f"word{i}x{j}" for j in range(50)), "日本語" * 500 + str(i)])
        assert sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in bounded.items()) <= 20_000
        assert max(map(len, bounded)) <= 40


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=1200))
def test_chunks_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    assert (token_files.decode_chunk(token_files.encode_chunk(values)) == values).all()


def test_token_files_give_every_document_back(spark, folder, texts):
    whole = tokenizers.Tokenizer.from_str(_definition("word_bpe_49k.json"))
    rows = sorted(jobs.token_file_digest(spark, folder).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    start = 0
    for r in rows:
        ids = np.array([*whole.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_places_every_token_once(spark, folder, texts):
    whole = tokenizers.Tokenizer.from_str(_definition("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    total = 0
    for i, text in texts.items():
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (n == 0 or r.length == 2048)
            assert r.ids_crc32 == zlib.crc32(ids[at: at + r.length].tobytes())
            at += r.length
        assert at == len(ids) and len(pieces[i]) == -(-at // 2048)
        total += at
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-total // 2048) * 1.01 + 1


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=300))
def test_plans_use_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=65) if lengths else np.zeros(65, dtype=np.int64)
    plan = packing.plan_packing(counts, 64)
    filled = np.zeros(plan.sequences, dtype=np.int64)
    for length in range(1, 65):
        runs = np.flatnonzero(plan.length == length)
        ends = np.append(plan.first_rank[runs][1:], counts[length])
        for run, end in zip(runs, ends):
            n = end - plan.first_rank[run]
            filled[plan.first_sequence[run]: plan.first_sequence[run] + n] += length
    assert filled.sum() == sum(lengths) and (filled <= 64).all() and (filled > 0).all()


def test_gaps_are_filled_exactly_where_lengths_allow():
    """Every sequence is full when the pieces are cut from full ones."""
    for lengths in ([40, 24], [40, 12, 12], [33, 20, 10, 1], [16] * 4, [31, 31, 2]):
        counts = np.bincount(lengths, minlength=65) * 7
        assert packing.plan_packing(counts, 64).sequences == 7


def test_pieces_keep_columns_of_any_name(spark):
    rows = [(1, 0, 5, "a", 1, 2), (1, 0, 5, "a", 1, 2), (2, 0, 7, None, 3, 4)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, group string, _group int, rank int")
    packed = packing.pack_pieces(pieces, 16)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted((tuple(r)[:6] for r in packed.collect()), key=str) == sorted(rows, key=str)


def test_packing_odd_documents(spark):
    _definition("byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "a b", 0), (3, "a b", 0), (None, "c", 0)], "doc_id long, text string, piece int")
    packed = jobs.pack_stage(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.length) for r in packed) == [(0, 2), (1, 1), (2, 1), (3, 3), (3, 3)]
    assert len({r.sequence_id for r in packed}) == 1 and len({r.offset for r in packed}) == 5


def test_shards_hold_near_equal_bytes(spark, folder, texts):
    rows = jobs.document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shards = defaultdict(list)
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in shards[s]) for s in range(16)]
    assert max(sizes) <= max(1.05 * sum(sizes) / 16, max(r.size for r in rows))
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in shards.values())


def test_rebalancing_moves_few_slots():
    sizes = {s: 1 + s % 7 for s in range(256)}
    first = sharding.assign_slots(sizes, 4, slots=256)
    assert sharding.rebalance(first, sizes, 4) == first
    grown = sharding.rebalance(first, sizes, 5)
    load = [sum(sizes[s] for s in grown if grown[s] == k) for k in range(5)]
    assert max(load) <= 1.03 * sum(load) / 5
    moved = [s for s in grown if grown[s] != first[s]]
    assert all(grown[s] == 4 for s in moved) and len(moved) < 80
    fewer = sharding.rebalance(first, sizes, 3)
    assert set(fewer.values()) == {0, 1, 2}
