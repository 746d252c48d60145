"""Sharding, packing and token files against plain recomputation."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterkit.llm import packing, sharding, token_files
from rosterkit.llm.tokens import Encoder, tokenizer_file
from rosterkit.llm.wavelet import WaveletMatrix
from tests.llm.helpers import documents, rows, saved

TEXTS = [
    "", None, " ", "one two  three\n\nfour", "a <|endoftext|> b<|endoftext|>c <| d", "it's  Ünïcode é ,x", "<|endoftext|> plain", "a" * 3000,
    "word " * 5000, "same text", "same text", "tab\tand  no-break", "x.y,z! '' ''s",
]


def encoded(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=60, deadline=None)
@given(text=st.text("ab'sS .,\n\té×ß ́\u0085漢1<|", max_size=40))
def test_cached_parts_give_the_tokenizers_ids(name, text):
    import pyarrow as pa

    encoder = Encoder(tokenizer_file(name), 0)
    ids, offsets = encoder.encode(pa.array([text, None, text]))
    want = encoded(name, [text])[0]
    assert ids.tolist() == [*want, 0, *want]
    assert offsets.tolist() == [0, len(want), len(want) + 1, 2 * len(want) + 1]


def test_token_files_hold_every_document(spark, scratch):
    docs = documents(spark, TEXTS, extra=["ids", "first_id"]).repartition(3)
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_file("byte_bpe_50k.json"))
    want = encoded("byte_bpe_50k.json", TEXTS)
    assert [r[1] for r in rows(token_files.read_ids(spark, f"{scratch}/ids"))] == want
    start, expected = 0, []
    for i, ids in enumerate(want):
        expected.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert rows(token_files.read_digests(spark, f"{scratch}/ids")) == expected
    counted = sum(r["n"] for r in token_files.count_token(spark, f"{scratch}/ids", 0).collect())
    assert counted == sum(ids.count(0) for ids in want)


def test_empty_tables(spark, scratch):
    folder = saved(spark, scratch, documents=documents(spark, []))
    for query in (token_files.document_tokens, packing.packed_documents, sharding.document_shards):
        assert query(spark, folder).count() == 0


@settings(max_examples=30, deadline=None)
@given(ids=st.lists(st.integers(0, 70), max_size=1500), bits=st.sampled_from([7, 17]))
def test_wavelet_matrix_answers_like_the_list(ids, bits):
    matrix = WaveletMatrix.build(np.array(ids, np.uint32), bits)
    assert matrix.ids().tolist() == ids
    for k in range(0, len(ids), 97):
        assert matrix.access(k) == ids[k]
        before = ids[:k].count(ids[k])
        assert matrix.rank(ids[k], k) == before
        assert matrix.select(ids[k], before) == k


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300), max_size=20))
def test_best_fit_fills_without_overlap(counts):
    used = defaultdict(list)
    for length, first, last, sequence, offset in packing.best_fit(counts, 64):
        for k in range(last - first + 1):
            used[sequence + k].append((offset, length))
    assert Counter(n for parts in used.values() for _, n in parts) == Counter(counts)
    for parts in used.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    # At most one sequence is half empty, so twice the least number is never passed.
    total = sum(n * c for n, c in counts.items())
    assert len(used) <= max(1, 2 * -(-total // 64))


def test_packed_pieces_and_sequences_agree(spark):
    docs, path = documents(spark, TEXTS, extra=["piece"]), tokenizer_file("word_bpe_49k.json")
    want = encoded("word_bpe_49k.json", TEXTS)
    pieces = packing.pack(packing.token_pieces(docs, path, 2048)).collect()
    sequences = {r["sequence_id"]: r for r in packing.packed_sequences(docs, path).collect()}
    assert Counter(r["doc_id"] for r in pieces) == {i: -(-len(w) // 2048) for i, w in enumerate(want)}
    for r in pieces:
        ids = want[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (r["start"], r["ids_crc32"]) == (2048 * r["piece"], crc(ids))
        assert len(ids) == r["length"]
    assert sum(len(r["input_ids"]) for r in sequences.values()) == sum(map(len, want))
    assert all(len(r["input_ids"]) <= 2048 for r in sequences.values())


def plain_jump(key, shards):
    """The published loop of jump consistent hashing."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_jump_hash_matches_the_loop_and_moves_little():
    keys = np.arange(-500, 20000)
    mixed = sharding.mixed(keys.view(np.uint64)).tolist()
    got = sharding.jump(keys, 16)
    assert got[:800].tolist() == [plain_jump(k, 16) for k in mixed[:800]]
    grown = sharding.jump(keys, 17)
    assert set(grown[grown != got]) == {16}
    assert 0.04 < (grown != got).mean() < 0.08
    assert np.bincount(got).min() > 0.9 * len(keys) / 16


def test_slots_have_no_gaps(spark, data_root, monkeypatch):
    monkeypatch.setattr("rosterkit.llm.tables.NUMBERED_ROWS", 50)
    found = sharding.document_shards(spark, f"{data_root}/odd").collect()
    by = defaultdict(list)
    for r in found:
        by[r["shard"]].append(r["slot"])
    assert len(found) == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
