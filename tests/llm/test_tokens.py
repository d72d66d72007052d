"""Tokenization, token shards, SentencePiece and packing against the libraries themselves."""

import tempfile
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from rowtide.llm import packing, sentencepieces, token_store
from rowtide.llm.tables import prepare
from rowtide.llm.token_table import TokenTable, read_definition
from rowtide.llm.wavelet import WaveletMatrix, from_bytes, to_bytes
from tests.llm.builders import DOCS, ODD_TEXTS, docs, tokenizer

TEXT = st.text(alphabet=st.sampled_from(list("ab A'sé.,1\n\t\x01  ▁ ́<|>!世")), max_size=60)


def _expected(name, text):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    return plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_whole_text_ids(name):
    table = TokenTable(read_definition(tokenizer(name)))
    for text in [t or "" for t in ODD_TEXTS] * 2:
        assert np.frombuffer(table.encode(text), "<u4").tolist() == _expected(name, text)

    @settings(max_examples=300, deadline=None)
    @given(TEXT)
    def check(text):
        assert np.frombuffer(table.encode(text), "<u4").tolist() == table.plain.encode(text, add_special_tokens=False).ids

    check()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_stay_equal_while_pieces_are_forgotten(name, monkeypatch):
    monkeypatch.setattr("rowtide.llm.token_table.TABLE_PIECES", 6)
    table = TokenTable(read_definition(tokenizer(name)))

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(alphabet="abTÉéßİıŒñǅʼªºａ", min_size=1, max_size=6), max_size=12).map(" ".join))
    def check(text):
        assert np.frombuffer(table.encode(text), "<u4").tolist() == table.plain.encode(text, add_special_tokens=False).ids

    check()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_of_a_batch_share_the_work_and_keep_their_own_ids(name, monkeypatch):
    table = TokenTable(read_definition(tokenizer(name)))
    white = st.text(alphabet=" \n\t\r\x1c\x85\xa0\u2003\u2019aé.,'1İ世\u0307", max_size=12)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.none() | white, max_size=8))
    def check(texts):
        got = table.encode_all(pa.array(["left out", *texts], pa.string())[1:])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [table.plain.encode(t or "", add_special_tokens=False).ids for t in texts]

    check()
    learned = []
    learn = table.model.tokenize
    monkeypatch.setattr(table, "model", SimpleNamespace(tokenize=lambda word: learned.append(word) or learn(word)))
    table.encode_all(pa.array([f"so harbour{end}" for end in (",", ".", ";", "!", "\n\nso", "\tso", "-1")] * 3))
    assert len(learned) == len(set(learned)) <= 4


def test_sentencepiece_words_equal_whole_text():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        table = sentencepieces.WordTable(f.read())
    assert table.by_word

    @settings(max_examples=300, deadline=None)
    @given(TEXT)
    def check(text):
        ids = table.model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(table.encode(text), "<u4").tolist() == ids
        assert table.decode(table.encode(text)) == table.model.decode(ids)

    check()
    for text in ODD_TEXTS:
        check.hypothesis.inner_test(text or "")


def test_wavelet_matrix_access_rank_select():
    ids = np.random.default_rng(5).integers(0, 40, 3000).astype(np.uint32)
    matrix, about = from_bytes(to_bytes(WaveletMatrix.build(ids), {"end": np.array([3000])}))
    assert (matrix.ids() == ids).all() and about["end"].tolist() == [3000]
    assert [matrix.access(i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    for symbol in (0, 7, 39, 41, 5000):
        where = np.flatnonzero(ids == symbol).tolist()
        assert matrix.locate(symbol) == where
        assert matrix.rank(symbol) == len(where) and matrix.rank(symbol, 1234) == sum(w < 1234 for w in where)
    empty = WaveletMatrix.build(np.zeros(0, np.uint32))
    assert empty.ids().tolist() == [] and empty.rank(3) == 0


def test_token_shards_round_trip(spark):
    prepare(spark)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = docs(spark).unionByName(docs(spark, ["no key"]).withColumn("doc_id", F.lit(None).cast("long")))
    written = token_store.write_tokens(table, tokenizer("byte_bpe_50k.json"), folder, end_id=2, shard_tokens=900)
    got = sorted(token_store.read_tokens(written).collect(), key=lambda r: r.start)
    texts, start = ["no key", *ODD_TEXTS], 0
    assert [r.doc_id for r in got] == [None, *range(len(ODD_TEXTS))]
    for row, text in zip(got, texts, strict=True):
        ids = [*_expected("byte_bpe_50k.json", text or ""), 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.start == start
        start += len(ids)
    first = written.orderBy("task", "shard").first()
    matrix, about = token_store.open_shard(first.path)
    assert matrix.n == first.n_tokens == about["end"][-1]
    nothing = token_store.write_tokens(spark.createDataFrame([], DOCS), tokenizer("byte_bpe_50k.json"), folder, end_id=2)
    assert token_store.read_tokens(nothing).collect() == []


def test_sentencepiece_operator_keeps_every_row(spark):
    prepare(spark)
    coded = sentencepieces.encode_and_decode(docs(spark).withColumn("ids", F.lit(1)), tokenizer("piece_bpe_32k.model"))
    assert coded.columns == ["doc_id", "ids", "decoded"]
    got = {r.doc_id: r for r in coded.collect()}
    assert len(got) == len(ODD_TEXTS)
    assert got[0].decoded == "" and np.frombuffer(got[0].ids, "<u4").tolist() == [1, 2]
    assert got[11].decoded == ODD_TEXTS[11]


def test_packing_places_every_token_once(spark):
    prepare(spark)
    table = docs(spark).withColumn("offset", F.lit("clash"))
    pieces = packing.cut_pieces(table.unionByName(table), tokenizer("word_bpe_49k.json"), 64, end_id=0)
    packed = packing.pack_pieces(pieces, 64, block_pieces=40)
    rows = packed.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(ODD_TEXTS):
        ids = [*_expected("word_bpe_49k.json", text or ""), 0]
        want = sorted([(k // 64, k, tuple(ids[k : k + 64])) for k in range(0, len(ids), 64)] * 2)
        assert sorted((r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in by_doc[i]) == want
    for parts in by_sequence.values():
        place = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == place
            place += r.length
        assert place <= 64
    sequences = {r.sequence_id: r.ids for r in packing.fill_sequences(packed).collect()}
    for key, parts in by_sequence.items():
        assert zlib.crc32(sequences[key]) == zlib.crc32(b"".join(r.ids for r in sorted(parts, key=lambda r: r.offset)))
    empty = packing.cut_pieces(spark.createDataFrame([], DOCS), tokenizer("word_bpe_49k.json"), 64, end_id=0)
    assert packing.pack_pieces(empty, 64).collect() == []


def test_packed_documents_carry_their_tokens(spark):
    table = docs(spark).withColumn("doc_id", F.lit(5).cast("long"))
    packed = corpus_pipeline.pack_sequences(spark, table, "")
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    want = [[*_expected("word_bpe_49k.json", text or ""), 0] for text in ODD_TEXTS]
    pieces = [tuple(ids[k : k + 2048]) for ids in want for k in range(0, len(ids), 2048)]
    assert sorted(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in packed.collect()) == sorted(pieces)
    filled = packing.fill_sequences(packed).collect()
    assert sum(len(r.ids) // 4 for r in filled) == sum(map(len, want))
    assert max(len(r.ids) // 4 for r in filled) <= 2048


def test_packing_is_close_to_the_lower_bound():
    lengths = np.random.default_rng(3).integers(1, 2048, 3000)
    least = -(-int(lengths.sum()) // 2048)
    bins = packing.evolve(lengths, 2048, 0, [])
    fills = np.bincount(bins, weights=lengths)
    assert fills.max() <= 2048 and fills.min() > 0
    first = packing.first_packing(lengths, 2048, np.random.default_rng(0), 0.0)
    assert len(fills) <= first.max() + 1 <= least * 1.02
    child = packing.crossover(first, bins, lengths, 2048, np.random.default_rng(1))
    assert np.bincount(child, weights=lengths).max() <= 2048 and (child >= 0).all()
