"""Token ids, packed sequences and binary token files."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkrank.llm import binary, packing, rans, tokens
from linkrank.llm.combinations import plan_windows
from linkrank.llm.tokens import WordEncoder, tokenizer_source
from linkrank.session import job_folder

TEXTS = [None, "", " \n", "A b, c. d", "x<|endoftext|>y", "á b́ İ 12%", "word " * 3000, "a, b.", "A b, c. d"]


@pytest.fixture(scope="module")
def source():
    return tokenizer_source()


@pytest.fixture(scope="module")
def wanted(source):
    tokenizer = Tokenizer.from_str(source)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(3)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_word_by_word_ids_are_the_tokenizers_own(source, wanted):
    ids, counts = WordEncoder(source).encode(pa.array(TEXTS, pa.string()))
    assert [list(part) for part in np.split(ids, np.cumsum(counts)[:-1])] == wanted


def test_random_texts_get_the_tokenizers_own_ids(source, monkeypatch):
    monkeypatch.setattr(tokens, "WINDOW_BYTES", 50)
    rng = random.Random(7)
    signs = ["a", "B", "s", "ll", "'s", "'", ",", ".", "(", "<|", "|>", "<|endoftext|>", "7", "é", "e\u0301", "\u0301", "İ", "ß", "Σ",
             "中文", "–", "_", "#", " ", " ", "\n", "\t", "\u00a0", "\u2028", "word", "THE"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(1500)]
    tokenizer = Tokenizer.from_str(source)
    # A small memory is forgotten many times.
    words = WordEncoder(source, memory_pieces=600, memory_ids=900)
    for at in range(0, len(texts), 100):
        part = texts[at: at + 100]
        ids, counts = words.encode(pa.array(part))
        wanted = [tokenizer.encode(t, add_special_tokens=False).ids for t in part]
        assert [list(p) for p in np.split(ids, np.cumsum(counts)[:-1])] == wanted


def test_coded_blocks_decode_from_every_checkpoint():
    rng = np.random.default_rng(0)
    for n in (0, 1, 9, 500):
        ids = rng.geometric(0.1, n).astype(np.uint32)
        table = rans.Table.of_counts(np.bincount(ids, minlength=200))
        coded = rans.encode(ids, table, lanes=8, every=4)
        assert (rans.decode(coded, table) == ids).all()
        for k in range(len(coded.states)):
            assert (rans.decode(coded, table, first=k, last=k + 1) == ids[k * 32:(k + 1) * 32]).all()


def test_token_files_hold_every_document_in_order(spark, docs, source, wanted):
    folder = job_folder(spark, "t-tokens")
    binary.write_token_files(docs, folder, source, end_id=2, file_tokens=2000, block_tokens=50)
    start = 0
    for row, ids in zip(binary.read_token_files(spark, folder).orderBy("doc_id").collect(), wanted):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) + 1, checksum([*ids, 2]))
        start += len(ids) + 1


def test_a_damaged_token_file_is_refused():
    table = rans.Table.of_counts(np.ones(4))
    data = binary.pack_block([1], [0], [np.array([1, 2, 3], np.uint32)], 0, table) + b"\n"
    with pytest.raises(ValueError):
        list(binary.read_blocks(data, table))


def test_empty_tables(spark, docs, source):
    folder = job_folder(spark, "t-no-tokens")
    binary.write_token_files(docs.limit(0), folder, source)
    assert binary.read_token_files(spark, folder).count() == 0
    assert packing.pack_documents(docs.limit(0), source).count() == 0


def test_pieces_cover_every_token_once_without_gaps(docs, source, wanted):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, source, window=64).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, ids in zip(range(0, 3 * len(wanted), 3), wanted):
        ids, at = [*ids, 1], 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == checksum(ids[at: at + row.length])
            at += row.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 64


def test_sequences_follow_the_order_of_the_stored_rows(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(10**9), "word " * rng.randrange(300, 5000)) for _ in range(300)]
    folder = job_folder(spark, "t-ordered")
    spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(4).write.parquet(folder)
    place = {doc_id: k for k, (doc_id, _) in enumerate(rows)}
    found = corpus_pipeline.pack_sequences(spark, spark.read.parquet(folder), "").collect()
    tokens, mean = defaultdict(int), defaultdict(int)
    for row in found:
        tokens[row.doc_id] += row.length
        mean[row.sequence_id] += row.length * place[row.doc_id]
    assert tokens == {row.doc_id: row.doc_tokens for row in found} and tokens.keys() == place.keys()
    length = defaultdict(int)
    for row in found:
        length[row.sequence_id] += row.length
    means = [mean[k] / length[k] for k in range(len(length))]
    assert means == sorted(means)
    assert np.mean([abs(place[r.doc_id] - means[r.sequence_id]) for r in found]) < 30


def test_the_plan_uses_every_piece_and_pads_little():
    rng = np.random.default_rng(0)
    counts = np.bincount(rng.integers(1, 120, 5000), minlength=129)
    plan, used = plan_windows(counts, 128), np.zeros(129, int)
    for repeats, parts in plan:
        assert sum(length * times for length, times in parts) <= 128
        for length, times in parts:
            used[length] += repeats * times
    assert (used == counts).all() and packing.padding(plan, 128) < 0.02
