"""Web archives and nearest vectors."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from linkrank.llm import archives, neighbours
from linkrank.session import job_folder


def test_archives_round_trip_in_small_chunks(spark):
    # Made-up pages, with line ends and record marks inside the payload.
    pages = [(1, "http://a/ b", "é" * 50), (2, None, None), (3, "u", "WARC/1.1\r\n\r\nx\r\n\r\n"), (4, "v", "é" * 50),
             (5, "w", "")]
    folder = job_folder(spark, "t-archives")
    archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder, segment_chars=7)
    chunks = archives.read_archives(spark, folder, chunk_bytes=5).orderBy("record_id", "chunk").collect()
    last = {c.record_id: c for c in chunks if c["last"]}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = last[archives.RECORD_ID % page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        holder = {1: 4, 2: 5}.get(page_id)
        assert (row.record_type, row.refers_to) == (
            ("revisit", archives.RECORD_ID % holder) if holder else ("response", None))
        if not holder:
            assert b"".join(bytes(c.data) for c in chunks if c.record_id == row.record_id) == payload


def test_pages_without_an_id_stay_apart_from_others(spark):
    # Made-up pages: a missing id beside a real -1, alone and with equal payloads.
    pages = [(None, "u", "same"), (-1, "v", "same"), (None, "w", "alone")]
    folder = job_folder(spark, "t-pages")
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archives.page_archives(spark, folder).collect()}
    assert found == {(None, 4, "revisit", -1), (-1, 4, "response", None), (None, 5, "response", None)}


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 6)) * rng.choice([0.1, 1, 5], (400, 1))
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    found = neighbours.nearest_by_product(frame, F.col("vec_id") % 50 == 0, 5, pivots=8).orderBy("query_id", "rank").collect()
    wanted = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        wanted += [(q, k + 1, i, scores[i]) for k, i in enumerate(order)]
    assert [tuple(r) for r in found] == wanted
    assert neighbours.nearest_by_product(frame.limit(0), F.col("vec_id") > 0, 5).count() == 0


def test_repeated_query_ids_have_all_their_neighbours(spark):
    rows = [(0, [1.0, float(k % 2)]) for k in range(12)] + [(k, [0.5, 0.01 * k]) for k in range(1, 30)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_by_product(frame, F.col("vec_id") == 0, 10, pivots=4).orderBy("rank").collect()
    # The smallest of the vectors with the query's id asks.
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(k, k, 1024 * 512) for k in range(1, 11)]
