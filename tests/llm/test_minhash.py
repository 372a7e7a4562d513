"""b-bit minimum hashes: estimates, and groups of made-up near copies against brute force."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from near_texts import components_by_force, near_texts

from linkrank.llm import jaccard, minhash
from linkrank.llm.words import mix

DOCS = "doc_id bigint, text string, kept string, bands int"


@pytest.mark.parametrize("few_sets", [2, 32])
def test_groups_equal_brute_force(spark, monkeypatch, few_sets):
    monkeypatch.setattr(minhash, "FEW_SETS", few_sets)
    texts = near_texts(3)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS).repartition(3)
    found = sorted(map(tuple, minhash.near_copies(docs).collect()))
    assert found == [(*row, row[0] == row[2]) for row in components_by_force(texts, Fraction(4, 5), 4)]


def test_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(40))
    rows = [(5, long), (5, long), (7, long + " x"), (None, long + " y"), (None, None), (8, None), (9, "")]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], DOCS)
    found = sorted((str(r.doc_id), r.component_id, r.kept) for r in minhash.near_copies(docs).collect() if r.n_shingles)
    assert found == [("5", 5, True), ("5", 5, True), ("7", 5, False), ("None", 5, False)]
    assert minhash.near_copies(docs).where("n_shingles = 0 and kept").count() == 3
    assert minhash.near_copies(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        minhash.near_copies(docs, similarity=Fraction(1, 3))


def test_estimates_are_near_the_true_similarity(spark):
    rows, wanted = [], []
    for k in range(60):
        shared = 400 * (k % 10 + 1) // 10
        a = mix(np.arange(1, 401) + 10_000 * k)
        b = np.concatenate([a[:shared], mix(np.arange(400 - shared) + 10_000 * k + 5_000)])
        least = minhash.minima(np.concatenate([a, b]), np.array([0, 400]))
        x, y = minhash.packed_bits(least).view(np.int64).tolist()
        rows.append((k, x, y))
        wanted.append(shared / (800 - shared))
    frame = spark.createDataFrame(rows, "k int, x array<bigint>, y array<bigint>")
    found = [r.s for r in frame.select("k", minhash.estimated("x", "y").alias("s")).orderBy("k").collect()]
    assert abs(np.mean(np.array(found) - wanted)) < 0.03 and np.abs(np.array(found) - wanted).max() < 0.3
    assert all(f == 1 for f, w in zip(found, wanted) if w == 1)
