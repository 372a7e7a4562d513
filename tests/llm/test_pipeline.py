"""The stages of the corpus pipeline on small made-up documents, each read from files as in a run."""

from __future__ import annotations

import pytest

import corpus_pipeline
from linkrank.session import job_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, place string, secrets string"


@pytest.fixture(scope="module")
def written(spark):
    def write(rows):
        folder = job_folder(spark, "t-stage")
        spark.createDataFrame([(i, t, "en", s, len(t or ""), "p", "s") for i, t, s in rows], DOCS).coalesce(2).write.parquet(folder)
        return spark.read.parquet(folder)

    return write


def test_one_row_of_each_group_stays(spark, written):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(4, text, "a"), (4, text, "b"), (3, text + " more", "a"), (None, text, "a"), (4, "other words", "a"), (9, None, "a"),
            (9, None, "a"), (8, "", None)]
    docs = written(rows)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(3, text + " more"), (4, "other words"), (8, ""), (9, ""), (9, "")]
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0
