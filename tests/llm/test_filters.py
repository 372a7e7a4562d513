"""How filters interact, against plain SQL."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from linkrank.llm import filters

DOCS = "doc_id bigint, text string, source string, part string, failed string"


def expected(docs, labels):
    con = duckdb.connect()
    text, ids = pa.string(), pa.int64()
    con.register("documents", pa.table({"doc_id": pa.array([d[0] for d in docs], ids), "text": pa.array([d[1] for d in docs], text),
                                        "source": pa.array([d[2] for d in docs], text)}))
    con.register("labels", pa.table({c: pa.array([r[k] for r in labels], ids) for k, c in enumerate(("doc_id", "quality", "toxic"))}))
    return sorted(con.sql(filters.FILTER_INTERACTIONS_SQL).fetchall())


def test_interactions_equal_plain_sql(spark):
    long = " ".join(f"w{k}" for k in range(250))
    texts = [long, long, "short", "short", None, "", "A B #", " \t", "same " * 300, long.upper(), long + " 5%", "SAME " * 300, "é " * 199]
    docs = [(i, t, ("web", None, "", "news")[i % 4]) for i, t in enumerate(texts)]
    # Repeated rows, a repeated id and missing ids.
    docs += [docs[0], docs[1], (2, long, "web"), (None, "short", "web"), (None, long, None)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(9)] + [(0, 1, 1), (1, None, 1), (None, 1, 1), (99, 1, 1)]
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(3)
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    found = filters.interactions(filters.cells(filters.failures(frame), known), "ABCDE")
    assert sorted(map(tuple, found.collect())) == expected(docs, labels)
    assert filters.interactions(filters.cells(filters.failures(frame.limit(0)), known), "ABCDE").count() == 0


def test_the_number_of_filters_is_limited(spark):
    with pytest.raises(ValueError):
        filters.interactions(spark.createDataFrame([], "part string, failed string, docs bigint, good bigint, toxic bigint"), "ABCDEFG")


def test_all_documents_are_counted(spark, tiny_tables):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tiny_tables}/{name}.parquet')")
    found = filters.filter_interactions(spark, tiny_tables)
    assert found.columns == con.sql(filters.FILTER_INTERACTIONS_SQL).columns
    assert sorted(map(tuple, found.collect())) == sorted(con.sql(filters.FILTER_INTERACTIONS_SQL).fetchall())
