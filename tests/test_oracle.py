"""Queries against their reference SQL, run by DuckDB over the same tables.

Each query runs over the sf0.01 tables and over the small odd tables (nulls,
repeated rows and keys).  Ordered results are compared as multisets, and their
order is checked on the Spark side, so ranks equal up to the last bit may tie
either way between the engines.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from linkrank.plans import  graph, ranking
from linkrank.plans.oracle import oracle_queries

TABLES = ["dump_lines", "page_edits", "rank_state", "saved_graph"]

QUERIES = {
    "top_ranked_pages": ranking.top_ranked_pages,
    "rank_dump": ranking.rank_dump,
    "rank_dump_first_file": ranking.rank_dump_first_file,
    "rank_with_damping": ranking.rank_with_damping,
    "rank_trajectory": ranking.rank_trajectory,
    "top_pages_by_namespace": ranking.top_pages_by_namespace,
    "wanted_pages": graph.wanted_pages,
    "dangling_pages": graph.dangling_pages,
    "orphan_pages": graph.orphan_pages,
    "self_linking_pages": graph.self_linking_pages,
    "out_degree_histogram": graph.out_degree_histogram,
    "out_degrees": graph.out_degrees,
    "in_degrees": graph.in_degrees,
    "most_linked_targets": graph.most_linked_targets,
    "unencodable_targets": graph.unencodable_targets,
    "merge_pages": graph.merge_pages,
    "repeated_titles": graph.repeated_titles,
    "near_miss_links": graph.near_miss_links,
    "explain_ranks": graph.explain_ranks,
    "category_ranks": graph.category_ranks,
}
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_dir):
    connections = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = os.path.join(data_dir, folder, name + ".parquet")
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        connections[folder] = con
    return connections


def assert_ranked_order(rows):
    """Rank descending; equal ranks by title ascending."""
    for before, after in zip(rows, rows[1:]):
        assert before.rank >= after.rank
        if before.rank == after.rank:
            assert before.title <= after.title


def test_every_reference_has_a_query():
    assert set(oracle_queries()) <= set(QUERIES)
