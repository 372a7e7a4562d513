"""The graph operators one by one: storage formats, seeding, shares and rounds."""

from __future__ import annotations

import re

import pytest
from conftest import dump_frame

from linkrank.operators.extract import clean_links, extract_links
from linkrank.operators.joining import one_page_per_line
from linkrank.operators.rank import fixed_plan, init_ranks
from linkrank.plans.pipeline import link_graph

GRAPH_SCHEMA = "title string, rank double, links array<string>"
F3 = [("A", 0.25, ["B", "B", "A", "Missing"]), ("B", 0.25, ["C", "A|label"]),
      ("C", 0.25, []), ("D", 0.25, None)]


def test_link_graph_seeds_every_record(spark):
    lines = ["<title>A</title>[[ B ]]", "", "[[A]]", "<title>A</title>", "<title>B</title>[[]]"]
    got = sorted((r.title, r.rank, list(r.links)) for r in
                 link_graph(dump_frame(spark, lines)).collect())
    assert got == [("A", 0.25, []), ("A", 0.25, ["B"]), ("B", 0.25, [])]
    assert init_ranks(dump_frame(spark, [""]).selectExpr("line AS title", "array() AS links"),
                      0).first().rank == 0.0


def test_clean_links_operator(spark):
    raw = extract_links(dump_frame(spark, ["<title>A</title>[[ B ]] [[]] [[\tC]]"]))
    assert [list(r.links) for r in clean_links(raw.select("title", "raw_links")).collect()] == [
        ["B", "C"]]


def test_rank_loop_partitions_grow_with_the_edges(spark):
    from linkrank.operators.rank import _partitions

    frame = spark.range(1)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert _partitions(frame, None, 1000) == configured
    assert _partitions(frame, None, 10**10) == 2683  # 10^10 edges of 36 bytes in 128 MiB parts
    assert _partitions(frame, 5, 10**10) == 5


def test_pages_are_joined_after_one_shuffle_of_the_lines(spark):
    dump = dump_frame(spark, ["a<page>b", "c", "d</page><page>e</page>", "<page>f"])
    dump = dump.union(dump)
    pages = one_page_per_line(dump, stretch_bytes=2)
    assert sorted(map(tuple, pages.collect())) == [
        ("dumps/a.xml", 0, "<page>b c d</page>"), ("dumps/a.xml", 2, "<page>e</page>")]
    with fixed_plan(spark):
        plan = one_page_per_line(dump)._jdf.queryExecution().executedPlan().toString()
    # Copies are dropped where the lines of a stretch are, not in a shuffle of their own.
    moves = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert moves and not [keys for keys in moves if "line_offset" in keys]
    # Every step starts from that shuffle, so both halves of the dump are read once.
    assert plan.count("Scan ") == 2


def test_pages_with_null_texts_places_and_files(spark):
    rows = [(None, 0, "<page>a"), (None, 1, None), (None, 2, "b</page>"), ("f", None, "<page>c</page>"),
            ("f", 3, "<page>d"), ("f", 9, "</page> <page>e"), ("g", 0, "<page>open"), ("g", 5, ""), ("g", 6, None)]
    dump = spark.createDataFrame(rows, "file_path string, line_offset bigint, line string")
    for stretch in (2, 1000):
        pages = one_page_per_line(dump.union(dump), stretch).collect()
        assert sorted(map(tuple, pages), key=repr) == [
            ("f", 3, "<page>d </page>"), ("f", None, "<page>c</page>"), (None, 0, "<page>a b</page>")]
