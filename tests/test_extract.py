"""Title and link extraction rules, from hand-written dump lines."""

from __future__ import annotations

from conftest import dump_frame

from linkrank.functions.wiki import links_of
from linkrank.operators.extract import extract_links, records, untitled_lines

# Each case: input line, expected title (None: not a record), expected links.
# The lines are made up for the test, some deliberately malformed.
CASES = [
    ("<title>A</title>[[B]] [[B]] [[A]]", "A", ["B", "B", "A"]),
    ("<title>A</title>[[ B ]] [[\tC\t]] [[]] [[  ]]", "A", ["B", "C"]),
    ("<title>A</title>[[B|label]] [[B#s]] [[b]] [[Category:X]]", "A",
     ["B|label", "B#s", "b", "Category:X"]),
    ("<title>A</title>[[File:x|see [[B]] too]] [[C]]", "A", ["File:x|see [[B", "C"]),
    ("<title>A</title>[[[B]]]", "A", ["[B"]),
    ("<title>A</title><comment>[[B]]</comment><text>[[C]]</text>", "A", ["B", "C"]),
    ("<title> A </title>[[B]]", " A ", ["B"]),
    ("<title>A</title><title>Z</title>", "A", []),
    ("<title></title><title>Z</title>", "</title><title>Z", []),
    ("<title>A&amp;B</title>[[A&B]] [[open", "A&amp;B", ["A&B"]),
    ("<title>A</title>[[ B]] [[é]]", "A", [" B", "é"]),
    ("<title></title>[[B]]", None, None),
    ("<TITLE>A</TITLE>[[B]]", None, None),
    ("[[B]]", None, None),
]


def test_records_follow_the_extraction_rules(spark):
    frame = dump_frame(spark, [c[0] for c in CASES])
    got = [(r.title, list(r.links)) for r in records(frame, "line_offset")
           .orderBy("line_offset").collect()]
    want = [(t, links) for _, t, links in CASES if t is not None]
    assert got == want


def test_raw_links_keep_blanks_and_padding(spark):
    frame = dump_frame(spark, ["<title>A</title>[[ B ]] [[]] [[x"])
    row = extract_links(frame).first()
    assert list(row.raw_links) == [" B ", ""]


def test_untitled_lines_count_lost_links(spark):
    frame = dump_frame(spark, ["", " ", "<TITLE>A</TITLE>[[B]] [[ ]] [[C]]", "<title>A</title>"])
    got = sorted((r.line, r.lost_links) for r in untitled_lines(frame).collect())
    assert got == [(" ", 0), ("<TITLE>A</TITLE>[[B]] [[ ]] [[C]]", 2)]


def test_an_unclosed_link_before_many_spaces_is_parsed_in_linear_time(spark):
    line = "<title>A</title>[[ B ]] [[" + " " * 100_000 + "x"
    frame = spark.createDataFrame([(line,)], "line string")
    assert list(frame.select(links_of("line").alias("links")).first().links) == ["B"]
