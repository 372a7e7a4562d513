"""From dump lines to records, edges and line counts.

A dump holds one page per line.  A line with a ``<title>`` is a *record*: its
title and the ordered list of its cleaned link targets.  Lines without a title
still count towards N, the number of non-empty lines that seeds every rank,
but their links are lost.  Repeated titles stay separate records here; the
ranking merges them into one vertex after its first round.

All functions are DataFrame-to-DataFrame and stay inside Spark's built-in
expressions, so parsing runs as one code-generated projection per scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.wiki import base_name, clean_link_list, links_of, raw_links, title_of


def _line():
    # A missing line is treated as an empty one.
    return F.coalesce(F.col("line"), F.lit(""))


def lines_with_file_name(dump: DataFrame) -> DataFrame:
    """(file_name, line): every dump row tagged with the base name of its file.

    Accepts dump rows with a full ``file_path`` or lines already tagged with
    a ``file_name`` (as ``linkrank.sources.dump.read_dump`` gives).
    """
    name = base_name("file_path") if "file_path" in dump.columns else F.col("file_name")
    return dump.select(name.alias("file_name"), _line().alias("line"))


def parsed_lines(dump: DataFrame) -> DataFrame:
    """(file_name, title, links) for every non-empty line, parsed once.

    Untitled lines keep a row (null title, no links): they count towards N.
    """
    title = title_of(_line())
    return lines_with_file_name(dump).where(_line() != "").select(
        "file_name",
        title.alias("title"),
        F.when(title.isNull(), F.array().cast("array<string>")).otherwise(links_of(_line()))
        .alias("links"),
    )


def non_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop zero-length lines; lines of white space stay."""
    return lines.where(_line() != "")


def extract_titles(lines: DataFrame) -> DataFrame:
    """Add the title of each line and drop the lines that have none."""
    return lines.withColumn("title", title_of(_line())).where(F.col("title").isNotNull())


def extract_links(lines: DataFrame) -> DataFrame:
    """Titled lines with the raw body of every [[...]] link, before any cleaning."""
    return extract_titles(lines).withColumn("raw_links", raw_links(_line()))


def clean_links(raw: DataFrame) -> DataFrame:
    """Records with raw link bodies (title, raw_links) to (title, links):
    every body trimmed of U+0000-U+0020 and blank ones dropped."""
    return raw.withColumn("links", clean_link_list("raw_links")).drop("raw_links")


def records(lines: DataFrame, *keep: str) -> DataFrame:
    """(title, links) per titled line, links trimmed and without blanks.

    ``keep`` names input columns to carry along, such as the file path.
    """
    return (
        lines.select(*keep, title_of(_line()).alias("title"), links_of(_line()).alias("links"))
        .where(F.col("title").isNotNull())
    )


def link_occurrences(recs: DataFrame) -> DataFrame:
    """(src, record_degree, dst): one row per link occurrence of each record."""
    # A plain explode makes Spark filter on the links' number first, which parses the line twice.
    return recs.select(
        F.col("title").alias("src"),
        F.size("links").alias("record_degree"),
        F.explode_outer("links").alias("dst"),
    ).where(F.col("dst").isNotNull())


def link_edges(recs: DataFrame) -> DataFrame:
    """(src, dst, record_degree): the records exploded into link occurrences."""
    return link_occurrences(recs).select("src", "dst", "record_degree")


def untitled_lines(dump: DataFrame) -> DataFrame:
    """Non-empty lines without a title, with the number of links they lose."""
    return (
        dump.where(_line() != "")
        .where(title_of(_line()).isNull())
        .select(
            "file_path",
            "line_offset",
            "line",
            F.size(links_of(_line())).cast("int").alias("lost_links"),
        )
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """(file_name, n_lines): non-empty lines per file base name.

    Files with the same base name under different folders count as one.  The
    count is a partial aggregate per task, so one huge file costs no skew.
    """
    return (
        non_empty_lines(lines)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def corpus_size(lines: DataFrame) -> DataFrame:
    """One row: N over all files, and N under the first-file rule.

    The first-file rule counts only the lines of the smallest base name in
    binary order, which is what a single-reducer count file gives.
    """
    counts = line_counts(lines)
    return counts.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.min_by("n_lines", "file_name"), F.lit(0)).cast("long").alias("n_first_file"),
    )
