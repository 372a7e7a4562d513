"""Jobs that profile the link graph of a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.wiki import title_of
from linkrank.operators import explain, profile, reach
from linkrank.operators.extract import records
from linkrank.sources.tables import dump_lines, saved_graph


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(dump_lines(spark, tables_dir))


def wanted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets without a page, with occurrences and linking pages."""
    return profile.wanted_pages(_records(spark, tables_dir))


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with no outgoing links, whose rank goes nowhere."""
    return profile.dangling_pages(_records(spark, tables_dir))


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages nothing links to; their rank stays at the base value."""
    return profile.orphan_pages(_records(spark, tables_dir))


def self_linking_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that link to themselves, and how often."""
    return profile.self_linking_pages(_records(spark, tables_dir))


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pages per out-degree."""
    return profile.out_degree_histogram(_records(spark, tables_dir))


def most_linked_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most linked targets, pages or not."""
    return profile.most_linked_targets(_records(spark, tables_dir), 100)


def near_miss_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that miss a page only by label, section, padding or letter case."""
    return profile.near_miss_links(_records(spark, tables_dir))


def unencodable_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that would corrupt the tagged state form."""
    return profile.unencodable_targets(_records(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, n_records, out_degree) per page."""
    return profile.out_degrees(_records(spark, tables_dir)).select(
        "title", F.col("n_records").cast("long"), "out_degree"
    )


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, in_links, in_sources) per page."""
    return profile.in_degrees(_records(spark, tables_dir))


def merge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated titles collapsed into one vertex with all their links."""
    return profile.merge_pages(_records(spark, tables_dir))


def repeated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, n_records, n_paths, n_distinct_lines) for titles on several lines.

    Distinct lines are compared by their SHA-256 digest, so the shuffle moves
    32 bytes per record instead of the whole line.
    """
    dump = dump_lines(spark, tables_dir)
    titled = dump.select(
        title_of("line").alias("title"), "file_path", F.sha2("line", 256).alias("digest")
    ).where(F.col("title").isNotNull())
    return (
        titled.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("file_path").alias("n_paths"),
            F.count_distinct("digest").alias("n_distinct_lines"),
        )
        .where(F.col("n_records") > 1)
    )


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rank around the most linked page: which pages are closely tied to it."""
    recs = _records(spark, tables_dir)
    return reach.related_pages(recs, reach.most_linked_page(recs))


def click_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks from the most linked page to every page; null where none lead."""
    recs = _records(spark, tables_dir)
    return reach.click_distances(recs, reach.most_linked_page(recs))


def page_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of pages that no link joins with the rest of the wiki."""
    return reach.page_islands(_records(spark, tables_dir))


def explain_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pages that give every saved page the most rank."""
    return explain.explain_ranks(saved_graph(spark, tables_dir))


def category_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, total rank and best page of every category."""
    return explain.category_ranks(saved_graph(spark, tables_dir))
