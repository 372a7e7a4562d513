"""Approximate reports over the dump's link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import sketches
from linkrank.operators.extract import records
from linkrank.operators.order import top_ranked
from linkrank.operators.rank import dump_page_ranks
from linkrank.sources.tables import dump_lines


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(dump_lines(spark, tables_dir))


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct link targets and pages (HyperLogLog++, 1% error)."""
    return sketches.approx_distinct_targets(_records(spark, tables_dir))


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of page in-degree."""
    return sketches.approx_in_degree_quantiles(_records(spark, tables_dir))


def approx_hot_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets with at least 0.1% of all links, from mergeable counters."""
    return sketches.approx_hot_targets(_records(spark, tables_dir))


def approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred best pages, from a top-k merge instead of a full sort.

    The ranks are the ten-round ranks; only the ordering step is cut down to
    per-task top-k lists, so the result is within any error bound.
    """
    ranked = dump_page_ranks(dump_lines(spark, tables_dir))
    return top_ranked(ranked, 100).select("title", "rank")
