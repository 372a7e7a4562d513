"""Why pages rank where they do: their largest givers of rank, and rank by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.wiki import trim_link

CATEGORY_PREFIX = "Category:"


def explain_ranks(graph: DataFrame, k: int = 10) -> DataFrame:
    """(title, position, source, share): the k pages that give each page the most rank.

    Shares are ordered after rounding to 9 decimals, ties by source title, so that
    the order does not hang on the last bits.  ``row_number() <= k`` lets Spark cut
    the givers of a hub page to k per task before the shuffle.
    """
    given = (
        graph.select("title", "rank", F.size("links").alias("n_links"), F.explode("links").alias("target"))
        .groupBy(F.col("title").alias("source"), "target", "rank", "n_links")
        .agg(F.count(F.lit(1)).alias("times"))
        .select("source", "target", (F.col("rank") * F.col("times") / F.col("n_links")).alias("share"))
    )
    order = Window.partitionBy("target").orderBy(F.round("share", 9).desc(), "source")
    best = given.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return best.join(graph.select(F.col("title").alias("target")), "target").select(
        F.col("target").alias("title"), "position", "source", "share"
    )


def category_ranks(graph: DataFrame) -> DataFrame:
    """(category, n_pages, total_rank, top_title, top_rank) per category that pages link to.

    A category link counts without its label or section, once per page.
    """
    named = F.filter("links", lambda x: x.startswith(CATEGORY_PREFIX))
    cut = F.transform(named, lambda x: trim_link(F.regexp_extract(x, r"^([^|#]*)", 1)))
    pages = graph.select("title", "rank", F.explode(F.array_distinct(cut)).alias("category"))
    return pages.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("rank").alias("total_rank"),
        F.min_by("title", F.struct(-F.col("rank"), F.col("title"))).alias("top_title"),
        F.max("rank").alias("top_rank"),
    )
