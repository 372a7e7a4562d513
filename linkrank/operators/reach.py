"""How pages hang together: closeness to one page, click distances and islands.

All three work on the prepared link graph of ``linkrank.operators.rank``, whose edges
join pages by exact title and stay in place while small per-page tables move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import components
from linkrank.operators.profile import value_table
from linkrank.operators.rank import (
    DEFAULT_DAMPING,
    DEFAULT_ROUNDS,
    RankGraph,
    base_rank,
    checkpointed,
    fixed_plan,
)


def most_linked_page(recs: DataFrame) -> str | None:
    """The page that most link occurrences point at, ties to the smallest title; None without pages."""
    best = (
        value_table(recs).where(F.col("n_records") > 0)
        .orderBy(F.col("in_links").desc(), "value").select("value").first()
    )
    return best and best["value"]


def related_pages(recs: DataFrame, start: str | None, rounds: int = DEFAULT_ROUNDS,
                  damping: float = DEFAULT_DAMPING) -> DataFrame:
    """(title, rank) of the pages tied to ``start``: link rank whose restarts all go back to it.

    ``start`` begins with rank 1 and all others with 0; pages still at 0 after the last
    round are left out.  A start that is no page gives no rows.
    """
    graph = RankGraph.from_records(recs)
    at_start = F.col("title").eqNullSafe(F.lit(start))
    first = graph.vertices.where(at_start).select("id").first()
    ranks = graph.vertices.select("id", at_start.cast("double").alias("rank"))
    if first is not None:
        restart = F.when(F.col("id") == first["id"], base_rank(damping)).otherwise(0.0)
        with fixed_plan(recs.sparkSession):
            for _ in range(rounds):
                ranks = checkpointed(graph.step(ranks, damping, restart))
    graph.release()
    return graph.titled(ranks.where(F.col("rank") > 0))


def click_distances(recs: DataFrame, start: str | None) -> DataFrame:
    """(title, clicks): the fewest links to follow from ``start`` to each page, null if none lead there.

    Each round follows the links of the pages reached in the round before, until
    it reaches no new page.
    """
    graph = RankGraph.from_records(recs)
    at_start = F.col("title").eqNullSafe(F.lit(start))
    clicks = 0
    with fixed_plan(recs.sparkSession):
        reached = checkpointed(graph.vertices.where(at_start).select("id", F.lit(0).alias("clicks")))
        while reached.where(F.col("clicks") == clicks).limit(1).count():
            latest = reached.where(F.col("clicks") == clicks).select("id")
            clicks += 1
            found = graph.edges_from(latest).select(F.col("dst_id").alias("id"), F.lit(clicks).alias("clicks"))
            reached = checkpointed(
                reached.unionByName(found).groupBy("id").agg(F.min("clicks").alias("clicks"))
            )
    graph.release()
    return graph.vertices.join(reached, "id", "left").select("title", "clicks")


def page_islands(recs: DataFrame) -> DataFrame:
    """(title, island, n_pages): groups of pages that no link, either way, joins with other pages.

    An island is named by its smallest title; a page without neighbours is its own.
    """
    graph = RankGraph.from_records(recs)
    members = components(graph.edges.select(F.col("src_id").alias("a"), F.col("dst_id").alias("b")))
    graph.release()
    pages = checkpointed(
        graph.vertices.join(members, F.col("id") == F.col("node"), "left")
        .select("title", F.coalesce("component", "id").alias("component"))
    )
    islands = pages.groupBy("component").agg(
        F.min("title").alias("island"), F.count(F.lit(1)).alias("n_pages")
    )
    return pages.join(islands, "component").select("title", "island", "n_pages")
