"""Jobs that rank the pages of a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import rank as engine
from pyspark.sql import functions as F

from linkrank.functions.wiki import title_of
from linkrank.operators.order import top_ranked, top_ranked_per_group
from linkrank.plans.pipeline import run_rank_job
from linkrank.session import job_folder
from linkrank.sources.tables import dump_lines

# Damping factor of the alternative ranking.
ALTERNATIVE_DAMPING = 0.6


def _ranked(spark: SparkSession, tables_dir: str, rounds: int = engine.DEFAULT_ROUNDS,
            damping: float = engine.DEFAULT_DAMPING) -> DataFrame:
    return engine.dump_page_ranks(dump_lines(spark, tables_dir), rounds, damping)


def top_ranked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(position, title, rank) of the hundred best pages after ten rounds."""
    return top_ranked(_ranked(spark, tables_dir), 100)


def rank_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full job: counts, seeded graph, ten rounds, ranking text; (title, rank) in order."""
    dump = dump_lines(spark, tables_dir)
    return run_rank_job(spark, dump, job_folder(spark, "rank_dump"))


def rank_dump_first_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full job with N taken from the first file base name only."""
    dump = dump_lines(spark, tables_dir)
    return run_rank_job(spark, dump, job_folder(spark, "rank_dump_first_file"),
                        n_mode="first_file")


def rank_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, ranks): each page's rank after rounds 1 to 10."""
    return engine.rank_trajectory(dump_lines(spark, tables_dir))


def rank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, rank, rounds): rounds until no rank moves by more than 1e-6."""
    return engine.rank_until_converged(dump_lines(spark, tables_dir))


def rank_with_damping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, rank) after ten rounds with damping factor 0.6."""
    return _ranked(spark, tables_dir, damping=ALTERNATIVE_DAMPING)



# Pages listed per namespace by top_pages_by_namespace.
PAGES_PER_NAMESPACE = 10


def top_pages_by_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ns, namespace, position, title, rank): the ten best pages of every namespace.

    A page's namespace number comes from the ``<ns>`` tag on its own line (the
    smallest one if its lines disagree; null when it has none).  The
    namespace name is the most common title prefix before ':' among the
    namespace's pages, and empty for the main namespace 0.
    """
    dump = dump_lines(spark, tables_dir)
    line = F.coalesce(F.col("line"), F.lit(""))
    number = F.nullif(F.regexp_extract(line, r"<ns>(-?[0-9]+)</ns>", 1), F.lit("")).cast("int")
    pages = (
        dump.select(title_of(line).alias("title"), number.alias("ns"))
        .where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.min("ns").alias("ns"))
    )
    prefix = F.regexp_extract("title", r"^([^:]*):", 1)
    names = (
        pages.where(F.col("ns") != 0)
        .select("ns", prefix.alias("prefix"))
        .where(F.col("prefix") != "")
        .groupBy("ns", "prefix")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("ns")
        .agg(F.max_by("prefix", F.struct("n", F.col("prefix"))).alias("namespace"))
    )
    ranked = engine.dump_page_ranks(dump).join(pages, "title")
    best = top_ranked_per_group(ranked, "ns", PAGES_PER_NAMESPACE)
    return best.join(names, "ns", "left").select(
        "ns",
        F.when(F.col("ns") == 0, F.lit("")).otherwise(F.col("namespace")).alias("namespace"),
        "position",
        "title",
        "rank",
    )
