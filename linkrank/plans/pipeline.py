"""The whole ranking job: dump lines in, ordered ranking text out.

Stages, each writing its result under the job folder before the next starts:

0. ``lines``: every non-empty line parsed once into (file_name, title, links);
   this is the only pass over the raw text.
1. ``line_counts``: non-empty lines per file base name, from the file_name
   column of ``lines``; N is their sum, or under the first-file rule the count
   of the smallest base name.
2. ``seeded_graph``: (title, rank = 1/N, links) per titled line.
3. ``graph``: vertex ids and the weighted edge table of the rank rounds.
4. ``rounds/round=K``: the ranks (id, rank) after round K, partitioned on disk like
   the edges, so that the next round and a restarted run read them in place.
5. ``ranking``: ``title<TAB>rank`` text lines, highest rank first.

A stage whose output is already committed is not run again, so starting the
job again with the same folder after a stop resumes from the last written
round and gives the same result.  Round K is removed once round K + 1 is
written, when this run wrote it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.extract import line_counts, lines_with_file_name, parsed_lines, records
from linkrank.operators.order import rank_order
from linkrank.operators.rank import (
    DEFAULT_DAMPING,
    DEFAULT_ROUNDS,
    RankGraph,
    fixed_plan,
    init_ranks,
)
from linkrank.session import committed, file_versions
from linkrank.sources.dump import small_splits
from linkrank.sources.ranking import write_ranking
from linkrank.sources.rounds import RoundTables


def count_lines(spark: SparkSession, dump: DataFrame, folder: str) -> DataFrame:
    """Write (file_name, n_lines) to ``folder/line_counts`` once; return it."""
    path = f"{folder}/line_counts"
    if not committed(spark, path):
        line_counts(lines_with_file_name(dump)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def corpus_n(counts: DataFrame, n_mode: str = "lines") -> int:
    """N from the line counts: all files (``lines``) or the first base name (``first_file``)."""
    if n_mode == "lines":
        value = counts.agg(F.sum("n_lines")).first()[0]
    elif n_mode == "first_file":
        value = counts.agg(F.min_by("n_lines", "file_name")).first()[0]
    else:
        raise ValueError(f"unknown n_mode {n_mode!r}; use 'lines' or 'first_file'")
    return int(value or 0)


def parse_dump(spark: SparkSession, dump: DataFrame, folder: str) -> DataFrame:
    """Write (file_name, title, links) of every non-empty line to ``folder/lines`` once."""
    path = f"{folder}/lines"
    if not committed(spark, path):
        with small_splits(spark):
            parsed_lines(dump).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def count_parsed_lines(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Write (file_name, n_lines) from parsed lines (all non-empty) once; return it."""
    path = f"{folder}/line_counts"
    if not committed(spark, path):
        (lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
         .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def link_graph(dump: DataFrame, n_mode: str = "lines") -> DataFrame:
    """(title, rank = 1/N, links) per titled line, with N by ``n_mode``."""
    return init_ranks(records(dump), corpus_n(line_counts(lines_with_file_name(dump)), n_mode))


def seed_graph(spark: SparkSession, recs: DataFrame, n: int, folder: str) -> DataFrame:
    """Write records (title, links) seeded with rank 1/N to ``folder/seeded_graph`` once."""
    path = f"{folder}/seeded_graph"
    if not committed(spark, path):
        init_ranks(recs, n).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepared_graph(spark: SparkSession, seeded: DataFrame, folder: str) -> RankGraph:
    """Vertex ids and edges, written under ``folder/graph`` once and cached per run.

    The number of partitions is stored with them, as the stored rounds have as many buckets.
    """
    path = f"{folder}/graph"
    vertices, edges = f"{path}/vertices", f"{path}/edges"
    if not (committed(spark, vertices) and committed(spark, edges)):
        written = iter([vertices, edges])

        def write(frame: DataFrame) -> DataFrame:
            target = next(written)
            frame.write.mode("overwrite").parquet(target)
            return spark.read.parquet(target)

        RankGraph.tables(seeded.select("title", "links"), cut=write)
    parts = f"{path}/partitions"
    known = spark.read.parquet(parts).first()[0] if committed(spark, parts) else None
    graph = RankGraph.from_saved(spark.read.parquet(vertices), spark.read.parquet(edges), known)
    if known is None:
        spark.createDataFrame([(graph.partitions,)], "partitions int").coalesce(1).write.mode("overwrite").parquet(parts)
    return graph


def check_settings(spark: SparkSession, dump: DataFrame, folder: str, damping: float, n_mode: str) -> None:
    """Tie a job folder to its damping, count rule and dump; refuse to go on with others.

    A dump is known by its files' names, sizes and times of change; one that comes from no file, by its rows.  More or fewer rounds
    than before are fine, as every round's result is the same.
    """
    path = f"{folder}/settings"
    files = sorted(dump.inputFiles())
    if files:
        source = hashlib.sha256("\n".join(file_versions(spark, files)).encode()).hexdigest()
    else:
        source = str(tuple(dump.agg(F.count("*"), F.sum(F.xxhash64(*dump.columns).cast("decimal(38,0)"))).first()))
    wanted = (float(damping), n_mode, source)
    if committed(spark, path):
        kept = tuple(spark.read.parquet(path).first())
        if kept != wanted:
            raise ValueError(f"{folder} holds a job with other settings or another dump: {kept}, not {wanted}")
        return
    spark.createDataFrame([wanted], "damping double, n_mode string, source string").coalesce(1).write.mode(
        "overwrite").parquet(path)


def run_rank_job(spark: SparkSession, dump: DataFrame, folder: str,
                 rounds: int = DEFAULT_ROUNDS, damping: float = DEFAULT_DAMPING,
                 n_mode: str = "lines") -> DataFrame:
    """Rank every page of a dump and write the ranking; returns (title, rank) in order.

    Raises ValueError if the folder belongs to a job with another damping, count rule or dump.
    """
    check_settings(spark, dump, folder, damping, n_mode)
    lines = parse_dump(spark, dump, folder)
    n = corpus_n(count_parsed_lines(spark, lines.select("file_name"), folder), n_mode)
    seeded = seed_graph(
        spark, lines.where(F.col("title").isNotNull()).select("title", "links"), n, folder
    )
    graph = prepared_graph(spark, seeded, folder)
    tables = RoundTables(spark, f"{folder}/rounds", graph.partitions)
    done = tables.last(rounds)
    latest = tables.read(done) if done else None
    with fixed_plan(spark):
        for k in range(done + 1, rounds + 1):
            latest = tables.write(k, graph.step(latest, damping) if k > 1 else graph.seed_round(n, damping))
    tables.keep_from(rounds)
    if rounds > 0:
        final = graph.titled(latest)
    else:
        final = seeded.select("title", "rank").dropDuplicates(["title"])
    # Always rewritten: a run resumed with more rounds must not keep the old text.
    write_ranking(final, f"{folder}/ranking")
    graph.release()
    return final.orderBy(*rank_order())
