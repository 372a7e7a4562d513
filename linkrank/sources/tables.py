"""The input tables a wiki ranking job receives, read as Parquet.

A tables folder holds one ``NAME.parquet`` per table.  Readers select only
the columns a job needs, so Parquet column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DUMP_LINES = "dump_lines"
PAGE_EDITS = "page_edits"
RANK_STATE = "rank_state"
SAVED_GRAPH = "saved_graph"

# Column types of the tables, for streaming reads that need a schema up front.
DUMP_LINES_SCHEMA = "file_path string, line_offset bigint, line string"
PAGE_EDITS_SCHEMA = (
    "edit_id bigint, title string, edited_at timestamp, arrived_at timestamp, "
    "deleted boolean, line string"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(frame: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer tasks than cores.

    Parsing is CPU-bound, and a small table stored as one Parquet row group
    scans as one task.  A large input already scans as many splits, so this
    leaves it alone and adds no shuffle.
    """
    try:
        cores = frame.sparkSession.sparkContext.defaultParallelism
        splits = frame.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the scan as it is.
        return frame
    return frame.repartition(cores) if splits < cores else frame


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump table, spread over all cores if it scans as fewer tasks."""
    return spread(read_table(spark, tables_dir, DUMP_LINES))


def page_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGE_EDITS)


def rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RANK_STATE)


def saved_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed graph state; a null link list is read as an empty one."""
    return read_table(spark, tables_dir, SAVED_GRAPH).select(
        "title", "rank", F.coalesce("links", F.array().cast("array<string>")).alias("links")
    )

