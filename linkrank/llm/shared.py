"""What the corpus operators share: their input tables and their working tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import job_folder
from linkrank.sources.tables import read_table, spread


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, text) of every document, spread over all cores if it scans as fewer tasks."""
    return spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


# Bytes of rows that go to a Python worker, or come back, at a time.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Run queries with Arrow batches of few bytes, then restore the setting.

    Each batch stands in memory several times, in the executor and in its Python workers.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(frame: DataFrame, job: str, codec: str = "zstd") -> DataFrame:
    """The frame written once to the shared checkpoint folder and read back.

    It cuts the lineage: later steps, and tasks repeated after an executor is
    lost, read the files instead of computing the rows again.
    """
    spark = frame.sparkSession
    folder = job_folder(spark, job)
    with small_batches(spark):
        frame.write.option("compression", codec).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def in_file_order(table: DataFrame, name: str = "place") -> DataFrame:
    """A table read from Parquet files with each row's number, from 0, in the order it was written in.

    The number's column replaces one that has its ``name``.
    """
    rows = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    sizes = rows.groupBy("__file").agg((F.max("__row") + 1).alias("n"))
    # Part numbers have five digits or more, so they don't sort as text.
    part = F.regexp_extract("__file", r"part-(\d+)[^/]*$", 1).try_cast("bigint")
    before = Window.orderBy(part, "__file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("__file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first"))
    # One row per file.
    return (rows.join(F.broadcast(firsts), "__file").withColumn(name, F.col("__first") + F.col("__row"))
            .select(*[c for c in table.columns if c != name], name))


def cut_points(docs: DataFrame, parts: int) -> list[int]:
    """Document ids that cut the corpus into ranges of about equal row counts."""
    if parts < 2:
        return []
    found = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)
    return sorted({int(x) for x in found})


def part_of(cuts: list[int]) -> Column:
    """The range, from 0, that a row's doc_id falls in; a null comes before all."""
    if not cuts:
        return F.lit(0)
    bounds = np.array(cuts, np.int64)

    def place(ids: pa.Array) -> pa.Array:
        places = np.searchsorted(bounds, ids.fill_null(0).to_numpy(zero_copy_only=False), side="right")
        places[ids.is_null().to_numpy(zero_copy_only=False)] = 0
        return pa.array(places, pa.int32())

    return F.arrow_udf(place, "int")(F.col("doc_id"))
