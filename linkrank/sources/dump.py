"""Reading wiki dumps stored as text files.

A dump is read line by line with Spark's text source, which splits large
files across tasks and decompresses by file extension (.bz2, .gz, ...).  Each
line is tagged with the base name of its file, so equal names in different
folders count as one file, as the line counting expects.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dump(spark: SparkSession, paths: str | Iterable[str],
              any_line_end: bool = False) -> DataFrame:
    """(file_name, line) for every line of the files, folders and globs given.

    ``paths`` is one path or several; a comma-separated string is split.
    Folders are read with everything below them.  The file name comes from
    the scan's file metadata, decoded from its URL-escaped form.

    Lines end at LF only, so a CR before it stays part of the line.  With
    ``any_line_end`` they end at LF, CR LF or CR, whichever a file uses.
    """
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    reader = spark.read.option("recursiveFileLookup", "true")
    if not any_line_end:
        reader = reader.option("lineSep", "\n")
    frame = reader.text(list(paths))
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.regexp_replace(name, r"\+", "%2B"))
    return frame.select(decoded.alias("file_name"), F.col("value").alias("line"))


# Splits of the input for each core, so that cores that finish early take over from slow ones.
SPLITS_PER_CORE = 4


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Scan files in several splits a core, then restore the setting; a number of splits set by the user stays.

    Decompressing takes long for each byte, so a few large splits would leave most cores idle in the end.
    """
    key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(SPLITS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(key)
