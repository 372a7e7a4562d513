"""Standard dumps, whose pages spread over many lines, in one-page-per-line form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<page>", "</page>"

# A file is searched for page borders in stretches of so many bytes, each by itself,
# so that a huge file is no single task.
STRETCH_BYTES = 64 * 1024 * 1024


def one_page_per_line(dump: DataFrame, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """(file_path, line_offset, line): every whole page of the dump on a line of its own.

    A page runs from ``<page>`` to the next ``</page>`` with no other ``<page>`` between;
    its lines are joined by one space, and line_offset is that of the first.  Text outside pages
    and pages that never close are left out.  Rows at the same file position count once.
    """
    # What a line continues from earlier ones ends at its first opening tag; what it leaves open begins at its last.
    opens = F.contains("line", F.lit(OPEN))
    head, tail = F.substring_index("line", OPEN, 1), F.substring_index("line", OPEN, -1)
    open_end = opens & ~F.contains(tail, F.lit(CLOSE))
    # Where the page that is open after this line began; -1: none is open; null: as before.
    begins = F.when(open_end, F.col("line_offset")).when(
        opens | F.contains("line", F.lit(CLOSE)), F.lit(-1))
    # The lines are read once and move once, to their stretch; every step below starts from that shuffle.
    # A filter on the dump's own columns, or on keys that can be null, would make Spark read and move them again.
    moved = (
        dump.select(F.struct("file_path").alias("file"), "line_offset", "line",
                    F.coalesce(F.floor(F.col("line_offset") / stretch_bytes), F.lit(-1)).alias("stretch"))
        .repartition("file", "stretch")
    )
    lines = moved.dropDuplicates(["file", "stretch", "line_offset"])
    pieces = F.split("line", OPEN)
    begun = F.slice(pieces, 2, F.size(pieces))
    whole = lines.select("file", "line_offset", F.explode(begun).alias("piece")).where(
        F.contains("piece", F.lit(CLOSE))
    ).select("file.file_path", "line_offset", F.concat(F.lit(OPEN), _to_close("piece")).alias("line"))

    # The state at the end of each stretch carries over to the next ones.  Copies of a line don't change it.
    ends = moved.withColumn("begins", begins).groupBy("file", "stretch").agg(
        F.max_by("begins", F.when(F.col("begins").isNotNull(), F.col("line_offset"))).alias("end"))
    before = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("file", "stretch", F.last("end", True).over(before).alias("carried"))
    within = Window.partitionBy("file", "stretch").orderBy("line_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = lines.withColumn("begins", begins).withColumn("inside", F.last("begins", True).over(within)).join(
        carried, ["file", "stretch"])
    # A line can carry on one page and begin another that stays open.
    page = F.coalesce("inside", "carried", F.lit(-1))
    continued = F.when(page >= 0, F.struct(page.alias("page"), head.alias("text")))
    started = F.when(open_end, F.struct(
        F.col("line_offset").alias("page"), F.concat(F.lit(OPEN), tail).alias("text")))
    parts = placed.select("file", "line_offset", F.explode(F.array(continued, started)).alias("part")).select(
        "file", "line_offset", "part.*").where(F.col("page") >= 0)
    # Only pages that close are put together: one that never does could run to the end of its file.
    closes = F.max(F.contains("text", F.lit(CLOSE))).over(Window.partitionBy("file", "page"))
    joined = parts.withColumn("closes", closes).where("closes").groupBy("file", "page").agg(
        F.array_sort(F.collect_list(F.struct("line_offset", "text"))).alias("parts")
    ).select("file.file_path", F.col("page").alias("line_offset"),
             _to_close(F.array_join(F.col("parts.text"), " ")).alias("line"))
    return whole.unionByName(joined)


def _to_close(text):
    """The text up to and with its first closing tag."""
    return F.concat(F.substring_index(text, CLOSE, 1), F.lit(CLOSE))
