"""Rank tables of single rounds, written once and partitioned on disk.

A round's ranks (id, rank) are stored in one file per hash bucket of the vertex id.  The next round, and a
run restarted later, read them back already partitioned like the edges, so neither moves the ranks again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import committed, remove_own


class RoundTables:
    """The rounds of one job under ``folder``, as ``round=K``, in ``buckets`` buckets each.

    All rounds of a folder must have the same number of buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        self.written: set[int] = set()

    def path(self, k: int) -> str:
        return f"{self.folder}/round={k}"

    def last(self, most: int) -> int:
        """The last complete round up to ``most``; 0 if there is none."""
        return next((k for k in range(most, 0, -1) if committed(self.spark, self.path(k))), 0)

    def write(self, k: int, ranks: DataFrame) -> DataFrame:
        """Store round k, (id, rank) and any further columns, read it back and remove the rounds that this object
        stored before k - 1."""
        name = _table_name()
        (ranks.write.format("parquet").mode("overwrite").bucketBy(self.buckets, "id")
         .option("path", self.path(k)).saveAsTable(name))
        self.written.add(k)
        self.keep_from(k - 1)
        return self._taken(name)

    def read(self, k: int) -> DataFrame:
        name, place = _table_name(), self.path(k).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} (id BIGINT, rank DOUBLE) USING parquet "
                       f"CLUSTERED BY (id) INTO {self.buckets} BUCKETS LOCATION '{place}'")
        return self._taken(name)

    def keep_from(self, first: int) -> None:
        """Remove the rounds before ``first`` that this object stored."""
        for k in [k for k in self.written if k < first]:
            remove_own(self.spark, self.path(k))
            self.written.remove(k)

    def _taken(self, name: str) -> DataFrame:
        """The table's rows; its name leaves the catalog again, its files stay."""
        frame = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return frame


def _table_name() -> str:
    return f"linkrank_round_{uuid.uuid4().hex}"
