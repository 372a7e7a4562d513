"""Link rank rounds over a directed multigraph of pages.

The score follows the unnormalised formula of Brin and Page (1998)::

    r_k+1(p) = (1 - d) + d * SUM over link occurrences q -> p of r_k(q) / deg(q)

with d = 0.85 by default.  Shares sent to targets that are not pages vanish,
a page without links passes nothing on, and a page nobody links to gets
exactly 1 - d.  For a dump, every record (titled line) starts at 1/N where N
is the number of non-empty lines; in round 1 each record divides by its own
link count, and from round 2 on repeated titles are one vertex that divides
by its links over all its records.

Physical plan
-------------
The link lists are parsed and aggregated once into weighted pairs
``(src, dst, n)``.  Every title gets a numeric id, and the edge table
``(src_id, dst_id, weight, first_weight)`` is hash-partitioned by ``src_id``
and materialised.  Round 1 needs no join at all (every record holds the same
1/N, so it is an aggregate of ``first_weight``).  Every later round joins the
edges with the ranks on ``src_id`` without moving the edges, sums the shares
by ``dst_id`` with a map-side partial aggregate (hub pages cost no skew), and
left-joins the sums onto the vertex ids, which share the partitioning of the
sums.  Edges and vertex ids are cached after their checkpoint because a cached
relation keeps reporting its hash partitioning to the planner.  Each round's
ranks are checkpointed (lineage cut in the shared folder).  Rounds run with a
fixed plan (see ``fixed_plan``), under which the checkpointed ranks keep their
partitioning too, so a round shuffles only the partial sums.  A source whose
fan-out would overload one task is salted: its edges are spread over several
buckets and its rank is copied to each (see ``RankGraph``).
"""

from __future__ import annotations

import math
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from typing import Callable, Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.wiki import links_of, title_of
from linkrank.session import checkpoint_root, job_folder
from linkrank.sources.rounds import RoundTables

DEFAULT_DAMPING = 0.85
DEFAULT_ROUNDS = 10

Cut = Callable[[DataFrame], DataFrame]


def base_rank(damping: float) -> float:
    """1 - d computed in decimal, so 0.85 gives exactly 0.15."""
    return float(Decimal(1) - Decimal(str(damping)))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def fixed_plan(spark) -> Iterator[None]:
    """Run the rank rounds without adaptive re-planning, then restore the setting.

    A round's plan is fixed and needs nothing adaptive execution offers: its
    joins are co-partitioned or hash joins on unique keys, and its only big
    shuffle carries partial sums, so hub pages cost no skew.  Without it, a
    round runs as one job instead of stage by stage, and a checkpointed rank
    table keeps reporting its hash partitioning, so consecutive rounds do not
    shuffle the ranks at all.  The graph build, whose joins meet hub pages,
    keeps adaptive skew handling.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


# Bytes of one cached edge row (two ids, two weights, a salt) and the share of
# the edge table one rank-round task should hold.
EDGE_ROW_BYTES = 36
EDGE_PARTITION_BYTES = 128 * 1024 * 1024


def _partitions(df: DataFrame, partitions: int | None, edges: int | None = None) -> int:
    """Partitions of the rank loop: as asked, else the shuffle setting, raised so
    that each partition holds about EDGE_PARTITION_BYTES of edges."""
    if partitions:
        return partitions
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if edges is None:
        return configured
    return max(configured, math.ceil(edges * EDGE_ROW_BYTES / EDGE_PARTITION_BYTES))


# A source is salted only when its fan-out exceeds this many edges as well as
# an average partition's share of all edges.
MIN_HEAVY_FANOUT = 100_000


@dataclass
class RankGraph:
    """A link graph prepared for rank rounds.

    vertices: (id, title, out_degree, salts), hash-partitioned by id.
    edges: (src_id, dst_id, weight, first_weight, salt), hash-partitioned by
      src_id, or by (src_id, salt) when some source is heavy.
      weight = occurrences of the pair / out-degree of src (rounds 2 and up);
      first_weight = SUM over src's records of occurrences / record degree
      (round 1, before repeated titles are merged).
    Only edges to existing pages are kept; shares to other targets vanish.

    A heavy source, one whose distinct targets exceed an average partition's
    share of all edges, has its edges spread over ``salts`` buckets by target
    and its rank copied once per bucket, so no task holds a hot page's whole
    fan-out.  ``heavy`` lists those sources (id, salts); there are at most as
    many as partitions, since each holds more than 1/partitions of all edges.
    """

    vertices: DataFrame
    edges: DataFrame
    partitions: int
    heavy: DataFrame | None = None

    @classmethod
    def from_records(cls, recs: DataFrame, partitions: int | None = None,
                     cut: Cut = checkpointed, heavy_fanout: int | None = None) -> "RankGraph":
        """Build the graph from records (title, links); titles may repeat."""
        graph, _ = cls._build(recs.select("title", "links"), partitions, cut, heavy_fanout)
        return graph

    @classmethod
    def from_dump(cls, dump: DataFrame, partitions: int | None = None,
                  cut: Cut = checkpointed,
                  heavy_fanout: int | None = None) -> tuple["RankGraph", int]:
        """Build the graph straight from dump lines; also returns N.

        Untitled non-empty lines keep one row with a null title, so N (the
        non-empty lines) comes out of the same scan and aggregation as the
        link pairs instead of a second pass over the raw text.
        """
        line = F.coalesce(F.col("line"), F.lit(""))
        rows = dump.where(line != "").select(
            title_of(line).alias("title"), links_of(line).alias("links")
        ).select(
            "title",
            F.when(F.col("title").isNull(), F.array().cast("array<string>"))
            .otherwise(F.col("links")).alias("links"),
        )
        return cls._build(rows, partitions, cut, heavy_fanout)

    @classmethod
    def _build(cls, rows: DataFrame, partitions: int | None, cut: Cut,
               heavy_fanout: int | None) -> tuple["RankGraph", int]:
        vertices, edges, n, parts = cls._tables(rows, partitions, cut, heavy_fanout)
        return cls.from_saved(vertices, edges, parts), n

    @classmethod
    def tables(cls, rows: DataFrame, partitions: int | None = None, cut: Cut = checkpointed,
               heavy_fanout: int | None = None) -> tuple[DataFrame, DataFrame, int]:
        """Materialise (vertices, edges) from rows (title, links) and count N.

        Rows with a null title are untitled lines: they count towards N only.
        ``cut`` materialises each table (a checkpoint, or a written table).
        """
        vertices, edges, n, _ = cls._tables(rows, partitions, cut, heavy_fanout)
        return vertices, edges, n

    @classmethod
    def _tables(cls, rows: DataFrame, partitions: int | None, cut: Cut,
                heavy_fanout: int | None) -> tuple[DataFrame, DataFrame, int, int]:
        occurrences = rows.select(
            F.col("title").alias("src"),
            F.size("links").alias("deg"),
            F.posexplode_outer("links").alias("pos", "dst"),
        )
        # Read three times below (N, vertex degrees, edges); cached, not written.
        # "lines" counts each input row once, on its first link or its only row.
        pairs = occurrences.groupBy("src", "dst").agg(
            F.count("dst").alias("n"),
            F.sum(F.when(F.col("dst").isNotNull(), F.lit(1.0) / F.col("deg"))).alias("w1"),
            F.sum((F.coalesce(F.col("pos"), F.lit(0)) == 0).cast("long")).alias("lines"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        cached = pairs
        totals = cached.agg(
            F.sum("lines").alias("n"),
            F.count_if(F.col("src").isNotNull() & F.col("dst").isNotNull()).alias("pairs"),
        ).first()
        n = int(totals["n"] or 0)
        parts = _partitions(rows, partitions, totals["pairs"] or 0)
        if heavy_fanout is None:
            heavy_fanout = max(MIN_HEAVY_FANOUT, math.ceil((totals["pairs"] or 0) / parts))
        pairs = cached.where(F.col("src").isNotNull())
        fanout = F.count("dst")
        # Ids are fixed once the checkpoint is written; a recomputation of the
        # id assignment is never read.
        titled = cut(
            pairs.groupBy("src")
            .agg(
                F.sum("n").alias("out_degree"),
                F.when(fanout > heavy_fanout,
                       F.least(F.lit(parts), F.ceil(fanout / F.lit(heavy_fanout))))
                .otherwise(F.lit(1)).cast("int").alias("salts"),
            )
            .select(
                F.monotonically_increasing_id().alias("id"),
                F.col("src").alias("title"),
                "out_degree",
                "salts",
            )
        )
        edges = cut(
            pairs.where(F.col("dst").isNotNull())
            .join(titled.select(F.col("title").alias("src"), F.col("id").alias("src_id"),
                                "out_degree", "salts"), "src")
            .join(titled.select(F.col("title").alias("dst"), F.col("id").alias("dst_id")), "dst")
            .select(
                "src_id",
                "dst_id",
                (F.col("n") / F.col("out_degree")).alias("weight"),
                F.col("w1").alias("first_weight"),
                F.when(F.col("salts") > 1, F.pmod(F.xxhash64("dst_id"), F.col("salts")))
                .otherwise(F.lit(0)).cast("int").alias("salt"),
            )
        )
        cached.unpersist()
        return titled, edges, n, parts

    @classmethod
    def from_saved(cls, vertices: DataFrame, edges: DataFrame,
                   partitions: int | None = None) -> "RankGraph":
        """Hash-partition materialised vertices and edges once and keep them cached.

        A cached relation reports its hash partitioning to the planner (a
        checkpoint or a file scan does not), so every round joins against the
        edges in place and only the ranks move.
        """
        # Counting a Parquet table reads only its footers.
        parts = _partitions(edges, partitions, None if partitions else edges.count())
        v = vertices.repartition(parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
        heavy = vertices.where(F.col("salts") > 1).select("id", "salts")
        if heavy.limit(1).count():
            e = edges.repartition(parts, "src_id", "salt")
            heavy = heavy.persist(StorageLevel.MEMORY_AND_DISK)
        else:
            e, heavy = edges.repartition(parts, "src_id"), None
        return cls(v, e.persist(StorageLevel.MEMORY_AND_DISK), parts, heavy)

    def release(self) -> None:
        self.vertices.unpersist()
        self.edges.unpersist()
        if self.heavy is not None:
            self.heavy.unpersist()

    # -- rounds -------------------------------------------------------------

    def _damp(self, mass: DataFrame, damping: float, base: Column | None = None) -> DataFrame:
        """Damped mass of every vertex plus ``base``, by default 1 - damping for all."""
        base = F.lit(base_rank(damping)) if base is None else base
        return (
            self.vertices.select("id")
            .join(mass.withColumnRenamed("dst_id", "id").hint("shuffle_hash"), "id", "left")
            .select(
                "id",
                (base + F.lit(damping) * F.coalesce("mass", F.lit(0.0))).alias("rank"),
            )
        )

    def seed_round(self, n: int, damping: float = DEFAULT_DAMPING) -> DataFrame:
        """Ranks after round 1 when every record starts at 1/n."""
        seed = 1.0 / n if n else 0.0
        mass = self.edges.groupBy("dst_id").agg(
            (F.sum("first_weight") * F.lit(seed)).alias("mass")
        )
        return self._damp(mass, damping)

    def edges_from(self, state: DataFrame) -> DataFrame:
        """The edges that leave the vertices of ``state`` (id, ...), with its other columns."""
        # The state is the hash-join build side; the edges stream through in
        # place and are never sorted or moved.
        if self.heavy is None:
            build, keys = state.withColumnRenamed("id", "src_id"), ["src_id"]
        else:
            # One copy of a heavy source's row per salt bucket of its edges.
            copies = F.coalesce(F.col("salts"), F.lit(1))
            build = state.join(F.broadcast(self.heavy), "id", "left").select(
                F.col("id").alias("src_id"),
                F.explode(F.sequence(F.lit(0), copies - 1)).alias("salt"),
                *[c for c in state.columns if c != "id"],
            )
            keys = ["src_id", "salt"]
        return self.edges.join(build.hint("shuffle_hash"), keys)

    def step(self, ranks: DataFrame, damping: float = DEFAULT_DAMPING,
             base: Column | None = None) -> DataFrame:
        """One round from per-vertex ranks (id, rank)."""
        shares = self.edges_from(ranks).select(
            "dst_id", (F.col("rank") * F.col("weight")).alias("share")
        )
        mass = shares.groupBy("dst_id").agg(F.sum("share").alias("mass"))
        return self._damp(mass, damping, base)

    def ranks_of(self, titled: DataFrame) -> DataFrame:
        """(id, rank) for a frame of (title, rank) keyed by vertex title."""
        return (
            self.vertices.join(titled.select("title", "rank"), "title")
            .select("id", "rank")
            .repartition(self.partitions, "id")
        )

    def titled(self, ranks: DataFrame, *extra: str) -> DataFrame:
        """(title, rank, ...) for a frame keyed by vertex id."""
        return self.vertices.join(ranks, "id").select("title", "rank", *extra)


def run_rounds(graph: RankGraph, ranks: DataFrame, rounds: int,
               damping: float = DEFAULT_DAMPING, cut: Cut = checkpointed,
               first_round: int = 1,
               on_round: Callable[[int, DataFrame], None] | None = None) -> DataFrame:
    """Apply ``rounds`` more rounds to (id, rank), cutting lineage after each."""
    with fixed_plan(ranks.sparkSession):
        for k in range(first_round, first_round + rounds):
            ranks = cut(graph.step(ranks, damping))
            if on_round:
                on_round(k, ranks)
    return ranks


def rank_dump_records(recs: DataFrame, n: int, rounds: int = DEFAULT_ROUNDS,
                      damping: float = DEFAULT_DAMPING, partitions: int | None = None,
                      cut: Cut = checkpointed) -> tuple[RankGraph, DataFrame]:
    """Rank a dump's records (title, links) seeded with 1/n; returns (graph, (id, rank))."""
    graph = RankGraph.from_records(recs, partitions, cut)
    if rounds <= 0:
        return graph, graph.vertices.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))
    with fixed_plan(recs.sparkSession):
        ranks = cut(graph.seed_round(n, damping))
    ranks = run_rounds(graph, ranks, rounds - 1, damping, cut, first_round=2)
    graph.release()
    return graph, ranks


def rank_dump_lines(dump: DataFrame, rounds: int = DEFAULT_ROUNDS,
                    damping: float = DEFAULT_DAMPING, partitions: int | None = None,
                    cut: Cut = checkpointed) -> tuple[RankGraph, DataFrame]:
    """Rank a dump's lines with N counted from the same parse; returns (graph, (id, rank))."""
    graph, n = RankGraph.from_dump(dump, partitions, cut)
    if rounds <= 0:
        return graph, graph.vertices.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))
    with fixed_plan(dump.sparkSession):
        ranks = cut(graph.seed_round(n, damping))
    ranks = run_rounds(graph, ranks, rounds - 1, damping, cut, first_round=2)
    graph.release()
    return graph, ranks


def dump_page_ranks(dump: DataFrame, rounds: int = DEFAULT_ROUNDS,
                    damping: float = DEFAULT_DAMPING) -> DataFrame:
    """(title, rank) of every page of a dump after ``rounds`` rounds."""
    graph, ranks = rank_dump_lines(dump, rounds, damping)
    return graph.titled(ranks)


def page_ranks(recs: DataFrame, n: int, rounds: int = DEFAULT_ROUNDS,
               damping: float = DEFAULT_DAMPING, partitions: int | None = None) -> DataFrame:
    """(title, rank) of every page of a dump after ``rounds`` rounds."""
    graph, ranks = rank_dump_records(recs, n, rounds, damping, partitions)
    return graph.titled(ranks)


def rank_trajectory(dump: DataFrame, rounds: int = DEFAULT_ROUNDS,
                    damping: float = DEFAULT_DAMPING) -> DataFrame:
    """(title, ranks): every page's rank after rounds 1..rounds, in order.

    The rounds are joined side by side on the vertex id.
    """
    graph, n = RankGraph.from_dump(dump)
    with fixed_plan(dump.sparkSession):
        history = [checkpointed(graph.seed_round(n, damping))]
        for _ in range(2, rounds + 1):
            history.append(checkpointed(graph.step(history[-1], damping)))
    graph.release()
    joined = history[0].withColumnRenamed("rank", "r1")
    for k, frame in enumerate(history[1:], start=2):
        joined = joined.join(frame.withColumnRenamed("rank", f"r{k}"), "id")
    joined = joined.select("id", F.array(*[F.col(f"r{k}") for k in range(1, rounds + 1)])
                           .alias("rank"))
    return graph.vertices.join(joined, "id").select("title", F.col("rank").alias("ranks"))


def rank_until_converged(dump: DataFrame, tolerance: float = 1e-6,
                         max_rounds: int = 200,
                         damping: float = DEFAULT_DAMPING) -> DataFrame:
    """(title, rank, rounds): run rounds until no rank moves by more than ``tolerance``.

    Each page's change is stored with its new rank, so the largest one takes a scan of that
    column instead of a join of two stored rounds; only that scalar reaches the driver.
    """
    graph, n = RankGraph.from_dump(dump)
    # Written rounds have a lifetime: only the last two exist at a time, and in the end the last.
    tables = RoundTables(dump.sparkSession, job_folder(dump.sparkSession, "rank-rounds"), graph.partitions)
    with fixed_plan(dump.sparkSession):
        previous = tables.write(1, graph.seed_round(n, damping))
        k = 1
        while k < max_rounds:
            k += 1
            # Both rounds are stored in the same buckets, so this join moves no rows.
            both = graph.step(previous, damping).join(
                previous.withColumnRenamed("rank", "before").hint("shuffle_hash"), "id")
            current = tables.write(k, both.select(
                "id", "rank", F.abs(F.col("rank") - F.col("before")).alias("moved")))
            moved = current.agg(F.max("moved")).first()[0]
            previous = current.select("id", "rank")
            if moved is None or moved <= tolerance:
                break
    tables.keep_from(k)
    graph.release()
    return graph.titled(previous).withColumn("rounds", F.lit(k).cast("int"))


def init_ranks(recs: DataFrame, n: int) -> DataFrame:
    """(title, rank, links): every record seeded with rank 1/n (0 when n is 0)."""
    seed = 1.0 / n if n else 0.0
    return recs.select("title", F.lit(seed).alias("rank"), "links")


def pagerank(graph: DataFrame, iterations: int = DEFAULT_ROUNDS,
             damping: float = DEFAULT_DAMPING) -> DataFrame:
    """(title, rank, links) after ``iterations`` rounds from stored ranks.

    ``graph`` holds one row per page with its current rank and links (null
    links count as none).  The links come back unchanged.
    """
    state = graph.select(
        "title", "rank", F.coalesce("links", F.array().cast("array<string>")).alias("links")
    )
    prepared = RankGraph.from_records(state.select("title", "links"))
    result = run_rounds(prepared, prepared.ranks_of(state), iterations, damping)
    prepared.release()
    return prepared.titled(result).join(state.select("title", "links"), "title")
