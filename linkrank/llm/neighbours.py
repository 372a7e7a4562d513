"""Exact nearest neighbours by inner product, as a join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot.  A cell's summary (its size and its
radius r around the pivot p) bounds the product of any query q with any of its vectors:
``q.p - |q| r <= q.x <= q.p + |q| r``.  From the lower bounds follows a score
that k vectors reach for certain; a query only goes to cells whose upper bound
is not below it.  There it meets the vectors in blocks, and the best of all blocks remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import stored
from linkrank.sources.tables import read_table, spread

# Pivots are this many vectors at most, those with the lowest hashes.
PIVOTS = 64

# Vectors and queries that one task compares at a time, on average and at most.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
QUERIES_AT_ONCE = 256

SCALE = 1024


def quantized(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): every component x as floor(1024 x); vectors with a null or
    non-finite component, null vectors and rows without an id are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    counts = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    if (counts == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(counts), width), values.dtype)
    out[np.repeat(np.arange(len(counts)), counts), np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows, in floating point where no sum can be inexact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def top_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """(query id, vector id, score) of each query's k best vectors here, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        scores = products(queries[first: first + QUERIES_AT_ONCE], vectors)
        for query_id, row in zip(query_ids[first: first + QUERIES_AT_ONCE], scores):
            other = np.flatnonzero(ids != query_id)
            row = row[other]
            if len(row) > k:
                limit = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > limit)
                best = np.concatenate([above, np.flatnonzero(row == limit)[: k - len(above)]])
            else:
                best = np.arange(len(row))
            yield np.full(len(best), query_id), ids[other[best]], row[best]


def nearest_by_product(vectors: DataFrame, is_query, k: int, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest product for each query.

    ``vectors`` has vec_id and embedding, other columns are ignored; ``is_query`` is a
    condition on vec_id.  A query is compared with every vector but those of its own id; ties go to
    the smaller id; fewer than k others are all returned; no vectors give no rows.  Rows that
    share a query's id ask once, with the smallest of their vectors; of other repeated ids, each row counts.
    """
    spark = vectors.sparkSession
    whole = stored(quantized(vectors), "vectors")
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
    width = whole.agg(F.max(F.size("v"))).first()[0] or 1
    centres = matrix(chosen.column("v").combine_chunks(), width).astype(np.float64) if chosen.num_rows else np.zeros((1, width))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("v"), width).astype(np.float64)
            far = (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)
            cell = far.argmin(1)
            radius = np.linalg.norm(x - centres[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(radius)],
                                             ["vec_id", "v", "cell", "radius"])

    placed = whole.mapInArrow(assign, "vec_id bigint, v array<bigint>, cell bigint, radius double")
    summary = placed.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()
    cells, sizes, radii = (np.array(c) for c in zip(*summary)) if summary else (np.zeros(0, np.int64),) * 3
    # Rows that share a query's id ask once and are never its neighbours; ``own`` tells how many there are.
    queries = whole.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"), F.count("*").alias("own"))
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    blocks = -(-sizes // BLOCK_VECTORS)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = matrix(batch.column("v"), width).astype(np.float64)
            middle, reach = q @ centres[cells].T, np.linalg.norm(q, axis=1)[:, None] * radii
            low, high = middle - reach, middle + reach
            order = np.argsort(-low, axis=1)
            # As many more than k as rows have the query's id, since all of them may be among the nearest.
            needed = k + batch.column("own").to_numpy()
            enough = (np.cumsum(sizes[order], axis=1) >= needed[:, None]).argmax(1)
            certain = np.take_along_axis(low, order, 1)[np.arange(len(q)), enough]
            certain[sizes.sum() < needed] = -np.inf
            rows, at = np.nonzero(high + 1e-6 * (1 + np.abs(high)) >= certain[:, None])
            copies = blocks[at]
            block = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            taken = batch.select(["vec_id", "v"]).take(pa.array(np.repeat(rows, copies)))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(np.repeat(cells[at], copies)), pa.array(block)], ["vec_id", "v", "cell", "block"])

    hashed = F.xxhash64("vec_id")
    per_cell = F.element_at(F.create_map(*[F.lit(int(x)) for p in zip(cells, blocks) for x in p]), F.col("cell")) if len(cells) else F.lit(1)
    asked = (queries.mapInArrow(route, "vec_id bigint, v array<bigint>, cell bigint, block bigint")
             .withColumn("part", F.pmod(hashed, F.lit(query_blocks))).withColumn("asks", F.lit(True)))
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(query_blocks - 1).cast("bigint")))
    offered = (placed.select("vec_id", "v", "cell", F.pmod(hashed, per_cell.cast("bigint")).alias("block"), parts.alias("part"))
               .withColumn("asks", F.lit(False)))

    def solve(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, x = table.column("vec_id").to_numpy(), matrix(table.column("v").combine_chunks(), width)
        found = list(top_of_block(x[asks], ids[asks], x[~asks], ids[~asks], k)) if asks.any() else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    local = asked.unionByName(offered).groupBy("cell", "block", "part").applyInArrow(
        solve, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = spread(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return nearest_by_product(vectors, F.col("vec_id") % 100 == 0, 10)
