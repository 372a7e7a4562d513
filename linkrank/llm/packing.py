"""Pack tokenized documents into training sequences of a fixed length.

A document longer than the window gives whole windows and one remainder.  How
often each remainder length occurs is all that planning needs: every pair and
triple of lengths that fills the window is a candidate, non-negative least
squares finds how often to use each, and what rounding leaves is packed greedily
(``combinations``).  Pieces then take their places in the plan by their rank among
the pieces of their length.  Where the documents have an order to train in, ranks follow it,
the plan uses up all lengths evenly, and the sequences are numbered by where their tokens stand in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.combinations import plan_windows
from linkrank.llm.shared import documents, stored
from linkrank.llm.tokens import document_ids, encoder, slabs, tokenizer_source

WINDOW = 2048

# Id that ends each document.
END_ID = 1

# Share of padding above which remainders longer than half a window are cut at its half.
MOST_PADDING = 0.005

# Ranks are counted within this many groups per length at least, and about so many rows each.
RANK_GROUPS = 64
GROUP_ROWS = 100_000

# A plan that follows an order is dealt out in about so many shares, besides one per combination.
PLAN_SHARES = 50_000

PIECE_SCHEMA = ("doc_id bigint, place bigint, doc_tokens bigint, start bigint, length bigint, ids_crc32 bigint, "
                "head_crc32 bigint, tail_crc32 bigint")


def pieces_of(docs: DataFrame, source: str, window: int, end_id: int) -> DataFrame:
    """Whole windows and the remainder of each document, with the checksum of their ids.

    A remainder longer than half the window also has the checksums of its first half
    window and of what follows, in case the plan cuts it there.
    """
    shipped, half = docs.sparkSession.sparkContext.broadcast(source), window // 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shipped.value)
        for batch in batches:
            for part in slabs(batch, "text"):
                found = []
                for doc_id, place, ids in zip(part.column("doc_id").to_pylist(), part.column("place").to_pylist(),
                                              document_ids(part.column("text"), words, end_id)):
                    for at in range(0, len(ids), window):
                        piece = ids[at: at + window]
                        cut = half < len(piece) < window
                        found.append((doc_id, place, len(ids), at, len(piece), zlib.crc32(piece),
                                      zlib.crc32(piece[:half]) if cut else None,
                                      zlib.crc32(piece[half:]) if cut else None))
                columns = list(zip(*found))
                names = ["doc_id", "place", "doc_tokens", "start", "length", "ids_crc32", "head_crc32", "tail_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
        words.forget()

    return docs.select("doc_id", "text", "place").mapInArrow(rows, PIECE_SCHEMA)


def cut_at_half(pieces: DataFrame, window: int) -> DataFrame:
    """The pieces with every remainder longer than half the window in two."""
    half = window // 2
    whole = F.struct("start", "length", "ids_crc32")
    head = F.struct(F.col("start"), F.lit(half).cast("bigint").alias("length"), F.col("head_crc32").alias("ids_crc32"))
    tail = F.struct((F.col("start") + half).alias("start"), (F.col("length") - half).alias("length"),
                    F.col("tail_crc32").alias("ids_crc32"))
    parts = F.when(F.col("head_crc32").isNotNull(), F.array(head, tail)).otherwise(F.array(whole))
    kept = ["doc_id", "place", "doc_tokens"]
    return pieces.select(*kept, F.explode(parts).alias("p")).select(*kept, "p.*")


def histogram(counts: dict[int, int], window: int, cut: bool) -> np.ndarray:
    out, half = np.zeros(window + 1, np.int64), window // 2
    for length, n in counts.items():
        if cut and half < length < window:
            out[half] += n
            out[length - half] += n
        else:
            out[length] += n
    return out


def padding(plan: list, window: int) -> float:
    """The share of all places in the plan's windows that hold no token."""
    places = window * sum(repeats for repeats, _ in plan)
    filled = sum(repeats * length * times for repeats, parts in plan for length, times in parts)
    return 1 - filled / places if places else 0.0


def interleaved(plan: list) -> list:
    """The same plan in small shares, ordered so that every length is used up at an even pace.

    Pieces that share a window then have about the same rank, relative to how many have their length.
    """
    repeats = np.array([n for n, _ in plan], np.int64)
    shares = -(-repeats // max(1, int(repeats.sum()) // PLAN_SHARES))
    entry = np.repeat(np.arange(len(plan)), shares)
    k, of, n = np.arange(len(entry)) - (np.cumsum(shares) - shares)[entry], shares[entry], repeats[entry]
    # Multiples of the golden ratio spread the combinations that have few shares.
    order = np.argsort((k + entry * 0.6180339887498949 % 1) / of, kind="stable")
    sizes = n * (k + 1) // of - n * k // of
    return [(int(sizes[i]), plan[entry[i]][1]) for i in order]


def plan_places(plan: list) -> dict[str, np.ndarray]:
    """Runs of ranks per length: where each run's pieces go."""
    rows, taken, sequence = [], {}, 0
    for repeats, parts in plan:
        offset = 0
        for length, times in parts:
            first = taken.get(length, 0)
            rows.append((length, first, sequence, offset, times))
            taken[length] = first + repeats * times
            offset += length * times
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "sequence", "offset", "times"), table.T))


def ranked(rows: DataFrame, keys: list[str], group: Column, order: list[str]) -> DataFrame:
    """Each row with its rank (from 0) among the rows of its keys, by ``group`` and then ``order``.

    Ranks are counted within the groups and shifted by the groups before, so
    that keys shared by much of the corpus are spread over many tasks.
    """
    grouped = rows.withColumn("grp", group)
    sizes = grouped.groupBy(*keys, "grp").count()
    before = Window.partitionBy(*keys).orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*keys, "grp", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy(*keys, "grp").orderBy(*order)
    numbered = grouped.withColumn("rank", F.row_number().over(within) - 1)
    return (numbered.join(shifts, [*keys, "grp"]).withColumn("rank", F.col("rank") + F.col("shift"))
            .drop("grp", "shift"))


def renumbered(placed: DataFrame, names: list[str], groups: int, last: int) -> DataFrame:
    """The placed pieces with their sequences numbered by the mean place of their tokens."""
    mean = F.sum(F.col("place") * F.col("length")) / F.sum("length")
    sequences = stored(placed.groupBy("sequence_id").agg(
        mean.alias("place"), F.collect_list(F.struct(*names, "offset")).alias("pieces")), "sequences")
    group = F.floor(F.col("place") * groups / (last + 1))
    return (ranked(sequences, [], group, ["place", "sequence_id"])
            .select(F.col("rank").cast("bigint").alias("sequence_id"), F.explode("pieces").alias("p"))
            .select(*[f"p.{c}" for c in names], "sequence_id", "p.offset"))


def pack_documents(docs: DataFrame, source: str, window: int = WINDOW, end_id: int = END_ID,
                   order: str | None = None) -> DataFrame:
    """Place every token of every document in exactly one sequence of ``window`` tokens.

    Takes (doc_id, text) and ignores other columns; a null text is empty and
    has its end id alone; rows that share a doc_id are packed as separate
    documents; an empty table gives no rows.  ``order`` names a column that numbers the rows from 0
    in the order to train in: the sequences follow it as closely as filling them allows.  Without it
    the order is arbitrary.

    Returns one row per piece: doc_id, start (the document's ids before it), length,
    ids_crc32, doc_tokens, sequence_id, offset (its first place in the sequence).
    """
    place = (F.col(order) if order else F.lit(None)).cast("bigint")
    pieces = stored(pieces_of(docs.select("doc_id", "text", place.alias("place")), source, window, end_id), "pieces")
    counts = dict(pieces.groupBy("length").count().collect())
    plan = plan_windows(histogram(counts, window, False), window)
    if padding(plan, window) > MOST_PADDING:
        cut = plan_windows(histogram(counts, window, True), window)
        if padding(cut, window) < padding(plan, window):
            plan, pieces = cut, cut_at_half(pieces, window)
    places = docs.sparkSession.sparkContext.broadcast(plan_places(interleaved(plan) if order else plan))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        # Ranks stay below the table's highest run, so length and rank make one sorted key.
        step = int(table["first"].max()) + 1 if len(table["first"]) else 1
        keys = table["length"] * step + table["first"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length * step + np.minimum(rank, step - 1), side="right") - 1
            index, times = rank - table["first"][at], table["times"][at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(table["sequence"][at] + index // times),
                 pa.array(table["offset"][at] + index % times * length)], [*kept, "sequence_id", "offset"])

    kept = [*names, "place"] if order else names
    schema = ", ".join(f"{c} bigint" for c in [*kept, "sequence_id", "offset"])
    groups = max(RANK_GROUPS, sum(counts.values()) // GROUP_ROWS)
    if not order:
        group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
        return ranked(pieces, ["length"], group, ["doc_id", "start", "ids_crc32"]).select(
            *kept, "rank").mapInArrow(put, schema)
    last = pieces.agg(F.max("place")).first()[0] or 0
    group = F.floor(F.col("place") * groups / (last + 1))
    placed = ranked(pieces, ["length"], group, ["place", "start"]).select(*kept, "rank").mapInArrow(put, schema)
    return renumbered(placed, names, groups, last)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_source())
