"""Near copies found by b-bit minimum hashes.

The minima of several hash functions over a document's shingles agree as often as the
shingles' Jaccard similarity.  Bands of a few whole minima bring together documents that may be alike.
Of each minimum only the lowest bits are then kept, packed into a few numbers: counting the bits in which two
signatures differ estimates the similarity, corrected for bits that agree by chance
(P. Li and A. C. König, 2010).  What passes is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.jaccard import (FEW_SETS, chosen_documents, fits, grouped, labelled, linked, links_in_blocks, open_signatures,
                                  set_key, sets_of, shingle_sets)
from linkrank.llm.shared import documents, stored
from linkrank.llm.words import FACTOR, mix
from linkrank.operators.components import components

SHINGLE_WORDS = 4
SIMILARITY = Fraction(4, 5)

# Minima in all bands.  Of pairs at a similarity of 4/5, one in two million shares no band; documents that
# only have a passage in common hardly ever do.
BANDS, BAND_ROWS = 48, 6
HASHES = BANDS * BAND_ROWS
MULTIPLIERS = mix(np.arange(1, HASHES + 1)) | np.uint64(1)

# Bits kept of a minimum, and how many minima one packed number takes.
BITS = 2
LANES = 64 // BITS

# A pair passes unless its estimate lies this many standard deviations below the similarity wanted.
DEVIATIONS = 6

# Sets whose copies a task recognises before it starts afresh.
KNOWN_SETS = 200_000


def minima(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of each hash function (rows) over each set (columns), given where the sets start."""
    return np.stack([np.minimum.reduceat(tokens * m, starts) for m in MULTIPLIERS])


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band (columns) and set (rows)."""
    keys = np.zeros((BANDS, least.shape[1]), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
    for k in range(BAND_ROWS):
        keys = mix(keys * FACTOR + least[k::BAND_ROWS])
    return keys.T


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima, packed: one row of numbers per set."""
    low = mix(least) & np.uint64((1 << BITS) - 1)
    shifts = (np.arange(LANES, dtype=np.uint64) * np.uint64(BITS))[:, None]
    return np.stack([np.bitwise_or.reduce(low[k: k + LANES] << shifts[:len(low) - k]) for k in range(0, len(low), LANES)], axis=1)


def signed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, bits) of every document.

    The empty set has no signature, and of equal sets in one task only the first has one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for _, found in groupby(sets_of(batches, shingle_words), key=lambda f: id(f[0])):
            keys, counts, fresh, held = [], [], [], []
            for part, _, shingles in found:
                keys.append(set_key(shingles))
                counts.append(len(shingles))
                fresh.append(keys[-1] != 0 and keys[-1] not in seen)
                if fresh[-1]:
                    seen.add(keys[-1])
                    held.append(shingles)
            if len(seen) > KNOWN_SETS:
                seen.clear()
            bands, bits = np.zeros((0, BANDS), np.uint64), np.zeros((0, HASHES // LANES), np.uint64)
            if held:
                least = minima(np.concatenate(held), np.cumsum([0, *map(len, held[:-1])]))
                bands, bits = band_keys(least), packed_bits(least)
            ends = np.cumsum([0, *fresh])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 *(pa.ListArray.from_arrays((ends * m.shape[1]).astype(np.int32), m.ravel().view(np.int64))
                   for m in (bands, bits))], ["doc_id", "n_shingles", "set_key", "bands", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id bigint, n_shingles bigint, set_key bigint, bands array<bigint>, bits array<bigint>")


def estimated(a: str, b: str) -> Column:
    """The similarity that two packed signatures suggest."""
    lowest = F.lit(sum(1 << BITS * k for k in range(LANES)))

    def differing(x: Column, y: Column) -> Column:
        off = x.bitwiseXOR(y)
        either = off
        for k in range(1, BITS):
            either = either.bitwiseOR(F.shiftrightunsigned(off, k))
        return F.bit_count(either.bitwiseAND(lowest))

    wrong = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0 ** -BITS
    return (1 - wrong / HASHES - chance) / (1 - chance)


def least_estimate(similarity: Fraction) -> float:
    """The lowest estimate that a pair of this similarity has in practice."""
    chance = 2.0 ** -BITS
    agree = float(similarity) * (1 - chance) + chance
    return float(similarity) - DEVIATIONS * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - chance)


def screened(pairs: DataFrame, signatures: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) of set keys whose packed signatures are near enough, with their ``estimate``."""
    left, right = (signatures.select(F.col("set_key").alias(k), F.col("bits").alias(f"{k}_bits")) for k in "ab")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", estimated("a_bits", "b_bits").alias("estimate"))
            .where(F.col("estimate") >= least_estimate(similarity)))


def whole_sets(docs: DataFrame, signatures: DataFrame, keys: DataFrame, shingle_words: int) -> DataFrame:
    """(set_key, shingles) of the sets in the column of ``keys``, from one document each."""
    wanted = keys.toDF("set_key").distinct()
    chosen = chosen_documents(docs, signatures.join(wanted, "set_key"))
    return stored(shingle_sets(chosen, shingle_words).join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"]), "shingle-sets")


def band_components(docs: DataFrame, index: DataFrame, signatures: DataFrame, shingle_words: int,
                    similarity: Fraction) -> DataFrame:
    """(node, component) for every set that links with another one.

    Takes the ``index`` (signature, set_key, n) of sets that share a band, and their ``signatures`` (set_key,
    doc_id, bits).  One set of each band is compared with all others there.  Then only sets that
    share a band but not yet a component are compared: each pair where they are few, else in blocks.
    """
    current = index.join(stored(open_signatures(labelled(index, None)), "bands"), "signature")
    first = current.where("set_key <> chosen.first.set_key").where(fits("n", "chosen.first.n", similarity)).select(
        F.col("chosen.first.set_key").alias("a"), F.col("set_key").alias("b")).distinct()
    near = stored(screened(first, signatures, similarity).groupBy("b").agg(
        F.max_by("a", F.struct("estimate", "a")).alias("a")).select("a", "b"), "near-pairs")
    sets = whole_sets(docs, signatures, near.select("a").distinct().union(near.select("b")), shingle_words)
    classes = stored(components(linked(near, sets, similarity)), "components")

    placed = stored(labelled(index, classes), "index")
    current = placed.join(stored(open_signatures(placed), "bands"), "signature")
    few = current.where(F.col("size") <= FEW_SETS).select("signature", "set_key", "n", "component")
    other = few.toDF("signature", "b", "m", "other")
    pairs = (few.join(other, "signature").where("set_key < b and component <> other").where(fits("n", "m", similarity))
             .select(F.col("set_key").alias("a"), "b").distinct())
    near = stored(screened(pairs, signatures, similarity).select("a", "b"), "near-pairs")
    many = current.where(F.col("size") > FEW_SETS)
    keys = near.select("a").distinct().union(near.select("b").distinct()).union(many.select("set_key").distinct())
    sets = whole_sets(docs, signatures, keys, shingle_words)
    links = linked(near, sets, similarity).unionByName(links_in_blocks(many, sets, similarity))
    return components(links.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: Fraction = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): which near copies belong together, and which one stays.

    Takes (doc_id, text) and ignores other columns.  Two documents link when the Jaccard similarity of their
    sets of ``shingle_words``-word shingles is at least ``similarity`` (from 3/4 up); component_id is the smallest
    doc_id reachable over links, and kept tells that it is the document's own.  Shorter texts have one
    shingle, the whole sequence; texts without words, and nulls, have none and stand alone.  All rows of
    a repeated doc_id stay, an unlinked one without a doc_id is kept, and an empty table gives no rows.

    Pairs share a band by chance: at a similarity of 4/5 one in two million is missed, at 3/4 one in twelve thousand.
    """
    if similarity < Fraction(3, 4):
        raise ValueError("the similarity must be 3/4 or more")
    rows = stored(signed(docs, shingle_words), "signatures")
    several = rows.where(F.size("bands") > 0)
    index = several.select(F.explode("bands").alias("signature"), "set_key", F.col("n_shingles").alias("n"))
    met = index.groupBy("signature").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    index = stored(index.join(met.select("signature"), "signature"), "index")
    signatures = stored(several.join(index.select("set_key").distinct(), "set_key").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits")), "near-signatures")
    groups = grouped(rows, band_components(docs, index, signatures, shingle_words, similarity))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near copies among all documents, and the one that stays of each group."""
    return near_copies(documents(spark, tables_dir))
