"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A text is cut into dictionary phrases as LZ78 does, with words as its symbols: each phrase is
the shortest run of words not seen as a phrase before.  Texts that would compress well
together share phrases, so the likeness of their phrase sets, estimated from
minimum-hash signatures, tells how much they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import cut_points, documents, part_of
from linkrank.llm.tokens import slabs
from linkrank.llm.words import mix, word_hashes

# Minimum hashes of a signature; each keeps 16 bits, so chance agreement is rare.
BINS = 128
EMPTY = 0xFFFF

# Documents per range of doc_id, which one task reads in order.
RANGE_ROWS = 10_000


def phrase_hashes(words: list[int]) -> list[int]:
    """The distinct phrases of one text; a last, unfinished one is a repeat and adds nothing."""
    seen: set[int] = set()
    add, phrase = seen.add, 0
    for word in words:
        phrase = (phrase * 0x5BD1E995 + word) & 0x0FFFFFFFFFFFFFFF
        if phrase not in seen:
            add(phrase)
            phrase = 0
    return list(seen)


def signature(phrases: list[int]) -> np.ndarray:
    """The least hash in each of ``BINS`` ranges, 16 bits of it; EMPTY where a range has none."""
    out = np.full(BINS, EMPTY, np.uint16)
    if phrases:
        hashes = np.sort(mix(np.array(phrases, np.uint64)))
        bins = (hashes >> np.uint64(57)).astype(np.int64)
        first = np.append(True, bins[1:] != bins[:-1])
        out[bins[first]] = hashes[first].astype(np.uint16) % EMPTY
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common; two texts without words are alike."""
    filled = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def signatures(texts: pa.Array) -> list[np.ndarray]:
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    return [signature(phrase_hashes(words[a:b].tolist())) for a, b in zip(ends - counts, ends)]


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of (doc_id, text): the signature in hexadecimal digits.

    A null text is an empty one; equal texts have equal fingerprints.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text", 1 << 20):
                hexes = [s.tobytes().hex() for s in signatures(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(hexes, pa.string())],
                                                 ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, fingerprint string")


def in_order(docs: DataFrame) -> DataFrame:
    """(part, after_all, borrowed, doc_id, text): documents in ranges of ascending doc_id.

    Each range ends with a borrowed copy of the document that follows it, the last one's
    being the first document of all, so that every document meets its successor in one task.
    """
    cuts = cut_points(docs, -(-docs.count() // RANGE_ROWS))
    placed = docs.withColumn("part", part_of(cuts))
    # One row per range: its first document, and the range before it.
    firsts = placed.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"))
    previous = F.lag("part").over(Window.orderBy("part"))
    starts = firsts.select("part", F.col("first.doc_id").alias("first"), previous.isNull().cast("int").alias("after_all"),
                           F.coalesce(previous, F.max("part").over(Window.partitionBy())).alias("before"))
    own = F.struct("part", F.lit(0).alias("after_all"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("before").alias("part"), "after_all", F.lit(True).alias("borrowed"))
    places = F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.array(own, lent)).otherwise(F.array(own))
    return (placed.join(F.broadcast(starts), "part").select(F.explode(places).alias("place"), "doc_id", "text")
            .select("place.*", "doc_id", "text").repartitionByRange(len(cuts) + 1, "part")
            .sortWithinPartitions("part", "after_all", "doc_id", "text", "borrowed"))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the next one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited text and the next document, and compare them.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next.  A null text is an empty one; other columns are ignored; texts that share a doc_id
    follow each other in their own order, and a null doc_id comes first; a single document is
    followed by itself; an empty table gives no rows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in slabs(batch, "text", 1 << 20):
                texts = pc.fill_null(part.column("text"), "")
                items = list(zip(part.column("part").to_pylist(), part.column("borrowed").to_pylist(),
                                 part.column("doc_id").to_pylist(), texts.to_pylist(), signatures(texts)))
                items = [held, *items] if held else items
                held = items[-1]
                pairs = [(a, b) for a, b in zip(items, items[1:]) if not a[1] and a[0] == b[0]]
                changed = [edited(a[3], b[3]) for a, b in pairs]
                marks = signatures(pa.array(changed, pa.string()))
                columns = [
                    pa.array([a[2] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(c.encode()).hexdigest() for c in changed], pa.string()),
                    pa.array([a[4].tobytes().hex() for a, _ in pairs], pa.string()),
                    pa.array([m.tobytes().hex() for m in marks], pa.string()),
                    pa.array([likeness(a[4], m) for (a, _), m in zip(pairs, marks)], pa.float64()),
                    pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                                           "edited_fingerprint", "near_edited", "near_next"])

    return in_order(docs.select("doc_id", "text")).mapInArrow(
        rows, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit."""
    return compare_edits(documents(spark, tables_dir))
