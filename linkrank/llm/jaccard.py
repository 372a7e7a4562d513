"""Documents whose sets of word n-grams are alike, joined by token-combination prefixes.

Two sets that overlap enough must agree somewhere early in a common order of
their tokens (here, n-grams), rarest first.  So each set is indexed under a short
prefix: rare tokens one by one, tokens of frequent classes only as combinations
of two, for which the prefix is extended by one token per class so that no
match is lost.  Only sets that meet in the index are compared, and exactly.

Copies count once: documents with equal sets form one class.  In a large group of
near copies, linking all of them with a few chosen members tells the whole
component; the other pairs are compared only while their ends are in different
components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations as subsets

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import documents, stored
from linkrank.llm.tokens import slabs
from linkrank.llm.words import mix, shingle_hashes, word_hashes
from linkrank.operators.components import components

# Words per shingle and least similarity of a link.
SHINGLE_WORDS = 5
SIMILARITY = Fraction(3, 4)

# Text hashed at a time, in bytes: small enough for the processor's cache.
HASH_BYTES = 1 << 20

# A set has one probe per so many tokens beyond those that a linked set may lack.
EXTRA_PROBES = 12

# Probes that a task packs at a time, and sorts at a time; shingles of the corpus per range of probes.
PROBES_HELD = 400_000
PROBES_SORTED = 250_000
PART_SHINGLES = 3_000_000

OPEN, COUNTED, COUNTS = 0, 1, 2

# Ids of 8 bytes that may be broadcast.
BROADCAST_IDS = 4_000_000

# Sets that may share a token before its class counts as frequent.
RARE_SETS = 16

# Set size per class of frequent tokens: about three tokens of a class meet in a prefix.
CLASS_SIZE = 8

# Up to so many sets under one signature are compared pair by pair, more in blocks.
FEW_SETS = 32

# What a block of sets holds on average, and columns of a matrix made at a time.
BLOCK_SETS = 1024
BLOCK_TOKENS = 500_000
MATRIX_COLUMNS = 4096


def sets_of(batches: Iterator[pa.RecordBatch], shingle_words: int):
    """(batch slice, row, distinct shingle hashes in ascending order) of every text."""
    for batch in batches:
        for part in slabs(batch, "text", HASH_BYTES):
            words, counts = word_hashes(part.column("text"))
            ends = np.cumsum(counts)
            for row, (start, end) in enumerate(zip(ends - counts, ends)):
                yield part, row, np.unique(shingle_hashes(words[start:end], shingle_words))


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit number that equal sets share; 0 for the empty set."""
    if not len(shingles):
        return 0
    total = mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True) + np.uint64(len(shingles)))
    return int(total.view(np.int64)[0])


def spare(n: int, similarity: Fraction) -> int:
    """How many of its n tokens a set may lack in any set that it links with."""
    return n - -(-n * similarity.numerator // similarity.denominator)


def table_of(rows: list, names: list[str], types: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def keyed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key) of every document."""

    def rows(batches):
        found, current = [], None
        for part, row, shingles in sets_of(batches, shingle_words):
            if part is not current:
                if found:
                    yield pack(found, current)
                found, current = [], part
            found.append((len(shingles), set_key(shingles)))
        if found:
            yield pack(found, current)

    def pack(found, part):
        n, key = zip(*found)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(key, pa.int64())],
            ["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, n_shingles bigint, set_key bigint")


def probes(docs: DataFrame, parts: int, shingle_words: int, similarity: Fraction) -> DataFrame:
    """The tokens with the lowest hashes of each set, packed by range of tokens.

    Rows are (part, kind, keys, values).  OPEN: sets and their tokens.  COUNTED: the same, for
    two sets per token that several sets of one task have; all of that task's sets with the token
    have it in their COUNTS (sets and numbers of tokens) instead, so a token that very many
    sets share stays few rows.  A task looks at each set once, however many copies it reads.
    """

    def rows(batches):
        seen, keys, tokens, held = set(), [], [], 0
        for _, _, shingles in sets_of(batches, shingle_words):
            key = set_key(shingles)
            if not key or key in seen:
                continue
            seen.add(key)
            n = len(shingles)
            tokens.append(shingles[: spare(n, similarity) + 1 + n // EXTRA_PROBES])
            keys.append(np.full(len(tokens[-1]), key))
            held += len(keys[-1])
            if held > PROBES_HELD:
                yield pack(np.concatenate(keys), np.concatenate(tokens))
                keys, tokens, held = [], [], 0
            if len(seen) > 1_000_000:
                seen.clear()
        if keys:
            yield pack(np.concatenate(keys), np.concatenate(tokens))

    def pack(keys, tokens):
        order = np.argsort(tokens)
        keys, tokens = keys[order], tokens[order]
        fresh = np.append(True, tokens[1:] != tokens[:-1])
        run = np.flatnonzero(fresh)
        size = np.diff(run, append=len(tokens))
        place = np.arange(len(tokens)) - np.repeat(run, size)
        several = np.repeat(size > 1, size)
        part = (tokens >> np.uint64(32)).astype(np.int64) * parts >> 32
        found = []
        for kind, chosen in ((OPEN, ~several), (COUNTED, several & (place < 2))):
            k, t, p = keys[chosen], tokens[chosen].view(np.int64), part[chosen]
            cuts = np.flatnonzero(np.append(True, p[1:] != p[:-1])) if len(p) else []
            found += [(int(p[a]), kind, k[a:b], t[a:b]) for a, b in zip(cuts, [*cuts[1:], len(p)])]
        counted, times = np.unique(keys[several], return_counts=True)
        if len(counted):
            found.append((int(part[0]), COUNTS, counted, times))
        numbers = pa.list_(pa.int64())
        return table_of(found, ["part", "kind", "keys", "values"], [pa.int64(), pa.int64(), numbers, numbers])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "part bigint, kind bigint, keys array<bigint>, values array<bigint>")


def count_shared(table: pa.Table) -> pa.Table:
    """(set_key, shared): tokens of one part that each set has in common with another one.

    Each row's tokens are in ascending order, so a range of tokens is a slice of every row; one range after
    another is sorted, and no copy of the whole part is made.
    """
    rows, found = [], []
    for kind, keys, values in zip(table.column("kind").to_pylist(), table.column("keys"), table.column("values")):
        keys, values = keys.values.to_numpy(), values.values.to_numpy()
        if kind == COUNTS:
            found.append((keys, values))
        elif len(keys):
            rows.append((kind == OPEN, keys, values.view(np.uint64)))
    if rows:
        low, high = min(int(t[0]) for _, _, t in rows), max(int(t[-1]) for _, _, t in rows)
        ranges = sum(len(t) for _, _, t in rows) // PROBES_SORTED + 1
        borders = np.array([low + (high - low) * k // ranges for k in range(1, ranges)], np.uint64)
        cuts = [[0, *np.searchsorted(t, borders).tolist(), len(t)] for _, _, t in rows]
        for k in range(ranges):
            keys, tokens = (np.concatenate([r[i][c[k]: c[k + 1]] for r, c in zip(rows, cuts)]) for i in (1, 2))
            alone = np.repeat([r[0] for r in rows], [c[k + 1] - c[k] for c in cuts])
            found.append(np.unique(keys_in_common(keys, tokens, alone), return_counts=True))
    keys, times = (np.concatenate([np.zeros(0, np.int64), *column]) for column in (zip(*found) if found else ((), ())))
    out, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, times, len(out))
    return pa.table({"set_key": pa.array(out, pa.int64()), "shared": pa.array(total.astype(np.int64))})


def keys_in_common(keys: np.ndarray, tokens: np.ndarray, counting: np.ndarray) -> np.ndarray:
    """The key of each ``counting`` entry whose token occurs under another key too."""
    if not len(keys):
        return keys
    order = np.argsort(tokens)
    keys, tokens = keys[order], tokens[order]
    run = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    several = np.minimum.reduceat(keys, run) != np.maximum.reduceat(keys, run)
    return keys[np.repeat(several, np.diff(run, append=len(tokens))) & counting[order]]


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(set_key, shingles): the whole sets of the given documents."""

    def rows(batches):
        found, held = [], 0
        for _, _, shingles in sets_of(batches, shingle_words):
            found.append((set_key(shingles), shingles.view(np.int64)))
            held += len(shingles)
            if held > 500_000:
                yield table_of(found, ["set_key", "shingles"], [pa.int64(), pa.list_(pa.int64())])
                found, held = [], 0
        if found:
            yield table_of(found, ["set_key", "shingles"], [pa.int64(), pa.list_(pa.int64())])

    return docs.select("doc_id", "text").mapInArrow(rows, "set_key bigint, shingles array<bigint>")


def chosen_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id, null included, is among ``ids``."""
    ids = stored(ids.select(F.col("doc_id").alias("id")).distinct(), "chosen")
    if ids.count() <= BROADCAST_IDS:
        # So few ids go to the texts; more of them meet the texts in a shuffle.
        ids = F.broadcast(ids)
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), "left_semi")


def candidates_sets(docs: DataFrame, keys: DataFrame, shingle_words: int, similarity: Fraction) -> DataFrame:
    """(set_key, shingles) of every set that has enough tokens in common with others to link.

    Of the lowest-hashed tokens of a set, ``spare`` at most are missing in a linked set.  The
    probes take in a share more, so all of these must occur in other sets.
    """
    total = keys.agg(F.sum("n_shingles")).first()[0] or 0
    parts = -(-total // PART_SHINGLES) or 1
    counts = (probes(docs, parts, shingle_words, similarity).groupBy("part")
              .applyInArrow(count_shared, "set_key bigint, shared bigint")
              .groupBy("set_key").agg(F.sum("shared").alias("shared")))
    # A linked set may be smaller, and then has fewer probes beyond those that the other may lack.
    least = F.floor(F.col("n_shingles") * float(similarity) / EXTRA_PROBES)
    chosen = (keys.where("set_key <> 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
              .join(counts, "set_key").where(F.col("shared") > least).select("doc_id"))
    return shingle_sets(chosen_documents(docs, chosen), shingle_words).dropDuplicates(["set_key"])


def signatures(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """(signature, set_key, n): where each set stands in the index."""
    tokens = sets.select("set_key", F.explode("shingles").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    known = (tokens.join(shared, "token").groupBy("set_key")
             .agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("shared")))
    sized = sets.select("set_key", F.size("shingles").cast("bigint").alias("n")).join(known, "set_key")
    # A prefix takes at most one token more per class than a linked set may lack; the rest stays in the JVM.
    most = F.ceil(F.col("n") * (1 - float(similarity)) + F.col("n") / (CLASS_SIZE * float(similarity))) + 3
    sized = sized.select("set_key", "n", F.size("shared").alias("known"), F.slice("shared", F.lit(1), most.cast("int")).alias("shared"))

    def rows(batches):
        for batch in batches:
            found = []
            for key, n, known, shared in zip(*(batch.column(c).to_pylist() for c in ("set_key", "n", "known")),
                                             batch.column("shared")):
                fields = shared.values
                for s in prefix_signatures(n, known, fields.field("sets").to_numpy(),
                                           fields.field("token").to_numpy().view(np.uint64), similarity):
                    found.append((s, key, n))
            yield table_of(found, ["signature", "set_key", "n"], [pa.int64()] * 3)

    return sized.mapInArrow(rows, "signature bigint, set_key bigint, n bigint")


def size_level(n: int, similarity: Fraction) -> int:
    """Sizes of linked sets are at most one level apart."""
    return int(np.floor(np.log(n) / -np.log(float(similarity)) + 1e-9))


def prefix_signatures(n: int, known: int, sets: np.ndarray, tokens: np.ndarray, similarity: Fraction) -> set[int]:
    """The signatures of a set of n tokens, of which other sets have ``known`` too; given the rarest of these in order.

    Tokens that no other set has come first in the order.  A linked set lacks at most
    ``spare`` tokens, so one more single token finds it; a class with c tokens in the prefix
    finds it by a combination of two once c - 1 of them count.
    """
    needed = spare(n, similarity) + 1 - (n - known)
    if needed <= 0:
        return set()
    rare = int(np.searchsorted(sets, RARE_SETS, side="right"))
    out = set(tokens[: min(rare, needed)].view(np.int64).tolist())
    needed -= rare
    if needed <= 0:
        return out
    if n * similarity <= 1:
        # Such small sets may have a single token in common.
        out.update(tokens[rare:].view(np.int64).tolist())
    level = size_level(n, similarity)
    # A linked set may stand one level higher or lower; both then share the higher one's classes.
    for at in (level, level + 1):
        classes = max(1, int(float(similarity) ** -at) // CLASS_SIZE)
        members: dict[int, list[int]] = {}
        left = needed
        for token in tokens[rare:].tolist():
            members.setdefault(token % classes, []).append(token)
            left -= len(members[token % classes]) > 1
            if not left:
                break
        pairs = np.array([p for m in members.values() for p in subsets(sorted(m), 2)], np.uint64).reshape(-1, 2)
        out.update(mix(mix(pairs[:, 0] + np.uint64(at)) + pairs[:, 1]).view(np.int64).tolist())
    return out


def linked(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough, compared exactly."""
    a = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    b = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right")).cast("bigint")
    union = F.size("left") + F.size("right") - both
    return (pairs.join(a, "a").join(b, "b")
            .where(both * similarity.denominator >= union * similarity.numerator).select("a", "b"))


def labelled(index: DataFrame, classes: DataFrame | None) -> DataFrame:
    """The index with each set's component so far, at first the set itself."""
    if classes is None:
        return index.withColumn("component", F.col("set_key"))
    known = classes.withColumnRenamed("node", "set_key")
    return index.join(known, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))


def fits(n: str, m: str, similarity: Fraction):
    """Whether sets of these sizes can be similar enough at all."""
    return ((F.least(n, m) * similarity.denominator) >= (F.greatest(n, m) * similarity.numerator))


def open_signatures(placed: DataFrame) -> DataFrame:
    """Signatures whose sets are in several components: their size, and one set of the largest."""
    parts = placed.groupBy("signature", "component").agg(
        F.count("*").alias("size"), F.min(F.struct("set_key", "n")).alias("first"))
    return (parts.groupBy("signature")
            .agg(F.count("*").alias("parts"), F.sum("size").alias("size"),
                 F.max(F.struct("size", "first", "component")).alias("chosen"))
            .where("parts > 1").drop("parts"))


def set_components(index: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """(node, component) for every set that links with another one.

    First, one set under every signature is compared with all others there, which brings
    most of a large group of near copies into one component.  Then only sets that are still
    in different components are compared: pair by pair under signatures of few sets, and
    in blocks where a signature has many.
    """
    placed = labelled(index, None)
    opened = stored(open_signatures(placed), "signatures")
    current = placed.join(opened, "signature").where("set_key <> chosen.first.set_key")
    found = (current.where(fits("n", "chosen.first.n", similarity))
             .select(F.col("chosen.first.set_key").alias("a"), F.col("set_key").alias("b")).distinct())
    classes = stored(components(linked(found, sets, similarity)), "components")

    placed = stored(labelled(current.select("signature", "set_key", "n"), classes), "index")
    current = placed.join(stored(open_signatures(placed), "signatures"), "signature")
    few = current.where(F.col("size") <= FEW_SETS)
    other = few.select("signature", F.col("set_key").alias("b"), F.col("n").alias("m"),
                       F.col("component").alias("other"))
    found = (few.select("signature", "set_key", "n", "component").join(other, "signature")
             .where("set_key < b and component <> other").where(fits("n", "m", similarity))
             .select(F.col("set_key").alias("a"), "b").distinct())
    links = linked(found, sets, similarity).unionByName(
        links_in_blocks(current.where(F.col("size") > FEW_SETS), sets, similarity))
    return components(links.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def links_in_blocks(current: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs (a, b) that join all linked sets which meet under the given signatures.

    Sets that meet, directly or through others, form a family.  A family is dealt into
    blocks of bounded size, and each pair of blocks is one task's work: a matrix product
    counts the common tokens of all its pairs, and only enough pairs to
    connect them come out, never all that are similar.
    """
    meetings = current.select(F.col("chosen.first.set_key").alias("a"), F.col("set_key").alias("b"))
    families = components(meetings)
    known = families.withColumnRenamed("node", "set_key").withColumnRenamed("component", "family")
    members = stored(known.join(sets, "set_key"), "families")
    sizes = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum(F.size("shingles")) / BLOCK_TOKENS)).alias("blocks"))
    dealt = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    paired = dealt.select("family", "set_key", "shingles", "block", other).select(
        "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_key", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_numpy()
        return connecting_pairs(keys, table.column("shingles").combine_chunks(), similarity)

    return paired.groupBy("family", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def connecting_pairs(keys: np.ndarray, shingles: pa.ListArray, similarity: Fraction) -> pa.Table:
    """(a, b) pairs of keys that connect exactly the sets connected by links among these."""
    sizes = np.diff(shingles.offsets.to_numpy()).astype(np.float32)
    tokens, at, counts = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(keys)), sizes.astype(np.int64))
    column = np.cumsum(counts > 1) - 1
    kept = counts[at] > 1
    rows, at = rows[kept], column[at[kept]]
    order = np.argsort(at, kind="stable")
    rows, at = rows[order], at[order]
    both = np.zeros((len(keys), len(keys)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        start, end = np.searchsorted(at, [first, first + MATRIX_COLUMNS])
        matrix = np.zeros((len(keys), MATRIX_COLUMNS), np.float32)
        matrix[rows[start:end], at[start:end] - first] = 1
        both += matrix @ matrix.T
    union = sizes[:, None] + sizes[None, :] - both
    # Counts below 2 ** 24 are exact in single precision.
    near = both * similarity.denominator >= union * similarity.numerator
    label = np.arange(len(keys))
    while True:
        least = np.where(near, label[None, :], len(keys)).min(axis=1, initial=len(keys))
        least = np.minimum(least, label)
        if (least == label).all():
            break
        label = least
    linked_ones = np.flatnonzero(label != np.arange(len(keys)))
    return pa.table({"a": pa.array(keys[label[linked_ones]]), "b": pa.array(keys[linked_ones])})


def grouped(keys: DataFrame, classes: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every keyed document, given the components of their sets."""
    classes = classes.withColumnRenamed("node", "set_key")
    least = keys.where("set_key <> 0").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    placed = least.join(classes, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    roots = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(roots, "component").select("set_key", "component_id")
    return keys.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      similarity: Fraction = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of linked documents each one belongs to.

    Takes (doc_id, text) and ignores other columns.  Two documents link when their sets
    of ``shingle_words``-word shingles have at least this Jaccard ``similarity`` (a fraction
    from 1/2 up); component_id is the smallest doc_id reachable over links.  Shorter
    texts have one shingle, the whole sequence; texts without words, and nulls, have none
    and stand alone.  Every row of a repeated doc_id is kept; an empty table gives no rows.
    """
    if similarity < Fraction(1, 2):
        raise ValueError("the similarity must be 1/2 or more")
    keys = stored(keyed(docs, shingle_words), "set-keys")
    sets = stored(candidates_sets(docs, keys, shingle_words, similarity), "shingle-sets")
    index = stored(signatures(sets, similarity), "signatures")
    return grouped(keys, set_components(index, sets, similarity))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return similar_documents(documents(spark, tables_dir))
