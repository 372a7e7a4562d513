"""The prefix trie of a corpus of conversations: which turns many of them begin with.

Each turn becomes an id of fixed width (a digest of role and text, then the text's size, big-endian),
and a conversation the string of its turns' ids.  Distinct strings are sorted across all tasks; each task
puts its range, piece by piece, into adaptive radix trees, whose turn-aligned depths are the
trie's nodes.  A piece knows how many turns it shares with the strings before it, so every count of
a node is a plain sum over the few pieces that hold it, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.radix import RadixTree, common_bytes
from linkrank.llm.shared import stored
from linkrank.session import checkpoint_root

# Bytes of a turn's id: its MD5 digest and the size of its text.
SIZE_BYTES = 4
TURN_BYTES = 16 + SIZE_BYTES

# Turns in one radix tree; a longer conversation has its own.
TREE_TURNS = 100_000

# A node with more than this share of all nodes as children has its row broadcast to them.
WIDE_SHARE = 1000

# Conversation ids with equal higher bits are written out together.
RUN_BITS = 12

NODES = ("node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint")


def turn_id(role: Column, text: Column) -> Column:
    """A turn's id in hexadecimal digits."""
    size = F.octet_length(text)
    return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(size), 2 * SIZE_BYTES, "0"))


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path): the ids of each conversation's turns in order, one after another."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.struct("turn", turn_id(role, text).alias("id")).alias("turn"))
    # A null turn names the conversation and adds nothing to its list.
    named = conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"))
    ordered = F.array_sort(F.collect_list("turn"))
    path = F.unhex(F.array_join(F.transform(ordered, lambda t: t["id"]), ""))
    return rows.unionByName(named).where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


def tree_nodes(rows: list[tuple[bytes, int, int]], before: int, extended: bool) -> pa.RecordBatch:
    """The nodes of sorted distinct paths (path, smallest conv_id, conversations), with this piece's share of all counts.

    The first path shares ``before`` turns with the path before it (-1: there is none); the nodes up
    to there were counted with that one.  ``extended`` tells that the path after begins with the last one.
    """
    tree = RadixTree()
    for k, (path, *_) in enumerate(rows):
        tree.insert(path, k)
    first, last = rows[0][0], len(rows) - 1
    parents, depths, hashes, sizes, seen, least, convs, open_end = [], [], [], [], [], [], [], []
    for parent, turn, end in tree.aligned(TURN_BYTES):
        depth = depths[parent] + 1 if parent >= 0 else 0
        digest = hashes[parent].copy() if parent >= 0 else hashlib.md5()
        digest.update(turn)
        parents.append(parent)
        depths.append(depth)
        hashes.append(digest)
        sizes.append(int.from_bytes(turn[-SIZE_BYTES:], "big"))
        # Nodes of the path before lie along the first one.
        seen.append(depth <= before and (parent < 0 or seen[parent])
                    and first.startswith(turn, max(0, depth - 1) * TURN_BYTES))
        least.append(rows[end][1] if end is not None else None)
        convs.append(rows[end][2] if end is not None else 0)
        open_end.append(extended and end == last)
    n = len(parents)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    inner = bytearray(n)
    for k in range(n - 1, -1, -1):
        if not inner[k] and not open_end[k]:
            leaves[k] = 1
        saved[k] += (convs[k] - (not seen[k])) * sizes[k]
        parent = parents[k]
        if parent >= 0:
            inner[parent] = 1
            children[parent] += not seen[k]
            convs[parent] += convs[k]
            leaves[parent] += leaves[k]
            saved[parent] += saved[k]
            if least[parent] is None or least[k] < least[parent]:
                least[parent] = least[k]
    digests = [h.digest() for h in hashes]
    above = [digests[p] if p >= 0 else None for p in parents]
    return pa.RecordBatch.from_arrays(
        [pa.array(digests, pa.binary()), pa.array(above, pa.binary()),
         *(pa.array(c, pa.int64()) for c in (depths, least, convs, children, leaves, saved))],
        ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def borders(ranged: DataFrame) -> dict[int, tuple[int, bool]]:
    """Per part of the sorted paths: turns shared with the part before, and whether the next part extends its last path.

    Only the first and last path of each part meet in one task, and two numbers a part come back.
    """
    ends = ranged.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("part")
    beside = ends.select("part", "first", "last", F.lag("last").over(order).alias("before"),
                         F.lead("first").over(order).alias("after"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            shared = [-1 if r["before"] is None else common_bytes(r["before"], r["first"]) // TURN_BYTES for r in rows]
            after = [r["after"] is not None and r["after"].startswith(r["last"]) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(shared, pa.int64()), pa.array(after, pa.bool_())],
                                             ["part", "shared", "extended"])

    return {r.part: (r.shared, r.extended)
            for r in beside.mapInArrow(compare, "part int, shared bigint, extended boolean").collect()}


def trie_nodes(members: DataFrame, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row per node of the trie of (conv_id, path)."""
    checkpoint_root(members.sparkSession)
    distinct = members.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    # A checkpoint keeps the parts and their order, so both passes see the same ranges.
    ranged = (distinct.repartitionByRange("path").sortWithinPartitions("path").checkpoint()
              .withColumn("part", F.spark_partition_id()))
    beside = members.sparkSession.sparkContext.broadcast(borders(ranged))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, before, extended = [], 0, -1, False
        for batch in batches:
            for part, path, conv_id, n in zip(*(batch.column(c).to_pylist() for c in ("part", "path", "conv_id", "n"))):
                if not held:
                    before, extended = beside.value[part]
                elif turns > tree_turns:
                    last = held[-1][0]
                    yield tree_nodes(held, before, path.startswith(last))
                    before = common_bytes(last, path) // TURN_BYTES
                    held, turns = [], 0
                held.append((path, conv_id, n))
                turns += len(path) // TURN_BYTES + 1
        if held:
            yield tree_nodes(held, before, extended)

    counts = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return ranged.select("part", "path", "conv_id", "n").mapInArrow(grow, NODES).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *counts)


def with_parents(nodes: DataFrame) -> DataFrame:
    """The nodes with ``parent_conv_id``, the conv_id of the node above; null for the root."""
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # Few nodes can have so large a share of all nodes as children: their number is below WIDE_SHARE.
    wide = F.col("n_children") > nodes.count() / WIDE_SHARE
    few = F.broadcast(above.where(wide).drop("n_children").withColumnRenamed("parent_conv_id", "wide_conv_id"))
    marked = nodes.join(few, "parent", "left")
    near = marked.where("wide_conv_id is not null or parent is null").withColumn("parent_conv_id", F.col("wide_conv_id"))
    far = marked.where("wide_conv_id is null and parent is not null").join(above.where(~wide).drop("n_children"), "parent")
    return near.unionByName(far).drop("wide_conv_id")


def end_digests(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of the conv_ids whose conversations end at a node, ascending, comma-joined.

    Runs of ids are written out in many tasks; the digest then takes in run after run, never a node's whole list.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    runs = (members.select(F.unhex(F.md5("path")).alias("node"), "conv_id", F.shiftright("conv_id", RUN_BITS).alias("run"))
            .groupBy("node", "run").agg(ids.alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == current:
                    sha.update(b",")
                else:
                    done += [(current, sha.hexdigest())] if sha else []
                    current, sha = node, hashlib.sha256()
                sha.update(ids.encode())
            yield pack(done)
        if sha:
            yield pack([(current, sha.hexdigest())])

    def pack(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                          ["node", "ends_sha256"])

    return (runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations: its first ``depth`` turns.

    Takes the turns (conv_id, turn, role, text) and the conv_id of every conversation, since some
    may have no turn; other columns are ignored.  Turns are ordered by ``turn``, null first, and equal
    numbers by the turns' digests; repeated turns all count.  A null role or text is empty;
    rows without a conv_id are left out, and no conversations give no rows.

    Returns, per node: conv_id, the smallest among the conversations that begin so; depth, 0 for
    the root; parent_conv_id, the conv_id of the node one turn above; n_convs; n_children; n_leaves,
    nodes without children in its subtree, itself included; saved_tokens, the bytes of text that its subtree spares by storing
    shared turns once; ends_sha256, a digest of the conversations that end there.
    """
    members = stored(paths(turns, conversations), "conversation-paths")
    nodes = stored(trie_nodes(members, tree_turns), "trie-nodes")
    nothing = hashlib.sha256().hexdigest()
    return with_parents(nodes).join(end_digests(members), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
