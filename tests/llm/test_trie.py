"""Prefix tries of made-up conversations, against a plain count of all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from linkrank.llm.radix import RadixTree
from linkrank.llm.trie import conversation_nodes

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, path string"


def nodes_by_force(turns, conv_ids):
    """The trie of conversations whose turns have distinct numbers."""
    whole = {c: tuple((r or "", t or "") for _, r, t in sorted(
        ((-1 if n is None else n, r, t) for k, n, r, t in turns if k == c), key=lambda x: x[0])) for c in conv_ids}
    members = {}
    for c, path in whole.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(c)
    rows = []
    for top, convs in members.items():
        below = [p for p in members if p[:len(top)] == top]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = ",".join(str(c) for c in sorted(convs) if whole[c] == top)
        rows.append((min(convs), len(top), min(members[top[:-1]]) if top else None, len(convs),
                     sum(len(p) == len(top) + 1 for p in below), len(leaves),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("tree_turns", [0, 7, 100_000])
def test_nodes_equal_a_plain_count(spark, tree_turns):
    rng = random.Random(5)
    turns = []
    for c in range(120):
        # Conversations that begin alike, that equal each other and that begin others.
        length = rng.choice([0, 1, 2, 3, 6, 40]) if c % 3 else 4
        kinds = 1 if c % 3 == 0 else 2
        turns += [(c * 50 - 900, n if n else None, rng.choice(["user", None]) if n == 2 else "user",
                   f"é{rng.randrange(kinds)}" if n % 4 else None) for n in range(length)]
    ids = sorted({c * 50 - 900 for c in range(120)})
    frame = spark.createDataFrame([(*t, "x", "y") for t in turns], TURNS).repartition(5)
    known = spark.createDataFrame([(c,) for c in [*ids, *ids[:5], None]], "conv_id bigint")
    found = sorted(map(tuple, conversation_nodes(frame, known, tree_turns).collect()), key=lambda r: r[:2])
    assert found == nodes_by_force(turns, ids)


def test_no_conversations_have_no_nodes(spark):
    frame = spark.createDataFrame([], TURNS)
    assert conversation_nodes(frame, frame.select("conv_id")).count() == 0


def test_repeated_turns_count_each_time(spark):
    frame = spark.createDataFrame([(1, 0, "user", "a", "", "")] * 2 + [(2, 0, "user", "a", "", "")], TURNS)
    found = conversation_nodes(frame, frame.select("conv_id")).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in found] == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)]


def test_tree_layouts_keep_all_children():
    rng = random.Random(0)
    keys = {bytes(rng.choices(range(256), k=2 * rng.randrange(4))) for _ in range(3000)}
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    paths = []
    for parent, part, value in tree.aligned(2):
        paths.append((paths[parent] if parent >= 0 else b"") + part)
        assert value == (paths[-1] if paths[-1] in keys else None)
    assert sorted(paths) == sorted({key[:n] for key in keys for n in range(0, len(key) + 1, 2)})
