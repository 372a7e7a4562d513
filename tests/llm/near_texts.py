"""Made-up texts with near copies, and their groups by brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations


def near_texts(seed=0):
    """Families of copies with a few changed words, exact copies, short and empty texts."""
    rng = random.Random(seed)
    out = [None, "", " \t", "A b", "a B", "a b c"]
    for size, changes in ((40, 2), (60, 6), (30, 3)):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        for _ in range(45):
            copy = list(base)
            for _ in range(rng.randrange(changes + 1)):
                copy[rng.randrange(size)] = f"x{rng.randrange(10_000)}"
            out.append(" ".join(copy))
    return out


def components_by_force(texts, least, size=5):
    """(row, shingles, least linked row) of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]
