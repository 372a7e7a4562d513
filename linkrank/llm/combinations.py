"""Which lengths to put together so that they fill windows, solved on a histogram.

The plan depends on how many pieces have each length, not on how many pieces
there are, so its size and its cost are the same for any corpus.
"""

from __future__ import annotations

import numpy as np

# Rounds of projected gradient descent on the repeat counts.
DESCENT_ROUNDS = 100


def shallow_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of the given lengths that fill the window exactly; 0 pads a pair."""
    present = np.zeros(window + 1, bool)
    present[lengths[lengths < window]] = True
    present[0] = True
    sizes = np.flatnonzero(present)
    a, b = np.meshgrid(sizes, sizes, indexing="ij")
    c = window - a - b
    kept = (a <= b) & (b <= c) & (b > 0)
    a, b, c = a[kept], b[kept], c[kept]
    found = present[c]
    return np.stack([a[found], b[found], c[found]], axis=1)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, rounds: int = DESCENT_ROUNDS) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the
    pieces used match the histogram as closely as possible (accelerated projected gradient)."""
    n = len(histogram)
    target = histogram.astype(float).copy()
    target[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(combinations[:, k], x, n) for k in range(combinations.shape[1]))
        out[0] = 0
        return out

    def back(r: np.ndarray) -> np.ndarray:
        return r[combinations].sum(axis=1)

    v = np.ones(len(combinations))
    scale = 1.0
    for _ in range(20):
        v = back(used(v))
        scale = np.linalg.norm(v)
        v /= scale
    step = 1 / (1.05 * scale)
    x = y = np.zeros(len(combinations))
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - step * back(used(y) - target))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def plan_windows(histogram: np.ndarray, window: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """[(repeats, [(length, pieces of that length), ...]), ...] using every piece exactly once.

    ``histogram[l]`` counts the pieces of length l, up to ``window``.  First come
    the combinations that fill a window exactly, as often as least squares says,
    rounded and held to what is left; then the rest is packed greedily, longest
    first, each time with the longest pieces that still fit.
    """
    left = np.array(histogram, np.int64)
    left[0] = 0
    plan = []
    if left[window]:
        plan.append((int(left[window]), [(window, 1)]))
        left[window] = 0
    combinations = shallow_combinations(np.flatnonzero(left), window)
    if len(combinations):
        x = repeat_counts(combinations, left)
        order = np.argsort(-x, kind="stable")
        for k in order[x[order] > 1e-3]:
            sizes, times = np.unique(combinations[k][combinations[k] > 0], return_counts=True)
            n = int(min(np.ceil(x[k]), (left[sizes] // times).min()))
            if n > 0:
                left[sizes] -= n * times
                plan.append((n, list(zip(sizes.tolist(), times.tolist()))))
    while left.any():
        room, longest, parts = window, window, []
        while room and longest:
            fitting = np.flatnonzero(left[: min(room, longest) + 1])
            if not len(fitting):
                break
            size = int(fitting[-1])
            times = int(min(left[size], room // size))
            parts.append((size, times))
            room, longest = room - size * times, size - 1
        repeats = int(min(left[size] // times for size, times in parts))
        for size, times in parts:
            left[size] -= repeats * times
        plan.append((repeats, parts))
    return plan
