"""The arithmetic of a hidden Markov model over symbol sequences, on many sequences at once.

State 0 stands for the end of a text and shows only symbol 0; what follows it is
the distribution of first states.  A corpus is then one long sequence, and the
probabilities of all finite texts add up to one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = 0


@dataclass
class Model:
    """moves[i, j]: from state i to j; shows[m, j]: symbol m in state j."""

    moves: np.ndarray
    shows: np.ndarray

    @classmethod
    def random(cls, states: int, counts: np.ndarray, seed: int = 1) -> "Model":
        """States that differ at random from the symbols' overall shares and mostly stay as they are."""
        rng = np.random.default_rng(seed)
        moves = np.full((states, states), 0.1 / max(1, states - 2)) + np.eye(states) * 0.85
        moves[:, END], moves[END] = 0.01, [0.01, *[1] * (states - 1)]
        shows = (counts[:, None] + 0.1) * rng.gamma(1.0, 1.0, (len(counts), states))
        return cls(moves, shows).fixed()

    def fixed(self) -> "Model":
        """With every distribution summing to one and the end in its own state."""
        self.shows[END], self.shows[:, END], self.shows[END, END] = 0, 0, 1
        self.moves /= self.moves.sum(1, keepdims=True)
        self.shows /= self.shows.sum(0)
        return self


def expected_counts(model: Model, symbols: np.ndarray, length: int = 256) -> tuple[np.ndarray, np.ndarray, float]:
    """Baum-Welch counts (state to state, symbol in state) of a long sequence, in windows of ``length``,
    and the sum of the windows' log-likelihoods."""
    states = len(model.moves)
    moved, shown, likelihood = np.zeros((states, states)), np.zeros((len(model.shows), states)), 0.0
    start = np.linalg.matrix_power(model.moves, 64).mean(0)
    rows = len(symbols) // length
    for part in (symbols[: rows * length].reshape(rows, length), symbols[rows * length:].reshape(1, -1)):
        n, steps = part.shape
        if not part.size:
            continue
        seen = model.shows[part.T]
        forward, scale = np.empty((steps, n, states)), np.empty((steps, n, 1))
        state = np.broadcast_to(start, (n, states))
        for t in range(steps):
            state = (state @ model.moves if t else state) * seen[t]
            scale[t] = state.sum(1, keepdims=True) + 1e-300
            state = state / scale[t]
            forward[t] = state
        likelihood += float(np.log(scale).sum())
        back = np.ones((n, states))
        for t in range(steps - 1, -1, -1):
            ahead = seen[t] * back / scale[t]
            forward[t] *= back
            if t:
                moved += forward[t - 1].T @ ahead
                back = ahead @ model.moves.T
        at = part.T.ravel()
        for s in range(states):
            shown[:, s] += np.bincount(at, forward[:, :, s].ravel(), len(shown))
    return moved * model.moves, shown, likelihood


def improved(moved: np.ndarray, shown: np.ndarray, totals: np.ndarray) -> Model:
    """The model that the expected counts make likeliest, smoothed by the symbols' overall shares."""
    share = (totals + 0.1) / (totals + 0.1).sum()
    return Model(moved + 0.1, shown + share[:, None] * 10).fixed()


def log10_probabilities(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 of the exact probability of each sequence, by the scaled forward recursion.

    ``symbols`` holds the sequences one after another.  The longest go first, so that those
    still running at any step are the first rows.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    state = np.tile(model.moves[END], (len(lengths), 1))
    out = np.zeros(len(lengths))
    running = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")
    for t, n in enumerate(running):
        state = (state[:n] @ model.moves if t else state[:n]) * model.shows[symbols[starts[:n] + t]]
        scale = state.sum(1)
        out[:n] += np.log10(scale)
        state /= scale[:, None]
    back = np.empty(len(out))
    back[order] = out
    return back
