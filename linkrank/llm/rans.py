"""Range asymmetric numeral systems over token ids, with many interleaved lanes.

Token i of a block belongs to lane ``i % lanes``; each step codes one token of
every lane at once.  All lanes share one static frequency table and one stream of
32-bit words, and the lanes' states are saved every few steps, so that decoding
can start at any checkpoint (J. Duda, 2013; F. Giesen, 2014).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A lane's state stays in [2**31, 2**63); it sheds or takes one 32-bit word per token at most.
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass
class Table:
    """Frequencies that sum to ``2**bits``; a token that never occurs has none."""

    frequencies: np.ndarray
    bits: int

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "Table":
        counts = np.asarray(counts, np.uint64)
        seen = counts > 0
        bits = max(12, int(len(counts)).bit_length() + 3)
        frequencies = np.zeros(len(counts), np.uint64)
        if seen.any():
            free = (1 << bits) - int(seen.sum())
            share = counts[seen].astype(np.float64) / float(counts.sum())
            frequencies[seen] = 1 + np.floor(share * free * (1 - 1e-12)).astype(np.uint64)
            frequencies[int(counts.argmax())] += np.uint64((1 << bits) - int(frequencies.sum()))
        return cls(frequencies, bits)

    def __post_init__(self):
        self.frequencies = np.asarray(self.frequencies, np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    def symbols(self) -> np.ndarray:
        """The token of each of the ``2**bits`` slots."""
        kind = np.uint16 if len(self.frequencies) <= 1 << 16 else np.uint32
        return np.repeat(np.arange(len(self.frequencies), dtype=kind), self.frequencies.astype(np.int64))


@dataclass
class Coded:
    """One coded block: states[k] and positions[k] start decoding at step k * every."""

    count: int
    every: int
    states: np.ndarray
    positions: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray, table: Table, lanes: int = 1024, every: int = 256) -> Coded:
    frequencies, starts = table.frequencies[ids], table.starts[ids]
    if len(ids) and not frequencies.all():
        raise ValueError("a token has no frequency in the table")
    shift, bits = np.uint64(63 - table.bits), np.uint64(table.bits)
    x = np.full(lanes, LOWEST, np.uint64)
    shed: list[np.ndarray] = []
    states, left, count = [], [], 0
    for step in range((len(ids) + lanes - 1) // lanes - 1, -1, -1):
        f = frequencies[step * lanes: (step + 1) * lanes]
        y = x[: len(f)]
        full = np.flatnonzero((y >> shift) >= f)
        if len(full):
            over = y[full]
            shed.append(over.astype(np.uint32))
            y[full] = over >> WORD
            count += len(full)
        whole = y // f
        y[:] = (whole << bits) + (y - whole * f) + starts[step * lanes: (step + 1) * lanes]
        if step % every == 0:
            states.append(x.copy())
            left.append(count)
    words = np.concatenate(shed[::-1]) if shed else np.zeros(0, np.uint32)
    return Coded(len(ids), every, np.array(states[::-1], np.uint64).reshape(-1, lanes),
                 count - np.array(left[::-1], np.int64), words)


def decode(coded: Coded, table: Table, symbols: np.ndarray | None = None,
           first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from checkpoint ``first`` up to checkpoint ``last`` (by default, to the end)."""
    symbols = table.symbols() if symbols is None else symbols
    lanes = coded.states.shape[1]
    last = len(coded.states) if last is None else min(last, len(coded.states))
    if first >= last:
        return np.zeros(0, np.uint32)
    begin, end = first * coded.every * lanes, min(last * coded.every * lanes, coded.count)
    out = np.empty(end - begin, np.uint32)
    x, at = coded.states[first].copy(), int(coded.positions[first])
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for place in range(0, end - begin, lanes):
        y = x[: min(lanes, end - begin - place)]
        slot = y & mask
        found = symbols[slot]
        out[place: place + lanes] = found
        y[:] = table.frequencies[found] * (y >> bits) + slot - table.starts[found]
        short = np.flatnonzero(y < LOWEST)
        if len(short):
            y[short] = (y[short] << WORD) | coded.words[at: at + len(short)]
            at += len(short)
    return out
