"""The words of many texts at once, as 64-bit hashes.

A word is a run of bytes other than white space (U+0020, U+0009-U+000D), with A-Z
in lower case.  Whole Arrow batches are cut and hashed with array operations, a
few nanoseconds a byte; no Python string is made.  Equal words have equal hashes
on every machine; different ones collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII characters other than letters; every byte of a longer character counts as a letter.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (splitmix64's finish)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random number for every byte value, with A-Z those of a-z, and powers of an odd number.
BYTE_VALUES = mix((LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
FACTOR = np.uint64(0xD6E8FEB86659FD93)
_POWERS = [np.ones(1, np.uint64)]


def powers(n: int) -> np.ndarray:
    """FACTOR ** 0 .. n - 1, modulo 2 ** 64."""
    if len(_POWERS[0]) < n:
        size = max(n, 2 * len(_POWERS[0]), 1024)
        factors = np.full(size, FACTOR, np.uint64)
        factors[0] = 1
        _POWERS[0] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(the UTF-8 bytes of all texts, where each begins and the last ends); null is empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, between: np.ndarray = SPACE, begin_bytes: int = 0) -> tuple[np.ndarray, ...]:
    """(hashes of all words in order, number of words per text).

    ``between`` tells which bytes separate words.  With ``begin_bytes``, a third array
    holds the hashes of every word's first so many bytes.
    """
    empty = [np.zeros(0, np.uint64)] * bool(begin_bytes)
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64), *empty
    solid = ~between[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | begins[1:-1]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64), *empty
    kept = data[solid]
    # Where each word begins among the bytes that belong to words.
    first = (np.cumsum(solid) - 1)[starts]
    lengths = np.diff(first, append=len(kept))
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    values = BYTE_VALUES[kept] * powers(int(lengths.max()))[place]
    out = mix(np.add.reduceat(values, first)), np.diff(np.searchsorted(starts, offsets))
    if begin_bytes:
        values[place >= begin_bytes] = 0
        out += (mix(np.add.reduceat(values, first) + np.uint64(begin_bytes)),)
    return out


def beginning_hashes(texts: pa.Array, between: np.ndarray, sizes: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """(place of the text, hash) of every word, and of every word's first so many bytes for each of ``sizes``.

    A word with fewer bytes has no such beginning; one with as many is its own.
    """
    data, offsets = text_bytes(texts)
    # One place more than there are bytes, so that the last word ends too.
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~between[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | begins[1:]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = solid[:-1] & (~solid[1:] | begins[1:])
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    rows, lengths = np.searchsorted(offsets, starts, side="right") - 1, ends - starts
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(int(place.max(initial=0)) + 1)[place], out=sums[1:])
    found = [(rows, mix(sums[ends] - sums[starts]))]
    for size in sizes:
        long = lengths >= size
        at = starts[long]
        found.append((rows[long], mix(sums[at + size] - sums[at] + np.uint64(size))))
    return np.concatenate([r for r, _ in found]), np.concatenate([h for _, h in found])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; with fewer words, of the whole sequence as one."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * FACTOR + words[k: k + len(out)]
    # The sequence's length counts too, so that a short text never equals a run inside a longer one.
    return mix(out + np.uint64(size))
