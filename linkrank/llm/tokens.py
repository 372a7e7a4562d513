"""Token ids of whole texts, by way of their distinct pieces.

A corpus repeats its words far more often than it invents new ones, and the
pre-tokenizers of word-level BPE vocabularies never join characters across
white space, nor letters with most points.  So each worker cuts texts there with array
operations, knows a piece by its 64-bit hash, encodes every distinct piece
once and copies its ids from then on.  That gives the tokenizer's own ids for the
whole text at a fraction of the cost.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.words import FACTOR, LOWER, mix, powers, text_bytes

TOKENIZER_FILE = "word_bpe_49k.json"

# What a worker remembers before it starts afresh: pieces and ids, together about 70 MB.
MEMORY_PIECES = 1_500_000
MEMORY_IDS = 8_000_000

# Text handled at a time, in bytes, and the part of it that is cut into pieces at a time.
SLAB_BYTES = 4 << 20
WINDOW_BYTES = 1 << 20

# Words joined into one call of the tokenizer.
WORDS_PER_CALL = 256

# Kinds of bytes.  Longer characters and the apostrophe, which may begin a contraction, are OTHER.
SPACE, LETTER, POINT, OTHER = range(4)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = POINT
KINDS[[k for k in range(128) if chr(k).isalpha()]] = LETTER
KINDS[[0x20, *range(0x09, 0x0E)]] = SPACE
KINDS[ord("'")] = OTHER

# 1 / FACTOR, modulo 2 ** 64.
INVERSE = pow(int(FACTOR), -1, 1 << 64)
BYTE_HASHES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def tokenizer_source(path: str | None = None) -> str:
    """The tokenizer's definition as text, to be shipped to the executors.

    ``path`` is the file, or the folder that holds it; by default the folder in
    TOKENIZER_DIR.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


class Places:
    """The place of every known 64-bit hash, found for whole arrays at once."""

    def __init__(self, most: int):
        self.bits = max(10, int(2 * most - 1).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.places = np.zeros(1 << self.bits, np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        slots = self._slots(hashes)
        found = self.keys[slots]
        out = np.where(found == hashes, self.places[slots], -1)
        # Where another hash has the slot, the next ones are tried.
        left = np.flatnonzero((found != hashes) & (found != 0))
        slots = slots[left]
        while len(left):
            slots = (slots + 1) & (len(self.keys) - 1)
            found = self.keys[slots]
            hit = found == hashes[left]
            out[left[hit]] = self.places[slots[hit]]
            more = ~hit & (found != 0)
            left, slots = left[more], slots[more]
        return out

    def add(self, hashes: np.ndarray, first: int) -> None:
        """Give distinct new hashes, none of them 0, the places from ``first`` on."""
        slots, places = self._slots(hashes), np.arange(first, first + len(hashes), dtype=np.int32)
        while len(hashes):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[free]
            # Of several that want one slot, the last one has it.
            won = free & (self.keys[slots] == hashes)
            self.places[slots[won]] = places[won]
            hashes, places, slots = hashes[~won], places[~won], (slots[~won] + 1) & (len(self.keys) - 1)


def plain_tokenizer(source: str):
    """(a tokenizer for words of letters alone, which ids end a word), or None where the definition has another form.

    Such words need no search for their parts, which is half the tokenizer's work.
    """
    from tokenizers import Tokenizer

    form = json.loads(source)
    steps = (form.get("pre_tokenizer") or {}).get("pretokenizers", [])
    suffix = form["model"].get("end_of_word_suffix")
    if not suffix or [s["type"] for s in steps] != ["Split", "ByteLevel"] or form.get("post_processor"):
        return None
    form["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
    normal = form.get("normalizer") or {}
    normal["normalizers"] = [n for n in normal.get("normalizers", []) if n["type"] != "Replace"]
    form["normalizer"] = normal if normal["normalizers"] else None
    form["added_tokens"] = []
    ends = np.zeros(max(form["model"]["vocab"].values()) + 1, bool)
    ends[[i for t, i in form["model"]["vocab"].items() if t.endswith(suffix)]] = True
    return Tokenizer.from_str(json.dumps(form)), ends


class WordEncoder:
    """Encodes texts with one tokenizer, remembering the ids of every piece seen."""

    def __init__(self, source: str, memory_pieces: int = MEMORY_PIECES, memory_ids: int = MEMORY_IDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(source)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.memory_pieces, self.memory_ids = memory_pieces, memory_ids
        self.marks = [t.content for _, t in sorted(self.tokenizer.get_added_tokens_decoder().items())]
        self.mark_id = self.tokenizer.token_to_id(self.marks[-1]) if self.marks else -1
        # Whether points stand apart from letters, and capitals count as small letters.
        self.kinds = KINDS if self._same("ab,cd. (Ef)g;h", "ab , cd . ( Ef ) g ; h") else np.where(KINDS == SPACE, SPACE, OTHER)
        self.values = BYTE_HASHES[LOWER] if self._same("AB cD", "ab cd") else BYTE_HASHES
        self.plain = plain_tokenizer(source)
        self.forget()

    def _same(self, a: str, b: str) -> bool:
        return self._whole(a) == self._whole(b)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def forget(self) -> None:
        """Give back the memory of all pieces; a task does so at its end, as workers live on for other work."""
        self.known = Places(self.memory_pieces)
        self.count = self.used = 0
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int32)
        self.ids = np.zeros(1 << 18, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, ids per word)."""
        if not self.marks:
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            return np.fromiter((i for e in encoded for i in e), np.uint32, int(lengths.sum())), lengths
        joined = self.tokenizer.encode_batch_fast([self.marks[-1].join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, np.uint32)
        cuts = np.flatnonzero(ids == self.mark_id)
        bounds = np.concatenate([[-1], cuts, [len(ids)]])
        return ids[ids != self.mark_id], np.diff(bounds) - 1

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters alone, also once in lower case."""
        tokenizer, ends = self.plain
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        last = np.flatnonzero(ends[ids])
        return (ids, np.diff(last, prepend=-1)) if len(last) == len(words) else self._encode_words(words)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember new pieces, given by their hashes and texts."""
        plain = np.fromiter((w.isalpha() and w.lower().isalpha() for w in words), bool, len(words))
        plain &= self.plain is not None
        for chosen, encode in ((plain, self._encode_plain), (~plain, self._encode_words)):
            places = np.flatnonzero(chosen)
            for at in range(0, len(places), WORDS_PER_CALL):
                part = places[at: at + WORDS_PER_CALL]
                ids, lengths = encode([words[k] for k in part])
                n = self.count
                if n + len(part) > len(self.starts):
                    self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
                    self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
                while self.used + len(ids) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
                self.ids[self.used: self.used + len(ids)] = ids
                self.starts[n: n + len(part)] = self.used + np.cumsum(lengths) - lengths
                self.lengths[n: n + len(part)] = lengths
                self.used += len(ids)
                self.count += len(part)
            self.known.add(hashes[places], self.count - len(places))

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begins, ends, hashes) of all pieces of the texts in ``data``."""
        kinds = self.kinds[data]
        solid = kinds != SPACE
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~solid[1:] | ~solid[:-1] | (kinds[1:] + kinds[:-1] == LETTER + POINT) & (kinds[1:] != kinds[:-1])
        cut[offsets] = True
        begins, ends = np.flatnonzero(solid & cut[:-1]), np.flatnonzero(solid & cut[1:]) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * powers(len(data))[:len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[begins]) * inverse_powers(len(data))[begins])
        return begins, ends, np.maximum(hashes, np.uint64(1))

    def _window(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, begins of all pieces, ids per piece) of the texts in ``data``."""
        if self.count > self.memory_pieces or self.used > self.memory_ids:
            self.forget()
        begins, ends, hashes = self._pieces(data, offsets)
        place = self.known.find(hashes)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            first, raw = missing[first], data.tobytes()
            self._learn(new, [raw[a:b].decode() for a, b in zip(begins[first].tolist(), ends[first].tolist())])
            place[missing] = self.known.find(hashes[missing])
        lengths = self.lengths[place].astype(np.int64)
        after = np.cumsum(lengths)
        take = np.repeat(self.starts[place] - (after - lengths), lengths) + np.arange(int(after[-1]) if len(after) else 0)
        return self.ids[take], begins, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids per text); null is empty."""
        data, offsets = text_bytes(texts)
        if self._marked(data.tobytes()):
            # Special tokens within a text are rare; such texts go to the tokenizer whole.
            encoded = [self._whole(t) if t and self._marked(t.encode()) else None for t in texts.to_pylist()]
            parts = [(np.array(e, np.uint32), [len(e)]) if e is not None else self.encode(texts.slice(k, 1))
                     for k, e in enumerate(encoded)]
            return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.int64)
        # A long text is cut at white space into windows, so the arrays stay small.
        cuts, found = [0], []
        while cuts[-1] < len(data):
            end = min(cuts[-1] + WINDOW_BYTES, len(data))
            while end < len(data) and self.kinds[data[end]] != SPACE:
                end += 1
            inside = offsets[(offsets >= cuts[-1]) & (offsets <= end)] - cuts[-1]
            ids, begins, lengths = self._window(data[cuts[-1]: end], inside)
            found.append((ids, begins + cuts[-1], lengths))
            cuts.append(end)
        if not found:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        ids, begins, lengths = (np.concatenate(part) for part in zip(*found))
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[np.searchsorted(begins, offsets)])

    def _marked(self, text: bytes) -> bool:
        """Whether a text may hold a special token."""
        return any(m.encode() in text for m in self.marks)


_INVERSES = [np.ones(1, np.uint64)]


def inverse_powers(n: int) -> np.ndarray:
    """FACTOR ** 0 .. -(n - 1) and perhaps more, modulo 2 ** 64."""
    if len(_INVERSES[0]) < n:
        factors = np.full(max(n, 1024), INVERSE, np.uint64)
        factors[0] = 1
        _INVERSES[0] = np.cumprod(factors, dtype=np.uint64)
    return _INVERSES[0]


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(source: str) -> WordEncoder:
    """This worker's encoder, kept between tasks as reading its definition takes long."""
    key = hash(source)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(source)
    return _ENCODERS[key]


def slabs(batch: pa.RecordBatch, column: str, most: int = SLAB_BYTES):
    """Slices of a batch whose text column holds about ``most`` bytes, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


TOKEN_SCHEMA = "doc_id bigint, n_tokens bigint, ids_crc32 bigint, ids binary"


def id_type(vocabulary: int) -> np.dtype:
    """The narrowest little-endian type that holds every id of a vocabulary."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def document_ids(texts: pa.Array, words: WordEncoder, end_id: int):
    """The ids of each text in turn, each text's followed by ``end_id``."""
    ids, counts = words.encode(texts)
    ends = np.cumsum(counts)
    for start, end in zip(ends - counts, ends):
        yield np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
