"""Score documents by a hidden Markov language model.

The model's symbols are the most frequent words, and classes for all others by how they begin.
Each Baum-Welch round adds up expected counts over all partitions of the corpus; the scaled
forward recursion then gives the exact probability of a text's symbols.  A word of a class
counts with its own smoothed share of the class, so the score is a probability over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.markov import END, Model, expected_counts, improved, log10_probabilities
from linkrank.llm.shared import documents, stored
from linkrank.llm.tokens import slabs
from linkrank.llm.words import SPACE, word_hashes

STATES = 9

# Words with a symbol of their own, classes of other words, and words whose counts every task holds.
SYMBOL_WORDS = 8_192
CLASSES = 256
COUNTED_WORDS = 131_072

# Words begin alike if their first so many bytes agree.
BEGIN_BYTES = 3

# Rounds that find where to start: so many texts, those with the lowest hashes, and at most so many symbols of each.
FIRST_ROUNDS = 25
FIRST_TEXTS = 1_000
FIRST_SYMBOLS = 600

# Rounds on all texts end once the log-likelihood grows by no more than this share of itself.
SETTLED = 1e-4

# The end of a text counts as a token; no word has this hash but by a 2**-64 chance.
END_WORD = np.uint64(0)

# Words that a task counts before it puts them out.
WORDS_HELD = 4_000_000


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, classes, tokens per text), each text followed by its end."""
    words, counts, begins = word_hashes(texts, SPACE, BEGIN_BYTES)
    ends = np.cumsum(counts)
    classes = (begins % np.uint64(CLASSES)).astype(np.int64)
    return np.insert(words, ends, END_WORD), np.insert(classes, ends, -1), counts + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, class, n): how often each word occurs in all texts, ends included."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slabs(batch, "text", 1 << 20):
                words, classes, _ = tokens_of(part.column("text"))
                held.append((words, classes))
                size += len(words)
                if size > WORDS_HELD:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list) -> pa.RecordBatch:
        words, classes = (np.concatenate(x) for x in zip(*held))
        found, first, n = np.unique(words, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(classes[first]), pa.array(n)],
                                          ["word", "class", "n"])

    return (docs.select("text").mapInArrow(rows, "word bigint, class bigint, n bigint")
            .groupBy("word", "class").agg(F.sum("n").alias("n")))


class Lexicon:
    """What every task knows: the frequent words' counts and symbols, and each class's size."""

    def __init__(self, vocabulary: DataFrame):
        frequent = vocabulary.orderBy(F.desc("n"), "word").limit(COUNTED_WORDS).toArrow()
        words, n = (frequent.column(c).to_numpy() for c in ("word", "n"))
        own = np.flatnonzero(words.view(np.uint64) != END_WORD)[:SYMBOL_WORDS]
        symbols = np.full(len(words), -1)
        symbols[own] = 1 + np.arange(len(own))
        symbols[words.view(np.uint64) == END_WORD] = END
        order = np.argsort(words.view(np.uint64))
        self.words, self.counts, self.symbols = words.view(np.uint64)[order], n[order], symbols[order]
        self.first_class = 1 + SYMBOL_WORDS
        totals = vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
        sizes = np.zeros((2, CLASSES + 1))
        sizes[:, totals.column("class").to_numpy()] = [totals.column(c).to_numpy() for c in ("n", "words")]
        self.tokens, self.distinct = int(sizes[0].sum()), int(sizes[1].sum())
        # Words with their own symbol don't count in their class.
        held = frequent.column("class").to_numpy()[own]
        sizes[0, :CLASSES] -= np.bincount(held, n[own], CLASSES)
        sizes[1, :CLASSES] -= np.bincount(held, minlength=CLASSES)
        self.class_log = np.log10(sizes[0, :CLASSES] + sizes[1, :CLASSES] + 1)
        self.totals = np.zeros(1 + SYMBOL_WORDS + CLASSES)
        self.totals[symbols[own]] = n[own]
        self.totals[END] = n[words.view(np.uint64) == END_WORD].sum()
        self.totals[self.first_class:] = sizes[0, :CLASSES]


def encoded(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per text: its symbols, sums over its frequent words, and its other words one by one.

    ``known_log`` sums log10(count + 1) and ``class_log`` the classes' denominators.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(lexicon)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex = shipped.value
        count_log = np.log10(lex.counts + 1.0)
        for batch in batches:
            for part in slabs(batch, "text", 1 << 20):
                words, classes, sizes = tokens_of(part.column("text"))
                at = np.minimum(np.searchsorted(lex.words, words), max(0, len(lex.words) - 1))
                known = lex.words[at] == words if len(lex.words) else np.zeros(len(words), bool)
                symbols = np.where(known, lex.symbols[at], -1) if len(lex.words) else np.full(len(words), -1)
                symbols[words == END_WORD] = END
                grouped = symbols < 0
                symbols[grouped] = lex.first_class + classes[grouped]
                text = np.repeat(np.arange(len(sizes)), sizes)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                logs = np.where(known, count_log[at], 0) if len(lex.words) else np.zeros(len(words))
                own_log = np.where(grouped, logs, 0)
                rare = np.concatenate([[0], np.cumsum(~known)])[ends].astype(np.int32)
                data = symbols.astype("<u2").tobytes()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("held_out"), pa.array(sizes.astype(np.int64)),
                    pa.array([data[2 * a: 2 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                    pa.array(np.bincount(text, known, len(sizes)).astype(np.int64)),
                    pa.array(np.bincount(text, logs, len(sizes))), pa.array(np.bincount(text, own_log, len(sizes))),
                    pa.array(np.bincount(text[grouped], lex.class_log[classes[grouped]], len(sizes)).astype(float)),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(words[~known].view(np.int64)))], names)

    names = ["doc_id", "held_out", "n_tokens", "symbols", "n_known", "known_log", "own_log", "class_log", "rare"]
    return docs.select("doc_id", "text", "held_out").mapInArrow(
        rows, "doc_id bigint, held_out boolean, n_tokens bigint, symbols binary, n_known bigint, "
              "known_log double, own_log double, class_log double, rare array<bigint>")


def sequence(texts: pa.Array) -> np.ndarray:
    """The symbols of all texts one after another."""
    return np.frombuffer(b"".join(texts.to_pylist()), "<u2").astype(np.int64)


def fit(texts: DataFrame, lexicon: Lexicon, states: int = STATES) -> Model:
    """Train the states on (doc_id, symbols) of all texts until their likelihood settles.

    A sample from all partitions only finds where to start; each round then adds up the
    expected counts of every text, partition by partition and symbol by symbol.
    """
    model = Model.random(states, lexicon.totals)
    # A symbol has two bytes.
    first = (texts.select(F.xxhash64("doc_id", "symbols").alias("hash"),
                          F.substring("symbols", 1, 2 * FIRST_SYMBOLS).alias("symbols"))
             .orderBy("hash", "symbols").limit(FIRST_TEXTS).toArrow())
    symbols = sequence(first.column("symbols"))
    for _ in range(FIRST_ROUNDS if len(symbols) else 0):
        moved, shown, _ = expected_counts(model, symbols)
        model = improved(moved, shown, lexicon.totals)
    columns = ", ".join(f"s{k} double" for k in range(states))
    before, growth = -np.inf, np.inf
    while growth > SETTLED:
        shipped = texts.sparkSession.sparkContext.broadcast(model)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current = shipped.value
            # The last row has the log-likelihood.
            total = np.zeros((states + len(current.shows) + 1, states))
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    moved, shown, found = expected_counts(current, sequence(batch.column("symbols").slice(at, 500)))
                    total[:-1] += np.concatenate([moved, shown])
                    total[-1, 0] += found
            place = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(place), *(pa.array(total[place, k]) for k in range(states))],
                                             ["place", *(f"s{k}" for k in range(states))])

        counts = (texts.select("symbols").mapInArrow(rows, f"place bigint, {columns}").groupBy("place")
                  .agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)]).toArrow())
        total = np.zeros((states + len(model.shows) + 1, states))
        total[counts.column("place").to_numpy()] = np.column_stack(
            [counts.column(f"s{k}").to_numpy() for k in range(states)])
        model = improved(total[:states], total[states:-1], lexicon.totals)
        growth = (total[-1, 0] - before) / max(1.0, abs(total[-1, 0]))
        before = total[-1, 0]
    return model


def likelihoods(docs: DataFrame) -> DataFrame:
    """Score (doc_id, text, held_out) by a model trained on the texts that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a smoothed unigram model) and
    score (the hidden Markov model), both log10 probabilities.  A null text is an empty one, which is
    its end alone; rows that share a doc_id are scored each by itself; other columns are ignored; an
    empty table gives no rows.  Without any training text all words are unknown.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    vocabulary = stored(word_counts(docs.where("not held_out")), "vocabulary")
    lexicon = Lexicon(vocabulary)
    texts = stored(encoded(docs, lexicon).withColumn("row", F.monotonically_increasing_id()), "symbols")
    model = texts.sparkSession.sparkContext.broadcast(fit(texts.where("not held_out"), lexicon))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = log10_probabilities(model.value, sequence(batch.column("symbols")),
                                        batch.column("n_tokens").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*(c for c, n in zip(batch.columns, batch.schema.names) if n != "symbols"), pa.array(found)],
                [*(n for n in batch.schema.names if n != "symbols"), "symbols_score"])

    scored = texts.drop("rare").mapInArrow(
        rows, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, known_log double, "
              "own_log double, class_log double, row bigint, symbols_score double")
    rare = (texts.select("row", F.explode("rare").alias("word"))
            .join(vocabulary.select("word", "n"), "word").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_log")))
    more_log = F.coalesce("more_log", F.lit(0.0))
    train_tokens = F.lit(lexicon.tokens).cast("bigint")
    base = F.col("known_log") + more_log - F.col("n_tokens") * F.log10(F.lit(float(lexicon.tokens + lexicon.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        train_tokens.alias("train_tokens"), base.alias("base_score"),
        (F.col("symbols_score") + F.col("own_log") + more_log - F.col("class_log")).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; every seventh or so, by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return likelihoods(documents(spark, tables_dir).withColumn("held_out", held_out))
