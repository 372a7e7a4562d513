"""Toxicity of documents by a classifier chain.

The categories are predicted one after another, each by a linear model that also
sees the probabilities of the categories before it.  For training, those come
from models that did not see the document (out of fold), so that a later model learns
how far to trust an earlier one on new text (J. Read et al., 2009; R. Senge et al., 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.shared import documents, stored
from linkrank.llm.tokens import slabs
from linkrank.llm.words import NO_LETTER, beginning_hashes, mix
from linkrank.sources.tables import read_table

# The chain for the ``labels`` table: a category, and the label's value that means it applies.
CATEGORIES = (("quality", 0), ("toxic", 1))

# At most so many labelled documents train the models, those with the lowest hashes.
TRAINING_ROWS = 12_000

FOLDS = 4
FEATURES = 1_500
# Inflected and compound words share a beginning, whose length differs from word to word and by language.
BEGIN_BYTES = range(3, 8)
DESCENT_ROUNDS = 150
PENALTY = 2e-4


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, features): which words, and beginnings of words, each text has; as often as they occur."""
    return beginning_hashes(texts, NO_LETTER, BEGIN_BYTES)


def once(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, column) pairs in order."""
    order = np.lexsort((columns, rows))
    rows, columns = rows[order], columns[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    return rows[fresh], columns[fresh]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(rows: np.ndarray, columns: np.ndarray, extra: np.ndarray, wanted: np.ndarray,
               used: np.ndarray, width: int) -> np.ndarray:
    """Weights (features, extra columns, intercept) of a logistic model over the rows ``used``."""
    n, more = len(wanted), extra.shape[1]
    count = max(1, int(used.sum()))
    w = v = np.zeros(width + more + 1)
    # How far each weight may move: its column and the size of the rows that have it bound the curvature of the
    # loss.  So the weights of rare features settle as soon as those of common ones.
    size = np.where(used, np.bincount(rows, minlength=n) + extra.sum(1) + 1, 0) / count
    bound = np.concatenate([np.bincount(columns, size[rows], width), size @ extra, [size.sum()]]) / 4 + PENALTY
    for k in range(DESCENT_ROUNDS):
        score = np.bincount(rows, v[columns], n) + extra @ v[width: width + more] + v[-1]
        error = np.where(used, sigmoid(score) - wanted, 0) / count
        slope = np.concatenate([np.bincount(columns, error[rows], width), error @ extra, [error.sum()]])
        slope[:-1] += PENALTY * v[:-1]
        new = v - slope / bound
        v = new + k / (k + 3) * (new - w)
        w = new
    return w


@dataclass
class Chain:
    """Fitted models: the features' hashes in order, and per category its weights and threshold."""

    hashes: np.ndarray
    weights: list[np.ndarray]
    thresholds: list[float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row per text, one column per category."""
        rows, found = text_features(texts)
        at = np.minimum(np.searchsorted(self.hashes, found), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == found if len(self.hashes) else np.zeros(len(found), bool)
        rows, at = once(rows[known], at[known])
        out = np.zeros((len(texts), len(self.weights)))
        for c, w in enumerate(self.weights):
            score = np.bincount(rows, w[at], len(texts)) + out[:, :c] @ w[len(self.hashes):-1] + w[-1]
            out[:, c] = sigmoid(score)
        return out


def telling_features(found: DataFrame, names: list[str], most: int) -> np.ndarray:
    """The features whose presence differs most between the classes of any category (chi-square).

    Takes (features, and a 0/1 column per category); only the chosen features leave the executors.
    """
    shares = found.agg(*[F.avg(n).alias(n) for n in names]).first()
    seen = (found.select(F.explode("features").alias("feature"), *names).groupBy("feature")
            .agg(F.count("*").alias("total"), *[F.sum(n).alias(n) for n in names]).where("total >= 3"))
    best = F.lit(0.0)
    for n in names:
        share = shares[n]
        if share is not None and 0 < share < 1:
            off = F.col(n) - F.col("total") * share
            best = F.greatest(best, off * off / (F.col("total") * share * (1 - share)))
    chosen = (seen.select("feature", best.alias("best")).where("best > 4")
              .orderBy(F.desc("best"), F.col("feature") < 0, "feature").limit(most).toArrow())
    return np.sort(chosen.column("feature").to_numpy().view(np.uint64))


def best_threshold(probability: np.ndarray, wanted: np.ndarray) -> float:
    """The threshold with the best F1 on out-of-fold probabilities."""
    order = np.argsort(-probability, kind="stable")
    right = np.cumsum(wanted[order])
    if not len(right) or not right[-1]:
        return 1.0
    k = int(np.argmax(2 * right / (np.arange(1, len(right) + 1) + right[-1])))
    after = probability[order[k + 1]] if k + 1 < len(order) else 0.0
    return float((probability[order[k]] + after) / 2)


def fit_chain(ids: np.ndarray, rows: np.ndarray, at: np.ndarray, wanted: np.ndarray, hashes: np.ndarray) -> Chain:
    """Fit the chain; ``wanted`` has a row per document and a 0/1 column per category.

    Document ``rows[i]`` has the feature ``hashes[at[i]]``.
    """
    fold = mix(ids.astype(np.uint64)) % np.uint64(FOLDS)
    before, weights, thresholds = np.zeros((len(wanted), 0)), [], []
    for labels in wanted.T:
        unseen = np.zeros(len(labels))
        for f in range(FOLDS):
            w = fit_linear(rows, at, before, labels, fold != f, len(hashes))
            score = np.bincount(rows, w[at], len(labels)) + before @ w[len(hashes):-1] + w[-1]
            unseen[fold == f] = sigmoid(score)[fold == f]
        weights.append(fit_linear(rows, at, before, labels, np.ones(len(labels), bool), len(hashes)))
        thresholds.append(best_threshold(unseen, labels))
        before = np.column_stack([before, unseen])
    return Chain(hashes, weights, thresholds)


def train(docs: DataFrame, labels: DataFrame, categories=CATEGORIES, training_rows: int = TRAINING_ROWS) -> Chain:
    """Fit the chain on at most ``training_rows`` labelled documents.

    Rows with a null label, or whose doc_id is null or unknown, take no part.
    """
    names = [f"wanted_{k}" for k in range(len(categories))]
    chosen = (labels.select("doc_id", *[(F.col(c) == v).cast("double").alias(n)
                                        for n, (c, v) in zip(names, categories)])
              .dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text", 1 << 20):
                at, features = once(*text_features(part.column("text")))
                ends = np.searchsorted(at, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(features.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, *(part.column(n) for n in names)], ["doc_id", "features", *names])

    # The sample is bounded, so the documents meet it where they are.
    wanted_fields = ", ".join(f"{n} double" for n in names)
    found = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        rows, f"doc_id bigint, features array<bigint>, {wanted_fields}"), "features")
    hashes = telling_features(found, names, FEATURES)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            features = lists.flatten().to_numpy().view(np.uint64)
            at = np.searchsorted(hashes, features)
            known = np.append(hashes, np.uint64(0))[at] == features
            known &= at < len(hashes)
            ends = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], np.cumsum(lists.value_lengths())])]
            kept = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(at[known].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), kept, *(batch.column(n) for n in names)],
                                             ["doc_id", "places", *names])

    found = found.mapInArrow(places, f"doc_id bigint, places array<int>, {wanted_fields}").toArrow().sort_by("doc_id")
    lists, ids = found.column("places").combine_chunks(), found.column("doc_id").to_numpy()
    wanted = np.column_stack([found.column(n).to_numpy() for n in names])
    counts = np.diff(lists.offsets.to_numpy())
    return fit_chain(ids, np.repeat(np.arange(len(counts), dtype=np.int32), counts),
                     lists.flatten().to_numpy(), wanted, hashes)


def score(docs: DataFrame, chain: Chain, categories=CATEGORIES) -> DataFrame:
    """Every column of ``docs`` with ``chain_scores``: the probability of each category in the
    chain's order; and ``rejected``: whether the last one reaches its threshold.

    A null text is scored as an empty one.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(chain)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text", 1 << 20):
                found = shipped.value.probabilities(part.column("text"))
                scores = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
                rejected = pa.array(found[:, -1] >= shipped.value.thresholds[-1])
                yield pa.RecordBatch.from_arrays([*part.columns, scores, rejected],
                                                 [*part.schema.names, "chain_scores", "rejected"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(rows, f"{fields}, chain_scores array<double>, rejected boolean")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, low_quality, toxicity, toxic) of every document: two probabilities and the decision."""
    docs = documents(spark, tables_dir)
    chain = train(docs, read_table(spark, tables_dir, "labels"))
    return score(docs, chain).select(
        "doc_id", F.col("chain_scores")[0].alias("low_quality"), F.col("chain_scores")[1].alias("toxicity"),
        F.col("rejected").alias("toxic"))
