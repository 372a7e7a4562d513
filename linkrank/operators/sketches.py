"""Approximate answers that cost one pass and a tiny shuffle.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``); only the
  sketch registers of each task are shuffled.
* In-degree quantiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``), returning values that occur in the data.
* Heavy link targets use Misra-Gries summaries (mergeable counters): each
  task keeps at most k counters, so the shuffle carries k rows per task
  however skewed the targets are.  A counter undercounts by at most
  (task rows) / (k + 1), so the merged estimate of any value is at most
  L / (k + 1) below its true count, where L is the number of occurrences.
"""

from __future__ import annotations

import math
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.profile import occurrences, value_table
from linkrank.operators.rank import checkpointed


def approx_distinct_targets(recs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: estimated distinct link targets and distinct page titles."""
    rows = recs.select("title", F.explode_outer("links").alias("dst"))
    return rows.agg(
        F.approx_count_distinct("dst", rsd).cast("double").alias("targets"),
        F.approx_count_distinct("title", rsd).cast("double").alias("pages"),
    )


def approx_in_degree_quantiles(recs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row: p50, p90, p99 of the in-degree of pages (zero allowed)."""
    in_degree = value_table(recs).where(F.col("n_records") > 0).select("in_links")
    q = F.percentile_approx("in_links", [0.5, 0.9, 0.99], accuracy)
    return in_degree.agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def _summaries(k: int):
    """A per-task summariser; self-contained so workers need no import of this package."""

    def reduce_to_k(counts: pd.Series) -> pd.Series:
        # Misra-Gries step: keep at most k counters by subtracting the
        # (k+1)-th largest count from all of them.
        if len(counts) <= k:
            return counts
        ordered = counts.sort_values(ascending=False, kind="stable")
        kept = ordered.iloc[:k] - ordered.iloc[k]
        return kept[kept > 0]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            counters = counters.add(batch["dst"].value_counts(), fill_value=0).astype("int64")
            if len(counters) > 4 * k:
                counters = reduce_to_k(counters)
        counters = reduce_to_k(counters)
        summary = pd.DataFrame({"value": counters.index.astype(object), "n": counters.values})
        # One extra row with no value carries the task's number of occurrences.
        totals = pd.DataFrame({"value": [None], "n": [total]})
        yield pd.concat([summary, totals], ignore_index=True)

    return summarize


def approx_hot_targets(recs: DataFrame, support: float = 0.001,
                       error: float = 0.0001) -> DataFrame:
    """(target, occurrences) for targets with at least ``support`` of all links.

    Every target with at least support * L occurrences is returned and none
    with fewer than support / 2 * L; each estimate is at most error * L below
    the true count.  The cut-off sits halfway between the lowest estimate a
    qualifying target can get, (support - error) * L, and support / 2 * L.
    """
    k = math.ceil(1.0 / error)
    summaries = occurrences(recs).select("dst").mapInPandas(
        _summaries(k), "value string, n long"
    )
    merged = checkpointed(summaries.groupBy("value").agg(F.sum("n").alias("n")))
    total = merged.where(F.col("value").isNull()).first()
    links = total["n"] if total else 0
    threshold = (support - error + support / 2) / 2 * links
    return (
        merged.where(F.col("value").isNotNull() & (F.col("n") >= F.lit(threshold)))
        .select(F.col("value").alias("target"), F.col("n").cast("long").alias("occurrences"))
    )
