"""How text filters interact: what each one removes under every order of applying them.

Every document is reduced to the set of filters that it fails.  Documents of one part of the
corpus with the same set form a cell, so all that follows works on at most 2 ** n cells a part,
whatever the size of the corpus.  Each cell folds across the array of all orders, which gives
one weighted struct per order and step, and a part's cells are summed element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.shared import stored
from linkrank.sources.tables import read_table, spread

WORD_BREAKS = r"[\x20\x09-\x0D]+"

# More filters than this have too many orders to list.
MOST_FILTERS = 6

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def few_words(words: Column, least: int = 200) -> Column:
    """Fails texts of under ``least`` words."""
    return F.size(words) < least


def repeated_words(words: Column, least_percent: int = 50) -> Column:
    """Fails texts whose distinct words are under so many percent of all words."""
    distinct = F.size(F.array_distinct(words)).cast("bigint")
    return 100 * distinct < least_percent * F.size(words).cast("bigint")


def capitals(text: Column, most_percent: int = 2) -> Column:
    """Fails texts with more than so many percent of their characters in A-Z."""
    found = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return 100 * found.cast("bigint") > most_percent * F.char_length(text).cast("bigint")


def symbols(text: Column) -> Column:
    """Fails texts that hold any of # $ % & * |."""
    return text.rlike("[#$%&*|]")


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed): the letters, in order, of the filters A to E that every document fails.

    A: few words; B: repeated words; C: capitals; D: symbols; E: the text is that of a smaller
    doc_id.  A null text is empty and a null source the empty part.  Rows without a doc_id never
    fail E, and neither does the smallest doc_id of a text, on however many rows it stands.
    """
    whole = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", WORD_BREAKS), "")
    split = whole.select("*", words.alias("words"))
    tests = {"A": few_words(F.col("words")), "B": repeated_words(F.col("words")),
             "C": capitals(F.col("text")), "D": symbols(F.col("text"))}
    alone = F.concat(*[F.when(test, letter).otherwise("") for letter, test in tests.items()])
    # The texts are read once; from here on a document is a narrow row.
    rows = stored(split.select("doc_id", "part", alone.alias("alone"), F.unhex(F.sha2("text", 256)).alias("digest")),
                  "filter-failures")
    # The id is part of the join key, so a text with very many copies is spread over all tasks.
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = first.withColumn("first", F.lit(True))
    again = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.concat("alone", F.when(again, "E").otherwise("")).alias("failed"))


def cells(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, docs, good, toxic): how many documents fail exactly these filters.

    A document is good or toxic if any of its ``labels`` rows says so.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("bigint")).alias("good"), F.max((F.col("toxic") == 1).cast("bigint")).alias("toxic"))
    return (failed.join(known, "doc_id", "left").groupBy("part", "failed")
            .agg(F.count("*").alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]))


def interactions(found: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of every order, per part of the corpus.

    Takes the ``cells`` and the filters' letters.  Returns part, filter_order, step (from 1), and
    the part's documents that are kept after the step, removed at it, redundant (failing its filter, but
    removed before), unique_fails (failing no other filter), good_lost and toxic_lost (removed at it,
    by label), and shapley: the filter's removed documents summed over all orders.  No cells give no rows.
    """
    if not 0 < len(letters) <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be compared")
    orders = F.lit(["".join(p) for p in permutations(letters)])

    def step(order: Column, state: Column, k: Column) -> Column:
        """The documents' state after the k-th filter of an order: still there or not, and the steps so far."""
        letter = F.substring(order, k, F.lit(1))
        fails = F.contains("failed", letter)
        removed, none = state["there"] & fails, F.lit(0).cast("bigint")
        row = {"filter_order": order, "step": k,
               "kept": F.when(state["there"] & ~fails, F.col("docs")),
               "removed": F.when(removed, F.col("docs")),
               "redundant": F.when(fails & ~state["there"], F.col("docs")),
               "unique_fails": F.when(F.col("failed") == letter, F.col("docs")),
               "good_lost": F.when(removed, F.col("good")),
               "toxic_lost": F.when(removed, F.col("toxic"))}
        new = F.struct(*[(v if n in ("filter_order", "step") else F.coalesce(v, none)).alias(n) for n, v in row.items()])
        return F.struct((state["there"] & ~fails).alias("there"), F.concat(state["steps"], F.array(new)).alias("steps"))

    kind = "array<struct<filter_order: string, step: int, " + ", ".join(f"{c}: bigint" for c in COUNTS) + ">>"
    start = F.struct(F.lit(True).alias("there"), F.array().cast(kind).alias("steps"))
    steps = F.sequence(F.lit(1), F.lit(len(letters)))
    folded = F.flatten(F.transform(orders, lambda order: F.aggregate(
        steps, start, lambda state, k: step(order, state, k), lambda state: state["steps"])))

    def add(a: Column, b: Column) -> Column:
        return F.struct(a["filter_order"].alias("filter_order"), a["step"].alias("step"),
                        *[(a[c] + b[c]).alias(c) for c in COUNTS])

    # A part has at most 2 ** n cells, so its list is short.
    parts = found.select("part", folded.alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("all"))
    summed = F.aggregate(F.slice("all", F.lit(2), F.size("all")), F.element_at("all", 1),
                         lambda total, steps: F.zip_with(total, steps, add))
    letter = F.substring(F.col("s.filter_order"), F.col("s.step"), F.lit(1))
    shares = F.transform(F.lit(list(letters)), lambda x: F.aggregate(
        "steps", F.lit(0).cast("bigint"), lambda total, s: total + F.when(
            F.substring(s["filter_order"], s["step"], F.lit(1)) == x, s["removed"]).otherwise(0)))
    return (parts.select("part", summed.alias("steps")).withColumn("shares", shares)
            .select("part", "shares", F.explode("steps").alias("s"))
            .select("part", "s.*", F.element_at("shares", F.position(letter, F.lit(letters))).alias("shapley")))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters interact on all documents, per source and order."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return interactions(cells(failures(docs), read_table(spark, tables_dir, "labels")), "ABCDE")


# What filter_interactions returns, as plain SQL over the tables documents and labels.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), flags AS (
    SELECT doc_id, part,
           len(words) < 200 AS a,
           100 * len(list_distinct(words)) < 50 * len(words) AS b,
           100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) AS c,
           regexp_matches(text, '[#$%&*|]') AS d,
           coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false) AS e
    FROM texts
), known AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), docs AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
           {'A': a, 'B': b, 'C': c, 'D': d, 'E': e} AS fails,
           a::INT + b::INT + c::INT + d::INT + e::INT AS n
    FROM flags LEFT JOIN known USING (doc_id)
), letters(x) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')), orders AS (
    SELECT p.x || q.x || r.x || s.x || t.x AS filter_order
    FROM letters p, letters q, letters r, letters s, letters t
    WHERE len(list_distinct([p.x, q.x, r.x, s.x, t.x])) = 5
), steps AS (
    SELECT part, filter_order, step, good, toxic, n, filter_order[step] AS letter,
           struct_extract(fails, 'A') AND strpos(filter_order, 'A') < step
           OR struct_extract(fails, 'B') AND strpos(filter_order, 'B') < step
           OR struct_extract(fails, 'C') AND strpos(filter_order, 'C') < step
           OR struct_extract(fails, 'D') AND strpos(filter_order, 'D') < step
           OR struct_extract(fails, 'E') AND strpos(filter_order, 'E') < step AS gone,
           CASE filter_order[step] WHEN 'A' THEN fails.A WHEN 'B' THEN fails.B WHEN 'C' THEN fails.C
                WHEN 'D' THEN fails.D ELSE fails.E END AS fails
    FROM docs, orders, range(1, 6) AS k(step)
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT gone AND NOT fails) AS kept,
           count(*) FILTER (NOT gone AND fails) AS removed,
           count(*) FILTER (gone AND fails) AS redundant,
           count(*) FILTER (fails AND n = 1) AS unique_fails,
           count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""
