"""Secrets in texts, found by way of a trigram inverted index.

Each rule is a regular expression.  From its fixed parts follow trigrams that any match must
hold: a Boolean query, OR over its alternatives and AND within each.  The index lists, for every
such trigram, the documents that have it; intersecting these lists leaves the few documents
on which a rule's expression runs.  A rule without a mandatory trigram runs on all.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.shared import documents


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and not overlapping, whose ``group`` has ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# A key runs to its END line; one cut short, to the end of its header and base64 lines.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
               r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:(?:\s|\\[nr])*+(?:[A-Z][A-Za-z-]*+: [^\r\n]*+|[A-Za-z0-9+/=]{16,}+))*+)")

# Further credentials with a fixed form.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("slack", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    Rule("stripe", r"[rs]k_live_[0-9A-Za-z]{16,}"),
    Rule("github", r"ghp_[0-9A-Za-z]{36,}"),
    Rule("github_app", r"ghs_[0-9A-Za-z]{36,}"),
    Rule("github_fine", r"github_pat_[0-9A-Za-z_]{22,}"),
    Rule("gitlab", r"glpat-[0-9A-Za-z_-]{20,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("npm", r"npm_[0-9A-Za-z]{36,}"),
    Rule("web_token", r"eyJ[0-9A-Za-z_-]{10,}\.eyJ[0-9A-Za-z_-]{10,}\.[0-9A-Za-z_-]{10,}"),
)

REDACTED = "[SECRET]"

# Holds the secrets while a text is redacted.
FOUND = "secrets found"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, all of one of which any match holds; none if a
    match may hold none."""
    return sorted(_required(regex_parser.parse(pattern)), key=sorted)


def _required(nodes) -> set[frozenset[str]]:
    """The most telling part of a sequence: its fixed runs together, or one choice or group."""
    fixed, run, best = set(), "", set()

    def better(a: set, b: set) -> set:
        weigh = lambda q: min(map(len, q)) if q else 0
        return a if weigh(a) >= weigh(b) else b

    for kind, value in [*nodes, (None, None)]:
        name = str(kind).lower()
        if name == "literal":
            run += chr(value).lower()
            continue
        fixed |= {run[k: k + 3] for k in range(len(run) - 2)}
        run = ""
        if name == "subpattern":
            best = better(best, _required(value[-1]))
        elif name == "max_repeat" and value[0] > 0:
            best = better(best, _required(value[-1]))
        elif name == "branch":
            choices = [_required(choice) for choice in value[1]]
            if all(choices):
                best = better(best, set().union(*choices))
    return better({frozenset(fixed)} if fixed else set(), best)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id): the documents whose text has each of the trigrams, in any case."""
    wanted = F.array(*map(F.lit, trigrams))
    return (docs.select("doc_id", F.lower("text").alias("text"))
            .select("doc_id", F.explode(F.filter(wanted, lambda t: F.contains("text", t))).alias("trigram")))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, rules): which rules with trigrams can match in a document at all."""
    clauses = [(rule.name, k, t, len(clause)) for rule in rules
               for k, clause in enumerate(trigram_query(rule.pattern)) for t in sorted(clause)]
    terms = docs.sparkSession.createDataFrame(clauses, "rule string, clause int, trigram string, needed int")
    postings = trigram_index(docs, sorted({c[2] for c in clauses}))
    # The terms are as many as the rules' own trigrams.
    return (postings.distinct().join(F.broadcast(terms), "trigram")
            .groupBy("doc_id", "rule", "clause", "needed").count().where(F.col("count") == F.col("needed"))
            .groupBy("doc_id").agg(F.collect_set("rule").alias("rules")))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """An array of (start, kind, end, name) for the rule's matches, in code points."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    found = F.arrays_zip(
        gaps.alias("gap"), F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,name:string>>").alias("out"))

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + match["size"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), F.lit(rule.name).alias("name"))
        kept = F.when(match["value"] >= rule.least, F.concat(done["out"], F.array(span))).otherwise(done["out"])
        return F.struct(end.alias("at"), kept.alias("out"))

    return F.when(text.rlike(rule.pattern), F.aggregate(found, begin, step, lambda done: done["out"])).otherwise(begin["out"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, into: str = "secrets") -> DataFrame:
    """Every column of ``docs`` with ``secrets``: (start, kind, end, name) of each match of a rule, by
    start, then by the rules' order.

    The new column has the name ``into`` and replaces one that has it.  A null text has no secrets.  Rows that share a doc_id are searched each by itself.
    """
    text = F.coalesce("text", F.lit(""))
    known = candidates(docs, rules).select(F.col("doc_id").alias("__doc"), F.col("rules").alias("__rules"))
    joined = docs.join(known, F.col("doc_id").eqNullSafe(F.col("__doc")), "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int,name:string>>")
    found = [F.when(F.coalesce(F.array_contains("__rules", rule.name), F.lit(False)), spans(text, rule, k)).otherwise(none)
             if trigram_query(rule.pattern) else spans(text, rule, k) for k, rule in enumerate(rules)]
    return joined.withColumn(into, F.array_sort(F.concat(*found))).drop("__doc", "__rules")


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every secret in their text replaced by ``[SECRET]``; a null text and all other columns stay."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        fresh = F.struct(span["end"].alias("at"), F.concat(done["out"], gap, F.lit(REDACTED)).alias("out"))
        # A match that overlaps one already replaced only carries on to its own end.
        longer = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))
        return F.when(span["start"] >= done["at"], fresh).otherwise(longer)

    rest = F.aggregate(FOUND, start, step, lambda d: F.concat(d["out"], F.substring("text", d["at"] + 1, F.char_length("text"))))
    clean = F.when(F.size(FOUND) > 0, rest).otherwise(F.col("text"))
    return find_secrets(docs, into=FOUND).withColumn("text", clean).select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of their spans, and all spans."""
    found = find_secrets(documents(spark, tables_dir))
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_RULES))
    counts = [F.size(F.filter("secrets", lambda s: s["name"] == rule.name)).cast("bigint").alias(f"n_{rule.name}")
              for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
