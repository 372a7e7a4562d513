"""Mix sources to target weights, block by block, with a Pfair schedule.

A source with p of the Q slots of a period should have had the share p/Q of all slots at any
time.  So its block k (from 0) may not come before slot ``floor(k Q / p)``, its release, nor after
``ceil((k + 1) Q / p)``, its deadline.  Taking, in every slot, the released block
with the earliest deadline meets them all (S. Baruah et al., 1996), and no source is ever a
whole block ahead of its share or behind it.  The schedule repeats after each period, so only
one is computed, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.sources.tables import read_table, spread

# Characters of text in a block.
BLOCK_CHARS = 1 << 16

# Slots of a period, shared out in proportion to the weights.  It grows until the least weight has a slot, up to
# a limit; sources of a still smaller share have one all the same.
PERIOD_SLOTS = 500
MOST_SLOTS = 10_000

# Weights follow the sources' sizes to this power: small sources count for more than their size.
TEMPERATURE = 0.7

# A source's documents are counted off in this many groups, so that a large one is many tasks' work.
GROUPS = 1024


def source_shares(sizes: DataFrame, weights: DataFrame | None) -> DataFrame:
    """(source_key, slots): how many slots of a period each source has."""
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow(F.col("total").cast("double"), TEMPERATURE))
    else:
        given = weights.select(source_key("source"), "weight")
        wanted = sizes.join(given, "source_key", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    wanted = wanted.where("weight > 0")
    whole = wanted.agg(F.sum("weight").alias("whole"), F.min("weight").alias("least"))
    slots = F.least(F.lit(MOST_SLOTS), F.greatest(F.lit(PERIOD_SLOTS), F.ceil(F.col("whole") / F.col("least"))))
    # One row of totals meets the few rows of sources.
    return wanted.join(F.broadcast(whole)).select("source_key", F.greatest(
        F.lit(1), F.round(F.col("weight") / F.col("whole") * slots)).cast("bigint").alias("slots"))


def source_key(column: str) -> Column:
    """A source's name that is never null, and differs for a null and an empty one."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")).alias("source_key")


def period(shares: DataFrame) -> DataFrame:
    """(source_key, slots, period_slots, job, slot): one period, by earliest deadline first."""
    gathered = shares.groupBy().agg(
        F.array_sort(F.collect_list(F.struct("source_key", "slots"))).alias("sources"),
        F.sum("slots").alias("period_slots")).where("period_slots > 0")
    q = F.col("period_slots")
    begin = F.struct(F.transform("sources", lambda s: F.lit(0).cast("bigint")).alias("done"),
                     F.array().cast("array<struct<deadline:bigint,at:int,job:bigint>>").alias("out"))

    def step(state: Column, slot: Column) -> Column:
        jobs = F.transform(F.arrays_zip(F.col("sources").alias("s"), state["done"].alias("k")), lambda x, i: F.struct(
            F.ceil((x["k"] + 1) * q / x["s"]["slots"]).alias("deadline"), i.alias("at"), x["k"].alias("job"),
            F.floor(x["k"] * q / x["s"]["slots"]).alias("release")))
        next_one = F.array_min(F.filter(jobs, lambda j: j["release"] <= slot))

        def take(job: Column) -> Column:
            taken = F.struct(job["deadline"].alias("deadline"), job["at"].alias("at"), job["job"].alias("job"))
            done = F.transform(state["done"], lambda k, i: F.when(i == job["at"], k + 1).otherwise(k))
            return F.struct(done.alias("done"), F.concat(state["out"], F.array(taken)).alias("out"))

        # The array of one binds the slot's job, which is then worked out once and not for every source.
        return F.element_at(F.transform(F.array(next_one), take), 1)

    slots = F.aggregate(F.sequence(F.lit(0).cast("bigint"), q - 1), begin, step, lambda state: state["out"])
    placed = gathered.select("sources", "period_slots", F.posexplode(slots).alias("slot", "taken"))
    source = F.element_at("sources", F.col("taken.at") + 1)
    return placed.select(source["source_key"].alias("source_key"), source["slots"].alias("slots"), "period_slots",
                         F.col("taken.job").alias("job"), F.col("slot").cast("bigint").alias("slot"))


def mixed(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every column of ``docs`` with ``mix``: (block, release, deadline, slot, start), which replaces a column of that name.

    ``weights`` has source and weight; without it, sources count by size to the power 0.7.  Sorting
    by ``mix.slot``, then ``mix.start``, gives the mixture.  Documents fill a source's blocks
    in a fixed random order; each belongs to the block it begins in, so a block has the text
    of ``block_chars`` characters give or take one document.  No row is repeated, and none is dropped but those
    of sources whose weight is 0, null or missing in ``weights``.  A source that runs out leaves its later slots empty.  A null text counts as empty, and rows with a
    null source form a source of their own.
    """
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint") + 1
    sized = docs.withColumns({"__size": size, "__source": source_key("source"),
                              "__order": F.xxhash64(F.coalesce("doc_id", F.lit(-1)))})
    sized = sized.withColumn("__group", F.pmod(F.col("__order"), F.lit(GROUPS)))
    sums = sized.groupBy("__source", "__group").agg(F.sum("__size").alias("size"))
    before = Window.partitionBy("__source").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select("__source", "__group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("__shift"))
    sizes = sums.groupBy(F.col("__source").alias("source_key")).agg(F.sum("size").alias("total"))
    schedule = period(source_shares(sizes, weights)).withColumnsRenamed({c: f"__{c}" for c in (
        "slots", "period_slots", "job", "slot")}).withColumnRenamed("source_key", "__source")
    shares = schedule.select("__source", "__slots").distinct()

    within = (Window.partitionBy("__source", "__group").orderBy("__order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    counted = sized.withColumn("__start", F.coalesce(F.sum("__size").over(within), F.lit(0)))
    k, slots, q = F.col("__block"), F.col("__slots"), F.col("__period_slots")
    # The schedule has a row per slot of one period.
    return (counted.join(shifts, ["__source", "__group"])
            .withColumn("__start", F.col("__start") + F.col("__shift"))
            .withColumn("__block", F.floor(F.col("__start") / block_chars))
            .join(F.broadcast(shares), "__source").withColumn("__job", k % slots)
            .join(F.broadcast(schedule.drop("__slots")), ["__source", "__job"])
            .withColumn("mix", F.struct(
                k.alias("block"), F.floor(k * q / slots).alias("release"), F.ceil((k + 1) * q / slots).alias("deadline"),
                (F.floor(k / slots) * q + F.col("__slot")).alias("slot"), F.col("__start").alias("start")))
            .select(*[c for c in docs.columns if c != "mix"], "mix"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture of all documents: doc_id, source and place, in the order to train in."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed(docs).select("doc_id", "source", "mix.*").orderBy("slot", "start")
