"""Turn a raw document table into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes it as
Parquet and gives the next stage what it reads back.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import jaccard, mixing, packing, secrets, toxicity
from linkrank.llm.shared import in_file_order, stored
from linkrank.llm.tokens import tokenizer_source
from linkrank.sources.tables import read_table


# Holds the number of each row while near copies are compared.
ROW = "row in files"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the classifier chain rejects."""
    chain = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, chain).where(~F.col("rejected")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest doc_id, of equal ones the first.

    Rows without a doc_id come last.  Each row counts by itself, also where rows share a doc_id.
    """
    rows = in_file_order(docs, ROW)
    groups = jaccard.similar_documents(rows.select(F.col(ROW).alias("doc_id"), "text"))
    named = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW)).alias("first"))
    copies = named.select(ROW).join(first.select(f"first.{ROW}"), ROW, "left_anti")
    return rows.join(copies, ROW, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; n_chars follows the new text."""
    clean = secrets.redacted(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = F.char_length("text").cast(kind)
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(changed))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in the order of the mixture: the files' rows follow its slots."""
    return mixing.mixed(docs).orderBy("mix.slot", "mix.start").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048 that follow the order of the stored rows."""
    return packing.pack_documents(in_file_order(docs), tokenizer_source(), order="place")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
