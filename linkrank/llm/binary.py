"""Token ids in compact binary files.

The files hold blocks of whole documents in ascending document order.  A block's
ids are coded by a static range asymmetric numeral system: one frequency table,
counted over the whole corpus, serves all blocks, so each decodes by itself, and
checkpoints inside a block let several readers share one.  Every document
carries a CRC-32 of its ids.

Layout, little-endian.  A file is a run of blocks; each is

    magic ``TOKB``, then uint64: bytes of the block after this header, index of
    its first id in the corpus, ids, documents, lanes, steps between
    checkpoints, checkpoints, words
    documents: int64 id, uint8 one if the id is null, uint32 ids, uint32 CRC-32
    checkpoints: uint64 state of every lane; int64 position in the words
    words: uint32
    one line feed

The folder ``table`` beside the blocks holds the frequencies as one Parquet row.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import rans
from linkrank.llm.shared import cut_points, documents, part_of, stored
from linkrank.llm.tokens import TOKEN_SCHEMA, document_ids, encoder, id_type, slabs, tokenizer_source
from linkrank.session import job_folder

MAGIC = b"TOKB"
HEADER = struct.Struct("<4s8Q")

# Ids that a block holds before it is closed, and that a file holds on average.
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 8 << 20

# Id that ends each document.
END_ID = 2

READ_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def tokenize(docs: DataFrame, source: str, end_id: int) -> DataFrame:
    """(doc_id, n_tokens, ids_crc32, ids) per document; a null text has the end id alone."""
    shipped = docs.sparkSession.sparkContext.broadcast(source)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shipped.value)
        kind = id_type(words.vocabulary)
        for batch in batches:
            for part in slabs(batch, "text"):
                counts, sums, data = [], [], []
                for ids in document_ids(part.column("text"), words, end_id):
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids))
                    data.append(ids.astype(kind).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()),
                     pa.array(data, pa.binary())], ["doc_id", "n_tokens", "ids_crc32", "ids"])
        words.forget()

    return docs.select("doc_id", "text").mapInArrow(rows, TOKEN_SCHEMA)


def token_counts(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs; one vector per task is added up, never rows per document."""
    kind = id_type(vocabulary)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
            total += np.bincount(ids, minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counted = tokens.select("ids").mapInArrow(tally, "id bigint, n bigint")
    out = np.zeros(vocabulary, np.int64)
    for row in counted.groupBy("id").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["id"]] = row["n"]
    return out


def pack_block(doc_ids: list, sums: list[int], ids: list[np.ndarray], start: int, table: rans.Table) -> bytes:
    coded = rans.encode(np.concatenate(ids), table)
    body = b"".join([
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is None for d in doc_ids], "u1").tobytes(),
        np.array([len(i) for i in ids], "<u4").tobytes(),
        np.array(sums, "<u4").tobytes(),
        coded.states.astype("<u8").tobytes(),
        coded.positions.astype("<i8").tobytes(),
        coded.words.astype("<u4").tobytes(),
    ])
    return HEADER.pack(MAGIC, len(body), start, coded.count, len(doc_ids), coded.states.shape[1],
                       coded.every, len(coded.states), len(coded.words)) + body


def read_blocks(data: bytes, table: rans.Table) -> Iterator[tuple[list, int, list[np.ndarray]]]:
    """(document ids, index of the first id, ids per document) of each block of a file.

    Raises ValueError where the bytes are no block or a document's ids differ from its checksum.
    """
    symbols, at = table.symbols(), 0
    while at < len(data):
        magic, size, start, count, n, lanes, every, marks, words = HEADER.unpack_from(data, at)
        at += HEADER.size
        if magic != MAGIC or at + size > len(data):
            raise ValueError("not a block of token ids")

        def take(kind: str, number: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, number, at)
            at += out.nbytes
            return out

        doc_ids, null, lengths, sums = take("<i8", n), take("u1", n), take("<u4", n), take("<u4", n)
        states, positions = take("<u8", marks * lanes).reshape(marks, lanes), take("<i8", marks)
        coded = rans.Coded(count, every, states, positions, take("<u4", words))
        at += 1
        ids = np.split(rans.decode(coded, table, symbols).astype("<u4"), np.cumsum(lengths.astype(np.int64))[:-1])
        if [zlib.crc32(i) for i in ids] != sums.tolist():
            raise ValueError("a document's ids differ from their checksum")
        yield [None if x else int(d) for d, x in zip(doc_ids, null)], start, ids


def write_token_files(docs: DataFrame, folder: str, source: str, end_id: int = END_ID,
                      file_tokens: int = FILE_TOKENS, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the ids of every document under ``folder``, in ascending order of doc_id.

    Nulls come first; rows that share a doc_id stay separate documents.  The
    corpus is tokenized once: the ids are stored, counted for the shared table and
    for the index of each range's first id, and then coded range by range.
    """
    spark = docs.sparkSession
    tokens = stored(tokenize(docs, source, end_id), "token-ids")
    vocabulary = max(encoder(source).vocabulary, end_id + 1)
    table = rans.Table.of_counts(token_counts(tokens, vocabulary))
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    cuts = cut_points(tokens, -(-total // file_tokens))
    placed = tokens.withColumn("part", part_of(cuts))
    sizes = dict(placed.groupBy("part").agg(F.sum("n_tokens")).collect())
    firsts = {p: sum(n for q, n in sizes.items() if q < p) for p in sizes}
    kind = id_type(vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at, begun, held = None, 0, 0, []

        def block():
            data = pack_block([h[0] for h in held], [h[1] for h in held], [h[2] for h in held], begun, table)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["block"])

        for batch in batches:
            for p, doc_id, crc, ids in zip(*(batch.column(c) for c in ("part", "doc_id", "ids_crc32", "ids"))):
                if p.as_py() != current or at - begun >= block_tokens:
                    if held:
                        yield block()
                    at = firsts[p.as_py()] if p.as_py() != current else at
                    current, begun = p.as_py(), at
                held.append((doc_id.as_py(), crc.as_py(), np.frombuffer(ids.as_buffer(), kind)))
                at += len(held[-1][2])
        if held:
            yield block()

    ordered = (placed.select("part", "doc_id", "ids_crc32", "ids")
               .repartitionByRange(len(cuts) + 1, "part").sortWithinPartitions("part", "doc_id", "ids_crc32"))
    # The text writer puts a string's bytes out as they are.
    ordered.mapInArrow(code, "block binary").select(F.col("block").cast("string")).write.text(f"{folder}/blocks")
    row = [(table.bits, table.frequencies.astype("<u4").tobytes())]
    spark.createDataFrame(row, "bits int, frequencies binary").coalesce(1).write.parquet(f"{folder}/table")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from its file.

    ``start`` counts the ids of all documents before it; the checksum is taken
    over the decoded ids.
    """
    bits, frequencies = spark.read.parquet(f"{folder}/table").first()
    table = rans.Table(np.frombuffer(bytes(frequencies), "<u4"), bits)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for doc_ids, start, ids in read_blocks(content.as_buffer(), table):
                    counts = np.array([len(i) for i in ids], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, pa.int64()), pa.array(start + np.cumsum(counts) - counts),
                         pa.array(counts), pa.array([zlib.crc32(i) for i in ids], pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/blocks")
    return files.select("content").mapInArrow(rows, READ_SCHEMA)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and report what they hold."""
    folder = job_folder(spark, "token-files")
    write_token_files(documents(spark, tables_dir), folder, tokenizer_source())
    return read_token_files(spark, folder)
