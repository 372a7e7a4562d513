"""Web pages as WARC archives, written and read as tables of chunks.

A payload never has to be in memory as one record.  Writing, a page becomes rows of
(record, segment): a large payload is spread over a response record and
continuation records, as WARC 1.1 provides.  Reading, archives stream into rows of
(record, chunk), each carrying the length and SHA-1 digest of the payload up to its end.

Pages with equal payloads store it once: the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.shared import stored
from linkrank.session import job_folder
from linkrank.sources.tables import read_table, spread

# Characters of a payload in one record, and bytes of a chunk when reading.
SEGMENT_CHARS = 1 << 20
CHUNK_BYTES = 1 << 20

# Payload bytes per archive file, on average, before compression.
FILE_BYTES = 48 << 20

# Shorter payloads are always stored in full.
LEAST_SHARED_BYTES = 0

# The table has no time of capture.
DATE = "1970-01-01T00:00:00Z"
RECORD_ID = "<urn:page:%s>"
NO_ID = "none"
END = "\r\n"

CHUNK_SCHEMA = ("record_id string, chunk bigint, data binary, payload_bytes bigint, payload_digest string, "
                "record_type string, refers_to string, last boolean")


def sha1_base32(text: Column) -> Column:
    """The SHA-1 digest of a string's UTF-8 bytes in upper-case base 32."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(text), k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, segment_chars: int = SEGMENT_CHARS,
                   least_shared_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write (page_id, url, html) to gzip-compressed WARC files under ``folder``.

    A null payload is an empty one and a null url an unknown target.  Of pages with equal payloads of at
    least ``least_shared_bytes`` bytes the one with the largest page_id holds it; rows that share this
    page_id hold it each.  A null page_id counts as the smallest.  Other columns are ignored.
    """
    # Records are named by page_id; pages without one share a name of their own.
    full = pages.select("page_id", F.coalesce(F.col("page_id").cast("string"), F.lit(NO_ID)).alias("name"), F.coalesce("url", F.lit("urn:unknown")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", sha1_base32(F.col("html")))
    known = stored(full.select("page_id", "name", "digest", F.octet_length("html").cast("bigint").alias("bytes")), "digests")
    total = known.agg(F.sum("bytes")).first()[0] or 0
    holders = known.groupBy("digest").agg(F.max("page_id").alias("holder"))
    kinds = (known.distinct().join(holders, "digest")
             .withColumn("holder", F.when(F.col("bytes") >= least_shared_bytes, F.col("holder"))
                         .otherwise(F.col("page_id"))).drop("page_id"))
    files = total // FILE_BYTES + 1
    # The page's id and payload decide its file, so a file's records can be written again alike.
    rows = full.repartition(files, "name", "digest").join(kinds, ["name", "digest"])
    revisit = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))
    segments = F.when(revisit, 1).otherwise(
        F.greatest(F.lit(1), F.ceil(F.char_length("html") / segment_chars).cast("int")))
    pieces = (rows.withColumn("segments", segments).withColumn("revisit", revisit)
              .withColumn("segment", F.explode(F.sequence(F.lit(1), F.col("segments")))))
    first = F.col("segment") == 1
    body = F.when(F.col("revisit"), "").otherwise(
        F.substring("html", (F.col("segment") - 1) * segment_chars + 1, F.lit(segment_chars)))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                      F.col("bytes"), F.lit(END + END))
    block = F.when(first, F.concat(answer, body)).otherwise(body)
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    record_id = F.format_string(RECORD_ID, "name")

    def line(name: str, value: Column, when: Column | None = None) -> Column:
        out = F.concat(F.lit(f"{name}: "), value, F.lit(END))
        return out if when is None else F.when(when, out).otherwise("")

    split = F.col("segments") > 1
    header = F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", kind),
        line("WARC-Record-ID", F.when(first, record_id).otherwise(
            F.format_string("<urn:page:%s:%s>", "name", "segment"))),
        line("WARC-Date", F.lit(DATE)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        line("WARC-Refers-To", F.format_string(RECORD_ID, "holder"), F.col("revisit")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), F.col("revisit")),
        line("WARC-Segment-Number", F.col("segment").cast("string"), split),
        line("WARC-Segment-Origin-ID", record_id, ~first),
        line("WARC-Segment-Total-Length", (F.octet_length(answer) + F.col("bytes")).cast("string"),
             split & (F.col("segment") == F.col("segments"))),
        line("Content-Type", F.lit("application/http; msgtype=response"), first),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit(END))
    # The two line ends that close a record are the text writer's line separator.
    (pieces.withColumn("block", block).select(F.concat(header, "block"))
     .write.option("lineSep", END + END).option("compression", "gzip").text(folder))


def fields(stream) -> dict[str, str]:
    """Header fields up to the empty line, with names in lower case."""
    out = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        out[name.decode().lower()] = value.strip().decode("utf-8", "replace")
    return out


class Payload:
    """The payload read so far of one record: its chunks, bytes and digest."""

    def __init__(self, header: dict[str, str]):
        self.record_id, self.kind = header["warc-record-id"], header["warc-type"]
        self.refers_to = header.get("warc-refers-to")
        self.wanted = header.get("warc-payload-digest", "").removeprefix("sha1:")
        self.chunks = self.size = 0
        self.digest = hashlib.sha1()

    def row(self, data: bytes | None, last: bool) -> tuple:
        digest = self.wanted
        if data is not None:
            self.digest.update(data)
            self.size += len(data)
            digest = base64.b32encode(self.digest.digest()).decode()
            if last and self.wanted and digest != self.wanted:
                raise ValueError(f"the payload of {self.record_id} differs from its digest")
        self.chunks += 1
        return self.record_id, self.chunks - 1, data, self.size, digest, self.kind, self.refers_to, last


def read_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of CHUNK_SCHEMA for every response and revisit record of an open archive.

    Raises ValueError for an archive that is cut short or damaged.
    """
    payload = None
    while (line := stream.readline()):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        header = fields(stream)
        left = int(header["content-length"])
        kind = header["warc-type"]
        if kind not in ("response", "revisit", "continuation"):
            stream.read(left)
            continue
        if kind == "continuation":
            if payload is None or payload.record_id != header["warc-segment-origin-id"]:
                raise ValueError("a continuation without the record it belongs to")
        else:
            payload, start = Payload(header), stream.tell()
            stream.readline()
            answer = fields(stream)
            left -= stream.tell() - start
        if kind == "revisit":
            payload.size = int(answer.get("content-length", 0))
            yield payload.row(None, True)
            continue
        whole = "warc-segment-number" not in header or "warc-segment-total-length" in header
        while True:
            data = stream.read(min(left, chunk_bytes))
            left -= len(data)
            if left and not data:
                raise ValueError("the archive is cut short")
            yield payload.row(data, whole and not left)
            if not left:
                break


def read_archives(spark: SparkSession, folder: str, with_data: bool = True,
                  chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all archives in a folder, compressed or not.

    ``with_data=False`` leaves the bytes out, and with them all chunks but each record's last.
    """
    types = [pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_()]
    names = ["record_id", "chunk", "data", "payload_bytes", "payload_digest", "record_type", "refers_to", "last"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        for batch in batches:
            for content in batch.column("content"):
                buffer = content.as_buffer()
                file = pa.BufferReader(buffer)
                stream = gzip.open(file) if buffer[:2].to_pybytes() == b"\x1f\x8b" else file
                found, held = [], 0
                for row in read_chunks(stream, chunk_bytes):
                    if with_data or row[-1]:
                        found.append(row if with_data else (*row[:2], None, *row[3:]))
                        held += len(row[2] or b"") * with_data + 100
                    if held > 4 * chunk_bytes:
                        yield batch_of(found)
                        found, held = [], 0
                if found:
                    yield batch_of(found)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(rows, CHUNK_SCHEMA)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what reading them back gives.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, the page_id
    of the record that holds a revisit's payload.
    """
    folder = job_folder(spark, "archives")
    write_archives(spread(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")), folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    return (read_archives(spark, folder, with_data=False).where("last")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))
