"""Writes web pages as WARC archives and reads archives in byte ranges.

Each record is a gzip member of its own, as is usual for WARC files.  A reader
task gets a byte range of a file, looks for the bytes that begin a gzip member
and takes a place for a record only if what follows unpacks to a WARC header.
It reads the records that begin in its range to their end, wherever that lies,
so each record of a file is read by one task, once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import tables
from faultline.sources import storage

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Equal payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT = 100
RANGE = 32 << 20
# Tasks that read archives at most; beyond it each has several ranges.
MOST_TASKS = 10_000
CHUNK = 1 << 20

# Header fields that a record is returned with, and the columns they are in.
FIELDS = ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to", "warc-payload-digest")
COLUMNS = ["path", "place", "type", "record_id", "uri", "refers_to", "digest", "size", "payload"]


def _member(content: bytes) -> bytes:
    """A gzip member without its last byte, which the text writer adds as the end of the line.

    That byte is the highest of the content's length and 0 below 16 MB.
    Longer content is followed by an empty member, which ends in 0 as well.
    """
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = pack.compress(content) + pack.flush()
    if packed[-1]:
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed += pack.compress(b"") + pack.flush()
    return packed[:-1]


def _record(
    page_id: str | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: str | None, serial: int
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<urn:payload:{digest}:{serial}>" if page_id is None else f"<urn:page:{quote(page_id)}>",
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": str(size),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(payload)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{quote(refers_to)}>", "WARC-Profile": PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode("utf-8")
    return VERSION + head + b"\r\n" + payload + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Write one record per page to archive files in a new folder.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest id is stored; the others refer to it.  A null payload is an empty
    one.  Pages without an id are always stored, under their payload's digest
    and a serial number; rows that repeat an id and payload are stored alike.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.length("payload"))
    shared = (
        rows.where(F.col("size") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("digest", "first")
    )
    refers_to = F.when((F.col("size") >= LEAST_REVISIT) & (F.col("first") < F.col("id")), F.col("first"))
    known = rows.join(shared, "digest", "left").select(
        F.col("id").cast("string"), "url", "digest", "size",
        F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
        refers_to.cast("string").alias("refers_to"),
        F.monotonically_increasing_id().alias("serial"),
    )

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 200):
                part = frame.iloc[at : at + 200]
                yield pd.DataFrame({"member": [
                    _member(_record(row.id, row.url, bytes(row.payload), row.digest, row.size, row.refers_to, row.serial))
                    for row in part.itertuples()
                ]})

    # The text writer stores the bytes of a string as they are.
    known.mapInPandas(packed, "member binary").select(F.col("member").cast("string")).write.option(
        "lineSep", "\0"
    ).text(folder)


def _open(path: str):
    """A file of any store that Arrow knows, for reading at any place."""
    store, inner = fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1))
    return store.open_input_file(inner)


def _header(data: bytes) -> dict[str, str] | None:
    """The fields of a WARC header at the start of the data, if one is complete there."""
    head, end, _ = data.partition(b"\r\n\r\n")
    if not end or not head.startswith(b"WARC/"):
        return None
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _unpack(file, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at a place of a file and where it ends; null if none is there."""
    unpack, parts, at, checked = zlib.decompressobj(31), [], start, False
    while not unpack.eof:
        file.seek(at)
        data = file.read(CHUNK if checked else 1 << 16)
        if not data:
            return None
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        at += len(data)
        # Most places that only look like a member are given up here.
        if not checked and parts[0]:
            if not parts[0].startswith(b"WARC/"[: len(parts[0])]):
                return None
            checked = True
    return b"".join(parts), at - len(unpack.unused_data)


def records_of(file, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records that begin in a byte range: place, header fields and content."""
    at = start
    while at < end:
        file.seek(at)
        block = file.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = block.find(MAGIC)
        if found < 0:
            at += max(1, len(block) - len(MAGIC) + 1)
            continue
        at += found
        member = _unpack(file, at) if at < end else None
        fields = _header(member[0]) if member else None
        if fields is None:
            at += 1
            continue
        body = member[0].partition(b"\r\n\r\n")[2]
        yield at, fields, body[: int(fields.get("content-length", len(body)))]
        at = member[1]


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE) -> DataFrame:
    """One row per record of all archives in a folder.

    Columns: file, place, type, record id, target URI, the id it refers to,
    the payload's digest and length as the header has them, and the payload.
    What is no record, such as damaged members, is passed over.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    ranges = files.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    )

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, length, start in frame.itertuples(index=False):
                rows, held = [], 0
                with _open(path) as file:
                    for place, fields, body in records_of(file, start, min(start + range_bytes, length)):
                        size = int(fields.get("warc-payload-length", len(body)))
                        rows.append((path, place, *map(fields.get, FIELDS), size, body))
                        held += len(body)
                        if held > 16 * CHUNK:
                            yield pd.DataFrame(rows, columns=COLUMNS)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=COLUMNS)

    # With the number given, Spark doesn't merge the ranges, which look tiny to it, into one task.
    n_tasks = max(1, min(ranges.count(), MOST_TASKS))
    return ranges.repartitionByRange(n_tasks, "path", "start").mapInPandas(
        read,
        "path string, place long, type string, record_id string, uri string, refers_to string, digest string, size long, payload binary",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read these back and report what each record holds."""
    folder = storage.run_dir(spark, "warc")
    write_archives(tables.read(spark, data_dir, "pages"), folder)
    page = lambda name: F.nullif(F.regexp_extract(name, r"<urn:page:(.*)>", 1), F.lit("")).cast("long")
    is_revisit = F.col("type") == "revisit"
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        F.when(is_revisit, F.col("size")).otherwise(F.length("payload")).cast("long").alias("payload_bytes"),
        F.when(is_revisit, F.substring_index("digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(is_revisit, page("refers_to")).alias("refers_to"),
    )
