"""Web archives (WARC) whose records are compressed one by one with a shared Zstandard dictionary.

Each file starts with a skippable frame that holds the dictionary, so it can be read on its own, and every
record is a frame, so it can be read from its offset alone. Pages of equal payloads are stored once;
the others are revisit records that refer to the first.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sampling import about
from tessera.llm.words import slices
from tessera.session import new_path, persist_table, ship_package
from tessera.sources.tables import read_table

#: Number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112_640
#: The dictionary is trained on up to so many records, each of up to so many bytes.
SAMPLE_RECORDS, SAMPLE_BYTES = 1_000, 65_536
#: Payloads below this size are always stored, as a revisit record saves nothing.
MIN_SHARED_BYTES = 100
_CHUNK = 1 << 16


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if first is None:
        block += payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {uri}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        fields[4:4] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> bytes:
    """A dictionary from a bounded sample of pages, chosen by hash; empty if they are too few to train on."""
    html = F.col(html_col)
    sample = pages.where(about(id_col, SAMPLE_RECORDS, pages.count()) & F.octet_length(html).between(8, SAMPLE_BYTES)).select(html.alias("html"), F.xxhash64(id_col, html).alias("h"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = [_record(i, f"https://{i}.example/", r["html"].encode(), "0" * 64, None, date) for i, r in enumerate(sample.orderBy("h").limit(SAMPLE_RECORDS).collect())]
    if sum(map(len, records)) < 8 * DICTIONARY_BYTES or len(set(records)) < 16:
        return b"".join(records)[-DICTIONARY_BYTES:] if records else b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8, level=3).as_bytes()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each page into archives in ``folder`` and return the list of files: ``file``, ``records``.

    Of pages with equal payloads of MIN_SHARED_BYTES or more, that with the smallest id is a response and the
    others revisit it. A null page is an empty payload. Tasks write under names of their own, and only files of
    tasks that ended count: the list, also kept in ``folder``/_files, is what makes them part of the archive.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    shared = rows.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = persist_table(shared.drop("n"), "shared-payloads")
    dictionary = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages, id_col, html_col))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, out, count = _compressor(dictionary.value), None, 0
        name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                if out is None:
                    system, path = fs.FileSystem.from_uri(name)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary.value)) + dictionary.value)
                first = row["first"] if row["first"] != row["id"] else None
                out.write(compressor.compress(_record(row["id"], row["url"], row["html"].encode(), row["digest"], first, date)))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([count], pa.int64())})

    files = rows.join(shared, "digest", "left").mapInArrow(write, "file string, records long")
    files.write.parquet(f"{folder}/_files")
    return pages.sparkSession.read.parquet(f"{folder}/_files")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=3)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=data)


def read_records(stream) -> Iterator[bytes]:
    """The records of one archive, from a binary stream."""
    kind, size = struct.unpack("<II", stream.read(8))
    if kind != DICTIONARY_FRAME:
        raise ValueError("no dictionary frame at the start")
    dictionary = bytes(stream.read(size))
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    rest = bytes(stream.read(_CHUNK))
    while rest:
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            if not (rest := bytes(stream.read(_CHUNK))):
                raise ValueError("the last record is cut off")
        rest = frame.unused_data or bytes(stream.read(_CHUNK))
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``: ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page id),
    ``payload_bytes``, ``payload_digest`` and ``payload``, which is null for revisits. Stored payloads are
    checked against their digest."""
    ship_package(spark)
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def parse(record: bytes) -> tuple:
        head, _, block = record.partition(b"\r\n\r\n")
        fields = _fields(head)
        http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        stored = fields["warc-type"] == "response"
        if stored and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        page = lambda name: int(fields[name][len("<urn:page:") : -1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
        return page("warc-record-id"), fields["warc-target-uri"], fields["warc-type"], page("warc-refers-to"), int(_fields(http)["content-length"]), digest, payload if stored else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            system, path = fs.FileSystem.from_uri(name)
            with system.open_input_stream(path) as stream:
                rows, size = [], 0
                for record in read_records(stream):
                    rows.append(parse(record))
                    size += len(record)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.parquet(f"{folder}/_files").select("file")
    kind = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return files.repartition(max(1, files.count())).mapInArrow(read, kind)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into archives, read them back and describe each page's record."""
    folder = new_path(spark, "page-archives")
    write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
