"""WARC archives as a Spark data source, and archiving pages without repeating payloads.

    spark.dataSource.register(WarcDataSource)
    spark.read.format("warc").option("payload", "false").load(folder).filter("record_type = 'revisit'")

Each file is one partition. A reader parses a record's headers first: if they fail a pushed
filter, or if payloads are not asked for, the payload is skipped without being decoded. Where the payload of a response
is read, its length and digest are computed from it, so that damage shows. Files are
reached through pyarrow, so folders may lie on any store that it knows."""

from __future__ import annotations

import base64
import gzip
import io
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage,
)

from sensorlake.llm.sizes import broadcast_if_small

SCHEMA = """record_id string, record_type string, target_uri string, refers_to string, payload_bytes long,
            payload_digest string, payload binary"""
ARROW_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                          ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("payload", pa.binary())])
HEADER_COLUMNS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
                  "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
STAGING = "_staging"
BATCH_BYTES = 8 << 20
BATCH_ROWS = 10_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _headers(lines: Iterable[tuple[str, str | int]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit that names the record with it.

    Both hold the HTTP headers, so the length of the payload is known for a revisit too."""
    digest = payload_digest(payload)
    block = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    headers = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
               ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("Content-Type", "application/http; msgtype=response")]
    if uri is not None:
        headers.append(("WARC-Target-URI", " ".join(uri.split())))
    if refers_to:
        headers += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    else:
        block += payload
    return b"WARC/1.1\r\n" + _headers([*headers, ("Content-Length", len(block))]) + block + b"\r\n\r\n"


def _read_headers(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode()
    return found


def read_records(stream, wanted, with_payload: bool) -> Iterator[tuple]:
    """Rows of SCHEMA for the records of an open archive whose header columns pass `wanted`."""
    while start := stream.readline():
        if not start.strip():
            continue
        if not start.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {start[:40]!r}")
        headers = _read_headers(stream)
        end = stream.tell() + int(headers["content-length"])
        row = {c: headers.get(h.lower()) for c, h in HEADER_COLUMNS.items()}
        row |= {c: row[c] and row[c].strip("<>") for c in ("record_id", "refers_to")}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if wanted(row):
            length, payload = end - stream.tell(), None
            if headers.get("content-type", "").startswith("application/http"):
                stream.readline()
                length = int(_read_headers(stream).get("content-length", end - stream.tell()))
            if with_payload and row["record_type"] != "revisit":
                payload = stream.read(end - stream.tell())
                if row["record_type"] == "response":
                    length, row["payload_digest"] = len(payload), payload_digest(payload)
            yield (*[row[c] for c in ("record_id", "record_type", "target_uri", "refers_to")], length, row["payload_digest"], payload)
        stream.seek(end)


def _batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of SCHEMA that close once they hold BATCH_BYTES of payloads or BATCH_ROWS rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size >= BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW_SCHEMA.types)], schema=ARROW_SCHEMA)


@dataclass
class WarcFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.equal: dict[str, set] = {}
        self.prefixes: list[tuple[str, str]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality, membership and prefix tests on columns that come from the headers."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, StringStartsWith)) else None
            if column not in HEADER_COLUMNS or column == "payload_digest" and self.with_payload:
                yield f
            elif isinstance(f, StringStartsWith):
                self.prefixes.append((column, f.value))
            else:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.equal[column] = self.equal.get(column, values) & values

    def partitions(self) -> list[WarcFile]:
        store, folder = fs.FileSystem.from_uri(self.path)
        files = store.get_file_info(fs.FileSelector(folder))
        return [WarcFile(f.path) for f in sorted(files, key=lambda f: f.path) if f.path.endswith((".warc", ".warc.gz"))]

    def _wanted(self, row: dict[str, str | None]) -> bool:
        return all(row[c] in values for c, values in self.equal.items()) and all(
            row[c] is not None and row[c].startswith(p) for c, p in self.prefixes)

    def read(self, partition: WarcFile | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            yield from _batches(read_records(stream, self._wanted, self.with_payload))


class WarcWriter(DataSourceArrowWriter):
    """Every attempt of a task writes a file of its own; only those of finished tasks are published."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{folder}/{STAGING}", recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{STAGING}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.select(["record_id", "target_uri", "refers_to", "payload"]).to_pylist():
                    out.write(gzip.compress(format_record(*row.values()), 4, mtime=0))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.move(f"{folder}/{STAGING}/{message.name}", f"{folder}/{message.name}")


class WarcDataSource(DataSource):
    """Option path: a folder. Option payload: `false` reads only headers and leaves the column payload null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def archive_pages(pages: DataFrame, path: str, *, min_bytes: int = 0) -> None:
    """Write one record per row of `pages` (page_id, url, html) to WARC files in the folder `path`.

    Of pages with equal payloads of at least `min_bytes` bytes, that with the smallest page_id is
    stored whole and the others as revisits of it. A null html is an empty payload. Rows that
    repeat that smallest page_id are all stored whole, and so are rows without page_id."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keys = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
    keys = keys.filter((F.col("n") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest").checkpoint()
    first = keys.groupBy(F.col("digest").alias("of")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    first = first.filter("n > 1").drop("n").checkpoint()
    again = keys.join(broadcast_if_small(first, 120), (F.col("digest") == F.col("of")) & (F.col("page_id") > F.col("first_id")))
    again = again.select(F.col("page_id").alias("again_id"), F.col("digest").alias("again_digest"), "first_id").distinct().checkpoint()
    rows = pages.select("page_id", "url", payload.alias("payload"))
    same = (F.col("page_id") == F.col("again_id")) & (F.sha1("payload") == F.col("again_digest"))
    rows = rows.join(broadcast_if_small(again, 120), same, "left")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = rows.select(
        F.coalesce(urn("page_id"), F.lit("urn:page:")).alias("record_id"), F.lit(None).cast("string").alias("record_type"),
        F.col("url").alias("target_uri"), urn("first_id").alias("refers_to"), F.lit(None).cast("long").alias("payload_bytes"),
        F.lit(None).cast("string").alias("payload_digest"), "payload",
    )
    pages.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str, *, payload: bool = True) -> DataFrame:
    """The archived pages: page_id, payload_bytes, payload_digest, record_type, refers_to (a page_id
    or null), url and payload (null for revisits, and for all if `payload` is false).

    Length and digest of a response are those of its payload; if `payload` is false, and for
    revisits, they are those that the headers name."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    records = spark.read.format("warc").option("payload", str(payload).lower()).load(path)
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) as bigint)")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"), F.col("target_uri").alias("url"), "payload")
