"""Landed snapshot files: manifest with ages, and header validation.

A listing of the landing folder (path, modification time, length and the first bytes
of each file, as Spark's `binaryFile` source gives them) is checked entirely with
column expressions. The SQLite header (100 bytes) starts with a 16-byte magic string
and holds the page size (bytes 16-17) and the page count (28-31); from these a file is
classified as empty, not a database, cut short, without tables, or usable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas, settings

# The 16-byte magic string that starts every SQLite 3 database file.
SQLITE_MAGIC_HEX = "53514C69746520666F726D6174203300"  # "SQLite format 3\0"


def list_landed_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Listing of landed files in the shape of `schemas.SNAPSHOT_FILES` (header bytes only).

    Names, times and sizes come from the filesystem listing (metadata only), because the
    `binaryFile` source leaves out zero-length files, which must be reported as empty;
    the header bytes come from `binaryFile`, read by the executors."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    glob = jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = glob.getFileSystem(conf).globStatus(glob) or []
    rows = [(str(st.getPath().toString()), dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc),
             int(st.getLen())) for st in statuses if st.isFile()]
    listing = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint")
    heads = spark.read.format("binaryFile").load(pattern).select(
        "path", F.substring("content", 1, 100).alias("content"))
    return listing.join(heads, "path", "left").select(
        "path", "modificationTime", "length", F.coalesce("content", F.lit(b"")).alias("content"))


def snapshot_manifest(files: DataFrame, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                      max_age_seconds: int = settings.SNAPSHOT_MAX_AGE_SECONDS) -> DataFrame:
    """Size, modification time and age per file; stale when older than the limit."""
    now = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    age = F.timestamp_diff("SECOND", F.col("modificationTime"), F.lit(now)).cast("bigint")
    return files.select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        age.alias("age_seconds"),
        (age > F.lit(max_age_seconds)).alias("stale"),
    )


def _uint(content: Column, offset: int, size: int) -> Column:
    """Big-endian unsigned integer at a 0-based byte offset of the header."""
    return F.conv(F.hex(F.substring(content, offset + 1, size)), 16, 10).try_cast("bigint")


def validate_snapshots(files: DataFrame) -> DataFrame:
    """Per file: whether it is a usable database snapshot, and why not.

    Reasons: 'empty' (zero bytes), 'truncated' (shorter than its header, not a whole
    number of pages, or shorter than the page count in its header), 'not_a_database'
    (no SQLite magic or an impossible page size), 'no_tables' (a single page: only the
    empty schema table), else 'ok'.
    """
    content = F.col("content")
    have = F.length(content)
    head16 = F.hex(F.substring(content, 1, 16))
    magic_ok = (have >= 16) & (head16 == F.lit(SQLITE_MAGIC_HEX))
    magic_prefix_ok = F.when(have >= 16, magic_ok).otherwise(
        F.substring(F.lit(SQLITE_MAGIC_HEX), 1, have * 2) == F.hex(content))
    raw_page = _uint(content, 16, 2)
    page_size = F.when(raw_page == 1, F.lit(65536)).otherwise(raw_page)
    page_size_ok = page_size.isin([512 * (1 << i) for i in range(8)])
    page_count = _uint(content, 28, 4)
    expected = F.when(page_count > 0, page_count * page_size)
    length = F.col("length")
    full_header = (have >= 100) & (length >= 100)
    reason = (
        F.when(length == 0, "empty")
        .when(~full_header & magic_prefix_ok, "truncated")
        .when(~full_header | ~magic_ok | ~page_size_ok, "not_a_database")
        .when((length % page_size != 0) | (expected.isNotNull() & (length < expected)), "truncated")
        .when(page_count == 1, "no_tables")
        .otherwise("ok")
    )
    parts = F.split(F.col("path"), "/")
    return files.select(
        "path",
        F.regexp_extract("path", r"station-(\d+)/", 1).try_cast("bigint").alias("station_id"),
        F.try_element_at(parts, F.lit(-3)).alias("folder"),
        F.try_element_at(parts, F.lit(-2)).alias("database"),
        F.col("length").alias("size_bytes"),
        F.when(full_header & magic_ok & page_size_ok, page_size).cast("bigint").alias("page_size"),
        F.when(full_header & magic_ok & page_size_ok, expected).cast("bigint").alias("expected_bytes"),
        (reason == "ok").alias("ok"),
        reason.alias("reason"),
    )


def read_snapshot_listing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SNAPSHOT_FILES).parquet(path)
