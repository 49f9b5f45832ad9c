"""Writing tables.

Plain Parquet has no transactions, so a replaced table is written to a new version
folder and published by writing a small pointer file afterwards: readers resolve the
pointer and see either the old or the new version, never a partial one. A replacement
is checked for rows before anything is written.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

_POINTER = "_current.json"


class EmptyReplacementError(RuntimeError):
    """A table replacement had no rows; the old version stays published."""


def check_non_empty(df: DataFrame, what: str) -> None:
    """Fail on zero rows (reads at most one row)."""
    if df.isEmpty():
        raise EmptyReplacementError(f"{what}: zero rows, refusing to publish")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop filesystem of `path` (local or shared storage).

    The text goes to a new file, which then takes the place of `path` by a rename: readers, and a
    run that starts after a stop at any point, find the whole old text or the whole new one."""
    fs, p = _hadoop_fs(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    new = hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(new, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = spark.sparkContext._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = rename.getEnumConstants()[1]  # OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(p), options)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders; callers pass only folders that they wrote themselves in the same run."""
    for folder in folders:
        fs, p = _hadoop_fs(spark, folder)
        fs.delete(p, True)


def replace_table(df: DataFrame, table_dir: str, *, partition_by: list[str] | None = None,
                  check_empty: bool = True) -> str:
    """Publish `df` as the new version of the table at `table_dir`; returns the version path.

    Zero rows raise `EmptyReplacementError` before anything is written.
    """
    spark = df.sparkSession
    if check_empty:
        check_non_empty(df, table_dir)
    version = f"{table_dir.rstrip('/')}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    publish_version(spark, table_dir, version)
    return version


def publish_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Make the Parquet folder `version` what readers of the table at `table_dir` see."""
    write_text_file(spark, f"{table_dir.rstrip('/')}/{_POINTER}", json.dumps({"version": version}))


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the published version of a table, or None if none was published."""
    text = read_text_file(spark, f"{table_dir.rstrip('/')}/{_POINTER}")
    return json.loads(text)["version"] if text else None


def write_and_read(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at a new path and return the table read back.

    Used to publish a layer and to cut long lineages between pipeline stages.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)


def export_parquet(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the export at `path` with `df` (overwrite) and return what reads back.
    A partitioned export is rebalanced on the partition columns first (few files per value)."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model as a temporary view (`kind="view"`) or as a Parquet table at `path`
    (`kind="table"`, returned as read back)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        return write_and_read(df, path)
    raise ValueError(f"unknown kind {kind!r}")


def write_csv_lookup(df: DataFrame, path: str) -> DataFrame:
    """Write a two-column name lookup as CSV with a header line; returns the CSV read back."""
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**options).csv(path)
    return df.sparkSession.read.schema(df.schema).options(multiLine=True, **options).csv(path)
