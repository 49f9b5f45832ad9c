"""Jobs over the listing of landed snapshot files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.plans.lake import StationLake
from sensorlake.sources import snapshots


def snapshot_manifest(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                      max_age_seconds: int = settings.SNAPSHOT_MAX_AGE_SECONDS) -> DataFrame:
    """Landed snapshot files with size and age; stale beyond the fifteen-minute limit."""
    return snapshots.snapshot_manifest(StationLake(spark, data_dir).raw("snapshot_files"), as_of, max_age_seconds)


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: is it a database with tables, complete, or why it must not reach bronze."""
    return snapshots.validate_snapshots(StationLake(spark, data_dir).raw("snapshot_files"))


def station_snapshot_health(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                            max_age_seconds: int = settings.SNAPSHOT_MAX_AGE_SECONDS) -> DataFrame:
    """Per station, folder and database: landed files by validation outcome, and the
    newest usable file with its age, so a station whose uploads are failing or stale
    shows up before its tables go quiet."""
    files = StationLake(spark, data_dir).raw("snapshot_files")
    checked = snapshots.validate_snapshots(files).join(
        snapshots.snapshot_manifest(files, as_of, max_age_seconds).select("path", "modified_at", "age_seconds"), "path")
    usable = F.col("ok")
    return checked.groupBy("station_id", "folder", "database").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(usable).cast("bigint").alias("usable_files"),
        F.count_if(F.col("reason") == "empty").cast("bigint").alias("empty_files"),
        F.count_if(F.col("reason") == "truncated").cast("bigint").alias("truncated_files"),
        F.count_if(F.col("reason") == "not_a_database").cast("bigint").alias("corrupt_files"),
        F.max(F.when(usable, F.col("modified_at"))).alias("newest_usable_at"),
        F.min(F.when(usable, F.col("age_seconds"))).cast("bigint").alias("newest_usable_age_seconds"),
    )
