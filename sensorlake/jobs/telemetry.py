"""Telemetry monitoring jobs: outages and hourly coverage per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.time import epoch_seconds_to_utc
from sensorlake.operators import timeseries
from sensorlake.operators.sync import snapshot_merge_into
from sensorlake.plans import layers
from sensorlake.plans.lake import StationLake
from sensorlake.sources.partitioned import PartitionedTable


def telemetry_gaps(spark: SparkSession, data_dir: str, cadence_minutes: int = settings.CADENCE_MINUTES,
                   threshold_minutes: int = settings.TOLERANCE_MINUTES) -> DataFrame:
    """Each station's outages with the number of missing readings."""
    tel = StationLake(spark, data_dir).clean_telemetry
    return timeseries.telemetry_gaps(tel, cadence_minutes=cadence_minutes, threshold_minutes=threshold_minutes)


def outage_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor outage with the detections that its station made meanwhile: a station that still
    hears birds has a dead sensor, a silent one may be down itself. Every detection with a time counts."""
    p = StationLake(spark, data_dir)
    gaps = timeseries.telemetry_gaps(p.clean_telemetry)
    heard = p.bronze_detections.select("station_id", epoch_seconds_to_utc("detected_at").alias("heard_at"))
    report = timeseries.count_within(gaps, heard, "gap_start", "gap_end", "heard_at", ["station_id"])
    return report.select("station_id", "gap_start", "gap_end", "missing_readings", F.col("events").alias("detections"),
                         F.col("first_event").alias("first_heard"), F.col("last_event").alias("last_heard"))


def merge_readings(readings: DataFrame, table: PartitionedTable) -> DataFrame:
    """Merge a snapshot of readings into a table stored by date (see `plans.stored.reading_table`) and
    report per date what changed. Dates without changes are not written; a snapshot that is empty or
    far smaller than the table is refused."""
    stats = snapshot_merge_into(readings, table, layers.TELEMETRY_KEY, layers.TELEMETRY_ORDER)
    rows = [(day, n["rows_before"], n["inserted"], n["updated"], n["deleted"], n["source_rows"])
            for day, n in stats["partitions"].items()]
    report = readings.sparkSession.createDataFrame(
        rows, "day string, rows_before long, inserted long, updated long, deleted long, rows_after long")
    return report.select(F.to_date("day").alias("reading_date"), *report.columns[1:])


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per station and UTC hour against the expected twelve, empty hours included."""
    return timeseries.hourly_coverage(StationLake(spark, data_dir).clean_telemetry)
