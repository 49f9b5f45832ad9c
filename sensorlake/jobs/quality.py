"""Data-quality jobs: the 29-check suite, single checks, freshness and contracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas, settings
from sensorlake.functions.time import as_naive_utc, ntz_literal
from sensorlake.operators import quality
from sensorlake.plans.lake import StationLake
from sensorlake.plans.quality_suite import run_suite


def suite_tables(p: StationLake, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The checked tables of one refresh. The staged tables and the gold fact are stored first, so that
    the checks read them instead of computing every layer anew."""
    p.staged_detections = p.publish(p.staged_detections, "staged_detections")
    p.staged_telemetry = p.publish(p.staged_telemetry, "staged_telemetry")
    p.fact_utc = p.publish(p.fact_utc, "detection_fact_utc")
    return {
        "staged_detections": p.staged_detections,
        "staged_telemetry": p.staged_telemetry,
        "clean_detections": p.clean_detections,
        "clean_telemetry": p.clean_telemetry,
        "detection_fact": p.detection_fact,
        "sensor_fact": p.sensor_fact_incremental(),
        "daily_alerts": p.alerts(as_of),
    }


def quality_suite(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Failure count of each of the 29 checks over the staged, silver and gold tables."""
    p = StationLake(spark, data_dir)
    return run_suite(spark, suite_tables(p, as_of), as_of)


def check_unique_detection_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection ids occurring more than once in the gold fact."""
    return quality.check_unique(StationLake(spark, data_dir).detection_fact, "detection_id")


def check_confidence_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold detections with confidence outside [0, 1]."""
    return quality.check_range(StationLake(spark, data_dir).detection_fact, "confidence_score").select(
        "detection_id", "confidence_score")


def check_sensor_fact_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-fact rows whose detection is gone from the detection fact."""
    p = StationLake(spark, data_dir)
    orphans = quality.check_relationship(p.sensor_fact_incremental(), "detection_id", p.detection_fact,
                                         "detection_id")
    return orphans.select("detection_id")


def telemetry_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                        minutes: int = settings.FRESHNESS_MINUTES) -> DataFrame:
    """One row when the newest reading is older than the limit at `as_of`."""
    return quality.check_freshness(StationLake(spark, data_dir).staged_telemetry, "recorded_at_utc",
                                   as_naive_utc(as_of), minutes)


def station_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                      minutes: int = settings.FRESHNESS_MINUTES) -> DataFrame:
    """Per station: newest reading, whole minutes of silence, and whether it is stale."""
    now = ntz_literal(as_naive_utc(as_of))
    tel = StationLake(spark, data_dir).clean_telemetry
    last = tel.groupBy("station_id").agg(F.max("recorded_at_utc").alias("last_reading_utc"))
    return last.select(
        "station_id", "last_reading_utc",
        F.timestamp_diff("MINUTE", F.col("last_reading_utc"), now).cast("bigint").alias("minutes_silent"),
        (F.col("last_reading_utc") < now - F.expr(f"INTERVAL {int(minutes)} MINUTES")).alias("stale"),
    )


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema problems of the gold tables against their declared contracts (empty when correct).

    Only the schemas are compared: the plans are analysed, not executed."""
    p = StationLake(spark, data_dir)
    built = {"detection_fact": p.detection_fact, "sensor_fact_build": p.sensor_fact,
             "new_species_alerts": p.alerts()}
    declared = {"detection_fact": schemas.DETECTION_FACT, "sensor_fact_build": schemas.SENSOR_FACT,
                "new_species_alerts": schemas.DAILY_ALERTS}
    rows = [(t, c, prob) for t, df in built.items() for c, prob in quality.schema_problems(df.schema, declared[t])]
    return spark.createDataFrame(rows, "table_name string, column_name string, problem string")
