"""Metric-layer jobs over the sensor fact, fleet views and approximate fleet-scale answers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.time import hours_in_local_day, to_local
from sensorlake.operators import metrics
from sensorlake.plans import sketches
from sensorlake.plans.lake import StationLake
from sensorlake.session import new_run_dir


def metrics_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which species are heard most and how warm the enclosure was: five measures per common name."""
    return metrics.query_metrics(StationLake(spark, data_dir).sensor_fact, ["species"])


def metrics_by_scientific_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures per scientific name (distinct_species counts its common names)."""
    return metrics.query_metrics(StationLake(spark, data_dir).sensor_fact, ["scientific_name"])


def metrics_by_date_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures per local detection date and confidence tier."""
    return metrics.query_metrics(StationLake(spark, data_dir).sensor_fact, ["detection_date", "confidence_tier"])


def metrics_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures per local hour of day."""
    return metrics.query_metrics(StationLake(spark, data_dir).sensor_fact, ["detection_hour"])


def metrics_by_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures per station and local date, to compare sites across the fleet."""
    return metrics.query_metrics(StationLake(spark, data_dir).sensor_fact, ["station_id", "detection_date"])


def metrics_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per date and tier, per date, and overall, in one aggregate."""
    sets = [("date_tier", ["detection_date", "confidence_tier"]), ("date", ["detection_date"]), ("total", [])]
    return metrics.metrics_grouping_sets(StationLake(spark, data_dir).sensor_fact, sets,
                                         ["detection_date", "confidence_tier"])


def station_day_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local day: detections, those with a temperature, readings against expected."""
    p = StationLake(spark, data_dir)
    det = p.sensor_fact.groupBy("station_id", F.to_date("detected_at").alias("local_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"),
        F.count_if(F.col("enclosure_temp_f").isNotNull()).cast("bigint").alias("with_temperature"),
    )
    rd = p.clean_telemetry.groupBy("station_id", F.to_date(to_local("recorded_at_utc")).alias("local_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"))
    j = det.join(rd, ["station_id", "local_date"], "full_outer")
    return j.select(
        "station_id", "local_date",
        F.coalesce("detections", F.lit(0)).cast("bigint").alias("detections"),
        F.coalesce("with_temperature", F.lit(0)).cast("bigint").alias("with_temperature"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        (F.lit(settings.READINGS_PER_HOUR) * hours_in_local_day("local_date")).cast("int").alias("expected_readings"),
    )


def _stored_sketches(spark: SparkSession, root: str | None, schema: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The daily sketches kept at `root`, built on first use."""
    table = sketches.sketch_table(spark, root or new_run_dir(spark, "sketches"), schema)
    if table.version == 0:
        table.overwrite(build())
    return table.read()


def approx_distinct_species_by_station_day(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """About how many species each station heard per local day, from stored daily sketches (exact up to about
    2,000 species)."""
    lake = StationLake(spark, data_dir)
    days = _stored_sketches(spark, root, sketches.SPECIES_DAYS, lambda: sketches.species_days(lake.detection_fact))
    return sketches.merged_names(days, "station_id", F.col("day").alias("detection_date")).select(
        "station_id", "detection_date", F.col("distinct").alias("approx_species"))


def approx_confidence_quantiles_by_species(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of confidence per species, merged from stored daily sketches."""
    lake = StationLake(spark, data_dir)
    days = _stored_sketches(spark, root, sketches.CONFIDENCE_DAYS, lambda: sketches.confidence_days(lake.detection_fact))
    return sketches.merged_quantiles(days, {"p50": 0.5, "p90": 0.9}, "common_name")


def approx_temperature_quantiles_by_station_day(spark: SparkSession, data_dir: str,
                                                root: str | None = None) -> DataFrame:
    """Approximate daily 5th, 50th and 95th percentile of enclosure temperature per station, from stored sketches."""
    lake = StationLake(spark, data_dir)
    days = _stored_sketches(spark, root, sketches.TEMPERATURE_DAYS,
                            lambda: sketches.temperature_days(lake.clean_telemetry))
    return sketches.merged_quantiles(days, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, "station_id",
                                     F.col("day").alias("utc_date"))


def approx_species_by_month(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Detections and about how many species each station heard per month, and the whole fleet (station_id NULL),
    merged from the daily sketches: a month costs its days' sketches, not its detections."""
    lake = StationLake(spark, data_dir)
    days = _stored_sketches(spark, root, sketches.SPECIES_DAYS, lambda: sketches.species_days(lake.detection_fact))
    month = F.trunc("day", "month").alias("month")
    stations = sketches.merged_names(days, "station_id", month)
    fleet = sketches.merged_names(days, month).select(F.lit(None).cast("bigint").alias("station_id"), "month", "n", "distinct")
    return stations.unionByName(fleet).select(
        "station_id", "month", F.col("n").alias("detections"), F.col("distinct").alias("approx_species"))
