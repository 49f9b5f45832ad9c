"""Jobs that build and publish the staged, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.quality import enforce_contract
from sensorlake.plans import layers
from sensorlake.plans.lake import StationLake
from sensorlake.session import new_run_dir
from sensorlake.sources.writers import export_parquet


def staged_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze detections staged: UTC times, label names and the common-name cascade."""
    return StationLake(spark, data_dir).staged_detections


def staged_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze readings staged: parsed UTC times and Fahrenheit temperatures."""
    return StationLake(spark, data_dir).staged_telemetry


def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver detections, written as the silver table and returned as read back."""
    p = StationLake(spark, data_dir)
    return p.publish(p.clean_detections, "clean_detections")


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver telemetry, written as the silver table and returned as read back."""
    p = StationLake(spark, data_dir)
    return p.publish(p.clean_telemetry, "clean_telemetry")


def detection_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold detection fact, checked against its column contract, written and read back."""
    p = StationLake(spark, data_dir)
    fact = enforce_contract(p.detection_fact, schemas.DETECTION_FACT, "detection_fact")
    return p.publish(fact, "detection_fact")


def name_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many staged detections took their common name from each lookup."""
    p = StationLake(spark, data_dir)
    staged = layers.stage_detections(p.bronze_detections, p.labels, p.taxonomy, p.seed, with_name_source=True)
    return staged.groupBy(F.col("name_source").alias("source")).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def gold_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver detection accounted for: kept in gold, or the first gold rule that drops it."""
    clean = StationLake(spark, data_dir).clean_detections
    return clean.groupBy(layers.gold_filter_reason().alias("reason")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"))


def gold_parquet_export(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export the gold fact as Parquet partitioned by local date; count what reads back."""
    p = StationLake(spark, data_dir)
    target = export_dir or f"{new_run_dir(spark, 'exports')}/detection_fact"
    fact = p.detection_fact.withColumn("detection_date", F.to_date("detected_at"))
    back = export_parquet(fact, target, partition_by=["detection_date"])
    return back.groupBy("detection_date").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
