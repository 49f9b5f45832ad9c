"""Streaming gold tables: the detection fact and first-sighting alerts.

Detection rows may arrive repeated, re-scored and out of order. The bronze reduction
(one row per id, the first in column order) is a streaming aggregation whose state
holds one entry per id; each micro-batch emits only ids whose surviving row changed,
and the gold table is upserted for exactly those ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from sensorlake import schemas, settings
from sensorlake.plans import layers
from sensorlake.plans.alerts import alert_message
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.writers import remove_folders, write_and_read
from sensorlake.streaming.state import BatchTable, use_rocksdb_state


def read_detection_stream(spark: SparkSession, folder: str, batch_bytes: int = settings.STREAM_BATCH_BYTES) -> DataFrame:
    """Detection rows arriving as Parquet files; a micro-batch takes new files up to `batch_bytes`, at least one."""
    return spark.readStream.schema(schemas.DETECTIONS).option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def stored_once(apply, root: str):
    """A micro-batch handler that stores its rows under `root` while it runs, as it reads them several
    times and the streaming state should be computed once."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/batch-{uuid.uuid4().hex}"
        try:
            apply(write_and_read(batch, folder), batch_id)
        finally:
            remove_folders(batch.sparkSession, [folder])

    return handler


def bronze_reduction(stream: DataFrame) -> DataFrame:
    """Streaming one-row-per-id: the first row by the other columns (NULLs first)."""
    others = [c for c in stream.columns if c != "id"]
    return (
        stream.filter(F.col("id").isNotNull())
        .groupBy("id").agg(F.min(F.struct(*others)).alias("_r"))
        .select("id", *[F.col(f"_r.{c}").alias(c) for c in others])
    )


def start_detection_fact(spark: SparkSession, stream: DataFrame, labels: DataFrame, taxonomy: DataFrame,
                         seed: DataFrame, gold: PartitionedTable, checkpoint: str, available_now: bool = True):
    """Keep the gold detection fact current: upsert the fact rows of every id whose
    bronze row changed in the micro-batch (all rows of an id are replaced together).

    The table is partitioned by local date; a batch rewrites only the dates of its new
    rows and the dates that held earlier rows of the same ids, so the cost of a batch
    follows its changes, not the table. An id whose new row no longer passes the gold
    filter loses its old rows."""
    use_rocksdb_state(spark)
    reduced = bronze_reduction(stream)

    def apply(changed: DataFrame, batch_id: int) -> None:
        if batch_id <= gold.batch:
            return
        staged = layers.stage_detections(changed, labels, taxonomy, seed)
        fact = layers.detection_fact(layers.clean_detections(staged))
        ids = changed.select(F.col("id").alias("detection_id"))
        gold.upsert(fact, ["detection_id"], batch_id, removed=ids)

    writer = (reduced.writeStream.outputMode("update").foreachBatch(stored_once(apply, gold.root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# First sightings -----------------------------------------------------------------------

SIGHTINGS_SCHEMA = StructType([
    StructField("scientific_name", StringType()),
    StructField("first_detected_at", TimestampNTZType()),
    StructField("alert", schemas.DAILY_ALERTS),
])


def sighting_alerts(sightings: DataFrame) -> DataFrame:
    """The alerts in a table of first sightings: at most one per species."""
    return sightings.filter("alert is not null").select("alert.*")


def start_first_sightings(spark: SparkSession, fact_stream: DataFrame, sightings: BatchTable, checkpoint: str,
                          min_confidence: float = settings.ALERT_MIN_CONFIDENCE, available_now: bool = True):
    """Emit one alert per species the first time it is heard, remembering every species.

    Each species' earliest row in the micro-batch (of equal times the most confident, then
    the smallest id) comes from one grouped minimum, combined map-side, so a species with
    many rows costs no more. A species that is new to the table alerts when that row is
    confident; one first heard below the bar never alerts. A late row earlier than the
    known first updates the time only. Species and alerts are one table, published as one
    version with the batch id, so a stop or a replayed batch neither loses nor repeats an alert."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= sightings.last_batch():
            return
        rows = batch.filter(F.col("scientific_name").isNotNull() & F.col("detected_at").isNotNull())
        doubt = F.coalesce(-F.col("confidence_score"), F.lit(1.0)).alias("doubt")
        first = F.min(F.struct("detected_at", doubt, "detection_id", "common_name", "confidence_score")).alias("first")
        alert = F.struct(
            "detection_id", "detected_at", "scientific_name", "common_name", "confidence_score",
            F.lit(settings.ALERT_TYPE).alias("alert_type"), alert_message().alias("alert_message"))
        firsts = rows.groupBy("scientific_name").agg(first).select("scientific_name", "first.*").select(
            "scientific_name", F.col("detected_at").alias("heard_at"),
            F.when(F.col("confidence_score") >= F.lit(min_confidence), alert).alias("new_alert"))
        merged = sightings.read().join(firsts, "scientific_name", "full").select(
            "scientific_name", F.least("first_detected_at", "heard_at").alias("first_detected_at"),
            F.when(F.col("first_detected_at").isNull(), F.col("new_alert")).otherwise(F.col("alert")).alias("alert"))
        sightings.publish(merged, batch_id)

    writer = fact_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
