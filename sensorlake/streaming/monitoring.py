"""Streaming telemetry monitoring: hourly coverage and each station's last reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.time import iso_to_utc
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.streaming.state import BatchTable, upsert, use_rocksdb_state

COVERAGE_SCHEMA = "station_id long, window_start timestamp_ntz, readings long"
LAST_SEEN_SCHEMA = "station_id long, last_reading_utc timestamp_ntz, readings long"


def read_telemetry_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                          batch_bytes: int | None = None) -> DataFrame:
    """Readings arriving as Parquet files, with the event time parsed as an instant
    (watermarks need an instant type, not a naive timestamp); text that is not an ISO-8601
    time with an offset stops the stream. A micro-batch takes up to
    `max_files` files or about `batch_bytes` bytes, by default all files that are new."""
    reader = spark.readStream.schema(schemas.RAW_TELEMETRY)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    raw = reader.parquet(folder)
    return raw.withColumn("event_time", iso_to_utc("recorded_at").cast("timestamp"))


def start_hourly_coverage(spark: SparkSession, readings: DataFrame, table: PartitionedTable, checkpoint: str,
                          lateness: str = "2 days", available_now: bool = True):
    """Distinct readings per station and UTC hour. Repeated (station, time) rows are
    dropped by a deduplication whose state expires with the watermark; window counts
    are emitted in update mode and upserted into the coverage table, which is
    partitioned by UTC date, so a batch rewrites only the (at most three) dates its
    windows fall on."""
    use_rocksdb_state(spark)
    counts = (
        readings.withWatermark("event_time", lateness)
        .dropDuplicates(["station_id", "recorded_at", "event_time"])
        .groupBy("station_id", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("readings"))
        .select("station_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "readings")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.batch:
            return
        table.upsert(batch, ["station_id", "window_start"], batch_id, keys_stay_in_partition=True)

    writer = counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_station_last_seen(spark: SparkSession, readings: DataFrame, table: BatchTable, checkpoint: str,
                            available_now: bool = True):
    """Latest reading time and distinct reading count per station. Every reading key is
    remembered (state grows with distinct readings, spread over all partitions by key),
    so repeats never count twice; the latest time only moves forward."""
    use_rocksdb_state(spark)
    per_station = (
        readings.dropDuplicates(["station_id", "recorded_at"])
        .groupBy("station_id")
        .agg(F.max(F.col("event_time").cast("timestamp_ntz")).alias("last_reading_utc"),
             F.count(F.lit(1)).cast("bigint").alias("readings"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            return
        table.publish(upsert(table.read(), batch, ["station_id"]), batch_id)

    writer = per_station.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation",
                                                                                     checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
