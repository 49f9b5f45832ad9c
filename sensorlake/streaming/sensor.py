"""The sensor fact kept current while detections and readings arrive together.

Both inputs are one stream, so a micro-batch holds what arrived in either, and nothing else writes
the tables meanwhile. The stored tables are the only state: a detection's surviving row is the
first of the new and the stored one, and whatever a late detection or reading can change is
paired anew on the dates concerned. So each result equals a full build over what has arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas, settings
from sensorlake.functions.time import iso_to_utc
from sensorlake.operators.sync import dedup_by_key
from sensorlake.plans import layers
from sensorlake.plans.sensor import sensor_fact_build
from sensorlake.sources.keyed import KeyedTable
from sensorlake.sources.partitioned import NULL_PARTITION, PartitionedTable
from sensorlake.streaming.gold import stored_once


def arrivals(detections: DataFrame, readings: DataFrame) -> DataFrame:
    """Two streams as one: each row has a detection or a reading, the other column is null."""
    d, r = F.struct(*schemas.DETECTIONS.names), F.struct(*schemas.RAW_TELEMETRY.names)
    return detections.select(d.alias("detection"), F.lit(None).cast(schemas.RAW_TELEMETRY).alias("reading")).unionByName(
        readings.select(F.lit(None).cast(schemas.DETECTIONS).alias("detection"), r.alias("reading")))


def bronze_table(spark, root: str) -> KeyedTable:
    """Detections by UTC date, with a lookup of their ids."""
    return KeyedTable(spark, root, schemas.DETECTIONS, F.to_date(F.timestamp_seconds("detected_at")), "id")


def start_sensor_fact(arriving: DataFrame, labels: DataFrame, taxonomy: DataFrame, seed: DataFrame, bronze: KeyedTable,
                      telemetry: PartitionedTable, sensor: KeyedTable, checkpoint: str, available_now: bool = True):
    """Start the stream that stores `arrivals` and keeps `sensor` equal to a full build over them.

    A micro-batch reads and writes only the dates that it touches. Each table records the last
    micro-batch that it took in, so one that was stopped half-way is completed and none counts twice."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= sensor.batch:
            return
        detections = batch.filter("detection is not null").select("detection.*").filter("id is not null")
        readings = batch.filter("reading is not null").select("reading.*")
        ids = detections.select("id").distinct()
        if telemetry.batch < batch_id:
            days = [r[0] for r in readings.select(telemetry.partition_expr).distinct().collect()]
            telemetry.replace(layers.telemetry_bronze(telemetry.read(days).unionByName(readings)), days, batch_id)
        if bronze.batch < batch_id:
            stored = bronze.rows_near(ids).join(ids, "id", "left_semi")
            bronze.upsert(dedup_by_key(detections.unionByName(stored), layers.DETECTION_KEY), layers.DETECTION_KEY, batch_id)
        dates = sorted({*bronze.parts_holding(ids, ["id"]), *_dates_near(readings)})
        rows = bronze.read(dates)
        fact = layers.detection_fact_with_utc(layers.clean_detections(layers.stage_detections(rows, labels, taxonomy, seed)))
        near = layers.clean_telemetry(layers.stage_telemetry(telemetry.read(_with_neighbours(dates))))
        paired = rows.select("id").unionByName(ids).select(F.col("id").alias("detection_id"))
        sensor.upsert(sensor_fact_build(fact, near), ["detection_id"], batch_id, removed=paired)

    writer = arriving.writeStream.foreachBatch(stored_once(apply, sensor.root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _dates_near(readings: DataFrame, tolerance_minutes: int = settings.TOLERANCE_MINUTES) -> list[str]:
    """UTC dates of detections that any of the readings can pair with."""
    time, tolerance = iso_to_utc("recorded_at"), F.expr(f"INTERVAL {tolerance_minutes} MINUTES")
    dates = readings.select(F.explode(F.array(F.to_date(time - tolerance), F.to_date(time + tolerance))).alias("date"))
    return [r["date"].isoformat() for r in dates.distinct().filter("date is not null").collect()]


def _with_neighbours(dates: list[str]) -> list[str]:
    """The given dates and two more on either side: readings are stored by the date in their text, whatever
    its offset, and pair across midnight."""
    days = [dt.date.fromisoformat(d) for d in dates if d != NULL_PARTITION]
    return sorted({(d + dt.timedelta(days=n)).isoformat() for d in days for n in range(-2, 3)})
