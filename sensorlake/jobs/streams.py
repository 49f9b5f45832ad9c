"""Streaming jobs run to completion over the given tables (trigger availableNow).

Each job reads its input table as a stream, records progress in a checkpoint under
the shared checkpoint folder, and returns the final sink table. Restarting a job with
the same checkpoint and table folders resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas, settings
from sensorlake.plans import layers
from sensorlake.plans.lake import StationLake
from sensorlake.plans.sensor import sensor_state_table
from sensorlake.plans.stored import reading_table
from sensorlake.session import configure, new_run_dir
from sensorlake.streaming import gold, monitoring, sensor, silence
from sensorlake.streaming import sync as stream_sync
from sensorlake.sources.keyed import KeyedTable
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.tables import table_path
from sensorlake.sources.writers import path_exists
from sensorlake.streaming.state import BatchTable


def _in_place(data_dir: str, name: str) -> str:
    """Path of a stored table for a file stream, which takes a single file only as a pattern."""
    folder, _, file = table_path(data_dir, name).rpartition("/")
    return f"{folder}/{{{file}}}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_snapshot_sync(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply landed detection snapshots to bronze in landing order; here the given
    detections table lands as the one snapshot, on top of the given bronze table."""
    p = StationLake(spark, data_dir)
    run = run_dir or new_run_dir(spark, "stream_snapshot_sync")
    state = stream_sync.bronze_state_table(spark, f"{run}/bronze_detections", schemas.DETECTIONS)
    if state.version == 0:
        state.overwrite(p.raw("bronze_detections"))
    landing = f"{run}/landing"
    if not path_exists(spark, f"{landing}/markers"):
        stream_sync.land_snapshot(p.raw("detections"), landing, 1)
    _run(stream_sync.start_snapshot_sync(spark, landing, state, layers.DETECTION_KEY, f"{run}/_checkpoint",
                                         f"{run}/merge_reports", schemas.DETECTIONS))
    return state.read()


def _lookups(p: StationLake):
    return p.labels, p.taxonomy, p.seed


def stream_detection_fact(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          batch_bytes: int = settings.STREAM_BATCH_BYTES) -> DataFrame:
    """The gold detection fact kept current while detection rows stream in."""
    configure(spark)
    p = StationLake(spark, data_dir)
    run = run_dir or new_run_dir(spark, "stream_detection_fact")
    table = KeyedTable(spark, f"{run}/detection_fact", schemas.DETECTION_FACT, F.to_date("detected_at"), "detection_id")
    stream = gold.read_detection_stream(spark, _in_place(data_dir, "detections"), batch_bytes)
    labels, taxonomy, seed = _lookups(p)
    _run(gold.start_detection_fact(spark, stream, labels, taxonomy, seed, table, f"{run}/_checkpoint"))
    return table.read()


def stream_first_sightings(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           batch_bytes: int = settings.STREAM_BATCH_BYTES) -> DataFrame:
    """One new-species alert per species as detections stream in (first heard, if confident)."""
    configure(spark)
    p = StationLake(spark, data_dir)
    run = run_dir or new_run_dir(spark, "stream_first_sightings")
    sightings = BatchTable(spark, f"{run}/sightings", gold.SIGHTINGS_SCHEMA)
    stream = gold.read_detection_stream(spark, _in_place(data_dir, "detections"), batch_bytes)
    labels, taxonomy, seed = _lookups(p)
    staged = layers.stage_detections(stream, labels, taxonomy, seed)
    fact = layers.detection_fact(layers.clean_detections(staged))
    _run(gold.start_first_sightings(spark, fact, sightings, f"{run}/_checkpoint"))
    return gold.sighting_alerts(sightings.read())


def stream_sensor_fact(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                       batch_bytes: int = settings.STREAM_BATCH_BYTES) -> DataFrame:
    """The sensor fact kept current as readings and detections stream in together."""
    configure(spark)
    p = StationLake(spark, data_dir)
    run = run_dir or new_run_dir(spark, "stream_sensor_fact")
    table = sensor_state_table(spark, f"{run}/sensor_fact")
    readings = spark.readStream.schema(schemas.RAW_TELEMETRY).option("maxBytesPerTrigger", batch_bytes).parquet(
        _in_place(data_dir, "raw_telemetry"))
    detections = gold.read_detection_stream(spark, _in_place(data_dir, "detections"), batch_bytes)
    _run(sensor.start_sensor_fact(
        sensor.arrivals(detections, readings), *_lookups(p), sensor.bronze_table(spark, f"{run}/bronze_detections"),
        reading_table(spark, f"{run}/bronze_telemetry"), table, f"{run}/_checkpoint"))
    return table.read()


def stream_hourly_coverage(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Distinct readings per station and UTC hour as readings stream in.

    All files that are there at the start are one micro-batch. Lateness is judged against
    earlier micro-batches only, so no stored reading is too late, whatever the order of the files."""
    configure(spark)
    run = run_dir or new_run_dir(spark, "stream_hourly_coverage")
    table = PartitionedTable(spark, f"{run}/coverage", monitoring.COVERAGE_SCHEMA, F.to_date("window_start"))
    readings = monitoring.read_telemetry_stream(spark, _in_place(data_dir, "raw_telemetry"))
    _run(monitoring.start_hourly_coverage(spark, readings, table, f"{run}/_checkpoint"))
    return table.read()


def stream_station_last_seen(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             batch_bytes: int = settings.STREAM_BATCH_BYTES) -> DataFrame:
    """Each station's latest reading and distinct reading count as readings stream in. A backlog is taken in
    batches by size, so a stop loses no more than one of them."""
    configure(spark)
    run = run_dir or new_run_dir(spark, "stream_station_last_seen")
    table = BatchTable(spark, f"{run}/last_seen", monitoring.LAST_SEEN_SCHEMA)
    readings = monitoring.read_telemetry_stream(spark, _in_place(data_dir, "raw_telemetry"), batch_bytes=batch_bytes)
    _run(monitoring.start_station_last_seen(spark, readings, table, f"{run}/_checkpoint"))
    return table.read()


def stream_silence_alarms(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          as_of: dt.datetime = settings.DEFAULT_AS_OF,
                          batch_bytes: int = settings.STREAM_BATCH_BYTES) -> DataFrame:
    """One alarm for each time that a station sent neither readings nor detections, open while it lasts."""
    configure(spark)
    run = run_dir or new_run_dir(spark, "stream_silence_alarms")
    log = silence.SignalLog(spark, run)
    readings = spark.readStream.schema(schemas.RAW_TELEMETRY).option("maxBytesPerTrigger", batch_bytes).parquet(
        _in_place(data_dir, "raw_telemetry"))
    detections = gold.read_detection_stream(spark, _in_place(data_dir, "detections"), batch_bytes)
    _run(silence.start_silence_watch(silence.signals(detections, readings), log, f"{run}/_checkpoint"))
    return log.alarms(as_of)
