"""Each streaming job ends where its batch twin ends, and a restart does not re-apply work."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from reference_check import rows_of
from sensorlake.jobs import bronze, streams
from sensorlake.operators.sync import dedup_by_key
from sensorlake.plans import layers
from sensorlake.plans.lake import StationLake
from sensorlake.streaming import gold, silence
from sensorlake.streaming import sync as stream_sync
from sensorlake.sources.keyed import KeyedTable
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake import schemas


def same_rows(a, b) -> bool:
    cols = a.columns
    return rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_snapshot_sync_stream_equals_batch_and_restarts_cleanly(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-sync-")
    first = streams.stream_snapshot_sync(spark, sf0001, run_dir=run)
    assert same_rows(first, bronze.detections_snapshot_sync(spark, sf0001))
    table = stream_sync.bronze_state_table(spark, f"{run}/bronze_detections", schemas.DETECTIONS)
    applied = table.batch
    # Same landing folder and checkpoint again: the landed snapshot is not applied twice.
    q = stream_sync.start_snapshot_sync(spark, f"{run}/landing", table, ["id"], f"{run}/_checkpoint",
                                        f"{run}/merge_reports", schemas.DETECTIONS)
    q.awaitTermination()
    assert table.batch == applied
    assert same_rows(table.read(), first)
    reports = stream_sync.merge_reports(spark, f"{run}/merge_reports").collect()
    assert [r["status"] for r in reports] == ["applied"]


def test_second_snapshot_applies_on_top(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-sync2-")
    streams.stream_snapshot_sync(spark, sf0001, run_dir=run)
    p = StationLake(spark, sf0001)
    smaller = p.raw("detections").filter(F.col("id") % 50 != 0)
    stream_sync.land_snapshot(smaller, f"{run}/landing", 2)
    table = stream_sync.bronze_state_table(spark, f"{run}/bronze_detections", schemas.DETECTIONS)
    version = table.version
    stream_sync.start_snapshot_sync(spark, f"{run}/landing", table, ["id"], f"{run}/_checkpoint",
                                    f"{run}/merge_reports", schemas.DETECTIONS).awaitTermination()
    assert same_rows(table.read(), dedup_by_key(smaller, ["id"]))
    assert table.version == version + 1


def test_snapshots_are_applied_and_reported_once_despite_stops(spark, sf0001, tmp_path, monkeypatch):
    snapshots = [StationLake(spark, sf0001).raw("detections").filter(F.col("id") % 40 > n) for n in range(3)]
    for seq, snapshot in enumerate(snapshots, 1):
        stream_sync.land_snapshot(snapshot, str(tmp_path / "landing"), seq)
    merged, replace = [], PartitionedTable.replace

    def replace_and_stop(table, rows, values, batch=None):
        """Stop before the second snapshot is stored, then right after it is."""
        if batch == 2 and len(merged) == 1:
            merged.append("stop")
            raise KeyError("stopped")
        replace(table, rows, values, batch)
        merged.append(batch)
        if batch == 2:
            raise KeyError("stopped")

    monkeypatch.setattr(PartitionedTable, "replace", replace_and_stop)

    def run():
        table = stream_sync.bronze_state_table(spark, str(tmp_path / "bronze"), schemas.DETECTIONS)
        stream_sync.start_snapshot_sync(spark, str(tmp_path / "landing"), table, ["id"], str(tmp_path / "ckpt"),
                                        str(tmp_path / "reports"), schemas.DETECTIONS).awaitTermination()
        return table

    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            run()
    assert same_rows(run().read(), dedup_by_key(snapshots[2], ["id"])) and merged == [1, "stop", 2, 3]
    ids = [s.select("id").distinct().count() for s in snapshots]
    reports = stream_sync.merge_reports(spark, str(tmp_path / "reports")).collect()
    assert [(r.seq, r.status, r.source_rows, r.rows_before, r.deleted) for r in reports] == [
        (1, "applied", ids[0], 0, 0), (2, "applied", ids[1], ids[0], ids[0] - ids[1]), (3, "applied", ids[2], ids[1], ids[1] - ids[2])]


def test_telemetry_streams_stop_at_a_time_without_an_offset(spark, sf0001, tmp_path):
    readings = StationLake(spark, sf0001).raw("raw_telemetry").limit(5)
    readings.withColumn("recorded_at", F.lit("2026-09-01T10:00:00")).write.parquet(str(tmp_path / "raw_telemetry.parquet"))
    for job in (streams.stream_hourly_coverage, streams.stream_station_last_seen):
        with pytest.raises(Exception, match="not an ISO-8601 time"):
            job(spark, str(tmp_path))


def test_detection_fact_stream_equals_batch(spark, sf0001):
    streamed = streams.stream_detection_fact(spark, sf0001)
    p = StationLake(spark, sf0001)
    batch_bronze = dedup_by_key(p.raw("detections"), ["id"])
    expected = layers.detection_fact(layers.clean_detections(
        layers.stage_detections(batch_bronze, p.labels, p.taxonomy, p.seed)))
    assert same_rows(streamed, expected)


def test_detection_fact_stream_restart_adds_nothing(spark, sf0001):
    run = tempfile.mkdtemp(prefix="stream-fact-")
    first = streams.stream_detection_fact(spark, sf0001, run_dir=run)
    version = PartitionedTable(spark, f"{run}/detection_fact", schemas.DETECTION_FACT, F.to_date("detected_at")).version
    assert same_rows(streams.stream_detection_fact(spark, sf0001, run_dir=run), first)
    table = PartitionedTable(spark, f"{run}/detection_fact", schemas.DETECTION_FACT, F.to_date("detected_at"))
    assert table.version == version


def test_fact_streams_do_not_depend_on_the_cut_into_files(spark, sf0001, tmp_path):
    p = StationLake(spark, sf0001)
    for name in ("raw_telemetry", "species_labels", "taxonomy_feed", "species_common_names"):
        p.raw(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    # Newest rows first, so that nearly every detection after the first file comes late.
    p.raw("detections").repartitionByRange(3, F.col("detected_at").desc()).write.parquet(str(tmp_path / "detections.parquet"))
    streamed = streams.stream_detection_fact(spark, str(tmp_path), batch_bytes=1)
    assert same_rows(streamed, streams.stream_detection_fact(spark, sf0001))
    full = StationLake(spark, sf0001, bronze=dedup_by_key(p.raw("detections"), ["id"])).sensor_fact
    assert same_rows(streams.stream_sensor_fact(spark, str(tmp_path), batch_bytes=1), full)


def test_late_reading_reaches_its_detection(spark, sf0001, tmp_path):
    p = StationLake(spark, sf0001)
    for name in ("detections", "species_labels", "taxonomy_feed", "species_common_names"):
        p.raw(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    full = StationLake(spark, sf0001, bronze=dedup_by_key(p.raw("detections"), ["id"])).sensor_fact
    paired = F.col("enclosure_temp_f").isNotNull()
    busiest = full.filter(paired).groupBy(F.to_date("detected_at").alias("day")).count().orderBy(F.desc("count"), "day").first()
    readings, late = p.raw("raw_telemetry"), F.col("recorded_at").startswith(busiest["day"].isoformat())
    readings.filter(~late).write.parquet(str(tmp_path / "raw_telemetry.parquet"))
    run = str(tmp_path / "run")
    before = streams.stream_sensor_fact(spark, str(tmp_path), run_dir=run).filter(paired).count()
    readings.filter(late).write.mode("append").parquet(str(tmp_path / "raw_telemetry.parquet"))
    after = streams.stream_sensor_fact(spark, str(tmp_path), run_dir=run)
    assert before < after.filter(paired).count() == full.filter(paired).count()


def test_hourly_coverage_stream_equals_batch(spark, sf0001):
    streamed = streams.stream_hourly_coverage(spark, sf0001)
    raw = StationLake(spark, sf0001).raw("raw_telemetry")
    expected = (raw.select("station_id", "recorded_at").distinct()
                .withColumn("t", F.to_timestamp("recorded_at").cast("timestamp_ntz"))
                .groupBy("station_id", F.date_trunc("hour", "t").cast("timestamp_ntz").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("readings")))
    assert same_rows(streamed, expected)


def test_station_last_seen_stream_equals_batch(spark, sf0001):
    streamed = streams.stream_station_last_seen(spark, sf0001)
    raw = StationLake(spark, sf0001).raw("raw_telemetry")
    expected = raw.groupBy("station_id").agg(
        F.max(F.to_timestamp("recorded_at").cast("timestamp_ntz")).alias("last_reading_utc"),
        F.count_distinct("recorded_at").alias("readings"))
    assert same_rows(streamed, expected)


def test_first_sightings_stream_alerts_once_per_species(spark, sf0001):
    alerts = streams.stream_first_sightings(spark, sf0001)
    rows = alerts.collect()
    assert rows and all(r["confidence_score"] >= 0.70 for r in rows)
    assert len({r["scientific_name"] for r in rows}) == len({r["detection_id"] for r in rows}) == len(rows)
    # A streamed first sighting is never earlier than the species' first time overall.
    fact = StationLake(spark, sf0001).detection_fact
    firsts = {r[0]: r[1] for r in fact.groupBy("scientific_name").agg(F.min("detected_at")).collect()}
    assert all(r["detected_at"] >= firsts[r["scientific_name"]] for r in rows)


def test_first_sightings_stream_in_time_order_matches_batch_rule(spark, tmp_path):
    from sensorlake.plans.alerts import first_seen
    from sensorlake.streaming.state import BatchTable as Table

    # Made-up detections landing in two files, the second one later in time.
    rows = [(1, dt.datetime(2026, 9, 1, 8), "A", "a a", 0.9), (2, dt.datetime(2026, 9, 1, 9), "B", "b b", 0.5),
            (3, dt.datetime(2026, 9, 2, 8), "B", "b b", 0.95), (4, dt.datetime(2026, 9, 2, 9), "C", "c c", 0.8),
            (5, dt.datetime(2026, 9, 2, 9), "C", "c c", 0.75)]
    schema = schemas.DETECTION_FACT
    def fact_rows(rs):
        return [(i, t, cn, sn, c, 1.0, 2.0, None, 1, "High", 1) for i, t, cn, sn, c in rs]
    land = str(tmp_path / "land")
    spark.createDataFrame(fact_rows(rows[:2]), schema).coalesce(1).write.parquet(land + "/f1")
    spark.createDataFrame(fact_rows(rows[2:]), schema).coalesce(1).write.parquet(land + "/f2")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(land)
    table = Table(spark, str(tmp_path / "sightings"), gold.SIGHTINGS_SCHEMA)
    gold.start_first_sightings(spark, stream, table, str(tmp_path / "ckpt")).awaitTermination()
    # Of the two detections at one first time, the more confident one alerts.
    assert sorted(r["detection_id"] for r in gold.sighting_alerts(table.read()).collect()) == [1, 4]
    seen = table.read().select("scientific_name", "first_detected_at")
    batch = spark.createDataFrame(fact_rows(rows), schema)
    assert sorted(tuple(r) for r in seen.collect()) == sorted(tuple(r) for r in first_seen(batch).collect())


def test_sensor_fact_takes_in_detections_and_readings_together(spark, sf0001, tmp_path, monkeypatch):
    p = StationLake(spark, sf0001)
    for name in ("species_labels", "taxonomy_feed", "species_common_names"):
        p.raw(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    # Every micro-batch brings a file of each, and neither comes in the order of time.
    p.raw("detections").repartition(3, "clip_name").write.parquet(str(tmp_path / "detections.parquet"))
    p.raw("raw_telemetry").repartition(3, "temperature_c").write.parquet(str(tmp_path / "raw_telemetry.parquet"))
    full = StationLake(spark, sf0001, bronze=dedup_by_key(p.raw("detections"), ["id"])).sensor_fact
    stops = iter([True, False, True])
    upsert = KeyedTable.upsert

    def stopped(table, changes, keys, batch=None, **more):
        """Stop now and then after the detections and before the sensor fact."""
        if keys == ["detection_id"] and next(stops, False):
            raise KeyError("stopped")
        upsert(table, changes, keys, batch, **more)

    monkeypatch.setattr(KeyedTable, "upsert", stopped)
    run = lambda: streams.stream_sensor_fact(spark, str(tmp_path), run_dir=str(tmp_path / "run"), batch_bytes=1)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            run()
    assert same_rows(run(), full)


def test_hourly_coverage_restart_between_landings(spark, sf0001, tmp_path):
    from sensorlake.streaming import monitoring

    raw = StationLake(spark, sf0001).raw("raw_telemetry")
    # Landings in time order (within the two-day lateness), the second repeating rows
    # of the first: a restart must neither lose nor double count.
    t = F.to_timestamp("recorded_at")
    cut = raw.select(F.percentile_approx(t.cast("long"), 0.5)).first()[0]
    first, second = raw.filter(t.cast("long") < cut), raw.filter(t.cast("long") >= cut)
    land = str(tmp_path / "landing")
    table = PartitionedTable(spark, str(tmp_path / "coverage"), monitoring.COVERAGE_SCHEMA, F.to_date("window_start"))
    first.write.parquet(f"{land}/part1")
    readings = monitoring.read_telemetry_stream(spark, land + "/*", 1)
    monitoring.start_hourly_coverage(spark, readings, table, str(tmp_path / "ckpt")).awaitTermination()
    # Stopped; more readings land; the same checkpoint resumes without recounting.
    second.write.parquet(f"{land}/part2")
    first.filter(t.cast("long") >= cut - 86400).write.parquet(f"{land}/part3")
    table = PartitionedTable(spark, str(tmp_path / "coverage"), monitoring.COVERAGE_SCHEMA, F.to_date("window_start"))
    readings = monitoring.read_telemetry_stream(spark, land + "/*", 1)
    monitoring.start_hourly_coverage(spark, readings, table, str(tmp_path / "ckpt")).awaitTermination()
    expected = (raw.select("station_id", "recorded_at").distinct()
                .withColumn("t", F.to_timestamp("recorded_at").cast("timestamp_ntz"))
                .groupBy("station_id", F.date_trunc("hour", "t").cast("timestamp_ntz").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("readings")))
    assert same_rows(table.read(), expected)


def test_hourly_coverage_keeps_readings_in_any_file_order(spark, sf0001, tmp_path):
    raw = StationLake(spark, sf0001).raw("raw_telemetry")
    raw.repartitionByRange(8, F.col("recorded_at").desc()).write.parquet(str(tmp_path / "raw_telemetry.parquet"))
    run = str(tmp_path / "run")
    streamed = streams.stream_hourly_coverage(spark, str(tmp_path), run_dir=run)
    assert streamed.agg(F.sum("readings")).first()[0] == raw.select("station_id", "recorded_at").distinct().count()
    assert same_rows(streams.stream_hourly_coverage(spark, str(tmp_path), run_dir=run), streamed)


def test_first_sightings_job_resumes_in_its_run_folder(spark, sf0001, tmp_path):
    first = streams.stream_first_sightings(spark, sf0001, run_dir=str(tmp_path))
    assert same_rows(streams.stream_first_sightings(spark, sf0001, run_dir=str(tmp_path)), first)


def test_silent_station_raises_one_alarm_without_new_rows(spark, tmp_path):
    """Made-up signals of three stations, in any order and partly late."""
    start = dt.datetime(2026, 9, 1, 23, 0)
    at = lambda minute: start + dt.timedelta(minutes=minute)
    log = lambda: silence.SignalLog(spark, str(tmp_path))
    add = lambda batch, *rows: log().add(spark.createDataFrame([(s, at(m)) for s, m in rows], silence.SIGNALS), batch)
    alarms = lambda minute: sorted((r.station_id, r.silent_since, r.raised_at, r.resolved_at or at(0)) for r in log().alarms(at(minute)).collect())
    alarm = lambda station, since, until=0: (station, at(since), at(since + 30), at(until))
    add(0, (1, 0), (1, 30), (2, 0), (2, 200), (3, 4000), (2, 0))
    assert alarms(60) == [alarm(2, 0, 200)]
    assert alarms(61) == [alarm(1, 30), alarm(2, 0, 200)]  # no row came meanwhile
    add(1, (1, 90), (2, 100), (2, 125))
    add(1, (1, 61))  # the same micro-batch again
    assert alarms(100) == [alarm(1, 30, 90), alarm(2, 0, 100), alarm(2, 125, 200)]
    add(2, (1, 60), (2, 25), (2, 75), (2, 150), (2, 175))
    assert alarms(100) == [alarm(2, 25, 75)]
    assert alarms(5000)[-1] == alarm(3, 4000)


def test_silence_alarms_do_not_depend_on_the_cut_into_files(spark, sf0001, tmp_path):
    p = StationLake(spark, sf0001)
    for name in ("detections", "raw_telemetry"):
        p.raw(name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    run = str(tmp_path / "run")
    first = streams.stream_silence_alarms(spark, str(tmp_path), run_dir=run, batch_bytes=1)
    assert same_rows(first, streams.stream_silence_alarms(spark, sf0001))
    assert same_rows(streams.stream_silence_alarms(spark, str(tmp_path), run_dir=run), first)
