"""A lake kept between refreshes, and the dashboard that reads stored gold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.jobs import dashboard, refresh
from sensorlake.operators.sync import SnapshotRefused
from sensorlake.operators.timeseries import count_within
from sensorlake.plans import published
from sensorlake.plans.lake import StationLake
from sensorlake.plans.stored import StoredLake

NOON = int(dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc).timestamp())
DAY = 86400


def detections(spark, *rows):
    """rows: (id, label, day, confidence)."""
    data = [(i, label, None if day is None else NOON + day * DAY, conf, 1.0, 2.0, None, 10, 0, 7)
            for i, label, day, conf in rows]
    return spark.createDataFrame(data, schemas.DETECTIONS)


def readings(spark, days, celsius=20.0):
    data = [((dt.datetime(2026, 9, 1, 12, 3) + dt.timedelta(days=d)).isoformat() + "+00:00", 7, celsius, 50.0, 1000.0)
            for d in days]
    return spark.createDataFrame(data, schemas.RAW_TELEMETRY)


def names(spark):
    labels = spark.createDataFrame([(1, "Aba caba"), (2, "Dede fefe")], schemas.SPECIES_LABELS)
    taxonomy = spark.createDataFrame([("aba caba", "Little Aba")], schemas.NAME_LOOKUP)
    return labels, taxonomy, spark.createDataFrame([("dede fefe", "Big Dede")], schemas.NAME_LOOKUP)


def test_second_refresh_writes_only_changed_dates(spark, tmp_path):
    lake = StoredLake(spark, str(tmp_path / "lake"), *names(spark))
    first = [(i, 1 + i % 2, i % 8, 0.9) for i in range(1, 25)] + [(90, 1, None, 0.9)]
    lake.refresh(detections(spark, *first), readings(spark, range(8)))
    before = dict(lake.detection_fact.parts)
    assert lake.sensor_fact.read().filter("enclosure_temp_f = 68").count() == 24

    # Reopened from its folder, as the next scheduled run does.
    again = StoredLake(spark, str(tmp_path / "lake"), *names(spark))
    second = [r if r[0] != 3 else (3, 1, 3, 0.4) for r in first] + [(50, 1, 8, 0.9)]
    report = {r["table_name"]: tuple(r)[1:] for r in refresh.refresh_and_account(
        again, detections(spark, *second), readings(spark, range(9))).collect()}
    assert report == {"detections": (25, 2, 1, 26), "telemetry": (8, 1, 0, 9),
                      "detection_fact": (24, 2, 1, 25), "sensor_fact": (24, 1, 0, 25)}
    now = again.detection_fact.parts
    assert {d for d in now if now[d] != before.get(d)} == {"2026-09-04", "2026-09-09"}

    versions = {n: t.version for n, t in again.tables.items()}
    again.merge(detections(spark, *second), readings(spark, range(9)))
    assert {n: t.version for n, t in again.tables.items()} == versions
    with pytest.raises(SnapshotRefused):
        again.refresh(detections(spark, *second[:5]), readings(spark, range(9)))
    assert again.detections.read().count() == 26


def test_gold_catches_up_after_a_stop_between_bronze_and_gold(spark, tmp_path):
    lake = StoredLake(spark, str(tmp_path / "lake"), *names(spark))
    lake.merge(detections(spark, (1, 1, 0, 0.9)), readings(spark, [0]))
    again = StoredLake(spark, str(tmp_path / "lake"), *names(spark))
    again.refresh(detections(spark, (1, 1, 0, 0.9)), readings(spark, [0]))
    assert [r["common_name"] for r in again.sensor_fact.read().collect()] == ["Little Aba"]


def test_changed_lookup_renames_every_date(spark, tmp_path):
    rows, air = detections(spark, (1, 1, 0, 0.9), (2, 1, 5, 0.9)), readings(spark, [0])
    labels, taxonomy, seed = names(spark)
    StoredLake(spark, str(tmp_path / "lake"), labels, taxonomy, seed).refresh(rows, air)
    renamed = taxonomy.withColumn("common_name", F.lit("Small Aba"))
    lake = StoredLake(spark, str(tmp_path / "lake"), labels, renamed, seed)
    lake.refresh(rows, air)
    assert {r["common_name"] for r in lake.detection_fact.read().collect()} == {"Small Aba"}


def test_superseded_versions_are_deleted_and_the_current_one_stays(spark, tmp_path):
    lake = StoredLake(spark, str(tmp_path / "lake"), *names(spark))
    lake.refresh(detections(spark, (1, 1, 0, 0.9), (2, 1, 1, 0.9)), readings(spark, [0, 1]))
    old = lake.detections.parts["2026-09-01"]
    lake.refresh(detections(spark, (1, 2, 0, 0.9), (2, 1, 1, 0.9)), readings(spark, [0, 1]))
    assert lake.drop_superseded() > 0 and lake.drop_superseded() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(old)
    assert sorted((r["id"], r["label_id"]) for r in lake.detections.read().collect()) == [(1, 2), (2, 1)]


def write_inputs(spark, folder, rows, air):
    labels, _, seed = names(spark)
    taxonomy = spark.createDataFrame([("Aba caba", "Little Aba", "aba", "species", 1.0, "F", [])], schemas.TAXONOMY_FEED)
    for name, table in {"detections": rows, "bronze_detections": rows, "raw_telemetry": air, "species_labels": labels,
                        "taxonomy_feed": taxonomy, "species_common_names": seed}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_refresh_on_clean_data_writes_every_table_and_continues(spark, tmp_path, monkeypatch):
    rows = detections(spark, (1, 1, 88, 0.9), (2, 2, 89, 0.95), (3, 1, 90, 0.8))
    data = write_inputs(spark, str(tmp_path / "raw"), rows, readings(spark, [88, 89, 90]))
    as_of = dt.datetime(2026, 11, 30, 13)
    run = lambda: {r["table_name"]: (r["status"], r["row_count"]) for r in refresh.gold_refresh_run(
        spark, data, as_of, str(tmp_path / "lake")).collect()}
    first = run()
    assert {s for s, _ in first.values()} == {"written"} and first["sensor_fact"] == ("written", 3)
    second = run()
    assert {s for s, _ in second.values()} == {"written"}
    assert second["bronze_telemetry"] == ("written", 0)      # unchanged, so nothing was written

    real = refresh.sync_snapshot

    def failing(spark, source, target, keys, *rest):
        if "recorded_at" in keys:
            source = source.withColumn("pressure_hpa", F.raise_error(F.lit("unreadable")).cast("double"))
        return real(spark, source, target, keys, *rest)

    monkeypatch.setattr(refresh, "sync_snapshot", failing)
    third = run()
    assert third["bronze_telemetry"] == ("refused", None) and third["sensor_fact"] == ("skipped", None)
    assert third["detection_fact"][0] == "written"


def test_dashboard_figures_come_from_stored_gold(spark, sf001, tmp_path):
    figures = dashboard.dashboard_from_gold(spark, sf001, str(tmp_path / "gold"))
    got = {(r["panel"], r["item"], r["hour"]): r["value"] if r["text"] is None else r["text"] for r in figures.collect()}
    fact = StationLake(spark, sf001).detection_fact
    rows = fact.count()
    assert got["stats_summary", "total_detections", None] == rows
    assert got["live_stats", "detections", None] == f"{rows:,}"
    assert got["live_stats", "latest_detection", None] == f"{fact.agg(F.max('detected_at')).first()[0]:%Y-%m-%d %H:%M} CT"
    for panel in ("tier_breakdown", "hourly_activity"):
        assert sum(v for (p, _, _), v in got.items() if p == panel) == rows
    for r in dashboard.top_species(spark, sf001).collect():
        assert got["top_species", r["species"], None] == r["detections"]
    for r in dashboard.species_hour_heatmap(spark, sf001).collect():
        assert got["species_hour_heatmap", r["species"], int(r["hour_of_day"])] == r["detections"]
    gold = published.PublishedGold(spark, str(tmp_path / "gold"))
    assert gold.table("visitor_log").count() == rows and gold.table("alerts_feed").filter("detection_id = -1").count() == 1
    assert all(str(tmp_path) in f for f in published.dashboard_figures(gold).inputFiles())


def test_events_on_the_ends_of_a_span_do_not_count(spark):
    spans = spark.sql("select 1 as k, timestamp_ntz'2026-09-01 23:00:00' as a, timestamp_ntz'2026-09-03 01:00:00' as b "
                      "union all select 2, timestamp_ntz'2026-09-01 23:00:00', timestamp_ntz'2026-09-01 23:30:00'")
    times = ["2026-09-01 23:00:00", "2026-09-01 23:00:01", "2026-09-02 12:00:00", "2026-09-03 01:00:00", None]
    events = spark.createDataFrame([(1, t) for t in times], "k int, t string").select(
        "k", F.col("t").cast("timestamp_ntz").alias("t"))
    got = {r["k"]: (r["events"], str(r["first_event"]), str(r["last_event"]))
           for r in count_within(spans, events, "a", "b", "t", ["k"]).collect()}
    assert got == {1: (2, "2026-09-01 23:00:01", "2026-09-02 12:00:00"), 2: (0, "None", "None")}
