"""Edge cases of the operators on small frames built in the test."""

from __future__ import annotations

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.jobs.sensor import fingerprint
from sensorlake.operators import quality, sync, timeseries
from sensorlake.operators.joins import band_join, nearest_join
from sensorlake.plans import alerts, layers, reports
from sensorlake.plans.sensor import SENSOR_COLUMNS, sensor_fact_build, sensor_fact_incremental
from sensorlake.sources import snapshots

T = dt.datetime


def clean_rows(spark, rows):
    """rows: (detection_id, utc time, scientific name, common name, confidence, is_unlikely, station)."""
    data = [(i, ts, cn, sn, conf, 1.0, 2.0, None, 100, unl, st) for i, ts, sn, cn, conf, unl, st in rows]
    return spark.createDataFrame(data, schemas.CLEAN_DETECTIONS)


def telemetry(spark, rows):
    """rows: (utc time, station, temperature_c)."""
    data = [(ts, st, c, c * 9 / 5 + 32, 50.0, 1000.0) for ts, st, c in rows]
    return spark.createDataFrame(data, schemas.STAGED_TELEMETRY)


def test_quality_filter_and_tiers(spark):
    confs = [0.2999, 0.30, 0.4999, 0.50, 0.6999, 0.70, None, 1.2]
    rows = [(i, T(2026, 9, 1, 12), "a b", "A", c, 0, 1) for i, c in enumerate(confs)]
    rows += [(100, T(2026, 9, 1, 12), "a b", "A", 0.9, 1, 1), (101, T(2026, 9, 1, 12), "a b", "A", 0.9, None, 1)]
    fact = layers.detection_fact(clean_rows(spark, rows))
    got = {r["detection_id"]: r["confidence_tier"] for r in fact.collect()}
    assert got == {1: "Low", 2: "Low", 3: "Medium", 4: "Medium", 5: "High", 7: "High"}


def test_excluded_dates_are_utc_dates(spark):
    rows = [(1, T(2026, 8, 18, 1), "a b", "A", 0.9, 0, 1),   # Aug 17 locally, kept
            (2, T(2026, 8, 16, 1), "a b", "A", 0.9, 0, 1),   # Aug 15 locally, dropped
            (3, None, "a b", "A", 0.9, 0, 1)]
    fact = layers.detection_fact(clean_rows(spark, rows))
    assert [r["detection_id"] for r in fact.collect()] == [1]


def test_daylight_saving_fold_keeps_utc_pairing(spark):
    rows = [(1, T(2026, 11, 1, 6, 30), "a b", "A", 0.9, 0, 7), (2, T(2026, 11, 1, 7, 30), "a b", "A", 0.9, 0, 7)]
    fact = layers.detection_fact_with_utc(clean_rows(spark, rows))
    local = {r["detection_id"]: r["detected_at"] for r in fact.collect()}
    assert local == {1: T(2026, 11, 1, 1, 30), 2: T(2026, 11, 1, 1, 30)}
    tel = telemetry(spark, [(T(2026, 11, 1, 6, 31), 7, 10.0), (T(2026, 11, 1, 7, 29), 7, 20.0)])
    sf = {r["detection_id"]: r["enclosure_temp_f"] for r in sensor_fact_build(fact, tel).collect()}
    assert sf == {1: 50.0, 2: 68.0}


def test_fahrenheit(spark):
    raw = spark.createDataFrame([("2026-09-01T00:00:00+00:00", 1, c, 1.0, 1.0) for c in (0.0, 100.0, -40.0)],
                                schemas.RAW_TELEMETRY)
    got = sorted(r["enclosure_temp_f"] for r in layers.stage_telemetry(raw).collect())
    assert got == [-40.0, 32.0, 212.0]


def test_iso_parsing_keeps_microseconds(spark):
    raw = spark.createDataFrame([("2026-08-09T12:00:01.474677+00:00", 1, 1.0, 1.0, 1.0),
                                 ("2026-08-09T12:05:00+00:00", 1, 1.0, 1.0, 1.0)], schemas.RAW_TELEMETRY)
    got = sorted(r["recorded_at_utc"] for r in layers.stage_telemetry(raw).collect())
    assert got == [T(2026, 8, 9, 12, 0, 1, 474677), T(2026, 8, 9, 12, 5)]


def _bronze(spark, label_ids):
    return spark.createDataFrame(
        [(i + 1, lab, 1788000000, 0.9, 1.0, 2.0, None, 100, 0, 1) for i, lab in enumerate(label_ids)],
        schemas.DETECTIONS)


def test_lookup_cascade(spark):
    labels = spark.createDataFrame(
        [(1, "Alpha beta"), (2, "gamma_delta"), (3, "genus_novus"), (4, "Alpha beta "), (5, "Dup key")],
        schemas.SPECIES_LABELS)
    taxonomy = spark.createDataFrame([("alpha beta", "Tax Alpha"), ("gamma_delta", "Tax Gamma"),
                                      ("dup key", "One"), ("dup key", "Two")], schemas.NAME_LOOKUP)
    seed = spark.createDataFrame([("alpha beta", "Seed Alpha"), ("gamma_delta", "Seed Gamma"),
                                  ("genus_novus", None)], schemas.NAME_LOOKUP).filter("common_name is not null")
    seed = seed.unionByName(spark.createDataFrame([("gamma_delta x", "unused")], schemas.NAME_LOOKUP))
    staged = layers.stage_detections(_bronze(spark, [1, 2, 3, 4, 5, 99, None]), labels, taxonomy, seed)
    got = sorted((r["raw_id"], r["common_name"]) for r in staged.collect())
    assert got == [(1, "Tax Alpha"), (2, "Tax Gamma"), (3, "Genus Novus"), (4, "Alpha Beta "), (5, "One"),
                   (5, "Two"), (6, None), (7, None)]
    clean = layers.clean_detections(staged)
    names = {r["detection_id"]: r["scientific_name"] for r in clean.collect()}
    assert names[4] == "alpha beta" and names[6] is None


def test_seed_used_when_taxonomy_misses(spark):
    labels = spark.createDataFrame([(1, "Only seed")], schemas.SPECIES_LABELS)
    taxonomy = spark.createDataFrame([("other", "X")], schemas.NAME_LOOKUP)
    seed = spark.createDataFrame([("only seed", "Seed Name")], schemas.NAME_LOOKUP)
    staged = layers.stage_detections(_bronze(spark, [1]), labels, taxonomy, seed, with_name_source=True)
    assert [(r["common_name"], r["name_source"]) for r in staged.collect()] == [("Seed Name", "seed")]


def test_title_case_splits_on_spaces_only(spark):
    df = spark.createDataFrame([("\tgenus_SPECIES-x",)], "n string")
    from sensorlake.functions.text import title_case_name
    assert df.select(title_case_name("n")).first()[0] == "\tgenus Species-x"


@pytest.mark.parametrize(
    "offset, expected",
    [(dt.timedelta(minutes=15), 68.0), (dt.timedelta(minutes=-15), 68.0), (dt.timedelta(minutes=15, seconds=1), None),
     (dt.timedelta(minutes=15, microseconds=1), None)],
)
def test_nearest_join_tolerance_bounds(spark, offset, expected):
    det = T(2026, 9, 1, 12, 0, 0)
    left = clean_rows(spark, [(1, det, "a b", "A", 0.9, 0, 1)]).select("detection_id", "detected_at_utc", "station_id")
    right = telemetry(spark, [(det + offset, 1, 20.0)])
    out = nearest_join(left, right, ["detection_id"], "detected_at_utc", "recorded_at_utc", by=["station_id"],
                       right_cols=["enclosure_temp_f"]).collect()
    assert len(out) == 1 and out[0]["enclosure_temp_f"] == expected


def test_nearest_join_tie_prefers_earlier_and_other_station_ignored(spark):
    det = T(2026, 9, 1, 12, 0, 0)
    left = clean_rows(spark, [(1, det, "a b", "A", 0.9, 0, 1), (2, det, "a b", "A", 0.9, 0, 3)]).select(
        "detection_id", "detected_at_utc", "station_id")
    right = telemetry(spark, [(det + dt.timedelta(minutes=2), 1, 30.0), (det - dt.timedelta(minutes=2), 1, 10.0),
                              (det, 2, 0.0)])
    out = {r["detection_id"]: (r["match_recorded_at_utc"], r["distance_us"]) for r in nearest_join(
        left, right, ["detection_id"], "detected_at_utc", "recorded_at_utc", by=["station_id"]).collect()}
    assert out == {1: (det - dt.timedelta(minutes=2), 120_000_000), 2: (None, None)}


def test_band_join_lists_every_candidate(spark):
    det = T(2026, 9, 1, 12, 0, 0)
    left = clean_rows(spark, [(1, det, "a b", "A", 0.9, 0, 1)]).select("detection_id", "detected_at_utc", "station_id")
    right = telemetry(spark, [(det + dt.timedelta(minutes=m), 1, 1.0) for m in (-20, -15, -5, 0, 14, 16)])
    offsets = sorted(r["offset_us"] for r in band_join(left, right, "detected_at_utc", "recorded_at_utc",
                                                        by=["station_id"]).collect())
    assert offsets == [m * 60_000_000 for m in (-15, -5, 0, 14)]


def _fact(spark, rows):
    """rows: (id, local time, scientific name, common name, confidence)."""
    data = [(i, ts, cn, sn, c, 1.0, 2.0, None, 1, "High" if c >= 0.7 else "Low", 1) for i, ts, sn, cn, c in rows]
    return spark.createDataFrame(data, schemas.DETECTION_FACT)


AS_OF = T(2026, 12, 1, 0, 0)          # 2026-11-30 18:00 in Chicago
LOCAL_NOW = T(2026, 11, 30, 18, 0)


def test_alert_needs_confident_first_sighting(spark):
    fact = _fact(spark, [(1, LOCAL_NOW - dt.timedelta(hours=2), "a b", "A", 0.60),
                         (2, LOCAL_NOW - dt.timedelta(hours=1), "a b", "A", 0.95)])
    assert alerts.new_species_alerts(fact, AS_OF).count() == 0


def test_alert_ties_and_window_edge(spark):
    edge = LOCAL_NOW - dt.timedelta(hours=24)
    fact = _fact(spark, [(1, edge, "c d", "C", 0.70), (2, LOCAL_NOW, "e f", "E", 0.8), (3, LOCAL_NOW, "e f", "E", 0.9),
                         (4, edge - dt.timedelta(seconds=1), "g h", "G", 0.9), (5, LOCAL_NOW, None, "N", 0.9)])
    got = {r["detection_id"]: r["alert_message"] for r in alerts.new_species_alerts(fact, AS_OF).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1] == "\U0001F6A8 New visitor! A C was just detected with 70.0% confidence."


def test_placeholder_row_and_empty_arrivals(spark):
    empty = alerts.new_species_alerts(_fact(spark, [(1, T(2026, 9, 1), "a b", "A", 0.9)]), AS_OF)
    feed = alerts.with_placeholder_row(empty)
    rows = feed.collect()
    assert len(rows) == 1 and rows[0]["detection_id"] == -1 and rows[0]["alert_message"] is None
    assert reports.new_arrivals(feed).count() == 0


def test_days_running_counts_midnights(spark):
    fact = _fact(spark, [(1, T(2026, 9, 1, 23, 59), "a b", "A", 0.9), (2, T(2026, 9, 2, 0, 1), "a b", "B", 0.9)])
    row = reports.stats_summary(fact).first()
    assert (row["total_detections"], row["species_count"], row["days_running"], row["last_detection"]) == \
        (2, 2, 1, "Sep 2, 12:01 AM")


def test_stats_summary_empty(spark):
    row = reports.stats_summary(_fact(spark, [(1, T(2026, 9, 1), "a", "A", 0.9)]).limit(0)).first()
    assert tuple(row) == (0, 0, None, None)


def _det(spark, rows):
    return spark.createDataFrame(rows, schemas.DETECTIONS)


def _row(i, conf=0.5, clip=None):
    return (i, 1, 1788000000 + i, conf, 1.0, 2.0, clip, 10, 0, 1)


def test_merge_counts_and_rerun(spark):
    source = _det(spark, [_row(i) for i in range(1, 21)] + [_row(3)])          # a repeated row
    target = _det(spark, [_row(i) for i in range(1, 16) if i != 4] + [_row(4, conf=0.9), _row(99)])
    result = sync.snapshot_merge(source, target, ["id"])
    assert {k: result.stats[k] for k in ("inserted", "updated", "deleted")} == {"inserted": 5, "updated": 1,
                                                                                "deleted": 1}
    again = sync.snapshot_merge(source, result.state, ["id"])
    assert not again.changed and again.stats["source_rows"] == 20


def test_diff_is_null_safe(spark):
    source = _det(spark, [_row(1, clip=None), _row(2, clip=None), _row(3, clip="x")])
    target = _det(spark, [_row(1, clip=None), _row(2, clip="y"), _row(3, clip="x")])
    got = {r["id"]: r["change"] for r in sync.snapshot_diff(source, target, ["id"]).collect()}
    assert got == {1: "unchanged", 2: "update", 3: "unchanged"}


@pytest.mark.parametrize("n_source, passed", [(90, True), (89, False), (0, False)])
def test_guard_ratio(spark, n_source, passed):
    target = _det(spark, [_row(i) for i in range(100)])
    source = _det(spark, [_row(i) for i in range(n_source)])
    row = sync.guard_frame(source, target, ["id"]).first()
    assert row["passed"] is passed
    if not passed:
        with pytest.raises(sync.SnapshotRefused):
            sync.snapshot_merge(source, target, ["id"])


def test_dedup_first_by_other_columns_nulls_first(spark):
    rows = [(1, 5, 10, 0.5, 1.0, 1.0, "b", 1, 0, 1), (1, None, 10, 0.9, 1.0, 1.0, "a", 1, 0, 1),
            (1, 5, 10, 0.4, 1.0, 1.0, "c", 1, 0, 1)]
    got = sync.dedup_by_key(_det(spark, rows), ["id"]).collect()
    assert len(got) == 1 and got[0]["label_id"] is None and got[0]["confidence"] == 0.9


def _sensor_inputs(spark, detections, readings):
    fact = layers.detection_fact_with_utc(clean_rows(spark, detections))
    return fact, telemetry(spark, readings)


def test_incremental_lookback_and_never_delete(spark):
    base = T(2026, 9, 10, 12, 0)
    dets = [(1, base - dt.timedelta(days=3), "a b", "A", 0.9, 0, 1), (2, base - dt.timedelta(days=1), "a b", "A", 0.9, 0, 1),
            (3, base, "a b", "A", 0.9, 0, 1)]
    fact, tel = _sensor_inputs(spark, dets, [])
    previous = sensor_fact_build(fact, tel)
    previous = previous.unionByName(previous.filter("detection_id = 3").withColumn("detection_id", F.lit(9).cast("long")))
    late = telemetry(spark, [(d[1] + dt.timedelta(minutes=1), 1, 25.0) for d in dets])
    current = layers.detection_fact_with_utc(clean_rows(spark, dets))
    out = {r["detection_id"]: r["enclosure_temp_f"] for r in sensor_fact_incremental(previous, current, late).collect()}
    assert out == {1: None, 2: 77.0, 3: 77.0, 9: None}
    orphans = quality.check_relationship(sensor_fact_incremental(previous, current, late), "detection_id",
                                         current, "detection_id")
    assert [r["detection_id"] for r in orphans.collect()] == [9]


def test_incremental_rejects_schema_change(spark):
    fact, tel = _sensor_inputs(spark, [(1, T(2026, 9, 1), "a b", "A", 0.9, 0, 1)], [])
    previous = sensor_fact_build(fact, tel).withColumn("pressure_hpa", F.lit("x"))
    with pytest.raises(ValueError):
        sensor_fact_incremental(previous, fact, tel)


@pytest.mark.parametrize("age_minutes, fails", [(180, False), (181, True)])
def test_freshness(spark, age_minutes, fails):
    now = T(2026, 12, 1)
    tel = telemetry(spark, [(now - dt.timedelta(minutes=age_minutes), 1, 1.0)])
    assert (quality.check_freshness(tel, "recorded_at_utc", now, 180).count() == 1) is fails


def test_freshness_empty_passes(spark):
    assert quality.check_freshness(telemetry(spark, []), "recorded_at_utc", T(2026, 12, 1), 180).count() == 0


def test_fingerprint_empty_and_crc(spark):
    empty = spark.createDataFrame([], schemas.SENSOR_FACT)
    assert tuple(fingerprint(empty).first()) == (0, 0)
    row = (7, T(2026, 9, 1, 8, 5, 3), "A", "a b", 0.9, "High", 71.6, None, 1013.0, 1)
    df = spark.createDataFrame([row], schemas.SENSOR_FACT)
    text = "7|2026-09-01 08:05:03|71.6||1013.0"
    assert tuple(fingerprint(df).first()) == (1, zlib.crc32(text.encode("utf-8")))
    frac = spark.createDataFrame([(7, T(2026, 9, 1, 8, 5, 3, 250000), None, None, None, None, None, None, None, 1)],
                                 schemas.SENSOR_FACT)
    assert fingerprint(frac).first()["chk"] == zlib.crc32(b"7|2026-09-01 08:05:03.25|||")


def test_fingerprint_ignores_order_and_partitioning(spark):
    rows = [(i, T(2026, 9, 1, 8, i % 60), None, None, None, None, float(i), 1.5, None, 1) for i in range(50)]
    a = spark.createDataFrame(rows, schemas.SENSOR_FACT)
    b = spark.createDataFrame(list(reversed(rows)), schemas.SENSOR_FACT).repartition(7)
    assert fingerprint(a).first() == fingerprint(b).first()


def test_gap_of_thirteen_hours_fifteen_minutes(spark):
    start = T(2026, 9, 1, 20, 0, 2)
    tel = telemetry(spark, [(start - dt.timedelta(minutes=5), 1, 1.0), (start, 1, 1.0),
                            (start + dt.timedelta(hours=13, minutes=15), 1, 1.0)])
    gaps = timeseries.telemetry_gaps(tel).collect()
    assert [(g["gap_start"], g["missing_readings"]) for g in gaps] == [(start, 158)]


def test_hourly_coverage_fills_empty_hours(spark):
    tel = telemetry(spark, [(T(2026, 9, 1, 10, 5), 1, 1.0), (T(2026, 9, 1, 10, 5), 1, 2.0), (T(2026, 9, 1, 12, 0), 1, 1.0)])
    got = [(r["hour_start"].hour, r["readings"]) for r in timeseries.hourly_coverage(tel).orderBy("hour_start").collect()]
    assert got == [(10, 1), (11, 0), (12, 1)]


def test_taxonomy_ingest_strips_and_drops(spark):
    feed = spark.createDataFrame(
        [("  Alpha BETA\t", " Common ", "c1", "species", 1.0, None, []), (None, "X", "c2", "species", 2.0, None, []),
         ("Gamma", "  ", "c3", "species", 3.0, None, []), ("Delta x", "D", "c4", "hybrid", 4.0, None, [])],
        schemas.TAXONOMY_FEED)
    got = sorted(tuple(r) for r in layers.ingest_taxonomy(feed).collect())
    assert got == [("alpha beta", "Common"), ("delta x", "D")]


def test_snapshot_manifest_age_limit(spark):
    now = T(2026, 12, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([("a", now - dt.timedelta(seconds=900), 10, b""), ("b", now - dt.timedelta(seconds=901), 10, b"")],
                                  schemas.SNAPSHOT_FILES)
    got = {r["path"]: (r["age_seconds"], r["stale"]) for r in snapshots.snapshot_manifest(files, now).collect()}
    assert got == {"a": (900, False), "b": (901, True)}


def _header(page_size=4096, pages=3):
    head = bytearray(100)
    head[0:16] = b"SQLite format 3\x00"
    head[16:18] = page_size.to_bytes(2, "big")
    head[28:32] = pages.to_bytes(4, "big")
    head[56:60] = (1).to_bytes(4, "big")
    return bytes(head)


def test_snapshot_validation_reasons(spark):
    # Header bytes are made up for the test.
    now = T(2026, 12, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [("ok", now, 3 * 4096, _header()), ("empty", now, 0, b""), ("garbage", now, 4096, b"\x9aW" * 50),
         ("short", now, 25, _header()[:25]), ("cut", now, 2 * 4096, _header()), ("one_page", now, 4096, _header(pages=1))],
        schemas.SNAPSHOT_FILES)
    got = {r["path"]: r["reason"] for r in snapshots.validate_snapshots(files).collect()}
    assert got == {"ok": "ok", "empty": "empty", "garbage": "not_a_database", "short": "truncated",
                   "cut": "truncated", "one_page": "no_tables"}


def test_contract_problems(spark):
    df = spark.createDataFrame([(1, "x")], "DETECTION_ID long, extra string")
    problems = dict(quality.schema_problems(df.schema, schemas.SENSOR_FACT))
    assert problems["extra"] == "extra" and problems["detected_at"] == "missing" and "detection_id" not in problems


def test_sensor_fact_keeps_one_row_per_id(spark):
    rows = [(1, T(2026, 9, 1), "a b", "Zeta", 0.9, 0, 1), (1, T(2026, 9, 1), "a b", "Alpha", 0.9, 0, 1),
            (2, T(2026, 9, 1), "c d", None, 0.9, 0, 1), (2, T(2026, 9, 1), "c d", "Beta", 0.9, 0, 1)]
    fact, tel = _sensor_inputs(spark, rows, [])
    got = {r["detection_id"]: r["common_name"] for r in sensor_fact_build(fact, tel).collect()}
    assert got == {1: "Alpha", 2: "Beta"}
    assert sensor_fact_build(fact, tel).columns == SENSOR_COLUMNS


def test_sync_rerun_writes_no_new_version(spark, tmp_path):
    from sensorlake.jobs.bronze import sync_snapshot
    from sensorlake.sources.writers import current_version

    source = _det(spark, [_row(i) for i in range(1, 11)])
    target = _det(spark, [_row(i) for i in range(1, 10)])
    table = str(tmp_path / "bronze")
    state, stats = sync_snapshot(spark, source, target, ["id"], table)
    first = current_version(spark, table)
    assert stats["inserted"] == 1 and first is not None
    _, again = sync_snapshot(spark, source, state, ["id"], table)
    assert (again["inserted"], again["updated"], again["deleted"]) == (0, 0, 0)
    assert current_version(spark, table) == first


def test_taxonomy_json_ingest(spark, tmp_path):
    import json

    from sensorlake.jobs.bronze import ingest_taxonomy_json

    # A made-up taxonomy payload for the test.
    payload = [{"sciName": "  Alpha BETA ", "comName": " Alpha Bird"}, {"sciName": "Gamma", "comName": None},
               {"comName": "No name"}, {"sciName": "Delta ", "comName": "Delta Bird", "extra": 1}]
    path = tmp_path / "taxonomy.json"
    path.write_text(json.dumps(payload))
    got = sorted(tuple(r) for r in ingest_taxonomy_json(spark, str(path), str(tmp_path / "csv")).collect())
    assert got == [("alpha beta", "Alpha Bird"), ("delta", "Delta Bird")]


def test_materialize_view_and_table(spark, tmp_path):
    from sensorlake.sources.writers import materialize

    df = spark.createDataFrame([(1, "a")], "k long, v string")
    assert materialize(df, "tmp_materialized").count() == 1
    assert materialize(df, "t", "table", str(tmp_path / "t")).collect()[0]["v"] == "a"


def test_landed_file_listing(spark, tmp_path):
    # Made-up landed files for the test: one database header, one empty file.
    folder = tmp_path / "landing" / "station-000007" / "sync" / "detections"
    folder.mkdir(parents=True)
    (folder / "a.db").write_bytes(_header(pages=2) + bytes(2 * 4096 - 100))
    (folder / "b.db").write_bytes(b"")
    files = snapshots.list_landed_files(spark, str(tmp_path / "landing") + "/*/*/*/*.db")
    got = {r["path"].rsplit("/", 1)[1]: (r["station_id"], r["reason"]) for r in snapshots.validate_snapshots(files).collect()}
    assert got == {"a.db": (7, "ok"), "b.db": (7, "empty")}
    ages = snapshots.snapshot_manifest(files, dt.datetime.now(dt.timezone.utc)).collect()
    assert all(not r["stale"] for r in ages)


def test_csv_and_table_scans(spark, tmp_path):
    from sensorlake.sources.tables import scan_csv, scan_table
    from sensorlake.sources.writers import write_and_read

    lookup = spark.createDataFrame([("a b", "A, with comma"), ("c d", 'Quote "q"')], schemas.NAME_LOOKUP)
    lookup.write.option("header", True).csv(str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in scan_csv(spark, str(tmp_path / "csv"), schemas.NAME_LOOKUP).collect()) == \
        sorted(tuple(r) for r in lookup.collect())
    write_and_read(lookup, str(tmp_path / "t"))
    assert scan_table(spark, str(tmp_path / "t")).count() == 2


def test_partitioned_merge_rewrites_only_changed_dates(spark, tmp_path):
    from sensorlake.streaming.sync import bronze_state_table

    day = 86400
    base = 1788000000
    rows = [(i, 1, base + (i % 3) * day, 0.5, 1.0, 2.0, None, 10, 0, 1) for i in range(1, 31)]
    rows.append((99, 1, None, 0.5, 1.0, 2.0, None, 10, 0, 1))   # no time: its own partition
    state = bronze_state_table(spark, str(tmp_path / "bronze"), schemas.DETECTIONS)
    state.overwrite(_det(spark, rows))
    changed = [r if r[0] != 4 else (4, 2) + r[2:] for r in rows]            # one update on one date
    stats = sync.snapshot_merge_into(_det(spark, changed), state, ["id"])
    assert (stats["updated"], stats["partitions_rewritten"]) == (1, 1)
    version = state.version
    again = sync.snapshot_merge_into(_det(spark, changed), state, ["id"])
    assert again["partitions_rewritten"] == 0 and state.version == version
    got = sorted(tuple(r) for r in state.read().collect())
    assert got == sorted(tuple(r) for r in _det(spark, changed).collect())
    assert any(r[0] == 99 for r in got)


def test_parquet_export_replaces_earlier_export(spark, tmp_path):
    from sensorlake.sources.writers import export_parquet

    target = str(tmp_path / "export")
    first = _fact(spark, [(1, T(2026, 9, 1, 8), "a b", "A", 0.9), (2, T(2026, 9, 2, 8), "a b", "A", 0.9)])
    export_parquet(first.withColumn("detection_date", F.to_date("detected_at")), target, partition_by=["detection_date"])
    second = _fact(spark, [(3, T(2026, 9, 3, 8), "a b", "A", 0.9)])
    back = export_parquet(second.withColumn("detection_date", F.to_date("detected_at")), target,
                          partition_by=["detection_date"])
    assert [r["detection_id"] for r in back.collect()] == [3]


def test_session_zone_check(spark):
    assert quality.check_session_utc(spark).count() == 0


def test_trailing_average_counts_missing_days_as_zero(spark):
    rows = [(1, T(2026, 9, 1, 8), "a b", "A", 0.9), (2, T(2026, 9, 1, 9), "a b", "A", 0.9),
            (3, T(2026, 9, 2, 8), "a b", "A", 0.9), (4, T(2026, 9, 9, 8), "a b", "A", 0.9),
            (5, T(2026, 9, 3, 8), "c d", None, 0.9)]
    got = {(r["species"], r["detection_date"].day): (r["detections"], r["trailing_7d_avg"])
           for r in reports.species_daily_trend(_fact(spark, rows)).collect()}
    assert got[("A", 1)] == (2, 2 / 7) and got[("A", 2)] == (1, 3 / 7)
    assert got[("A", 9)] == (1, 1 / 7)           # days 3..9 hold only day 9's row
    assert got[(None, 3)] == (1, 1 / 7)


def test_partitioned_table_reopens_from_manifest(spark, tmp_path):
    from sensorlake.sources.partitioned import PartitionedTable

    root = str(tmp_path / "t")
    table = PartitionedTable(spark, root, "k long, d date", F.col("d"))
    table.overwrite(spark.createDataFrame([(1, dt.date(2026, 9, 1)), (2, dt.date(2026, 9, 2)), (3, None)], "k long, d date"))
    table.upsert(spark.createDataFrame([(2, dt.date(2026, 9, 3))], "k long, d date"), ["k"], batch=4)
    again = PartitionedTable(spark, root, "k long, d date", F.col("d"))
    assert again.batch == 4 and again.version == table.version
    assert sorted((r["k"], r["d"]) for r in again.read().collect()) == [
        (1, dt.date(2026, 9, 1)), (2, dt.date(2026, 9, 3)), (3, None)]


def test_scheduled_sync_into_partitioned_bronze(spark, tmp_path):
    from sensorlake.jobs.bronze import sync_snapshot_into
    from sensorlake.streaming.sync import bronze_state_table

    day = 86400
    target = _det(spark, [(i, 1, 1788000000 + (i % 4) * day, 0.5, 1.0, 2.0, None, 10, 0, 1) for i in range(1, 41)])
    snapshot = target.filter("id != 7").unionByName(_det(spark, [(50, 1, 1788000000 + 3 * day, 0.5, 1.0, 2.0, None,
                                                                   10, 0, 1)]))
    root = str(tmp_path / "bronze")
    stats = sync_snapshot_into(spark, snapshot, target, root, ["id"])
    assert (stats["inserted"], stats["updated"], stats["deleted"], stats["partitions_rewritten"]) == (1, 0, 1, 1)
    again = sync_snapshot_into(spark, snapshot, target, root, ["id"])
    assert (again["inserted"], again["deleted"], again["partitions_rewritten"]) == (0, 0, 0)
    state = bronze_state_table(spark, root, schemas.DETECTIONS)
    assert sorted(r["id"] for r in state.read().collect()) == sorted(r["id"] for r in snapshot.collect())
