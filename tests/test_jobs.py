"""Jobs whose answers are bounds or proofs rather than exact rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sensorlake.jobs import dashboard, metrics, refresh, sensor
from sensorlake.plans.lake import StationLake


def test_approx_distinct_species_within_bound(spark, sf001):
    approx = {(r[0], r[1]): r[2] for r in metrics.approx_distinct_species_by_station_day(spark, sf001).collect()}
    fact = StationLake(spark, sf001).detection_fact
    exact = {(r[0], r[1]): r[2] for r in fact.groupBy("station_id", F.to_date("detected_at")).agg(
        F.count_distinct("common_name")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    """The returned value's rank range must come within 1% of n of the exact rank ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = 1 + sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    slack = 0.01 * n
    return hi >= lo and lo - slack <= target <= hi + slack


def test_approx_confidence_quantiles_within_bound(spark, sf001):
    got = metrics.approx_confidence_quantiles_by_species(spark, sf001).collect()
    fact = StationLake(spark, sf001).detection_fact.filter("confidence_score is not null")
    groups = {}
    for r in fact.select("common_name", "confidence_score").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r["common_name"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9)


def test_approx_temperature_quantiles_within_bound(spark, sf001):
    got = metrics.approx_temperature_quantiles_by_station_day(spark, sf001).collect()
    tel = StationLake(spark, sf001).clean_telemetry.filter("enclosure_temp_c is not null")
    groups = {}
    for r in tel.select("station_id", F.to_date("recorded_at_utc").alias("d"), "enclosure_temp_c").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["station_id"], r["utc_date"])]
        assert r["n"] == len(vals)
        assert all(_rank_ok(vals, r[c], q) for c, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)))


def test_rerun_is_idempotent(spark, sf0001):
    row = sensor.sensor_fact_rerun_check(spark, sf0001).first()
    assert row["same"] and row["n_first"] == row["n_second"]


def test_fingerprint_counts_incremental_rows(spark, sf0001):
    fp = sensor.sensor_fact_fingerprint(spark, sf0001).first()
    assert fp["n"] == sensor.sensor_fact_incremental(spark, sf0001).count() and fp["chk"] > 0


def test_refresh_run_reports_every_table(spark, sf0001):
    rows = {r["table_name"]: (r["status"], r["row_count"]) for r in refresh.gold_refresh_run(spark, sf0001).collect()}
    assert list(rows) == refresh.TABLE_ORDER
    assert rows["bronze_detections"][0] == "written" and rows["bronze_detections"][1] > 0
    for name, (status, count) in rows.items():
        assert status in ("written", "skipped", "refused")
        assert (count is None) == (status != "written")
    # A table is never written when something upstream of it was skipped.
    for name in refresh.UPSTREAM:
        if rows[name][0] == "written":
            assert all(rows[u][0] == "written" for u in refresh.UPSTREAM[name])


def test_live_stats_fails_on_empty_input(spark, tmp_path, sf0001):
    import pytest

    p = StationLake(spark, sf0001)
    empty = str(tmp_path / "empty")
    for name in ("detections", "bronze_detections", "raw_telemetry", "species_labels", "taxonomy_feed",
                 "species_common_names"):
        p.raw(name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    with pytest.raises(Exception):
        dashboard.live_stats(spark, empty)
