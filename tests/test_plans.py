"""Physical plans: no nested-loop joins for time ranges, broadcast dimensions, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from sensorlake.jobs import sensor
from sensorlake.operators.joins import nearest_join
from sensorlake.plans.lake import StationLake
from sensorlake.plans.sensor import pair_readings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_join_plans_equi_join(spark, sf0001):
    plan = plan_text(StationLake(spark, sf0001).sensor_fact)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_nearest_join_sorts_no_pairs(spark, sf0001):
    """What follows the join picks from arrays; before, the pairs were grouped, which sorts them."""
    p = StationLake(spark, sf0001)
    left = p.raw("detections").select("id", "station_id", F.timestamp_seconds("detected_at").cast("timestamp_ntz").alias("at"))
    right = left.select("station_id", F.col("at").alias("read_at"))
    plan = plan_text(nearest_join(left, right, ["id"], "at", "read_at", by=["station_id"]))
    assert "SortAggregate" not in plan


def test_replayed_days_are_not_broadcast(spark, sf0001, monkeypatch):
    plans = []

    class Seen(Exception):
        pass

    def paired(*args, **kwargs):
        plans.append(plan_text(pair_readings(*args, **kwargs)))
        raise Seen

    monkeypatch.setattr(sensor, "pair_readings", paired)
    with pytest.raises(Seen):
        sensor.sensor_fact_daily_replay(spark, sf0001)
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_lookups_are_broadcast(spark, sf0001):
    plan = plan_text(StationLake(spark, sf0001).staged_detections)
    assert plan.count("BroadcastHashJoin") >= 3


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = StationLake(spark, sf0001).raw("detections").select("id", "station_id").filter("station_id = 1001")
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "clip_name" not in scan and "PushedFilters: [IsNotNull(station_id), EqualTo(station_id,1001)]" in scan


BASE = dt.datetime(2026, 9, 1, 12, 0, 0)


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-3600, 3600)), min_size=1, max_size=12),
       st.lists(st.tuples(st.integers(0, 2), st.integers(-4000, 4000), st.sampled_from([0, 1, 500000])),
                min_size=0, max_size=25))
def test_nearest_join_equals_brute_force(spark, lefts, rights):
    left_rows = [(i, BASE + dt.timedelta(seconds=s), st_) for i, (st_, s) in enumerate(lefts)]
    right_rows = [(BASE + dt.timedelta(seconds=s, microseconds=us), st_, float(k))
                  for k, (st_, s, us) in enumerate(rights)]
    left = spark.createDataFrame(left_rows, "detection_id long, detected_at_utc timestamp_ntz, station_id long")
    right = spark.createDataFrame(right_rows, "recorded_at_utc timestamp_ntz, station_id long, enclosure_temp_f double")
    got = {r["detection_id"]: (r["match_recorded_at_utc"], r["enclosure_temp_f"]) for r in nearest_join(
        left, right, ["detection_id"], "detected_at_utc", "recorded_at_utc", by=["station_id"],
        right_cols=["enclosure_temp_f"]).collect()}
    want = {}
    for i, t, s in left_rows:
        cands = [(abs((rt - t) / dt.timedelta(microseconds=1)), rt, v) for rt, rs, v in right_rows
                 if rs == s and abs(rt - t) <= dt.timedelta(minutes=15)]
        want[i] = (min(cands)[1], min(cands)[2]) if cands else (None, None)
    assert got == want


def _batch_jobs():
    import importlib
    import inspect

    out = []
    for m in ["bronze", "layers", "sensor", "dashboard", "metrics", "quality", "telemetry", "snapshots"]:
        mod = importlib.import_module(f"sensorlake.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                if name != "sensor_fact_daily_replay":
                    out.append((name, fn))
    return out


def test_no_job_plans_a_nested_loop_or_cartesian_join(spark, sf0001):
    bad = []
    for name, fn in _batch_jobs():
        plan = plan_text(fn(spark, sf0001))
        if "NestedLoopJoin" in plan or "CartesianProduct" in plan:
            bad.append(name)
    assert bad == []
