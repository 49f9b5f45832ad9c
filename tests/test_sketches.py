"""Daily sketches merge into longer times and take in changed days."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sensorlake.jobs import metrics
from sensorlake.plans import sketches
from sensorlake.plans.lake import StationLake

FACT = "station_id long, common_name string, detected_at timestamp_ntz, confidence_score double"


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_months_merged_from_days_equal_exact_counts(spark, sf0001):
    got = {(r.station_id, r.month): (r.detections, r.approx_species)
           for r in metrics.approx_species_by_month(spark, sf0001).collect()}
    fact = StationLake(spark, sf0001).detection_fact
    month = F.to_date(F.date_trunc("month", "detected_at"))
    measures = [F.count("*"), F.count_distinct("common_name")]
    exact = {(r[0], r[1]): (r[2], r[3]) for r in fact.groupBy("station_id", month).agg(*measures).collect()}
    exact |= {(None, r[0]): (r[1], r[2]) for r in fact.groupBy(month).agg(*measures).collect()}
    assert got == exact


def test_a_changed_day_is_computed_anew(spark, tmp_path):
    day = lambda d, h=8: dt.datetime(2026, 9, d, h)
    old = [(1, "Robin", day(1), 0.9), (1, "Wren", day(2), 0.8), (1, "Wren", day(3), 0.8)]
    table = sketches.sketch_table(spark, str(tmp_path / "t"), sketches.SPECIES_DAYS)
    table.overwrite(sketches.species_days(_fact(spark, old)))
    kept = table.parts["2026-09-01"]
    new = [old[0], (1, "Robin", day(2), 0.8), (1, "Jay", day(2, 9), 0.8), (1, None, day(2), 0.1)]
    sketches.refresh_days(table, sketches.species_days(_fact(spark, new)), [day(2).date(), day(3).date()])
    again = sketches.sketch_table(spark, str(tmp_path / "t"), sketches.SPECIES_DAYS)
    assert again.parts["2026-09-01"] == kept and sorted(again.parts) == ["2026-09-01", "2026-09-02"]
    assert tuple(sketches.merged_names(again.read(), "station_id").first()) == (1, 4, 2)


def test_quantiles_of_odd_values(spark):
    """NaN is the largest value, after infinity; NULLs don't count; a group of NULL names is a group."""
    day = dt.datetime(2026, 9, 1, 8)
    rows = [(1, "a", day, x) for x in (0.1, 0.2, math.inf, math.nan, None)] + [(1, None, day, math.nan), (1, "b", day, None)]
    days = sketches.confidence_days(_fact(spark, rows))
    got = {r.common_name: tuple(r)[1:] for r in sketches.merged_quantiles(
        days, {"low": 0.25, "half": 0.5, "high": 0.75, "top": 1.0}, "common_name").collect()}
    assert got.keys() == {"a", None}
    assert got["a"][:4] == (4, 0.1, 0.2, math.inf) and math.isnan(got["a"][4]) and all(map(math.isnan, got[None][1:]))
    assert sketches.merged_quantiles(days.limit(0), {"half": 0.5}, "common_name").count() == 0


def test_quantiles_of_many_days_stay_near_their_rank(spark):
    n = 60_000
    rows = spark.range(n).select(
        F.lit(1).cast("long").alias("station_id"), F.lit("a").alias("common_name"),
        F.expr("timestamp_ntz'2026-09-01 00:00:00' + make_dt_interval(int(id % 20))").alias("detected_at"),
        (F.col("id") * 7919 % n / n).alias("confidence_score"))
    r = sketches.merged_quantiles(sketches.confidence_days(rows), {"p50": 0.5, "p90": 0.9}, "common_name").first()
    assert r.n == n and abs(r.p50 - 0.5) < 0.005 and abs(r.p90 - 0.9) < 0.005
