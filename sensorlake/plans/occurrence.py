"""When and where species occur: visits of single birds, and how widespread a species is each week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import to_local
from sensorlake.operators.timeseries import runs
from sensorlake.plans.sensor import one_row_per_detection

VISIT_GAP_MINUTES = 10


def species_visits(fact_utc: DataFrame, gap_minutes: float = VISIT_GAP_MINUTES) -> DataFrame:
    """Detections of one species at one station as visits: a pause of more than `gap_minutes` ends one.

    A bird that sings for an hour is one visit. Times are UTC, so the end of daylight saving neither
    joins nor splits visits. Detections without a scientific name are left out."""
    named = one_row_per_detection(fact_utc).filter("scientific_name is not null")
    visits = runs(named, "detected_at_utc", ["station_id", "scientific_name"], gap_minutes,
                  {"best_confidence": F.col("confidence_score")})
    return visits.select("station_id", "scientific_name", F.col("started_at").alias("started_at_utc"),
                         F.col("ended_at").alias("ended_at_utc"), F.col("events").alias("detections"), "best_confidence")


def weekly_occupancy(fact: DataFrame, readings: DataFrame) -> DataFrame:
    """Per species and local week (from Monday): the share of active stations that heard it.

    A station is active in a week with a gold detection or a reading. Every species has a row for
    every week with an active station, so that its absence shows."""
    def week(time):
        return F.trunc(F.to_date(time), "week")

    heard = fact.select("scientific_name", "station_id", "detection_id", week("detected_at").alias("week_start"))
    running = heard.select("station_id", "week_start").unionByName(
        readings.select("station_id", week(to_local("recorded_at_utc")).alias("week_start"))).distinct()
    active = running.filter("station_id is not null and week_start is not null").groupBy("week_start").agg(
        F.count(F.lit(1)).alias("stations_active"))
    per_station = heard.filter("scientific_name is not null").distinct().groupBy(
        "scientific_name", "week_start", "station_id").agg(F.count(F.lit(1)).alias("detections"))
    found = per_station.groupBy("scientific_name", "week_start").agg(
        F.count("station_id").alias("stations_heard"), F.sum("detections").alias("detections"))
    # The weeks are at most as many as the data spans, and each species has all of them.
    weeks = [r["week_start"] for r in active.select("week_start").collect()]
    names = found.select("scientific_name").distinct()
    grid = names.withColumn("week_start", F.explode(F.array(*[F.lit(w) for w in weeks]).cast("array<date>")))
    rows = grid.join(active, "week_start").join(found, ["scientific_name", "week_start"], "left")
    stations = F.coalesce("stations_heard", F.lit(0)).cast("long")
    return rows.select("scientific_name", "week_start", "stations_active", stations.alias("stations_heard"),
                       (stations / F.col("stations_active")).alias("occupancy"),
                       F.coalesce("detections", F.lit(0)).cast("long").alias("detections"))
