"""Dashboard and headline queries over the gold tables.

Date-range parameters are local calendar dates, both inclusive; `None` means open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.formatting import headline_time, log_time
from sensorlake.functions.text import contains_in_any
from sensorlake.operators.ranking import global_positions, top_k
from sensorlake.operators.rows import side_by_side


def date_range_filter(df: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None,
                      ts: str = "detected_at") -> DataFrame:
    """Rows whose local calendar date lies within [start, end]."""
    d = F.to_date(F.col(ts))
    if start is not None:
        df = df.filter(d >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.filter(d <= F.lit(str(end)).cast("date"))
    return df


def stats_summary(fact: DataFrame) -> DataFrame:
    """Total detections, distinct common names, days from the first to the last local
    date, and the last detection as 'Nov 3, 5:07 PM'."""
    agg = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_detections"),
        F.count_distinct("common_name").cast("bigint").alias("species_count"),
        F.min("detected_at").alias("_first"),
        F.max("detected_at").alias("_last"),
    )
    return agg.select(
        "total_detections",
        "species_count",
        F.datediff(F.to_date("_last"), F.to_date("_first")).cast("int").alias("days_running"),
        headline_time("_last").alias("last_detection"),
    )


def date_bounds(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("detected_at").alias("min_detected_at"), F.max("detected_at").alias("max_detected_at"))


def tier_order(col: str = "confidence_tier") -> Column:
    """Custom order: High, Medium, anything else."""
    c = F.col(col)
    return F.when(c == "High", 1).when(c == "Medium", 2).otherwise(3).cast("int")


def tier_breakdown(fact: DataFrame, start=None, end=None) -> DataFrame:
    rows = date_range_filter(fact, start, end)
    return (
        rows.groupBy("confidence_tier").agg(F.count(F.lit(1)).cast("bigint").alias("detections"))
        .withColumn("tier_order", tier_order())
        .orderBy("tier_order", "confidence_tier")
    )


def _species_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("common_name").agg(F.count(F.lit(1)).cast("bigint").alias("detections"))


def _top_order() -> list[Column]:
    return [F.col("detections").desc(), F.col("common_name").asc_nulls_last()]


def top_species(fact: DataFrame, start=None, end=None, k: int = settings.TOP_SPECIES_K) -> DataFrame:
    """The k most detected common names; ties by name, the NULL group after named ones."""
    ranked = top_k(_species_counts(date_range_filter(fact, start, end)), _top_order(), k, "rank")
    return ranked.select("rank", F.col("common_name").alias("species"), "detections")


def hourly_activity(fact: DataFrame, start=None, end=None) -> DataFrame:
    rows = date_range_filter(fact, start, end)
    return (
        rows.groupBy(F.hour("detected_at").cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("detections"))
        .orderBy("hour_of_day")
    )


def species_hour_heatmap(fact: DataFrame, start=None, end=None, k: int = settings.HEATMAP_K) -> DataFrame:
    """Counts per (species, hour) for the k most detected species.

    The fact is aggregated once to (name, hour) counts, at most names x 24 rows; the
    top names are ranked from those counts and kept by a broadcast semi-join of k rows."""
    rows = date_range_filter(fact, start, end)
    counts = rows.groupBy("common_name", F.hour("detected_at").alias("_hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"))
    totals = counts.groupBy("common_name").agg(F.sum("detections").cast("bigint").alias("detections"))
    top = top_k(totals, _top_order(), k, "rank").select("common_name").filter(F.col("common_name").isNotNull())
    kept = counts.join(F.broadcast(top), on="common_name", how="left_semi")
    return kept.select(
        F.col("common_name").alias("species"),
        F.lpad(F.col("_hour").cast("string"), 2, "0").alias("hour_of_day"),
        "detections",
    ).orderBy("species", "hour_of_day")


def species_list(sensor_fact: DataFrame) -> DataFrame:
    return (
        sensor_fact.filter(F.col("enclosure_temp_f").isNotNull())
        .select("common_name").distinct().orderBy("common_name")
    )


def sensor_scatter(sensor_fact: DataFrame, start=None, end=None, species: list[str] | None = None) -> DataFrame:
    rows = date_range_filter(sensor_fact.filter(F.col("enclosure_temp_f").isNotNull()), start, end)
    if species is not None:
        rows = rows.filter(F.col("common_name").isin(list(species)))
    else:
        rows = rows.filter(F.col("common_name").isNotNull())
    return rows.select("detection_id", "enclosure_temp_f", "enclosure_humidity_pct", "common_name", "detected_at")


def new_arrivals(alerts_feed: DataFrame, k: int = settings.NEW_ARRIVALS_K) -> DataFrame:
    rows = alerts_feed.filter(F.col("detection_id") > 0)
    order = [F.col("detected_at").desc_nulls_last(), F.col("detection_id").asc(),
             F.col("alert_message").asc_nulls_last()]
    ranked = top_k(rows, order, k, "position")
    return ranked.select("position", "detection_id", "scientific_name", "detected_at", "confidence_score",
                         "alert_message")


def visitor_log(fact: DataFrame) -> DataFrame:
    """Every detection, newest first, with a 12-hour time text; positions are global."""
    order = [F.col("detected_at").desc_nulls_last(), F.col("detection_id").asc(), F.col("common_name").asc_nulls_last()]
    rows = fact.select(
        "detected_at", "detection_id",
        log_time("detected_at").alias("log_time"), "common_name", "scientific_name", "confidence_tier",
    )
    positioned = global_positions(rows, order, "position")
    return positioned.select("position", "log_time", "common_name", "scientific_name", "confidence_tier",
                             "detection_id")


LOG_TEXT_COLUMNS = ["log_time", "common_name", "scientific_name", "confidence_tier"]


def search_log(log: DataFrame, term: str = settings.DEFAULT_SEARCH_TERM) -> DataFrame:
    """Rows where `term` is a substring of any text column, ignoring case."""
    return log.filter(contains_in_any(LOG_TEXT_COLUMNS, term))


def live_stats(fact: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Detection count, species, latest detection (local), readings and latest reading (UTC)."""
    d = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"),
        F.count_distinct("common_name").cast("bigint").alias("species"),
        F.max("detected_at").alias("latest_detection"),
    )
    t = telemetry.agg(
        F.count(F.lit(1)).cast("bigint").alias("telemetry_readings"),
        F.max("recorded_at_utc").alias("latest_reading_utc"),
    )
    return side_by_side(d, t)


def station_first_sightings(fact: DataFrame) -> DataFrame:
    return fact.groupBy("station_id", "scientific_name").agg(
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
        F.count(F.lit(1)).cast("bigint").alias("detections"),
    )


def species_daily_trend(fact: DataFrame, days: int = 7) -> DataFrame:
    """Detections per species and local date, with the mean over the trailing `days`
    calendar days (the day itself included, days without detections counting as zero).

    The fact is aggregated to (species, date) first, so the window runs over one row per
    species and day (a species with many detections still has one row per day); the
    trailing frame is a range over the day number, so missing days need no filler rows."""
    daily = fact.groupBy(F.col("common_name").alias("species"), F.to_date("detected_at").alias("detection_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"))
    day_number = F.datediff(F.col("detection_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("species").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "species", "detection_date", "detections",
        (F.sum("detections").over(w).cast("double") / F.lit(float(days))).alias(f"trailing_{days}d_avg"),
    )
