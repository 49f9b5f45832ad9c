"""Dashboard, headline and alert jobs over the gold tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorlake import settings
from sensorlake.plans import alerts as alert_plans
from sensorlake.plans import reports
from sensorlake.plans.lake import StationLake
from sensorlake.plans.published import dashboard_figures, publish_gold
from sensorlake.session import new_run_dir
from sensorlake.sources.searchable import SearchableTable
from sensorlake.sources.writers import replace_table


def stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline: total detections, species, days running and the last detection time."""
    return reports.stats_summary(StationLake(spark, data_dir).detection_fact)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest local detection time, for the date picker."""
    return reports.date_bounds(StationLake(spark, data_dir).detection_fact)


def tier_breakdown(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Detections per confidence tier within a local date range (default: all dates)."""
    return reports.tier_breakdown(StationLake(spark, data_dir).detection_fact, start, end)


def top_species(spark: SparkSession, data_dir: str, start=None, end=None, k: int = settings.TOP_SPECIES_K) -> DataFrame:
    """The k most detected common names within a local date range."""
    return reports.top_species(StationLake(spark, data_dir).detection_fact, start, end, k)


def hourly_activity(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Detections per local hour of day."""
    return reports.hourly_activity(StationLake(spark, data_dir).detection_fact, start, end)


def species_hour_heatmap(spark: SparkSession, data_dir: str, start=None, end=None,
                         k: int = settings.HEATMAP_K) -> DataFrame:
    """Detections per hour of day for the k most detected species."""
    return reports.species_hour_heatmap(StationLake(spark, data_dir).detection_fact, start, end, k)


def species_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species with at least one detection paired with an enclosure temperature."""
    return reports.species_list(StationLake(spark, data_dir).sensor_fact)


def sensor_scatter(spark: SparkSession, data_dir: str, start=None, end=None, species=None) -> DataFrame:
    """Temperature and humidity at detection time for chosen species (default: all listed)."""
    return reports.sensor_scatter(StationLake(spark, data_dir).sensor_fact, start, end, species)


def new_species_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """First-ever detections of a species that are recent and confident; written as the alerts table."""
    p = StationLake(spark, data_dir)
    return p.publish(p.alerts(as_of), "daily_alerts")


def alerts_feed(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """The alerts plus one placeholder row, so the dashboard feed is never empty."""
    return alert_plans.with_placeholder_row(StationLake(spark, data_dir).alerts(as_of))


def new_arrivals(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                 k: int = settings.NEW_ARRIVALS_K) -> DataFrame:
    """The newest alerts, without the placeholder row."""
    return reports.new_arrivals(alerts_feed(spark, data_dir, as_of), k)


def visitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold detection, newest first, with global positions."""
    return reports.visitor_log(StationLake(spark, data_dir).detection_fact)


def visitor_log_search(spark: SparkSession, data_dir: str, term: str = settings.DEFAULT_SEARCH_TERM) -> DataFrame:
    """Visitor-log rows containing `term` in any text column, ignoring case."""
    return reports.search_log(visitor_log(spark, data_dir), term)


def visitor_log_indexed_search(spark: SparkSession, data_dir: str, term: str = settings.DEFAULT_SEARCH_TERM,
                               log_dir: str | None = None) -> DataFrame:
    """The rows of `visitor_log_search`, from a log that is stored with an index of its text.

    The first search with a `log_dir` stores the log there; later ones read only the files that can match."""
    log = SearchableTable(spark, log_dir or new_run_dir(spark, "visitor_log"), reports.LOG_TEXT_COLUMNS)
    if not log.exists():
        log.store(visitor_log(spark, data_dir), near="common_name", order="position")
    return log.search(term)


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest local detection time of every scientific name."""
    return alert_plans.first_seen(StationLake(spark, data_dir).detection_fact)


def station_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and species: first and last local detection and the number of detections."""
    return reports.station_first_sightings(StationLake(spark, data_dir).detection_fact)


class EmptyStatsError(RuntimeError):
    """Headline numbers were requested from empty tables."""


def live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers for the project page; fails on empty input."""
    p = StationLake(spark, data_dir)
    stats = reports.live_stats(p.detection_fact, p.clean_telemetry)
    row = stats.first()
    if row["detections"] == 0 or row["latest_detection"] is None or row["latest_reading_utc"] is None:
        raise EmptyStatsError("live stats need detections and readings")
    return spark.createDataFrame([row], stats.schema)


def dashboard_from_gold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the gold tables, then everything the dashboard shows, computed from the stored tables
    alone; returns the figures. The visitor log, the sensor scatter and the alerts feed are stored
    beside the gold tables. Empty detections or readings fail the job."""
    root = root or new_run_dir(spark, "dashboard")
    gold = publish_gold(StationLake(spark, data_dir), root)
    pages = {"visitor_log": reports.visitor_log(gold.detection_fact),
             "sensor_scatter": reports.sensor_scatter(gold.sensor_fact),
             "alerts_feed": gold.alerts_feed,
             "figures": dashboard_figures(gold)}
    for name, page in pages.items():
        replace_table(page, f"{root}/{name}", check_empty=False)
    return gold.table("figures")


def species_daily_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Detections per species and local day with a trailing seven-day average, for trend lines."""
    return reports.species_daily_trend(StationLake(spark, data_dir).detection_fact, days)
