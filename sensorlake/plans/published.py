"""Gold tables stored once and read by the dashboard and the project page.

Readers of the stored tables never touch raw detections, so a page costs one scan of the columns
it shows.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.formatting import page_time
from sensorlake.plans import reports
from sensorlake.plans.alerts import new_species_alerts, with_placeholder_row
from sensorlake.plans.lake import StationLake
from sensorlake.plans.layers import FACT_COLUMNS
from sensorlake.plans.sensor import sensor_fact_build
from sensorlake.session import configure
from sensorlake.sources.tables import scan_table
from sensorlake.sources.writers import replace_table


class PublishedGold:
    """The gold tables that `publish_gold` stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, f"{self.root}/{name}")

    @cached_property
    def detection_fact(self) -> DataFrame:
        return self.table("detection_fact").select(*FACT_COLUMNS)

    @cached_property
    def sensor_fact(self) -> DataFrame:
        return self.table("sensor_fact")

    @cached_property
    def clean_telemetry(self) -> DataFrame:
        return self.table("clean_telemetry")

    @cached_property
    def alerts_feed(self) -> DataFrame:
        return with_placeholder_row(self.table("daily_alerts"))


def publish_gold(lake: StationLake, root: str, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> PublishedGold:
    """Store the gold tables of a refresh; the alerts and the sensor fact build on the stored fact and
    readings. An empty fact or empty readings are refused, and the tables published before stay."""
    gold = PublishedGold(lake.spark, root)
    replace_table(lake.fact_utc, f"{root}/detection_fact")
    replace_table(lake.clean_telemetry, f"{root}/clean_telemetry")
    replace_table(new_species_alerts(gold.detection_fact, as_of), f"{root}/daily_alerts", check_empty=False)
    replace_table(sensor_fact_build(gold.table("detection_fact"), gold.clean_telemetry), f"{root}/sensor_fact")
    return gold


def _figures(rows: DataFrame, panel: str, **columns: Column) -> DataFrame:
    types = {"item": "string", "hour": "int", "value": "bigint", "text": "string"}
    return rows.select(F.lit(panel).alias("panel"),
                       *[columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()])


def _one_row_figures(row: DataFrame, panel: str, **texts: Column) -> DataFrame:
    """One figure per column of a one-row frame: its number, or the text given for it."""
    figures = [F.struct(F.lit(c).alias("item"), (F.lit(None) if c in texts else F.col(c)).cast("bigint").alias("value"),
                        texts.get(c, F.lit(None)).cast("string").alias("text")) for c in row.columns]
    return _figures(row.select(F.inline(F.array(*figures))), panel,
                    item=F.col("item"), value=F.col("value"), text=F.col("text"))


def dashboard_figures(gold: PublishedGold) -> DataFrame:
    """Every figure of the dashboard and the project page, one per row: its panel, what it stands for
    (`item`, `hour`) and its number or text."""
    fact, count = gold.detection_fact, F.col("detections")
    heatmap = reports.species_hour_heatmap(fact)
    thousands = {c: F.format_number(F.col(c), 0) for c in ("detections", "telemetry_readings")}
    panels = [
        _one_row_figures(reports.stats_summary(fact), "stats_summary", last_detection=F.col("last_detection")),
        _figures(reports.tier_breakdown(fact), "tier_breakdown", item=F.col("confidence_tier"), value=count),
        _figures(reports.top_species(fact), "top_species", item=F.col("species"), value=count),
        _figures(reports.hourly_activity(fact), "hourly_activity", hour=F.col("hour_of_day"), value=count),
        _figures(heatmap, "species_hour_heatmap", item=F.col("species"), hour=F.col("hour_of_day"), value=count),
        _figures(reports.species_list(gold.sensor_fact), "species_list", item=F.col("common_name")),
        _figures(reports.new_arrivals(gold.alerts_feed), "new_arrivals", item=F.col("position"),
                 text=F.col("alert_message")),
        _one_row_figures(reports.live_stats(fact, gold.clean_telemetry), "live_stats", **thousands,
                         species=F.col("species"), latest_detection=page_time("latest_detection", "CT"),
                         latest_reading_utc=page_time("latest_reading_utc", "UTC")),
    ]
    figures = panels[0]
    for panel in panels[1:]:
        figures = figures.unionByName(panel)
    return figures
