"""First sightings and new-species alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas, settings
from sensorlake.functions.formatting import percent_one_decimal
from sensorlake.functions.time import as_naive_utc, instant_to_local

ALERT_COLUMNS = [f.name for f in schemas.DAILY_ALERTS.fields]


def first_seen(fact: DataFrame, key: str = "scientific_name", ts: str = "detected_at") -> DataFrame:
    """Earliest time per key over all rows (NULL keys form one group)."""
    return fact.groupBy(key).agg(F.min(ts).alias("first_detected_at"))


def alert_message(name_col: str = "common_name", confidence_col: str = "confidence_score"):
    return F.concat(
        F.lit("\U0001F6A8 New visitor! A "),
        F.col(name_col),
        F.lit(" was just detected with "),
        percent_one_decimal(confidence_col),
        F.lit("% confidence."),
    )


def trailing_window(df: DataFrame, as_of: dt.datetime, zone: str = settings.LOCAL_ZONE, hours: int = 24,
                    ts: str = "detected_at") -> DataFrame:
    """Rows whose local time is at or after local "now" minus `hours`; no upper bound."""
    floor = instant_to_local(as_naive_utc(as_of), zone) - F.expr(f"INTERVAL {int(hours)} HOURS")
    return df.filter(F.col(ts) >= floor)


def first_sighting_rows(fact: DataFrame, candidates: DataFrame, key: str = "scientific_name",
                        ts: str = "detected_at") -> DataFrame:
    """Rows of `candidates` at their key's first-ever time over the whole `fact`.
    Ties all survive; a NULL key never matches."""
    seen = first_seen(fact, key, ts).filter(F.col(key).isNotNull())
    return candidates.join(
        seen, (candidates[key] == seen[key]) & (candidates[ts] == seen["first_detected_at"]), "inner"
    ).select(candidates["*"])


def new_species_alerts(fact: DataFrame, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                       min_confidence: float = settings.ALERT_MIN_CONFIDENCE,
                       window_hours: int = settings.ALERT_WINDOW_HOURS,
                       zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Fact rows that are their species' first-ever detection, recent and confident.

    first_seen is a grouped min over the whole fact (partial aggregation, so a species
    holding a large share of rows is combined map-side). The recency and confidence
    filters apply to the fact before the join, so only the last day of rows is joined,
    and the join key is (name, time), which no species can skew; AQE turns it into a
    broadcast join at run time when first_seen is small.
    """
    recent = trailing_window(fact, as_of, zone, window_hours).filter(F.col("confidence_score") >= F.lit(min_confidence))
    firsts = first_sighting_rows(fact, recent)
    return firsts.select(
        "detection_id",
        "detected_at",
        "scientific_name",
        "common_name",
        "confidence_score",
        F.lit(settings.ALERT_TYPE).alias("alert_type"),
        alert_message().alias("alert_message"),
    )


def with_placeholder_row(df: DataFrame, key: str = "detection_id", value: int = -1) -> DataFrame:
    """Append one row with `key = value` and every other column NULL, so readers never see an empty table."""
    spark = df.sparkSession
    row = spark.range(1).select(
        *[(F.lit(value) if f.name == key else F.lit(None)).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    )
    return df.unionByName(row)
