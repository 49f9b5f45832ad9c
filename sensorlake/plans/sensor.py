"""The gold sensor fact: each gold detection with its station's nearest enclosure reading.

Full build: one row per detection id, paired by the nearest join (tolerance 15 minutes,
same station). Incremental build: recompute only detections at or after the previous
state's newest local time minus two days, upsert them by id, and never delete. The
incremental step also bounds the telemetry it joins to the recomputed time range, so a
run touches days of readings, not the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.time import ntz_literal
from sensorlake.operators.joins import nearest_join
from sensorlake.operators.quality import schema_problems
from sensorlake.operators.sync import incremental_upsert
from sensorlake.schemas import SENSOR_FACT as SENSOR_FACT_SCHEMA
from sensorlake.sources.keyed import KeyedTable
from sensorlake.sources.partitioned import PartitionedTable

SENSOR_COLUMNS = ["detection_id", "detected_at", "common_name", "scientific_name", "confidence_score",
                  "confidence_tier", "enclosure_temp_f", "enclosure_humidity_pct", "pressure_hpa", "station_id"]
READING_VALUES = ["enclosure_temp_f", "enclosure_humidity_pct", "pressure_hpa"]


def one_row_per_detection(fact_utc: DataFrame) -> DataFrame:
    """One fact row per detection id: the one with the smallest common name (code-point
    order, NULL last). Rows of one id differ only by name, so the choice is stable."""
    cols = ["detected_at", "detected_at_utc", "scientific_name", "confidence_score", "confidence_tier", "station_id"]
    packed = F.struct(F.col("common_name").isNull().alias("_null_name"), F.col("common_name"), *[F.col(c) for c in cols])
    return (
        fact_utc.groupBy("detection_id").agg(F.min(packed).alias("_r"))
        .select("detection_id", F.col("_r.common_name").alias("common_name"), *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def pair_readings(detections: DataFrame, telemetry: DataFrame,
                  tolerance_minutes: float = settings.TOLERANCE_MINUTES, keep_utc: bool = False) -> DataFrame:
    """Attach the nearest reading's values to one-row-per-id detections."""
    joined = nearest_join(
        detections, telemetry.select("station_id", "recorded_at_utc", *READING_VALUES),
        left_key=["detection_id"], left_ts="detected_at_utc", right_ts="recorded_at_utc",
        tolerance_minutes=tolerance_minutes, by=["station_id"], right_cols=READING_VALUES,
    )
    return joined.select(*SENSOR_COLUMNS, *(["detected_at_utc"] if keep_utc else []))


def sensor_fact_build(fact_utc: DataFrame, telemetry: DataFrame,
                      tolerance_minutes: float = settings.TOLERANCE_MINUTES, keep_utc: bool = False) -> DataFrame:
    """Full build of the sensor fact from the gold fact (with UTC times) and clean telemetry.
    `keep_utc` adds each row's `detected_at_utc` for audits that need the UTC clock."""
    return pair_readings(one_row_per_detection(fact_utc), telemetry, tolerance_minutes, keep_utc)


def lookback_floor(previous: DataFrame, days: int = settings.LOOKBACK_DAYS) -> dt.datetime:
    """Newest local time of the previous state minus `days`; 1900-01-01 when it is empty.

    One global max aggregate; the single value comes back to the driver so that the
    filters below are literals the Parquet scan can push down.
    """
    newest = previous.agg(F.max("detected_at")).first()[0]
    if newest is None:
        return settings.EMPTY_STATE_FLOOR
    return newest - dt.timedelta(days=days)


def stored_floor(state: PartitionedTable, days: int = settings.LOOKBACK_DAYS) -> dt.datetime:
    """`lookback_floor` of a stored sensor fact, read from its newest date alone."""
    newest = state.newest_value()
    return lookback_floor(state.read([newest]) if newest else state.read(), days)


def lookback_rows(fact: DataFrame, floor: dt.datetime) -> DataFrame:
    """Fact rows an incremental run recomputes: local time at or after the floor."""
    return fact.filter(F.col("detected_at") >= ntz_literal(floor))


def bound_telemetry(telemetry: DataFrame, floor: dt.datetime,
                    tolerance_minutes: float = settings.TOLERANCE_MINUTES) -> DataFrame:
    """Readings that can pair with detections at or after a local-time floor.

    UTC and local time differ by less than a day in any zone, so readings older than
    the floor minus one day and the tolerance can never be within the tolerance."""
    lower = floor - dt.timedelta(days=1, minutes=tolerance_minutes)
    return telemetry.filter(F.col("recorded_at_utc") >= ntz_literal(lower))


def sensor_fact_incremental(previous: DataFrame, fact_utc: DataFrame, telemetry: DataFrame,
                            days: int = settings.LOOKBACK_DAYS,
                            tolerance_minutes: float = settings.TOLERANCE_MINUTES) -> DataFrame:
    """Incremental upsert: rebuild the lookback window of the fact and upsert by id.

    Ids deleted upstream keep their previous rows, and changes older than the floor
    are not applied; fails when the batch's schema differs from the previous state's.
    """
    floor = lookback_floor(previous, days)
    batch_fact = lookback_rows(fact_utc, floor)
    batch = sensor_fact_build(batch_fact, bound_telemetry(telemetry, floor, tolerance_minutes), tolerance_minutes)
    return incremental_upsert(previous.select(*SENSOR_COLUMNS), batch, "detection_id")


def sensor_state_table(spark, root: str) -> KeyedTable:
    """The sensor fact kept as one folder per local date of `detected_at`, with a lookup of its ids."""
    return KeyedTable(spark, root, SENSOR_FACT_SCHEMA, F.to_date("detected_at"), "detection_id")


def sensor_fact_incremental_into(state: PartitionedTable, fact_utc: DataFrame, telemetry: DataFrame,
                                 days: int = settings.LOOKBACK_DAYS,
                                 tolerance_minutes: float = settings.TOLERANCE_MINUTES,
                                 batch_id: int | None = None) -> DataFrame:
    """The incremental step on a date-partitioned state, rewriting only touched dates.

    Same result as `sensor_fact_incremental`: the floor is the newest local time in the
    state (read from its newest date alone) minus `days`; the batch rebuilds the fact rows
    at or after the floor; the batch replaces rows of its ids and adds new ids, never
    deleting. Only the dates of the batch's rows and the dates holding earlier rows of
    its ids (found through the table's lookup) are rewritten. Returns the new state."""
    floor = stored_floor(state, days)
    batch = sensor_fact_build(lookback_rows(fact_utc, floor), bound_telemetry(telemetry, floor, tolerance_minutes),
                              tolerance_minutes)
    problems = schema_problems(batch.schema, state.schema)
    if problems:
        raise ValueError(f"schema change in incremental upsert: {problems}")
    state.upsert(batch, ["detection_id"], batch_id)
    return state.read()
