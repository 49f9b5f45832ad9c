"""Jobs around the gold sensor fact: pairing, incremental maintenance and its proofs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas, settings
from sensorlake.functions.formatting import crc32_text, double_text, timestamp_text
from sensorlake.functions.time import ntz_literal, to_local
from sensorlake.operators.joins import band_join, nearest_join
from sensorlake.operators.parity import differing_rows
from sensorlake.operators.quality import enforce_contract
from sensorlake.operators.rows import side_by_side
from sensorlake.plans.lake import StationLake
from sensorlake.plans.sensor import (
    SENSOR_COLUMNS,
    lookback_floor,
    lookback_rows,
    one_row_per_detection,
    pair_readings,
    sensor_fact_build as build_sensor_fact,
    stored_floor,
)
from sensorlake.sources.partitioned import PartitionedTable

CLOCK_SHIFTS_HOURS = (-6, -5, -1, 0, 1, 5, 6)


def _left_detections(p: StationLake) -> DataFrame:
    return (
        p.clean_detections.filter(F.col("detected_at_utc").isNotNull())
        .select("detection_id", "detected_at_utc", "station_id").distinct()
    )


def sensor_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the sensor fact, checked against its contract, written and read back."""
    p = StationLake(spark, data_dir)
    built = enforce_contract(p.sensor_fact, schemas.SENSOR_FACT, "sensor_fact")
    return p.publish(built, "sensor_fact")


def nearest_reading_join(spark: SparkSession, data_dir: str,
                         tolerance_minutes: float = settings.TOLERANCE_MINUTES) -> DataFrame:
    """Per detection, the same station's nearest reading within the tolerance and its distance."""
    p = StationLake(spark, data_dir)
    j = nearest_join(_left_detections(p), p.clean_telemetry.select("station_id", "recorded_at_utc"),
                     left_key=["detection_id", "detected_at_utc"], left_ts="detected_at_utc",
                     right_ts="recorded_at_utc", tolerance_minutes=tolerance_minutes, by=["station_id"])
    return j.select("detection_id", F.col("match_recorded_at_utc").alias("recorded_at_utc"), "distance_us")


def band_join_candidates(spark: SparkSession, data_dir: str,
                         tolerance_minutes: float = settings.TOLERANCE_MINUTES) -> DataFrame:
    """Every reading of the same station within the tolerance of each detection."""
    p = StationLake(spark, data_dir)
    j = band_join(_left_detections(p), p.clean_telemetry.select("station_id", "recorded_at_utc"),
                  left_ts="detected_at_utc", right_ts="recorded_at_utc",
                  tolerance_minutes=tolerance_minutes, by=["station_id"])
    return j.select("detection_id", F.col("match_recorded_at_utc").alias("recorded_at_utc"), "offset_us")


def sensor_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental upsert of the sensor fact into the previous refresh's stored state
    (rewriting only the dates it touches); returns the new state as stored."""
    p = StationLake(spark, data_dir)
    return enforce_contract(p.sensor_fact_incremental(), schemas.SENSOR_FACT, "sensor_fact")


def incremental_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold detections an incremental run recomputes."""
    p = StationLake(spark, data_dir)
    # The newest time of the previous sensor fact is that of the detections it was built from.
    previous = StationLake(spark, data_dir, bronze=p.raw("bronze_detections"))
    floor = lookback_floor(previous.detection_fact)
    return lookback_rows(p.detection_fact, floor).select("detection_id", "detected_at")


def fingerprint(df: DataFrame) -> DataFrame:
    """Order-independent row count and sum of CRC-32 over id, time and the three sensor values."""
    chk = crc32_text(
        F.col("detection_id").cast("string"),
        timestamp_text("detected_at"),
        double_text("enclosure_temp_f"),
        double_text("enclosure_humidity_pct"),
        double_text("pressure_hpa"),
    )
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                  F.coalesce(F.sum(chk), F.lit(0)).cast("bigint").alias("chk"))


def sensor_fact_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-independent checksum of the incremental sensor fact."""
    return fingerprint(sensor_fact_incremental(spark, data_dir))


def sensor_fact_rerun_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental step twice on one stored state (the second run's previous state
    is the first run's output) and compare fingerprints."""
    p = StationLake(spark, data_dir)
    state = p.previous_sensor_state()
    first = p.sensor_fact_incremental(state)
    second = p.sensor_fact_incremental(state)
    a = fingerprint(first).select(F.col("n").alias("n_first"), F.col("chk").alias("chk_first"))
    b = fingerprint(second).select(F.col("n").alias("n_second"), F.col("chk").alias("chk_second"))
    return side_by_side(a, b).withColumn(
        "same", (F.col("n_first") == F.col("n_second")) & (F.col("chk_first") == F.col("chk_second")))


def build_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that differ between the full and the incremental build, as multisets. Dates with equal
    checksums are not compared row by row."""
    p = StationLake(spark, data_dir)
    state = p.previous_sensor_state()
    full = p.publish(p.sensor_fact, "parity_full")
    p.sensor_fact_incremental(state)
    return differing_rows(full, state, "full", "incremental").select("side", *SENSOR_COLUMNS)


def clock_alignment_audit(spark: SparkSession, data_dir: str, shifts=CLOCK_SHIFTS_HOURS,
                          tolerance_minutes: float = settings.TOLERANCE_MINUTES) -> DataFrame:
    """How often a matched temperature agrees with the reading nearest to a shifted clock.

    The shifts are exploded into one frame, so all of them are paired by a single
    nearest join keyed by (row, shift) rather than one join per shift."""
    p = StationLake(spark, data_dir)
    built = build_sensor_fact(p.fact_utc, p.clean_telemetry, tolerance_minutes, keep_utc=True)
    rows = built.filter(F.col("enclosure_temp_f").isNotNull()).select(
        "detection_id", "station_id", "detected_at_utc", F.col("enclosure_temp_f").alias("_matched_f"))
    shifted = rows.withColumn("shift_hours", F.explode(F.array(*[F.lit(int(s)) for s in shifts]))).withColumn(
        "_probe_ts", F.col("detected_at_utc") + F.make_dt_interval(hours=F.col("shift_hours")))
    j = nearest_join(shifted, p.clean_telemetry.select("station_id", "recorded_at_utc", "enclosure_temp_f"),
                     left_key=["detection_id", "shift_hours"], left_ts="_probe_ts", right_ts="recorded_at_utc",
                     tolerance_minutes=tolerance_minutes, by=["station_id"], right_cols=["enclosure_temp_f"])
    agree = F.col("match_recorded_at_utc").isNotNull() & (F.col("enclosure_temp_f") == F.col("_matched_f"))
    per_shift = j.groupBy("shift_hours").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_checked"),
        F.count_if(F.coalesce(agree, F.lit(False))).cast("bigint").alias("agreeing"),
    )
    all_shifts = spark.createDataFrame([(int(s),) for s in shifts], "shift_hours int")
    return all_shifts.join(per_shift, "shift_hours", "left").select(
        "shift_hours",
        F.coalesce("rows_checked", F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce("agreeing", F.lit(0)).cast("bigint").alias("agreeing"),
        F.try_divide(F.col("agreeing").cast("double"), F.col("rows_checked").cast("double")).alias("agreement"),
    )


def sensor_fact_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sensor fact by replaying the incremental step once per local day.

    The fact (one row per detection), the readings and the state are kept as one folder per
    local date (`PartitionedTable`), so a run reads only the days within its lookback. Each run
    computes the floor from the newest date's folder, pairs the fact's rows at or after the floor
    with their readings, and rewrites only the dates from the floor on. The replayed fact is
    fixed, so a detection keeps one time: the upsert replaces just the state's rows at or after
    the floor. A run therefore writes about three days of rows, whatever the size of the state,
    and no lineage carries over between runs.

    The readings are joined by a merge: a broadcast is cheap once, but here it would pass every
    day's readings through the driver. Only the list of days (one value per calendar day)
    reaches it."""
    p = StationLake(spark, data_dir)
    day, local_reading = F.to_date("detected_at"), to_local("recorded_at_utc")
    rows = one_row_per_detection(p.fact_utc)
    fact = PartitionedTable(spark, f"{p.run_dir}/replay_fact", rows.schema, day)
    fact.overwrite(rows)
    telemetry = PartitionedTable(spark, f"{p.run_dir}/replay_telemetry", p.clean_telemetry.schema, F.to_date(local_reading))
    telemetry.overwrite(p.clean_telemetry)
    days = sorted(fact.parts)
    state = PartitionedTable(spark, f"{p.run_dir}/replay_state", schemas.SENSOR_FACT, day)
    margin = dt.timedelta(hours=2, minutes=settings.TOLERANCE_MINUTES)  # local clocks jump by up to two hours
    for d in days:
        floor = stored_floor(state)
        # The batch's rows lie on fact days between the floor's date and d.
        touched = [x for x in days if floor.date().isoformat() <= x <= d]
        first = max(floor, dt.datetime.fromisoformat(touched[0])) - margin
        last = dt.datetime.fromisoformat(d) + dt.timedelta(days=1) + margin
        near = [x for x in telemetry.parts if first.date().isoformat() <= x <= last.date().isoformat()]
        readings = telemetry.read(near).filter(local_reading.between(ntz_literal(first), ntz_literal(last)))
        batch = pair_readings(lookback_rows(fact.read(touched), floor), readings.hint("merge"))
        kept = state.read(touched).filter(F.col("detected_at") < ntz_literal(floor))
        state.replace(kept.unionByName(batch), touched, gathered=True)
    return state.read()
