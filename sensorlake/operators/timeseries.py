"""Time-series operators for sensor readings: outages and hourly coverage.

Both avoid one window over a whole station (a station may hold a large share of all
readings): consecutive readings are paired inside (station, day) partitions, and the
pairs that cross midnight come from a per-(station, day) summary whose size is
stations x days, not readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.time import micros


def consecutive_pairs(readings: DataFrame, ts: str, by: list[str]) -> DataFrame:
    """Every pair (a, b) of consecutive distinct times per `by` key, across day boundaries."""
    day = F.to_date(F.col(ts))
    r = readings.select(*by, ts).distinct().withColumn("_day", day)
    w = Window.partitionBy(*by, "_day").orderBy(ts)
    within = r.select(*by, F.lag(ts).over(w).alias("a"), F.col(ts).alias("b")).filter(F.col("a").isNotNull())
    days = r.groupBy(*by, "_day").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    wd = Window.partitionBy(*by).orderBy("_day")
    across = days.select(*by, F.lag("_last").over(wd).alias("a"), F.col("_first").alias("b")).filter(
        F.col("a").isNotNull())
    return within.unionByName(across)


def telemetry_gaps(readings: DataFrame, ts: str = "recorded_at_utc", by: list[str] = ("station_id",),
                   cadence_minutes: int = settings.CADENCE_MINUTES,
                   threshold_minutes: int = settings.TOLERANCE_MINUTES) -> DataFrame:
    """Outages: consecutive readings more than the threshold apart, with the number of
    readings missing at the cadence (rounded half up, minus one)."""
    by = list(by)
    pairs = consecutive_pairs(readings, ts, by)
    gap_us = micros("b") - micros("a")
    cadence_us = cadence_minutes * 60 * 1_000_000
    return pairs.filter(gap_us > F.lit(threshold_minutes * 60 * 1_000_000)).select(
        *by,
        F.col("a").alias("gap_start"),
        F.col("b").alias("gap_end"),
        (F.round(gap_us.cast("double") / F.lit(float(cadence_us)), 0) - 1).cast("bigint").alias("missing_readings"),
    )


def count_within(spans: DataFrame, events: DataFrame, start: str, end: str, ts: str, by: list[str]) -> DataFrame:
    """Each span with the number of events strictly between its ends, and the first and last of them.

    Spans and events of one key meet by calendar day, so an event is compared only with the spans
    that touch its day, and a key with many events is dealt over its days. Spans without events stay."""
    by = list(by)
    days = spans.select(*by, start, end, F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("_day"))
    timed = events.select(*by, F.col(ts).alias("_at"), F.to_date(ts).alias("_day")).filter(F.col("_at").isNotNull())
    inside = (F.col("_at") > F.col(start)) & (F.col("_at") < F.col(end))
    found = timed.join(days, [*by, "_day"]).filter(inside).groupBy(*by, start, end).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_at").alias("first_event"), F.max("_at").alias("last_event"))
    return spans.join(found, [*by, start, end], "left").select(
        *spans.columns, F.coalesce("_n", F.lit(0)).cast("bigint").alias("events"), "first_event", "last_event")


def hourly_coverage(readings: DataFrame, ts: str = "recorded_at_utc", by: list[str] = ("station_id",),
                    expected: int = settings.READINGS_PER_HOUR) -> DataFrame:
    """Distinct readings per key and hour against the expected count, empty hours included.

    The calendar of hours is generated per key from its first to its last hour; its
    size is the time span, independent of the number of readings."""
    by = list(by)
    hour = F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")
    counts = readings.select(*by, ts).distinct().groupBy(*by, hour.alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"))
    span = counts.groupBy(*by).agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    calendar = span.select(*by, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return calendar.join(counts, by + ["hour_start"], "left").select(
        *by, "hour_start",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.lit(expected).cast("int").alias("expected"),
        (F.coalesce("readings", F.lit(0)).cast("double") / F.lit(float(expected))).alias("coverage"),
    )


def runs(events: DataFrame, ts: str, by: list[str], gap_minutes: float, measures: dict[str, Column]) -> DataFrame:
    """Longest runs of events of one key in which each comes at most `gap_minutes` after the one before.

    Returns the key, `started_at`, `ended_at`, `events` and the highest value of each measure. Runs are
    found within each day first and then joined across midnight, so a key with many events is dealt over
    its days. Events without a time are left out."""
    by, gap = list(by), F.lit(int(gap_minutes * 60_000_000))

    def joined(rows: DataFrame, keys: list, order: str, end: str, sums: list[Column]) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy(order)
        pause = micros(order) - micros(F.lag(end).over(before))
        marked = rows.withColumn("_new", F.coalesce(pause > gap, F.lit(True)).cast("int"))
        numbered = marked.withColumn("_run", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "_run").agg(*sums)

    timed = events.filter(F.col(ts).isNotNull()).select(
        *by, F.col(ts).alias("_at"), F.to_date(ts).alias("_day"), *[m.alias(name) for name, m in measures.items()])
    highest = [F.max(name).alias(name) for name in measures]
    daily = joined(timed, [*by, "_day"], "_at", "_at", [
        F.min("_at").alias("started_at"), F.max("_at").alias("ended_at"), F.count(F.lit(1)).alias("events"), *highest])
    whole = joined(daily, by, "started_at", "ended_at", [
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"), *highest])
    return whole.select(*by, "started_at", "ended_at", "events", *measures)
