"""The 29 data checks over the staged, silver and gold tables.

Row-level checks of one table (not-null, accepted values, range) are fused into one
aggregate of `count_if`s, so each table is scanned once for them; uniqueness needs one
grouped count per column, and the relationship check one anti join. The result has one
row per check, named kind:table.column, with its failure count.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.time import as_naive_utc, ntz_literal
from sensorlake.session import caller_zone


@dataclass(frozen=True)
class Check:
    kind: str      # nn, uq, acc, rng, rel, fresh, tz
    table: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{self.column}"


SUITE = [
    Check("nn", "staged_detections", "raw_id"),
    Check("nn", "staged_detections", "detected_at_utc"),
    Check("nn", "staged_detections", "common_name"),
    Check("uq", "staged_detections", "raw_id"),
    Check("nn", "staged_telemetry", "recorded_at_utc"),
    Check("nn", "staged_telemetry", "enclosure_temp_f"),
    Check("fresh", "staged_telemetry", "recorded_at_utc"),
    Check("nn", "clean_detections", "detection_id"),
    Check("nn", "clean_detections", "detected_at_utc"),
    Check("nn", "clean_detections", "scientific_name"),
    Check("uq", "clean_detections", "detection_id"),
    Check("nn", "clean_telemetry", "recorded_at_utc"),
    Check("nn", "detection_fact", "detection_id"),
    Check("nn", "detection_fact", "confidence_score"),
    Check("nn", "detection_fact", "confidence_tier"),
    Check("uq", "detection_fact", "detection_id"),
    Check("acc", "detection_fact", "confidence_tier"),
    Check("rng", "detection_fact", "confidence_score"),
    Check("nn", "sensor_fact", "detection_id"),
    Check("nn", "sensor_fact", "detected_at"),
    Check("nn", "sensor_fact", "common_name"),
    Check("nn", "sensor_fact", "confidence_tier"),
    Check("uq", "sensor_fact", "detection_id"),
    Check("acc", "sensor_fact", "confidence_tier"),
    Check("rel", "sensor_fact", "detection_id"),
    Check("nn", "daily_alerts", "detection_id"),
    Check("nn", "daily_alerts", "confidence_score"),
    Check("uq", "daily_alerts", "detection_id"),
    Check("tz", "session", "zone"),
]

# Parent table of each relationship check.
RELATIONSHIP_PARENTS = {("sensor_fact", "detection_id"): ("detection_fact", "detection_id")}


def _row_level(check: Check):
    c = F.col(check.column)
    if check.kind == "nn":
        return c.isNull()
    if check.kind == "acc":
        return c.isNotNull() & ~c.isin(list(settings.TIER_VALUES))
    if check.kind == "rng":
        return (c < F.lit(0.0)) | (c > F.lit(1.0))
    return None


def table_checks(spark: SparkSession, table: str, df: DataFrame, tables: dict[str, DataFrame],
                 as_of: dt.datetime = settings.DEFAULT_AS_OF,
                 freshness_minutes: int = settings.FRESHNESS_MINUTES) -> DataFrame:
    """Failure counts of every suite check on one table: (check_name, failures)."""
    checks = [c for c in SUITE if c.table == table]
    parts: list[DataFrame] = []
    fused = [(c, _row_level(c)) for c in checks if _row_level(c) is not None]
    if fused:
        agg = df.agg(*[F.count_if(cond).cast("bigint").alias(f"c{i}") for i, (_, cond) in enumerate(fused)])
        stack = ", ".join(f"'{c.name}', c{i}" for i, (c, _) in enumerate(fused))
        parts.append(agg.selectExpr(f"stack({len(fused)}, {stack}) as (check_name, failures)"))
    for c in checks:
        if c.kind == "uq":
            dupes = (df.filter(F.col(c.column).isNotNull()).groupBy(c.column).count()
                     .filter(F.col("count") >= 2))
            parts.append(dupes.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                         .select(F.lit(c.name).alias("check_name"), "failures"))
        elif c.kind == "rel":
            ptable, pcol = RELATIONSHIP_PARENTS[(c.table, c.column)]
            parent = tables[ptable].select(F.col(pcol).alias("_parent")).distinct()
            orphans = df.filter(F.col(c.column).isNotNull()).join(parent, F.col(c.column) == F.col("_parent"),
                                                                  "left_anti")
            parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                         .select(F.lit(c.name).alias("check_name"), "failures"))
        elif c.kind == "fresh":
            limit = ntz_literal(as_naive_utc(as_of)) - F.expr(f"INTERVAL {int(freshness_minutes)} MINUTES")
            newest = df.agg(F.max(c.column).alias("_newest"))
            parts.append(newest.select(
                F.lit(c.name).alias("check_name"),
                F.when(F.col("_newest") < limit, 1).otherwise(0).cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def session_check(spark: SparkSession) -> DataFrame:
    """Fails if the session was not in UTC when it came, although jobs then run in UTC."""
    return spark.range(1).select(
        F.lit("tz:session.zone").alias("check_name"),
        F.lit(int(caller_zone(spark) not in ("UTC", "Etc/UTC"))).cast("bigint").alias("failures"))


def run_suite(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """All 29 checks over the given tables, one row per check, in suite order."""
    order = {c.name: i for i, c in enumerate(SUITE)}
    out = session_check(spark)
    for table in dict.fromkeys(c.table for c in SUITE if c.table != "session"):
        out = out.unionByName(table_checks(spark, table, tables[table], tables, as_of))
    ordering = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return out.orderBy(ordering[F.col("check_name")]).select("check_name", "failures")
