"""Data checks. Each check returns its violations, so an empty result is a pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.functions.time import ntz_literal


class ContractViolation(RuntimeError):
    """A table's schema differs from its declared contract."""


def schema_problems(actual: StructType, declared: StructType) -> list[tuple[str, str]]:
    """(column, problem) pairs: 'missing', 'extra' or 'type'. Names compare without
    regard to case; nullability and order are ignored."""
    act = {f.name.lower(): f for f in actual.fields}
    dec = {f.name.lower(): f for f in declared.fields}
    out = []
    for name, f in dec.items():
        if name not in act:
            out.append((f.name, "missing"))
        elif act[name].dataType.simpleString() != f.dataType.simpleString():
            out.append((f.name, "type"))
    for name, f in act.items():
        if name not in dec:
            out.append((f.name, "extra"))
    return out


def check_contract(spark: SparkSession, df: DataFrame, declared: StructType, table: str) -> DataFrame:
    rows = [(table, c, p) for c, p in schema_problems(df.schema, declared)]
    return spark.createDataFrame(rows, "table_name string, column_name string, problem string")


def enforce_contract(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Fail before publishing when the schema differs from the contract."""
    problems = schema_problems(df.schema, declared)
    if problems:
        raise ContractViolation(f"{table}: {problems}")
    return df


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (
        df.filter(F.col(col).isNotNull()).groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys with no parent row (anti join; the parent side is deduplicated)."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_range(df: DataFrame, col: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Values outside [lo, hi]; NULL passes."""
    c = F.col(col)
    return df.filter((c < F.lit(lo)) | (c > F.lit(hi)))


def check_freshness(df: DataFrame, ts: str, as_of: dt.datetime, minutes: int) -> DataFrame:
    """One row when the newest time is strictly older than `as_of` minus the limit; an empty table passes."""
    newest = df.agg(F.max(ts).alias("most_recent_reading_utc"))
    limit = ntz_literal(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return newest.filter(F.col("most_recent_reading_utc") < limit).select(
        "most_recent_reading_utc", ntz_literal(as_of).alias("checked_at_utc"))


def check_session_utc(spark: SparkSession) -> DataFrame:
    """One row unless the session time zone is UTC."""
    return spark.range(1).select(F.current_timezone().alias("zone")).filter(~F.col("zone").isin("UTC", "Etc/UTC"))


def check_non_empty(df: DataFrame) -> bool:
    return not df.isEmpty()
