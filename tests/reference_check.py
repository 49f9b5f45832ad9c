"""Compare a Spark result with reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.text import title_case_name

INPUT_TABLES = ["detections", "bronze_detections", "raw_telemetry", "species_labels", "taxonomy_feed",
                "species_common_names", "snapshot_files"]


def fallback_names(data_dir: str) -> pd.DataFrame:
    """Name of each label without a listed name, by the library's own rule, which
    `test_edge_cases` checks on written-out cases."""
    labels = SparkSession.active().read.parquet(f"{data_dir}/species_labels.parquet")
    return labels.select(F.col("id").alias("label_id"), title_case_name("scientific_name").alias("fallback_name")).toPandas()


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.register("fallback_names", fallback_names(data_dir))
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str], date_columns: set[str] = frozenset()) -> collections.Counter:
    out = collections.Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for name, x in zip(columns, rec):
            v = _norm(x)
            if name in date_columns and isinstance(v, dt.datetime):
                v = v.date()
            row.append(v)
        out[tuple(row)] += 1
    return out


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _tolerant_equal(only_a: list, only_b: list) -> bool:
    """Rows left over after exact matching may differ only in the last digits of doubles."""
    if len(only_a) != len(only_b):
        return False
    def key(r):
        return tuple(repr(v) for v in r if not isinstance(v, float))

    remaining = sorted(only_b, key=key)
    for row in sorted(only_a, key=key):
        for i, cand in enumerate(remaining):
            if _close(row, cand):
                del remaining[i]
                break
        else:
            return False
    return not remaining


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    """Multiset comparison of the Spark result with the DuckDB result (column order of Spark)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns differ: spark {cols} vs reference {list(want.columns)}"
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    a, b = rows_of(got, cols, dates), rows_of(want, cols, dates)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    if _tolerant_equal(list((a - b).elements()), list((b - a).elements())):
        return True, f"{sum(a.values())} rows equal within double rounding"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (f"spark {sum(a.values())} rows vs reference {sum(b.values())}; "
                   f"only in spark: {only_a}; only in reference: {only_b}")
