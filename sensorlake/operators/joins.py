"""Time range joins.

Spark has no range or as-of join strategy; an inequality-only join condition plans a
nested-loop join. The joins here turn the tolerance into an equi-join on (`by` keys, time
bucket): both times become integer microseconds, a bucket is four tolerances wide, and a
right row is copied into the one or two buckets that its tolerance reaches. Every pair
within the tolerance then shares a bucket, and the exact distance is checked there. A
station holding a large share of the rows is still spread over all of its time buckets.

The band join lists the pairs. The nearest join first gathers the right rows of each bucket
in an array, so that a left row meets one row at most and picks the candidate with the
smallest distance (then the earlier right time, then the smallest values) from it: no pairs
are sorted or grouped after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.functions.time import micros


def _tolerance_us(tolerance_minutes: float) -> int:
    return int(round(tolerance_minutes * 60 * 1_000_000))


def _width(tol_us: int) -> int:
    return max(1, 4 * tol_us)  # a tolerance of zero still needs buckets


def _with_bucket(left: DataFrame, left_ts: str, tol_us: int) -> DataFrame:
    return left.withColumn("_lt_us", micros(left_ts)).withColumn("_bucket", F.floor(F.col("_lt_us") / F.lit(_width(tol_us))))


def _copied(right: DataFrame, right_ts: str, tol_us: int, right_cols: list[str], by: list[str]) -> DataFrame:
    """The right rows, once for each bucket within their tolerance."""
    us, width = micros("_r_ts"), F.lit(_width(tol_us))
    reached = F.sequence(F.floor((us - tol_us) / width), F.floor((us + tol_us) / width))
    return right.select(*[F.col(b).alias(f"_r_{b}") for b in by], F.col(right_ts).alias("_r_ts"),
                        *[F.col(c).alias(f"_r_{c}") for c in right_cols]).withColumn("_r_bucket", F.explode(reached))


def _same_bucket(by: list[str]) -> Column:
    cond = F.col("_bucket") == F.col("_r_bucket")
    for b in by:
        cond = cond & (F.col(b) == F.col(f"_r_{b}"))
    return cond


def band_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str,
              tolerance_minutes: float = settings.TOLERANCE_MINUTES, by: list[str] = (),
              right_cols: list[str] = ()) -> DataFrame:
    """Left range join: every right row of the same `by` keys within the tolerance
    (both bounds inclusive, exact to the microsecond) of each left row.

    Output: the left columns, `<right_ts>` of the candidate (as `match_<right_ts>`),
    the requested right columns, and `offset_us` = right time minus left time.
    A left row without candidates appears once with NULLs.
    """
    by = list(by)
    tol = _tolerance_us(tolerance_minutes)
    near = _copied(right, right_ts, tol, list(right_cols), by).withColumn("_rt_us", micros("_r_ts"))
    within = F.abs(F.col("_lt_us") - F.col("_rt_us")) <= F.lit(tol)
    j = _with_bucket(left, left_ts, tol).join(near, on=_same_bucket(by) & within, how="left")
    return j.select(
        *[F.col(c) for c in left.columns],
        F.col("_r_ts").alias(f"match_{right_ts}"),
        *[F.col(f"_r_{c}").alias(c) for c in right_cols],
        (F.col("_rt_us") - F.col("_lt_us")).alias("offset_us"),
    )


def nearest_join(left: DataFrame, right: DataFrame, left_key: list[str], left_ts: str, right_ts: str,
                 tolerance_minutes: float = settings.TOLERANCE_MINUTES, by: list[str] = (),
                 right_cols: list[str] = ()) -> DataFrame:
    """As-of join, direction nearest: one row per distinct left row (`left_key` must
    identify it), with the right row nearest in time within the tolerance.

    Ties in distance go to the earlier right time; among right rows at the same instant
    the smallest values win, so the result is deterministic. All right values come from
    the one chosen row. Output: the left columns, `match_<right_ts>`, `distance_us` and the
    right columns, NULL without a candidate.
    """
    by = list(by)
    right_cols = list(right_cols)
    tol = _tolerance_us(tolerance_minutes)
    keys = [f"_r_{b}" for b in by] + ["_r_bucket"]
    # Dealt out as plain rows, which are smaller to shuffle than arrays of one row each.
    near = _copied(right, right_ts, tol, right_cols, by).dropna(subset=keys).repartition(*keys)
    values = [F.col(f"_r_{c}").alias(f"v_{c}") for c in right_cols]
    near = near.groupBy(*keys).agg(F.collect_list(F.struct(micros("_r_ts").alias("us"), F.col("_r_ts").alias("t"), *values)).alias("_near"))

    def candidate(r: Column) -> Column:
        distance = F.abs(r["us"] - F.col("_lt_us"))
        return F.when(distance <= tol, F.struct(distance.alias("d"), r["t"].alias("t"), *[r[f"v_{c}"].alias(f"v_{c}") for c in right_cols]))

    j = _with_bucket(left, left_ts, tol).join(near, on=_same_bucket(by), how="left")
    return j.select(*[F.col(c) for c in left.columns], F.array_min(F.transform("_near", candidate)).alias("_best")).select(
        *[F.col(c) for c in left.columns],
        F.col("_best.t").alias(f"match_{right_ts}"),
        F.col("_best.d").alias("distance_us"),
        *[F.col(f"_best.v_{c}").alias(c) for c in right_cols],
    )
