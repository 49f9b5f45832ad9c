"""Metric layer: named dimensions and measures over one fact, computed at any grain.

Measures are always aggregated from base rows at the requested grain (never by adding
up finer grains), because distinct counts and rates are not additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import utc_date


def dimensions() -> dict[str, Column]:
    """Named dimensions of the sensor fact (times are local wall-clock)."""
    return {
        "species": F.col("common_name"),
        "scientific_name": F.col("scientific_name"),
        "confidence_tier": F.col("confidence_tier"),
        "detection_date": utc_date("detected_at"),
        "detection_hour": F.hour("detected_at"),
        "station_id": F.col("station_id"),
    }


def measures() -> dict[str, Column]:
    """Named measures: row count, exact distinct common names, share of High rows,
    mean confidence and mean matched enclosure temperature (weighted by detections)."""
    rows = F.count(F.lit(1))
    return {
        "detection_count": rows.cast("bigint"),
        "distinct_species": F.count_distinct(F.col("common_name")).cast("bigint"),
        "high_confidence_rate": F.try_divide(F.count_if(F.col("confidence_tier") == "High").cast("double"),
                                             rows.cast("double")),
        "avg_confidence": F.avg("confidence_score").cast("double"),
        "avg_enclosure_temp_f": F.avg("enclosure_temp_f").cast("double"),
    }


MEASURE_NAMES = ["detection_count", "distinct_species", "high_confidence_rate", "avg_confidence",
                 "avg_enclosure_temp_f"]


def query_metrics(fact: DataFrame, dims: list[str], measure_names: list[str] | None = None,
                  where: Column | None = None) -> DataFrame:
    """Chosen measures grouped by chosen named dimensions."""
    dim_cols = dimensions()
    meas = measures()
    names = measure_names or MEASURE_NAMES
    base = fact if where is None else fact.filter(where)
    return base.groupBy(*[dim_cols[d].alias(d) for d in dims]).agg(*[meas[m].alias(m) for m in names])


def metrics_grouping_sets(fact: DataFrame, sets: list[tuple[str, list[str]]], all_dims: list[str],
                          measure_names: list[str] | None = None) -> DataFrame:
    """Measures at several grains in one pass (one Expand + aggregate, not a union of scans).

    `sets` is a list of (grain name, dimensions); dimensions absent from a grain are NULL.
    """
    dim_cols = dimensions()
    meas = measures()
    names = measure_names or MEASURE_NAMES
    # Grouping copies of the dimensions are renamed, so the fact's own tier column still
    # feeds the rate in grains that group the tier away.
    base = fact.select(*[dim_cols[d].alias(f"_g_{d}") for d in all_dims], "common_name",
                       F.col("confidence_tier").alias("_tier"), "confidence_score", "enclosure_temp_f")
    meas["high_confidence_rate"] = F.try_divide(F.count_if(F.col("_tier") == "High").cast("double"),
                                                F.count(F.lit(1)).cast("double"))
    grouping_sets = [[F.col(f"_g_{d}") for d in dims] for _, dims in sets]
    out = base.groupingSets(grouping_sets, *[F.col(f"_g_{d}") for d in all_dims]).agg(
        F.grouping_id().alias("_gid"), *[meas[m].alias(m) for m in names]
    )
    grain = None
    for name, dims in sets:
        gid = 0
        for i, d in enumerate(all_dims):
            if d not in dims:
                gid |= 1 << (len(all_dims) - 1 - i)
        cond = F.col("_gid") == F.lit(gid)
        grain = F.when(cond, F.lit(name)) if grain is None else grain.when(cond, F.lit(name))
    return out.select(grain.alias("grain"), *[F.col(f"_g_{d}").alias(d) for d in all_dims], *names)
