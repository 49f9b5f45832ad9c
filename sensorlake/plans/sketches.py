"""Daily sketches of the fleet's data, which merge into answers for any longer time or wider group.

Distinct counts and quantiles can't be added up from finer results, but their sketches can be merged. So each
day's rows are read once, and a month or a whole history is answered from a few kilobytes a day. Sketches are
approximate: use them for dashboards, and `operators.metrics` where a number must be exact.

A table of sketches is partitioned by day. When rows of a day change, `refresh_days` computes that day anew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.partitioned import PartitionedTable

# 2 ** NAMES_SIZE cells: up to about 2,000 names are counted exactly, more with an error below 1%.
NAMES_SIZE = 14
# Ranks are off by about 0.1% of the rows; groups of up to this many values are exact.
VALUES_KEPT = 4000

SPECIES_DAYS = "station_id long, day date, n long, names binary"
CONFIDENCE_DAYS = "common_name string, day date, n long, n_nan long, quantiles binary"
TEMPERATURE_DAYS = "station_id long, day date, n long, n_nan long, quantiles binary"


def sketch_table(spark: SparkSession, root: str, schema: str) -> PartitionedTable:
    return PartitionedTable(spark, root, schema, F.col("day"))


def _value_sketch(value: str) -> list[Column]:
    # NaN is the largest value, as everywhere in Spark; the sketch has no NaN, so infinity takes its place.
    inside = F.nanvl(F.col(value), F.lit(float("inf")))
    return [F.count(F.lit(1)).alias("n"), F.count_if(F.isnan(value)).alias("n_nan"),
            F.kll_sketch_agg_double(inside, F.lit(VALUES_KEPT)).alias("quantiles")]


def species_days(fact: DataFrame) -> DataFrame:
    """Per station and local day: detections and the common names heard. NULL names count as detections only."""
    return fact.groupBy("station_id", F.to_date("detected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("common_name", F.lit(NAMES_SIZE)).alias("names"))


def confidence_days(fact: DataFrame) -> DataFrame:
    """Per species and local day: the confidence of its detections, without NULLs."""
    rows = fact.filter(F.col("confidence_score").isNotNull())
    return rows.groupBy("common_name", F.to_date("detected_at").alias("day")).agg(*_value_sketch("confidence_score"))


def temperature_days(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: the enclosure temperatures in Celsius, without NULLs."""
    rows = readings.filter(F.col("enclosure_temp_c").isNotNull())
    return rows.groupBy("station_id", F.to_date("recorded_at_utc").alias("day")).agg(*_value_sketch("enclosure_temp_c"))


def merged_names(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """Rows and about how many different names, for any grouping of `species_days`."""
    names = F.hll_sketch_estimate(F.hll_union_agg("names"))
    return sketches.groupBy(*by).agg(F.sum("n").alias("n"), F.coalesce(names, F.lit(0)).cast("bigint").alias("distinct"))


def merged_quantiles(sketches: DataFrame, wanted: dict[str, float], *by: str | Column) -> DataFrame:
    """Rows and quantiles by name, for any grouping of `confidence_days` or `temperature_days`.

    Quantile q is a value of the group, at or very near the rank ceil(q * rows)."""
    merged = sketches.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("n_nan").alias("_nan"),
                                       F.kll_merge_agg_double("quantiles").alias("_sketch"))

    def quantile(q: float) -> Column:
        value = F.kll_sketch_get_quantile_double("_sketch", F.lit(q))
        among_nan = F.ceil(F.lit(q) * F.col("n")) > F.col("n") - F.col("_nan")
        return F.when((value == float("inf")) & among_nan, F.lit(float("nan"))).otherwise(value)

    kept = [c for c in merged.columns if c != "_nan" and c != "_sketch"]
    return merged.select(*kept, *[quantile(q).alias(name) for name, q in wanted.items()])


def refresh_days(table: PartitionedTable, sketches: DataFrame, days: list[dt.date]) -> None:
    """Compute the sketches of some days anew; only rows of these days are read where the source allows it.
    A day that has no rows any more leaves the table."""
    table.replace(sketches.filter(F.col("day").isin(days)), [str(d) for d in days])
