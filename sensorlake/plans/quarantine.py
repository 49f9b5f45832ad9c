"""Setting aside source rows that would fail the data checks, each with its reason, so that the rest can
be published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import iso_instant


def judge_detections(staged: DataFrame) -> DataFrame:
    """Staged detections with a column `reason`, NULL for rows that pass.

    Of the rows of one detection that are otherwise good, the one with the first common name passes."""
    confidence = F.col("confidence_score")
    outside = confidence.isNotNull() & ~confidence.between(0.0, 1.0)
    fault = (F.when(F.col("detected_at_utc").isNull(), "null_time").when(F.col("common_name").isNull(), "no_name")
             .when(outside, "confidence_range"))
    rows = staged.withColumn("fault", fault)
    place = F.row_number().over(Window.partitionBy("raw_id", F.col("fault").isNull()).orderBy("common_name"))
    extra = F.when(F.col("fault").isNull() & (place > 1), "extra_name")
    return rows.withColumn("reason", F.coalesce("fault", extra)).drop("fault")


def judge_readings(bronze: DataFrame) -> DataFrame:
    """Bronze readings with a column `reason`, NULL for rows that pass."""
    bad_time = F.when(iso_instant("recorded_at").isNull(), "bad_time")
    return bronze.withColumn("reason", F.coalesce(bad_time, F.when(F.col("temperature_c").isNull(), "null_temperature")))
