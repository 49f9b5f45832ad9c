"""First sightings that stay right when history changes.

A minimum can't be taken back when its row is deleted. So the first sighting of each species is
stored for each date, and the first ever is the first of those. When detections arrive late, are
re-scored or go, only their dates are looked at again."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.writers import read_text_file, write_text_file

DAILY_FIRSTS = "day date, scientific_name string, first_at timestamp_ntz, doubtful boolean"


class StoredSightings:
    """First sightings by date under `root`, kept in step with a stored detection fact."""

    def __init__(self, spark: SparkSession, root: str, min_confidence: float = settings.ALERT_MIN_CONFIDENCE):
        self.spark, self.min_confidence = spark, min_confidence
        self.daily = PartitionedTable(spark, root, DAILY_FIRSTS, F.col("day"))
        self._record = f"{self.daily.root}/_built_from.json"

    def update(self, fact: PartitionedTable) -> list[str]:
        """Look again at the dates of `fact` that were written since the last update; returns them.

        `fact` is stored by the date of `detected_at_utc`."""
        built = json.loads(read_text_file(self.spark, self._record) or "{}")
        days = sorted(d for d in {*built, *fact.parts} if built.get(d) != fact.parts.get(d))
        if days:
            doubtful = ~F.coalesce(F.col("confidence_score") >= F.lit(self.min_confidence), F.lit(False))
            named = fact.read(days).filter("scientific_name is not null")
            firsts = named.groupBy(F.to_date("detected_at_utc").alias("day"), "scientific_name").agg(
                F.min(F.struct(F.col("detected_at").alias("first_at"), doubtful.alias("doubtful"))).alias("first"))
            self.daily.replace(firsts.select("day", "scientific_name", "first.*"), days)
            write_text_file(self.spark, self._record, json.dumps(fact.parts))
        return days

    def read(self) -> DataFrame:
        """Each species' first sighting ever: scientific_name, first_at and claimed (whether a detection
        at that time was confident enough to announce the species)."""
        first = F.min(F.struct("first_at", "doubtful")).alias("first")
        return self.daily.read().groupBy("scientific_name").agg(first).select(
            "scientific_name", "first.first_at", (~F.col("first.doubtful")).alias("claimed"))


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Species whose first sighting differs between two states of `StoredSightings.read`, and how."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("scientific_name", F.col("first_at").alias(f"first_{name}"), F.col("claimed").alias(f"claimed_{name}"))

    both = side(before, "before").join(side(after, "after"), "scientific_name", "full")
    old, new = F.col("first_before"), F.col("first_after")
    change = (F.when(old.isNull(), "new").when(new.isNull(), "gone").when(new < old, "earlier").when(new > old, "later")
              .when(F.col("claimed_before") != F.col("claimed_after"), "rescored"))
    return both.select("scientific_name", change.alias("change"), "first_before", "first_after", "claimed_before",
                       "claimed_after").filter("change is not null")
