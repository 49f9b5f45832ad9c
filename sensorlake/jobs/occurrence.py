"""Jobs on the occurrence of species: visits, weekly occupancy and corrected first sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans import occurrence
from sensorlake.plans.lake import StationLake
from sensorlake.plans.sightings import StoredSightings, corrections
from sensorlake.plans.stored import StoredLake
from sensorlake.session import new_run_dir
from sensorlake.sources.writers import write_and_read


def species_visits(spark: SparkSession, data_dir: str, gap_minutes: float = occurrence.VISIT_GAP_MINUTES) -> DataFrame:
    """Single detections as visits, so that one bird singing for an hour counts once."""
    return occurrence.species_visits(StationLake(spark, data_dir).fact_utc, gap_minutes)


def species_weekly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species and week, the share of active stations that heard it, so that a growing fleet doesn't
    look like more birds."""
    p = StationLake(spark, data_dir)
    return occurrence.weekly_occupancy(p.detection_fact, p.clean_telemetry)


def first_sighting_corrections(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Species whose first-ever sighting a snapshot sync changed, because late, re-scored or deleted
    detections make earlier claims wrong. Only the dates that the sync changed are looked at again."""
    p = StationLake(spark, data_dir)
    run = run_dir or new_run_dir(spark, "first_sightings")
    lake = StoredLake(spark, f"{run}/lake", p.labels, p.taxonomy, p.seed)
    sightings = StoredSightings(spark, f"{run}/daily")
    lake.detections.overwrite(p.raw("bronze_detections"))
    lake.update_detection_fact()
    sightings.update(lake.detection_fact)
    before = write_and_read(sightings.read(), f"{run}/before")
    lake.merge_detections(p.raw("detections"))
    lake.update_detection_fact()
    sightings.update(lake.detection_fact)
    return corrections(before, write_and_read(sightings.read(), f"{run}/after"))
