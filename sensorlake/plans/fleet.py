"""Merging a fleet's snapshot station by station.

Every station ships a full copy of its history, so a copy that was cut short looks like deleted
rows. Each station is judged alone: one bad copy neither wipes its station's history nor holds up
the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas, settings
from sensorlake.operators.sync import dedup_by_key, guard_passes, merge_counts, snapshot_diff
from sensorlake.sources.partitioned import PartitionedTable

STATION_KEY = ["station_id", "id"]
REPORT = "station_id long, status string, source_rows long, rows_before long, inserted long, updated long, deleted long, rows_after long"


def fleet_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Detections stored by station."""
    return PartitionedTable(spark, root, schemas.DETECTIONS, F.col("station_id"))


def sync_stations(snapshot: DataFrame, table: PartitionedTable, min_ratio: float = settings.GUARD_MIN_RATIO) -> DataFrame:
    """Merge the fleet's snapshot into `table` and report what happened to each station.

    A station is refused if it has no rows in the snapshot or fewer than `min_ratio` times its stored
    ones; its stored rows stay. All stations are judged before anything is written, and only those that
    change are written. A station of null can't be matched and is left out."""
    source = dedup_by_key(snapshot.filter("station_id is not null and id is not null"), STATION_KEY)
    counted = snapshot_diff(source, table.read(), STATION_KEY).groupBy("station_id").agg(*merge_counts())
    report, changed = [], []
    for r in counted.collect():  # a row for each station
        merged = guard_passes(r["source_rows"], r["rows_before"], min_ratio)
        changes = (r["inserted"], r["updated"], r["deleted"]) if merged else (0, 0, 0)
        report.append((r["station_id"], "merged" if merged else "refused", r["source_rows"], r["rows_before"], *changes,
                       r["source_rows"] if merged else r["rows_before"]))
        if any(changes):
            changed.append(str(r["station_id"]))
    if changed:
        table.replace(source.filter(table.partition_expr.isin(changed)), changed)
    return table.spark.createDataFrame(report, REPORT)
