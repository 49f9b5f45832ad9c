"""A lake whose bronze and gold tables stay in one folder, each refresh continuing from the last.

Every table is kept by date. A refresh merges the snapshots into bronze, rebuilds the gold dates
whose bronze date changed, and runs the incremental step on the stored sensor fact, so its cost
follows the changes and the lookback, not the history. A refresh that stopped half-way is made
good by the next one, because the gold fact records which bronze folders it was built from.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.operators.parity import row_hashes
from sensorlake.operators.sync import snapshot_merge_into
from sensorlake.plans import layers
from sensorlake.plans.sensor import sensor_fact_incremental_into, sensor_state_table, stored_floor
from sensorlake.session import configure
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.writers import current_version, read_text_file, replace_table, write_text_file
from sensorlake.streaming.sync import bronze_state_table

_FACT_WITH_UTC = StructType(list(schemas.DETECTION_FACT.fields)).add("detected_at_utc", "timestamp_ntz")


def reading_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Bronze readings stored by the date that their time text starts with."""
    return PartitionedTable(spark, root, schemas.RAW_TELEMETRY, F.substring("recorded_at", 1, 10))


class StoredLake:
    """The tables under `root`: `detections` and `telemetry` (bronze), `detection_fact` and `sensor_fact`."""

    def __init__(self, spark: SparkSession, root: str, labels: DataFrame, taxonomy: DataFrame, seed: DataFrame):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.labels, self.taxonomy, self.seed = labels, taxonomy, seed
        self.detections = bronze_state_table(spark, f"{self.root}/detections", schemas.DETECTIONS)
        self.telemetry = reading_table(spark, f"{self.root}/telemetry")
        self.detection_fact = PartitionedTable(spark, f"{self.root}/detection_fact", _FACT_WITH_UTC,
                                               F.to_date("detected_at_utc"))
        self.sensor_fact = sensor_state_table(spark, f"{self.root}/sensor_fact")

    @property
    def tables(self) -> dict[str, PartitionedTable]:
        return {"detections": self.detections, "telemetry": self.telemetry,
                "detection_fact": self.detection_fact, "sensor_fact": self.sensor_fact}

    def merge(self, detections: DataFrame, readings: DataFrame) -> None:
        """Merge both snapshots into bronze; a snapshot that the guard refuses raises before it writes."""
        self.merge_detections(detections)
        snapshot_merge_into(readings, self.telemetry, layers.TELEMETRY_KEY, layers.TELEMETRY_ORDER)

    def merge_detections(self, detections: DataFrame) -> dict:
        """Merge the detection snapshot alone; returns the merge counts."""
        return snapshot_merge_into(detections, self.detections, layers.DETECTION_KEY)

    def refresh(self, detections: DataFrame, readings: DataFrame) -> None:
        """Merge both snapshots and bring the gold tables up to date."""
        self.merge(detections, readings)
        self.update_detection_fact()
        # Local time is less than a day away from UTC, and so is a time text with another offset.
        first_day = (stored_floor(self.sensor_fact) - dt.timedelta(days=3)).date().isoformat()
        readings = layers.clean_telemetry(layers.stage_telemetry(self.telemetry.read_from(first_day)))
        sensor_fact_incremental_into(self.sensor_fact, self.detection_fact.read_from(first_day), readings)

    def drop_superseded(self) -> int:
        """Delete the table versions that this object wrote and has replaced since."""
        return sum(table.drop_superseded() for table in self.tables.values())

    def update_detection_fact(self) -> None:
        """Rebuild the dates whose bronze folder, or every date if a lookup, changed since the last build."""
        record = f"{self.root}/detection_fact/_built_from.json"
        built = json.loads(read_text_file(self.spark, record) or '{"lookups": null, "parts": {}}')
        now = {"lookups": self._stored_lookups(), "parts": self.detections.parts}
        days = set(now["parts"]) | set(built["parts"])
        if built["lookups"] == now["lookups"]:
            days = {d for d in days if built["parts"].get(d) != now["parts"].get(d)}
        if not days:
            return
        staged = layers.stage_detections(self.detections.read(sorted(days)), self.labels, self.taxonomy, self.seed)
        fact = layers.detection_fact_with_utc(layers.clean_detections(staged))
        self.detection_fact.replace(fact, sorted(days), gathered=True)  # bronze lies by the same dates
        write_text_file(self.spark, record, json.dumps(now))

    def _stored_lookups(self) -> str:
        """Folder of the stored name lookups, written anew only when one of their rows changed."""
        folder = f"{self.root}/lookups"
        labels = self.labels.select(F.lit("label").alias("lookup"), F.col("id").cast("string").alias("key"),
                                    F.col("scientific_name").alias("name"))
        names = labels
        for lookup, table in (("taxonomy", self.taxonomy), ("seed", self.seed)):
            names = names.unionByName(table.select(
                F.lit(lookup).alias("lookup"), F.col("scientific_name").alias("key"), F.col("common_name").alias("name")))
        version = current_version(self.spark, folder)
        if version is not None:
            stored = self.spark.read.schema(names.schema).parquet(version)
            if stored.exceptAll(names).isEmpty() and names.exceptAll(stored).isEmpty():
                return version
        return replace_table(names, folder, check_empty=False)


def changed_rows(table: PartitionedTable, earlier: dict[str, str], columns: list[str]) -> tuple[int, int]:
    """Rows (added, removed) since the state whose `parts` were `earlier`, compared as multisets of
    whole rows by their hashes. Dates kept by reference are equal, so only replaced ones are read."""
    new, old = set(table.parts.values()), set(earlier.values())
    hashes = [h.alias(f"_h{n}") for n, h in enumerate(row_hashes(columns))]
    sides = [table.read_folders(sorted(folders)).select(*hashes, F.lit(weight).alias("_n"))
             for folders, weight in ((new - old, 1), (old - new, -1))]
    surplus = sides[0].unionByName(sides[1]).groupBy("_h0", "_h1").agg(F.sum("_n").alias("_n"))
    row = surplus.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return int(row[0] or 0), int(row[1] or 0)
