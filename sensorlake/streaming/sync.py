"""Streaming snapshot sync: apply each landed snapshot to bronze, in landing order.

Snapshots are full copies of the upstream table, so they must never be unioned (that
would resurrect deleted keys). The stream watches a folder of small landing markers,
one JSON line per snapshot written after the snapshot's files are complete; each
micro-batch applies its snapshots one at a time, oldest first, with the guard. A
snapshot's report is stored first; then the state table takes in the snapshot and its
number in one step. So wherever a run stops, the next one applies and reports every
snapshot once.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.sync import MERGE_COUNTS, SnapshotRefused, snapshot_merge_into
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.writers import write_text_file

MARKER_SCHEMA = "seq long, snapshot string"
STATS_SCHEMA = "seq long, snapshot string, status string, source_rows long, rows_before long, " \
               "inserted long, updated long, deleted long"


def land_snapshot(df: DataFrame, landing_dir: str, seq: int) -> str:
    """Write a snapshot into the landing folder, then its marker (the snapshot is visible
    to the stream only once complete)."""
    path = f"{landing_dir.rstrip('/')}/snapshots/snap-{seq:010d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    write_text_file(df.sparkSession, f"{landing_dir.rstrip('/')}/markers/{seq:010d}.json",
                    json.dumps({"seq": seq, "snapshot": path}) + "\n")
    return path


def bronze_state_table(spark: SparkSession, root: str, schema, time_column: str = "detected_at") -> PartitionedTable:
    """A keyed bronze table stored by UTC date of its epoch-seconds time column."""
    return PartitionedTable(spark, root, schema, F.to_date(F.timestamp_seconds(time_column)))


def start_snapshot_sync(spark: SparkSession, landing_dir: str, state: PartitionedTable, keys: list[str],
                        checkpoint: str, stats_dir: str, snapshot_schema, order_by: list[str] | None = None,
                        available_now: bool = True):
    """Start the stream that applies landed snapshots to `state`; returns the query."""
    markers = (
        spark.readStream.schema(MARKER_SCHEMA).option("maxFilesPerTrigger", 16)
        .json(f"{landing_dir.rstrip('/')}/markers")
    )

    def apply_one(seq: int, path: str) -> None:
        def report(stats: dict, status: str = "applied") -> None:
            row = (seq, path, status, *[stats.get(c) for c in MERGE_COUNTS])
            spark.createDataFrame([row], STATS_SCHEMA).write.mode("overwrite").parquet(
                f"{stats_dir.rstrip('/')}/snapshot-{seq:010d}")

        snapshot = spark.read.schema(snapshot_schema).parquet(path)
        try:
            snapshot_merge_into(snapshot, state, keys, order_by, batch_id=seq, report=report)
        except SnapshotRefused:
            report({}, "refused")
            state.mark_batch(seq)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # One marker per snapshot: a handful of rows per micro-batch.
        for seq, path in sorted((r["seq"], r["snapshot"]) for r in batch.collect()):
            if seq > state.batch:  # else it was applied before a stop, or a newer snapshot was
                apply_one(seq, path)

    writer = markers.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_reports(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Merge counts per applied snapshot, as reported by the stream."""
    return spark.read.schema(STATS_SCHEMA).option("recursiveFileLookup", True).parquet(stats_dir).orderBy(F.col("seq"))
