"""A table kept as one Parquet folder per partition value, listed in a manifest.

Replacing a few partitions writes only those partitions' rows into a new folder and
updates the manifest; untouched partitions are reused by reference. A state that is
updated many times therefore costs the size of each change, not the size of the table,
and readers of the manifest always see whole partitions. The manifest also records the
last micro-batch applied, so a replayed batch is recognised.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.sources.writers import list_dirs, read_text_file, remove_folders, write_and_read, write_text_file

_MANIFEST = "_manifest.json"
# Partition value of rows whose partition expression is NULL.
NULL_PARTITION = "__none__"


def _balanced(rows: DataFrame) -> DataFrame:
    """Group rows by partition value before a partitioned write, so each task writes few
    dates (not one file per task and date); AQE splits large dates and merges small ones."""
    return rows.hint("rebalance", "_part")


class PartitionedTable:
    def __init__(self, spark: SparkSession, root: str, schema, partition_expr: Column):
        """`partition_expr` computes a row's partition value from the table's columns."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.partition_expr = F.coalesce(partition_expr.cast("string"), F.lit(NULL_PARTITION))
        self.parts: dict[str, str] = {}
        self.version = 0
        self.batch = -1
        self._written: set[str] = set()  # partition folders that this object wrote
        text = read_text_file(spark, f"{self.root}/{_MANIFEST}")
        if text is not None:
            body = json.loads(text)
            self.parts, self.version, self.batch = body["parts"], body["version"], body["batch"]

    def read(self, values: list[str] | None = None) -> DataFrame:
        """The table, or only the partitions with the given values (as ISO text)."""
        wanted = self.parts if values is None else {v: self.parts[v] for v in values if v in self.parts}
        return self.read_folders(list(wanted.values()))

    def read_folders(self, folders: list[str]) -> DataFrame:
        """The rows of some partition folders, for example those of an earlier state."""
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_from(self, lowest: str) -> DataFrame:
        """Only the partitions whose value is at least `lowest` (partition pruning by listing)."""
        return self.read([v for v in self.parts if v >= lowest])

    def newest_value(self) -> str | None:
        return max((v for v in self.parts if v != NULL_PARTITION), default=None)

    def replace(self, rows: DataFrame, values: list[str], batch: int | None = None, gathered: bool = False) -> None:
        """Replace the partitions `values` with `rows` (whose partition values must be among
        them); a listed partition without rows disappears from the table. Rows that are `gathered`,
        each task holding few partition values already, are written without a shuffle."""
        written = self._write(rows, gathered)
        kept = {v: folder for v, folder in self.parts.items() if v not in values}
        self._publish(kept | {v: written[v] for v in values if v in written}, self.batch if batch is None else batch)

    def overwrite(self, rows: DataFrame) -> None:
        """Make `rows` the whole table (every partition written in one job)."""
        self._publish(self._write(rows), self.batch)

    def _write(self, rows: DataFrame, gathered: bool = False) -> dict[str, str]:
        """Write rows into a new folder; returns the partition values found with their folders."""
        self.version += 1
        folder = f"{self.root}/v{self.version:06d}-{uuid.uuid4().hex}"  # an attempt that stopped leaves its own
        placed = rows.select(*self.schema.names, self.partition_expr.alias("_part"))
        (placed if gathered else _balanced(placed)).write.mode("errorifexists").partitionBy("_part").parquet(folder)
        written = {d.split("=", 1)[1]: f"{folder}/{d}" for d in list_dirs(self.spark, folder) if d.startswith("_part=")}
        self._written.update(written.values())
        return written

    def _publish(self, parts: dict[str, str], batch: int) -> None:
        write_text_file(self.spark, f"{self.root}/{_MANIFEST}",
                        json.dumps({"parts": parts, "version": self.version, "batch": batch}))
        self.parts, self.batch = parts, batch

    def drop_superseded(self) -> int:
        """Delete the partition folders that this object wrote and has replaced since; returns their
        number. The current version stays, as do folders that another run wrote. Frames of an earlier
        state cannot be read afterwards."""
        old = sorted(self._written - set(self.parts.values()))
        remove_folders(self.spark, old)
        self._written.difference_update(old)
        return len(old)

    def mark_batch(self, batch: int) -> None:
        """Record a micro-batch that changed nothing."""
        self._publish(self.parts, batch)

    def upsert(self, changes: DataFrame, keys: list[str], batch: int | None = None,
               removed: DataFrame | None = None, keys_stay_in_partition: bool = False) -> None:
        """Replace the rows of `changes`' keys, add new keys, and drop the keys in `removed`,
        rewriting only the touched partitions: those of the new rows, plus those holding
        earlier rows of the same keys (see `rows_near`; not looked for when keys never
        change partition and nothing is removed). The changes are stored first, so that the steps
        below read them instead of computing them again; in an empty table they are all there is."""
        if not self.parts:
            self._publish(self._write(changes), self.batch if batch is None else batch)
            return
        part = self.partition_expr
        folder = f"{self.root}/changes-{uuid.uuid4().hex}"
        changes = write_and_read(changes.select(*self.schema.names), folder)
        try:
            self._apply(changes, part, keys, batch, removed, keys_stay_in_partition)
        finally:
            remove_folders(self.spark, [folder])

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """Partitions that may hold any of the given keys: here, all of them."""
        return self.read()

    def parts_holding(self, key_rows: DataFrame, keys: list[str]) -> list[str]:
        """Values of the partitions that hold rows with the given keys."""
        old = self.rows_near(key_rows).join(key_rows, keys, "left_semi")
        return [r[0] for r in old.select(self.partition_expr.alias("_p")).distinct().collect()]

    def _apply(self, changes: DataFrame, part: Column, keys: list[str], batch: int | None, removed: DataFrame | None,
               keys_stay_in_partition: bool) -> None:
        touched = {r[0] for r in changes.select(part.alias("_p")).distinct().collect()}
        key_rows = changes.select(*keys)
        if removed is not None:
            key_rows = key_rows.unionByName(removed.select(*keys))
        key_rows = key_rows.distinct()
        if self.parts and (removed is not None or not keys_stay_in_partition):
            touched |= set(self.parts_holding(key_rows, keys))
        touched.discard(None)
        if not touched:
            if batch is not None:
                self.mark_batch(batch)
            return
        kept = self.read(sorted(touched)).join(key_rows, keys, "left_anti")
        self.replace(kept.unionByName(changes.select(*kept.columns)), sorted(touched), batch)
