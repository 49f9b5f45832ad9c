"""Versioned tables written by micro-batches, safe against batch replay."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.sources.writers import read_text_file, write_text_file

_POINTER = "_current.json"


class BatchTable:
    """A Parquet table whose versions are written by numbered micro-batches."""

    def __init__(self, spark: SparkSession, table_dir: str, schema):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def _pointer(self) -> dict | None:
        text = read_text_file(self.spark, f"{self.table_dir}/{_POINTER}")
        return json.loads(text) if text else None

    def exists(self) -> bool:
        return self._pointer() is not None

    def last_batch(self) -> int:
        p = self._pointer()
        return -1 if p is None else int(p["batch"])

    def read(self) -> DataFrame:
        p = self._pointer()
        if p is None or p.get("version") is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(p["version"])

    def publish(self, df: DataFrame, batch_id: int, extra: dict | None = None) -> DataFrame:
        """Write `df` as the version of `batch_id` and point the table at it."""
        version = f"{self.table_dir}/v-{batch_id:010d}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(version)
        body = {"batch": batch_id, "version": version}
        body.update(extra or {})
        write_text_file(self.spark, f"{self.table_dir}/{_POINTER}", json.dumps(body))
        return self.spark.read.schema(self.schema).parquet(version)

    def seed(self, df: DataFrame) -> None:
        """Publish an initial state as batch -1 (before any micro-batch)."""
        version = f"{self.table_dir}/v-initial"
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(version)
        write_text_file(self.spark, f"{self.table_dir}/{_POINTER}", json.dumps({"batch": -1, "version": version}))


def upsert(previous: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `changes` replace the rows of `previous` with the same keys."""
    changed = changes.select(*keys).distinct()
    return previous.join(changed, on=keys, how="left_anti").unionByName(changes.select(*previous.columns))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state (one entry per detection id or reading) in RocksDB, off
    the JVM heap, unless the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "",
                                     "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
