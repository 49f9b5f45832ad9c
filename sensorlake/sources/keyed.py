"""A table kept by date that knows on which dates its keys lie.

A lookup table maps each key to the dates that may hold it. It is kept in blocks of consecutive
keys, so an upsert of a few ids reads a few blocks of the lookup and then only those ids' dates,
however long the history is. The lookup learns of rows before the table shows them, and forgets
nothing, so it names every date that holds a key whenever a run stops; dates that it names in
vain are sorted out when they are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.partitioned import PartitionedTable

KEYS_IN_BLOCK = 100_000


class KeyedTable(PartitionedTable):
    """A `PartitionedTable` whose upserts find earlier rows of a whole-number key through a lookup."""

    def __init__(self, spark: SparkSession, root: str, schema, partition_expr: Column, key: str,
                 keys_in_block: int = KEYS_IN_BLOCK):
        super().__init__(spark, root, schema, partition_expr)
        self.key = key
        self._block = F.floor(F.col("key") / keys_in_block)
        self.places = PartitionedTable(spark, f"{self.root}/places", "key long, part string", self._block)

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """The dates that may hold any of the keys in column `key` of `keys`."""
        self._learn_all()
        wanted = keys.select(F.col(self.key).alias("key")).distinct()
        known = self.places.read(self._blocks(wanted)).join(wanted, "key", "left_semi")
        return self.read(sorted(r["part"] for r in known.select("part").distinct().collect()))

    def drop_superseded(self) -> int:
        return super().drop_superseded() + self.places.drop_superseded()

    def _write(self, rows: DataFrame, gathered: bool = False) -> dict[str, str]:
        self._learn_all()
        written = super()._write(rows, gathered)
        self._learn(list(written.values()))
        return written

    def _learn_all(self) -> None:
        """Give a table that was stored without a lookup its own."""
        if self.parts and not self.places.parts:
            self._learn(list(self.parts.values()))

    def _learn(self, folders: list[str]) -> None:
        stored = self.read_folders(folders).select(F.col(self.key).alias("key"), self.partition_expr.alias("part"))
        if not self.places.parts:
            self.places.overwrite(stored)
            return
        new = stored.join(self.places.read(self._blocks(stored)), ["key", "part"], "left_anti")
        if blocks := self._blocks(new):
            self.places.replace(self.places.read(blocks).unionByName(new), blocks)

    def _blocks(self, keys: DataFrame) -> list[str]:
        return [r[0] for r in keys.select(self.places.partition_expr).distinct().collect()]
