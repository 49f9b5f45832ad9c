"""A stored table that finds a text inside its columns without reading all of its files.

Rows that resemble each other are stored together, and an index lists the three-letter pieces that occur in
each file. Only a file with every piece of a search term can hold the term, so a search reads the index's
entries for these few pieces and then those files. Terms of one or two letters have no piece: they read the
whole table. The rows found are always those of a plain filter."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.text import contains_in_any
from sensorlake.sources.writers import current_version, publish_version

PIECE = 3


def _pieces(text: Column) -> Column:
    """The different pieces of a lower-cased text; none for shorter texts and NULL."""
    starts = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - (PIECE - 1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE))))


class SearchableTable:
    def __init__(self, spark: SparkSession, root: str, text_columns: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.text_columns = text_columns
        self.version = current_version(spark, self.root)

    def exists(self) -> bool:
        return self.version is not None

    def store(self, rows: DataFrame, near: str, order: str) -> None:
        """Store `rows` with their index as the table's new version, which readers see once both are whole.

        Rows with an equal `near` share a file, or several if they are many; inside a file they are sorted
        by `order`."""
        version = f"{self.root}/v-{uuid.uuid4().hex}"
        rows.hint("rebalance", near).sortWithinPartitions(near, order).write.parquet(f"{version}/rows")
        texts = F.explode(F.array(*[F.lower(c) for c in self.text_columns])).alias("text")
        # Each text is cut once per file, however many rows repeat it.
        stored = self.spark.read.schema(rows.schema).parquet(f"{version}/rows")
        found = stored.select(F.col("_metadata.file_name").alias("file"), texts).distinct()
        pieces = found.select("file", F.explode(_pieces(F.col("text"))).alias("piece")).distinct()
        pieces.repartitionByRange("piece", "file").sortWithinPartitions("piece", "file").write.parquet(f"{version}/pieces")
        publish_version(self.spark, self.root, version)
        self.version = version

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.version}/rows")

    def search(self, term: str) -> DataFrame:
        """The rows with `term` in any text column, read from the files that can hold it."""
        wanted = self.spark.range(1).select(_pieces(F.lit(term.lower()))).first()[0]
        if not wanted:
            return self.read().filter(contains_in_any(self.text_columns, term))
        entries = self.spark.read.parquet(f"{self.version}/pieces").filter(F.col("piece").isin(wanted))
        files = [r.file for r in entries.groupBy("file").count().filter(F.col("count") == len(wanted)).collect()]
        if not files:
            return self.read().limit(0)
        rows = self.spark.read.schema(self.read().schema).parquet(*[f"{self.version}/rows/{f}" for f in sorted(files)])
        return rows.filter(contains_in_any(self.text_columns, term))
