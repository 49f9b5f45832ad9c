"""Renaming species throughout a stored gold fact after its name lookups changed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.plans import layers
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.writers import write_and_read


def current_names(bronze: DataFrame, labels: DataFrame, taxonomy: DataFrame, seed: DataFrame) -> DataFrame:
    """The common name that the lookups give each detection now; of several taxonomy names for one
    species, the smallest in code-point order. The label's own spelling decides, which the fact no
    longer holds, so the names come from bronze."""
    one_name = taxonomy.groupBy("scientific_name").agg(F.min("common_name").alias("common_name"))
    staged = layers.stage_detections(bronze, labels, one_name, seed)
    return staged.select(F.col("raw_id").alias("detection_id"), F.col("common_name").alias("new_name"))


def rename_species(fact: PartitionedTable, names: DataFrame) -> DataFrame:
    """Give the rows of a stored fact (one per detection) their current names and report each changed name
    with its number of detections and its first and last local date. Rows without a name keep none.
    Only dates with a changed name are written, so a second run writes nothing. The renamed rows
    stay beside the table with their old names, as a record of the change."""
    renamed = fact.read().join(names, "detection_id").filter(F.col("common_name") != F.col("new_name"))
    record = write_and_read(renamed, f"{fact.root}/renamed-{uuid.uuid4().hex}")
    fact.upsert(record.withColumn("common_name", F.col("new_name")), ["detection_id"], keys_stay_in_partition=True)
    day = F.to_date("detected_at")
    return record.groupBy("scientific_name", F.col("common_name").alias("old_name"), "new_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
