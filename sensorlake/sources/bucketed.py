"""Tables stored in buckets of their key.

A keyed table that every sync joins with a new snapshot is kept in hash buckets of that key, as many
as the session has shuffle partitions. Spark then joins the stored rows where they lie and shuffles
the snapshot alone. The files are plain Parquet: `scan_table` reads them too, without the buckets.

Spark knows buckets only from its catalog. A version is therefore named there for the moment in which
a frame is made from it, and no name stays behind."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.sources.writers import publish_version, read_text_file, write_text_file

_BUCKETS = "_buckets.json"


def replace_bucketed(df: DataFrame, table_dir: str, keys: list[str]) -> DataFrame:
    """Publish `df` as the new version of the table at `table_dir`, bucketed by `keys`; returns it as stored.

    Rows are written by the tasks that hold them. After a grouping by `keys` each task has whole buckets,
    so a bucket is one file; rows in any other order are right too, but give a file for each task and bucket."""
    spark = df.sparkSession
    version = f"{table_dir.rstrip('/')}/v-{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bucketed_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", version).format("parquet").saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the name only: the files of a table with a path stay
    write_text_file(spark, f"{version}/{_BUCKETS}", json.dumps({"keys": keys, "buckets": buckets}))
    publish_version(spark, table_dir, version)
    return read_version(spark, version, df.schema)


def read_version(spark: SparkSession, version: str, schema: StructType) -> DataFrame:
    """A stored version with its buckets, or as plain Parquet where it has none."""
    text = read_text_file(spark, f"{version}/{_BUCKETS}")
    if text is None:
        return spark.read.schema(schema).parquet(version)
    layout = json.loads(text)
    keys = ", ".join(f"`{k}`" for k in layout["keys"])
    name = f"bucketed_{uuid.uuid4().hex}"
    location = version.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
              f"INTO {layout['buckets']} BUCKETS LOCATION '{location}'")
    try:
        return spark.table(name).select("*")
    finally:
        spark.sql(f"DROP TABLE {name}")
