"""Reading the raw input tables with explicit schemas.

Each input is a Parquet file or folder named after the table inside a data folder.
Schemas are always given, never inferred, so column pruning and filter pushdown reach
the Parquet scan and a drifting export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.session import configure
from sensorlake.sources.writers import current_version


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw inputs (see `schemas.INPUT_SCHEMAS`) from `data_dir`."""
    configure(spark)
    return scan_parquet(spark, table_path(data_dir, name), schemas.INPUT_SCHEMAS[name])


def scan_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV file or folder with a header line and an explicit schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that `sources.writers` wrote: the published version of a replaced table,
    or a plain Parquet folder."""
    return spark.read.parquet(current_version(spark, path) or path)
