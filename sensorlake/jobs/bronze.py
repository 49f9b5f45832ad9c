"""Bronze jobs: snapshot sync with the guard, reference-table replacement and lookups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import sync
from sensorlake.plans import layers
from sensorlake.plans.lake import StationLake
from sensorlake.session import new_run_dir
from sensorlake.sources.bucketed import replace_bucketed
from sensorlake.sources.writers import check_non_empty, replace_table, write_csv_lookup


_log = logging.getLogger("sensorlake.sync")


def detection_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detection snapshot reduced to one row per id (first by the other columns, NULLs first)."""
    return sync.dedup_by_key(StationLake(spark, data_dir).raw("detections"), layers.DETECTION_KEY)


def snapshot_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the detection snapshot may be merged: its distinct ids against bronze's rows."""
    p = StationLake(spark, data_dir)
    return sync.guard_frame(p.raw("detections"), p.raw("bronze_detections"), layers.DETECTION_KEY)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detection id labelled insert, update, delete or unchanged."""
    p = StationLake(spark, data_dir)
    source = sync.dedup_by_key(p.raw("detections"), layers.DETECTION_KEY)
    return sync.snapshot_diff(source, p.raw("bronze_detections"), layers.DETECTION_KEY)


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows before, and the inserted, updated and deleted counts of the merge."""
    p = StationLake(spark, data_dir)
    source = sync.dedup_by_key(p.raw("detections"), layers.DETECTION_KEY)
    return sync.merge_stats(sync.snapshot_diff(source, p.raw("bronze_detections"), layers.DETECTION_KEY))


def sync_snapshot(spark: SparkSession, source: DataFrame, target: DataFrame, keys: list[str],
                  table_dir: str, order_by: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Merge a snapshot into the keyed table published at `table_dir`.

    Guard first; the new state is written as a new table version only when the merge
    changes something, so a rerun on an unchanged snapshot writes nothing. Versions are
    bucketed by the key, so the next merge shuffles its snapshot but not the table. Returns
    the published state and the merge counts.
    """
    result = sync.snapshot_merge(source, target, keys, order_by)
    _log.info("sync %s: %s", table_dir, {k: result.stats[k] for k in
                                          ("source_rows", "rows_before", "inserted", "updated", "deleted")})
    state = replace_bucketed(result.state, table_dir, keys) if result.changed else target
    result.state.unpersist()
    return state, result.stats


def detections_snapshot_sync(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the latest detection snapshot into bronze; returns the new bronze state."""
    p = StationLake(spark, data_dir)
    table_dir = table_dir or f"{new_run_dir(spark, 'bronze')}/bronze_detections"
    state, _ = sync_snapshot(spark, p.raw("detections"), p.raw("bronze_detections"), layers.DETECTION_KEY, table_dir)
    return state


def sync_snapshot_into(spark: SparkSession, source: DataFrame, initial_target: DataFrame, table_root: str,
                       keys: list[str], time_column: str = "detected_at") -> dict:
    """Scheduled sync into a bronze table kept by UTC date at `table_root`.

    The first run stores `initial_target` (for example the flat bronze table of an
    earlier system) partitioned by date; every run then merges the snapshot with the
    guard and rewrites only the dates that hold inserted, updated or deleted keys, so a
    run that changes five rows writes about five rows' dates, not the table. Returns the
    merge counts (plus how many dates were rewritten)."""
    from sensorlake.streaming.sync import bronze_state_table

    state = bronze_state_table(spark, table_root, initial_target.schema, time_column)
    if state.version == 0:
        state.overwrite(initial_target)
    stats = sync.snapshot_merge_into(source, state, keys)
    _log.info("sync %s: %s", table_root, {c: n for c, n in stats.items() if c != "partitions"})
    return stats


def telemetry_snapshot_sync(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """First load of the reading snapshot into an empty bronze telemetry table, keyed by
    (station_id, recorded_at text)."""
    p = StationLake(spark, data_dir)
    raw = p.raw("raw_telemetry")
    empty = spark.createDataFrame([], raw.schema)
    table_dir = table_dir or f"{new_run_dir(spark, 'bronze')}/bronze_telemetry"
    state, _ = sync_snapshot(spark, raw, empty, layers.TELEMETRY_KEY, table_dir, layers.TELEMETRY_ORDER)
    return state


def taxonomy_ingest(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """The taxonomy feed as a two-column lookup, written as CSV with a header and read back."""
    lookup = layers.ingest_taxonomy(StationLake(spark, data_dir).raw("taxonomy_feed"))
    target = csv_dir or f"{new_run_dir(spark, 'lookups')}/taxonomy_csv"
    return write_csv_lookup(lookup, target)


TAXONOMY_JSON_SCHEMA = "sciName string, comName string, speciesCode string, category string, taxonOrder double"


def ingest_taxonomy_json(spark: SparkSession, json_path: str, csv_dir: str) -> DataFrame:
    """Taxonomy payload (a JSON array of entries) -> the CSV lookup, read back.

    Missing, NULL or blank names are dropped; names are stripped and the key lower-cased."""
    feed = spark.read.schema(TAXONOMY_JSON_SCHEMA).option("multiLine", True).json(json_path)
    return write_csv_lookup(layers.ingest_taxonomy(feed), csv_dir)


def reference_tables_replace(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Replace the labels and taxonomy tables whole; an empty replacement is refused."""
    p = StationLake(spark, data_dir)
    lake = lake or new_run_dir(spark, "reference")
    out = []
    for name, df in (("labels", p.labels), ("taxonomy", p.taxonomy)):
        check_non_empty(df, name)
        version = replace_table(df, f"{lake}/{name}", check_empty=False)
        out.append((name, spark.read.parquet(version).count()))
    return spark.createDataFrame(out, "table_name string, row_count bigint")


def bronze_full_replace(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """The older load: replace detections, labels, telemetry and taxonomy whole, in that
    order, stopping at the first empty source."""
    p = StationLake(spark, data_dir)
    lake = lake or new_run_dir(spark, "bronze_full")
    out = []
    for name, df in (("detections", p.raw("detections")), ("labels", p.labels),
                     ("raw_telemetry", p.raw("raw_telemetry")), ("taxonomy", p.taxonomy)):
        check_non_empty(df, name)
        version = replace_table(df, f"{lake}/{name}", check_empty=False)
        out.append((name, spark.read.parquet(version).count()))
    return spark.createDataFrame(out, "table_name string, row_count bigint")


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy keys occurring more than once, which would multiply detection rows."""
    tax = StationLake(spark, data_dir).taxonomy
    return (
        tax.groupBy("scientific_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("entries"),
             F.count_distinct("common_name").cast("bigint").alias("distinct_common_names"))
        .filter(F.col("entries") >= 2)
    )


def orphan_label_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze detections whose label is missing or unknown."""
    p = StationLake(spark, data_dir)
    bronze = p.bronze_detections
    known = p.labels.select(F.col("id").alias("_label_id")).distinct()
    missing = bronze.filter(F.col("label_id").isNull()).select("id", "label_id", F.lit("missing_label_id").alias("reason"))
    unknown = (
        bronze.filter(F.col("label_id").isNotNull())
        .join(known, F.col("label_id") == F.col("_label_id"), "left_anti")
        .select("id", "label_id", F.lit("unknown_label").alias("reason"))
    )
    return missing.unionByName(unknown)
