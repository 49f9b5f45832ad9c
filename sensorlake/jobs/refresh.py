"""The scheduled refresh: snapshots to gold, gated by data checks.

Order: sync the detection and telemetry snapshots (with the guard), replace the label
and taxonomy tables, then build staged, silver and gold tables. Every written table is
checked right away; a table is built only when everything upstream of it was written
and passed its checks, so bad data never reaches a published gold table.
"""

from __future__ import annotations

import datetime as dt
import logging

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas, settings
from sensorlake.jobs.bronze import sync_snapshot
from sensorlake.operators.quality import enforce_contract
from sensorlake.operators.sync import SnapshotRefused
from sensorlake.plans import layers
from sensorlake.plans.alerts import new_species_alerts
from sensorlake.plans.lake import StationLake
from sensorlake.plans.quality_suite import SUITE, session_check, table_checks
from sensorlake.plans.sensor import sensor_fact_incremental_into, sensor_state_table
from sensorlake.plans.stored import StoredLake, changed_rows
from sensorlake.sources.bucketed import read_version
from sensorlake.sources.writers import EmptyReplacementError, check_non_empty, current_version, replace_table
from sensorlake.session import new_run_dir

_log = logging.getLogger("sensorlake.refresh")

# Direct upstream tables of each built table.
UPSTREAM = {
    "staged_detections": ["bronze_detections", "labels", "taxonomy"],
    "staged_telemetry": ["bronze_telemetry"],
    "clean_detections": ["staged_detections"],
    "clean_telemetry": ["staged_telemetry"],
    "detection_fact": ["clean_detections"],
    "daily_alerts": ["detection_fact"],
    "sensor_fact": ["detection_fact", "clean_telemetry"],
}
# Tables whose builder stores them itself (the sensor fact is updated in place, date by date).
STORED_BY_BUILDER = {"sensor_fact"}
TABLE_ORDER = ["bronze_detections", "bronze_telemetry", "labels", "taxonomy", "staged_detections",
               "staged_telemetry", "clean_detections", "clean_telemetry", "detection_fact", "daily_alerts",
               "sensor_fact"]


def _all_upstream(table: str) -> set[str]:
    out: set[str] = set()
    todo = list(UPSTREAM.get(table, []))
    while todo:
        t = todo.pop()
        if t not in out:
            out.add(t)
            todo.extend(UPSTREAM.get(t, []))
    return out


def gold_refresh_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                     lake: str | None = None) -> DataFrame:
    """Run one refresh and report per table: written (with rows), skipped or refused.

    A refresh on a `lake` folder that an earlier one used continues from the bronze tables and
    the sensor fact stored there; the first one starts from the given bronze table. A sync that
    changes nothing writes no rows; one that is refused or fails stops only what depends on it."""
    p = StationLake(spark, data_dir)
    lake = lake or new_run_dir(spark, "refresh_run")
    status: dict[str, tuple[str, int | None]] = {}
    tables: dict[str, DataFrame] = {}
    failed: set[str] = set()
    session_ok = session_check(spark).first()["failures"] == 0

    def publish(name: str, df: DataFrame, check: bool = True) -> None:
        if name in STORED_BY_BUILDER:
            stored = df
        else:
            version = replace_table(df, f"{lake}/{name}", check_empty=False)
            stored = spark.read.schema(df.schema).parquet(version)
        tables[name] = stored
        status[name] = ("written", stored.count())
        if check and any(c.table == name for c in SUITE):
            failures = table_checks(spark, name, stored, tables, as_of).filter("failures > 0")
            if not failures.isEmpty():
                failed.add(name)

    def ready(name: str) -> bool:
        ups = _all_upstream(name)
        return session_ok and all(status.get(u, ("",))[0] == "written" and u not in failed for u in ups)

    # Bronze syncs and reference tables.
    def sync(name: str, snapshot: DataFrame, first_target: DataFrame, keys: list[str], order=None) -> None:
        version = current_version(spark, f"{lake}/{name}")
        stored = None if version is None else read_version(spark, version, snapshot.schema)
        try:
            state, stats = sync_snapshot(spark, snapshot, first_target if stored is None else stored, keys,
                                         f"{lake}/{name}", order)
        except SnapshotRefused as refusal:
            _log.warning("%s: %s", name, refusal)
            status[name] = ("refused", None)
        except (PySparkException, Py4JError):
            _log.exception("%s: the sync failed", name)
            status[name] = ("refused", None)
        else:
            changed = stats["inserted"] or stats["updated"] or stats["deleted"]
            tables[name] = state
            status[name] = ("written", stats["source_rows"] if changed else 0)

    readings = p.raw("raw_telemetry")
    sync("bronze_detections", p.raw("detections"), p.raw("bronze_detections"), layers.DETECTION_KEY)
    sync("bronze_telemetry", readings, spark.createDataFrame([], readings.schema), layers.TELEMETRY_KEY,
         layers.TELEMETRY_ORDER)
    for name, df in (("labels", p.labels), ("taxonomy", p.taxonomy)):
        try:
            check_non_empty(df, name)
            publish(name, df, check=False)
        except EmptyReplacementError:
            status[name] = ("refused", None)

    # Layers, each gated on its upstream tables.
    builders = {
        "staged_detections": lambda: layers.stage_detections(tables["bronze_detections"], tables["labels"],
                                                             tables["taxonomy"], p.seed),
        "staged_telemetry": lambda: layers.stage_telemetry(tables["bronze_telemetry"]),
        "clean_detections": lambda: layers.clean_detections(tables["staged_detections"]),
        "clean_telemetry": lambda: layers.clean_telemetry(tables["staged_telemetry"]),
        "detection_fact": lambda: enforce_contract(layers.detection_fact(tables["clean_detections"]),
                                                   schemas.DETECTION_FACT, "detection_fact"),
        "daily_alerts": lambda: enforce_contract(new_species_alerts(tables["detection_fact"], as_of),
                                                 schemas.DAILY_ALERTS, "daily_alerts"),
        "sensor_fact": lambda: enforce_contract(sensor_fact_incremental_into(
            _previous_state(p, f"{lake}/sensor_fact"),
            layers.detection_fact_with_utc(tables["clean_detections"]), tables["clean_telemetry"]),
            schemas.SENSOR_FACT, "sensor_fact"),
    }
    for name in TABLE_ORDER[4:]:
        if ready(name):
            publish(name, builders[name]())
        else:
            status[name] = ("skipped", None)
    rows = [(t, status[t][0], status[t][1]) for t in TABLE_ORDER]
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def _previous_state(p: StationLake, root: str):
    """The sensor fact that the previous refresh stored at `root`; on a new lake it is built from the
    bronze table as the previous sync left it."""
    state = sensor_state_table(p.spark, root)
    if state.version == 0:
        prev = StationLake(p.spark, p.data_dir, bronze=p.raw("bronze_detections"), run_dir=p.run_dir)
        state.overwrite(prev.sensor_fact)
    return state


def refresh_and_account(lake: StoredLake, detections: DataFrame, readings: DataFrame) -> DataFrame:
    """Refresh a stored lake and report per table how many rows came and went: a changed row counts as
    one removed and one added. Versions that the refresh replaced are deleted afterwards, if the same
    `lake` object wrote them."""
    earlier = {name: (dict(table.parts), table.read().count()) for name, table in lake.tables.items()}
    lake.refresh(detections, readings)
    rows = []
    for name, table in lake.tables.items():
        parts, rows_before = earlier[name]
        columns = layers.FACT_COLUMNS if name == "detection_fact" else table.schema.names
        added, removed = changed_rows(table, parts, columns)
        rows.append((name, rows_before, added, removed, table.read().count()))
    lake.drop_superseded()
    return lake.spark.createDataFrame(
        rows, "table_name string, rows_before long, added long, removed long, rows_after long")
