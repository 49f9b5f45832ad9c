"""A refresh that sets bad source rows aside instead of stopping at them."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.operators.sync import guarded_state
from sensorlake.plans import layers, quarantine
from sensorlake.plans.alerts import new_species_alerts
from sensorlake.plans.lake import StationLake
from sensorlake.plans.quality_suite import table_checks
from sensorlake.plans.sensor import sensor_fact_build
from sensorlake.session import new_run_dir
from sensorlake.sources.writers import publish_version, write_and_read


class FailedChecks(RuntimeError):
    """Tables built from good rows failed their checks all the same; no gold table was published."""


def quarantined_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                        lake: str | None = None) -> DataFrame:
    """Refresh gold although some source rows fail their checks: set those rows aside with a reason and
    publish the rest. Returns rows per table and outcome.

    `lake`/judged holds the source rows, with the reason of those that are set aside. Gold is published
    only after all built tables have passed their checks; freshness, which is no fault of a row, doesn't
    count."""
    p = StationLake(spark, data_dir)
    lake = lake or new_run_dir(spark, "quarantined_refresh")
    versions: dict[str, str] = {}

    def store(name: str, rows: DataFrame) -> DataFrame:
        versions[name] = f"{lake}/{name}/v-{uuid.uuid4().hex}"
        return write_and_read(rows, versions[name])

    raw = p.raw("raw_telemetry")
    readings = guarded_state(raw, spark.createDataFrame([], raw.schema), layers.TELEMETRY_KEY, layers.TELEMETRY_ORDER)
    judged = {"detections": store("judged/detections", quarantine.judge_detections(p.staged_detections)),
              "telemetry": store("judged/telemetry", quarantine.judge_readings(readings))}
    good = {name: rows.filter("reason is null").drop("reason") for name, rows in judged.items()}
    tables = {"staged_detections": good["detections"], "staged_telemetry": layers.stage_telemetry(good["telemetry"])}
    tables["clean_detections"] = store("clean_detections", layers.clean_detections(tables["staged_detections"]))
    tables["clean_telemetry"] = store("clean_telemetry", layers.clean_telemetry(tables["staged_telemetry"]))
    fact_utc = layers.detection_fact_with_utc(tables["clean_detections"])
    gold = {"detection_fact": store("detection_fact", fact_utc.select(*layers.FACT_COLUMNS))}
    gold["daily_alerts"] = store("daily_alerts", new_species_alerts(gold["detection_fact"], as_of))
    gold["sensor_fact"] = store("sensor_fact", sensor_fact_build(fact_utc, tables["clean_telemetry"]))

    tables |= gold
    checks = reduce(DataFrame.unionByName, [table_checks(spark, name, rows, tables, as_of) for name, rows in tables.items()])
    failed = [r["check_name"] for r in checks.filter("failures > 0").collect() if not r["check_name"].startswith("fresh:")]
    if failed:
        raise FailedChecks(", ".join(sorted(failed)))
    for name in gold:
        publish_version(spark, f"{lake}/{name}", versions[name])

    def counted(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), "outcome", "row_count")

    outcome = F.coalesce("reason", F.lit("passed")).alias("outcome")
    report = [counted(name, rows.groupBy(outcome).agg(F.count(F.lit(1)).alias("row_count"))) for name, rows in judged.items()]
    report += [counted(name, rows.agg(F.count(F.lit(1)).alias("row_count")).withColumn("outcome", F.lit("published")))
               for name, rows in gold.items()]
    return reduce(DataFrame.unionByName, report)
