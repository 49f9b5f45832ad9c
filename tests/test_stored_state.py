"""Stored tables survive a stop at any point, and checks hold whatever the session's settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.text import title_case_name
from sensorlake.functions.time import iso_to_utc
from sensorlake.jobs.bronze import sync_snapshot
from sensorlake.operators.joins import band_join
from sensorlake.operators.parity import differing_dates, differing_rows
from sensorlake.operators.sync import snapshot_merge_into
from sensorlake.operators.sync import dedup_by_key, snapshot_diff
from sensorlake.plans.quality_suite import session_check
from sensorlake.session import configure
from sensorlake.sources import partitioned
from sensorlake.sources.bucketed import read_version
from sensorlake.sources.keyed import KeyedTable
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.tables import scan_table
from sensorlake.sources.writers import current_version, replace_table


def test_partitioned_table_goes_on_after_a_stop_before_the_manifest(spark, tmp_path, monkeypatch):
    def table():
        return PartitionedTable(spark, str(tmp_path / "t"), "k long, day string", F.col("day"))

    rows = lambda *r: spark.createDataFrame(list(r), "k long, day string")
    table().overwrite(rows((1, "a"), (2, "b")))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(partitioned, "write_text_file", stop)
        table().upsert(rows((3, "b")), ["k"])
    assert sorted(r.k for r in table().read().collect()) == [1, 2]
    table().upsert(rows((3, "b")), ["k"])
    assert sorted(r.k for r in table().read().collect()) == [1, 2, 3]


def test_newest_value_ignores_rows_without_one(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), "k long, day string", F.col("day"))
    table.overwrite(spark.createDataFrame([(1, "2026-09-01"), (2, None)], "k long, day string"))
    assert table.newest_value() == "2026-09-01"


def test_replaced_table_is_read_in_its_published_version(spark, tmp_path):
    for n in (3, 5):
        replace_table(spark.range(n), str(tmp_path / "t"))
    assert scan_table(spark, str(tmp_path / "t")).count() == 5


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text", ["2026-09-01", "2026-09-01T10:00:00", "2026-13-01T10:00:00+00:00", "soon"])
def test_times_without_an_offset_fail(spark, ansi, text):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not an ISO-8601 time"):
            spark.createDataFrame([(text,)], "t string").select(iso_to_utc("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_session_check_sees_the_zone_that_the_caller_set(spark):
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        configure(spark)
        assert spark.sql("select string(timestamp_seconds(0))").first()[0] == "1970-01-01 00:00:00"
        assert session_check(configure(spark)).first()["failures"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert session_check(spark).first()["failures"] == session_check(configure(spark)).first()["failures"] == 0


def test_band_join_with_zero_tolerance_finds_equal_times(spark):
    times = spark.sql("select timestamp_ntz'2026-09-01 10:00:00' as t union all select timestamp_ntz'2026-09-01 10:00:01'")
    found = band_join(times, times.withColumnRenamed("t", "u"), "t", "u", tolerance_minutes=0)
    assert all(r.t == r.match_u for r in found.collect()) and found.count() == 2


def test_fallback_names(spark):
    cases = {"Engine_Engine": "Engine Engine", "PARUS MAJOR": "Parus Major", "corvus corax": "Corvus Corax", "a": "A"}
    found = spark.createDataFrame([(k,) for k in cases], "n string").select("n", title_case_name("n").alias("c")).collect()
    assert {r.n: r.c for r in found} == cases


def test_upsert_reads_only_the_dates_of_its_ids(spark, tmp_path):
    schema = "id long, day string, note string"

    def table():
        return KeyedTable(spark, str(tmp_path / "t"), schema, F.col("day"), "id", keys_in_block=100)

    days = [f"2026-09-{d:02d}" for d in range(1, 31)]
    PartitionedTable(spark, str(tmp_path / "t"), schema, F.col("day")).overwrite(  # stored without a lookup
        spark.createDataFrame([(100 * d + i, day, "old") for d, day in enumerate(days) for i in range(5)], schema))
    wanted = spark.createDataFrame([(302,), (1104,), (9999,)], "id long")
    read = lambda t, ids: sorted({f.split("_part=")[1].split("/")[0] for f in t.rows_near(ids).inputFiles()})
    assert read(table(), wanted) == [days[3], days[11]]
    moved = spark.createDataFrame([(302, days[20], "new"), (9999, days[0], "new")], schema)
    table().upsert(moved, ["id"])
    rows = {r.id: (r.day, r.note) for r in table().read().collect()}
    assert len(rows) == 151 and rows[302] == (days[20], "new") and rows[9999] == (days[0], "new")
    assert sorted(table().parts_holding(wanted, ["id"])) == [days[0], days[11], days[20]]
    table().upsert(moved.limit(0), ["id"], removed=wanted)
    assert table().read().count() == 148


def test_only_dates_that_differ_are_compared(spark, tmp_path):
    schema = "a double, b double, day string"

    def table(name, rows):
        t = PartitionedTable(spark, str(tmp_path / name), schema, F.col("day"))
        t.overwrite(spark.createDataFrame(rows, schema).repartition(3))
        return t

    rows = [(float(i % 7), None if i % 3 else 1.0, f"d{i % 5}") for i in range(100)]
    x = table("x", rows + [(None, 5.0, "d1"), (2.0, 2.0, "d2"), (2.0, 2.0, "d2")])
    y = table("y", rows[::-1] + [(5.0, None, "d1"), (2.0, 2.0, "d2"), (9.0, 9.0, "new")])
    assert differing_dates(x, y) == ["d1", "d2", "new"] and differing_dates(x, x) == []
    found = sorted(map(str, map(tuple, differing_rows(x, y, "x", "y").collect())))
    assert found == ["('x', 2.0, 2.0, 'd2')", "('x', None, 5.0, 'd1')", "('y', 5.0, None, 'd1')", "('y', 9.0, 9.0, 'new')"]


def test_two_tables_are_compared_in_one_grouping(spark, tmp_path):
    x, y = (PartitionedTable(spark, str(tmp_path / n), "a long, day string", F.col("day")) for n in "xy")
    x.overwrite(spark.createDataFrame([(1, "d"), (1, "d"), (2, "d")], x.schema))
    y.overwrite(spark.createDataFrame([(1, "d"), (3, "d")], y.schema))
    found = differing_rows(x, y, "x", "y")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, found.collect())) == [("x", 1, "d"), ("x", 2, "d"), ("y", 3, "d")]
    assert sorted(map(tuple, differing_rows(x.read(), y, "x", "y").collect())) == sorted(map(tuple, found.collect()))


def test_merge_reads_the_snapshot_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(i, f"d{i % 3}") for i in range(60)]
    snapshot = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "id long, day string")
    table = PartitionedTable(spark, str(tmp_path / "t"), "id long, day string", F.col("day"))
    assert snapshot_merge_into(snapshot, table, ["id"])["inserted"] == 60
    assert read.value == 60 and sorted(map(tuple, table.read().collect())) == rows


def test_merge_does_not_shuffle_the_stored_table(spark, tmp_path):
    """The one exchange below the join is the snapshot's; the name in the catalog is gone."""
    schema = "id long, note string"
    rows = lambda ids, note: spark.createDataFrame([(i, note) for i in ids], schema)
    table = str(tmp_path / "it's a table")
    _, stats = sync_snapshot(spark, rows(range(200), "old"), rows([], ""), ["id"], table)
    assert stats["inserted"] == 200
    version = current_version(spark, table)
    assert scan_table(spark, table).count() == 200
    assert len(scan_table(spark, table).inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = read_version(spark, version, rows([], "").schema)
    snapshot = rows(range(190), "old").union(rows(range(300, 310), "new")).union(rows([5], "old"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = snapshot_diff(dedup_by_key(snapshot, ["id"]), stored, ["id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]
    state, stats = sync_snapshot(spark, snapshot, stored, ["id"], table)
    assert (stats["inserted"], stats["updated"], stats["deleted"]) == (10, 0, 10)
    assert sorted(r.id for r in state.collect()) == [*range(190), *range(300, 310)]
    again, stats = sync_snapshot(spark, snapshot, state, ["id"], table)
    assert again is state and len(list((tmp_path / "it's a table").glob("v-*"))) == 2
