"""Searching a stored table through its index finds what a plain filter finds, in fewer files."""

from __future__ import annotations

from sensorlake.functions.text import contains_in_any
from sensorlake.jobs import dashboard
from sensorlake.sources.searchable import SearchableTable

COLUMNS = ["name", "note"]


def test_search_reads_only_files_that_can_match(spark, tmp_path):
    names = ["Robin", "Wren", "House Wren", "Élan", "ÉLANION", "wre", "n", "", None, "İbis", "a%b_c", "Σπίνος"]
    rows = spark.createDataFrame([(i, names[i % len(names)], None if i % 5 else f"day {i % 3}") for i in range(240)],
                                 "id long, name string, note string")
    table = SearchableTable(spark, str(tmp_path / "a log"), COLUMNS)
    assert not table.exists()
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge_small)
    spark.conf.set(merge_small, "false")
    try:
        table.store(rows, near="name", order="id")
    finally:
        spark.conf.set(merge_small, before)
    assert table.exists() and len(table.read().inputFiles()) > 3
    for term in ["wren", "WREN", "e w", "élan", "Y 2", "n", "", "zebra", "%b_", "σπί", "İbis", "robin wren"]:
        found = table.search(term)
        assert found.columns == rows.columns
        assert sorted(r.id for r in found.collect()) == sorted(r.id for r in rows.filter(contains_in_any(COLUMNS, term)).collect()), term
    assert len(table.search("robin").inputFiles()) == 1
    assert table.search("zebra").inputFiles() == []


def test_stored_log_answers_later_searches(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    for term in ("warbler", "High", "12:0"):
        found = dashboard.visitor_log_indexed_search(spark, sf0001, term, log_dir=log)
        plain = dashboard.visitor_log_search(spark, sf0001, term)
        assert found.columns == plain.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
