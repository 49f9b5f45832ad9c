"""The corpus pipeline over whole tables and over empty ones."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from sensorlake.llm import decontaminate, quality, simhash
from sensorlake.llm.jobs import read_table


def test_each_stage_takes_effect(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert rows and rows[0].__fields__ == [*docs.columns, "shard"] and {r.shard for r in rows} == set(range(24))
    texts = {r.doc_id: r.text for r in docs.collect()}
    taken = Counter(r.doc_id for r in rows)
    assert all(r.text == texts[r.doc_id] for r in rows) and max(taken.values()) == 2

    good = quality.keep_good_documents(docs, read_table(spark, sf001, "labels"))
    assert set(taken) <= {r.doc_id for r in good.select("doc_id").collect()}
    found = simhash.near_duplicates(good).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert all(groups[i] == i for i in taken)
    leaks = decontaminate.find_contamination(docs, read_table(spark, sf001, "benchmark")).filter("contaminated").collect()
    assert leaks and not {r.doc_id for r in leaks} & set(taken)


def test_empty_tables_give_an_empty_corpus(spark, sf001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sf001, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
