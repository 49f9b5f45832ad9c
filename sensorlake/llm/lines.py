"""Removing boilerplate lines: lines that many different sites share.

Copies within one site do not make a line boilerplate, so its spread over sites is counted, not
its frequency. HyperLogLog sketches, one per line and merged by the aggregation, estimate the
spread of every line. Where the estimate lies near the threshold the sites are counted exactly.
Everything runs as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.sizes import broadcast_if_small

MIN_SITES = 10
SKETCH_ERROR = 0.1
NEAR = 0.5  # estimates within this share of the threshold are checked; five times the sketch's error


def _keys(line: Column) -> list[Column]:
    """96 bits that stand for a line, so that even 10^12 lines hardly share a key."""
    return [F.xxhash64(line).alias("key"), F.hash(line).alias("key2")]


def boilerplate_lines(docs: DataFrame, *, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys (key, key2) of the lines that occur on at least `min_sites` sites.

    The site is the column `source`; rows without one count for no site. Lines without a word
    are never boilerplate. Lines are compared as they are, without the white space around them."""
    lines = docs.select("source", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    lines = lines.select("source", F.btrim("line", F.lit(" \t\r\x0b\x0c")).alias("line")).filter("line <> ''")
    spread = lines.groupBy(*_keys(F.col("line"))).agg(F.approx_count_distinct("source", SKETCH_ERROR).alias("sites"))
    spread = spread.filter(F.col("sites") >= min_sites * (1 - NEAR)).checkpoint()
    near = spread.filter(F.col("sites") <= min_sites * (1 + NEAR)).select(F.col("key").alias("k"), F.col("key2").alias("k2"))
    rows = lines.select("source", *_keys(F.col("line"))).join(
        broadcast_if_small(near, 64), (F.col("key") == F.col("k")) & (F.col("key2") == F.col("k2")), "left_semi"
    )
    exact = rows.distinct().groupBy("key", "key2").agg(F.count("source").alias("sites")).filter(F.col("sites") >= min_sites)
    return spread.filter(F.col("sites") > min_sites * (1 + NEAR)).unionAll(exact).select("key", "key2")


def remove_boilerplate(docs: DataFrame, *, min_sites: int = MIN_SITES) -> DataFrame:
    """Per document: doc_id, text (without its boilerplate lines), n_lines and n_removed.

    A null text stays null. Rows that are equal in doc_id and text give one result."""
    shared = boilerplate_lines(docs, min_sites=min_sites).checkpoint()
    texts = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    trimmed = F.btrim("line", F.lit(" \t\r\x0b\x0c"))
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.select("doc_id", "text_key", "at", *_keys(trimmed))
    shared = shared.select(F.col("key").alias("k"), F.col("key2").alias("k2"))
    hits = lines.join(broadcast_if_small(shared, 64), (F.col("key") == F.col("k")) & (F.col("key2") == F.col("k2")), "left_semi")
    hits = hits.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(
        F.collect_set("at").alias("removed")
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    rows = texts.join(hits, same, "left").withColumn("lines", F.split("text", "\n"))
    kept = F.filter("lines", lambda _, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return rows.select("doc_id", text.alias("text"), F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                       F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))
