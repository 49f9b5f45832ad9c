"""Jobs over the text tables of a data folder: each takes (spark, data_dir) and applies one
operator, with its production parameters, to the whole table."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import decontaminate, languages, lines, mixing, quality, sharding, simhash, substrings, tokens, urls, vectors, warc
from sensorlake.llm.sizes import broadcast_if_small
from sensorlake.session import configure, new_run_dir
from sensorlake.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by SimHash."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    plan = mixing.mixing_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how much of each they hold."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    found = decontaminate.find_contamination(docs, items)
    ids = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        ids.alias("items_sha256"), "contaminated")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the keep-or-drop verdict of each document."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    table, least = quality.fit_likeness(docs, labels)
    return quality.score_documents(docs.select("doc_id", "text"), table, min_likeness=least).select("doc_id", "judged.*")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, now and with one shard more."""
    found = sharding.shard_index(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC files and list the records that read back, by the payloads found there."""
    pages = read_table(spark, data_dir, "pages")
    folder = new_run_dir(spark, "warc")
    warc.archive_pages(pages, folder)
    return warc.read_pages(spark, folder).drop("payload", "url")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the host rules and the URL vocabulary let in."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and index what reads back.

    The folder of tokenizers is named by the environment variable TOKENIZER_DIR."""
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "tokens")
    tokens.write_tokens(docs, folder, definition)
    return tokens.token_index(spark, folder)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    found = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that many sources share."""
    return lines.remove_boilerplate(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document; a fifth of the documents, by id, teaches the model nothing."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = languages.identify_languages(docs, languages.fit_languages(docs.filter(~held_out)))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce(main["lang"], F.lit("und")).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector as a short code, with what the codes lose, per vector and per label."""
    coded, books = vectors.compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = coded.checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    found = coded.join(broadcast_if_small(labels, 100), F.col("label").eqNullSafe(F.col("of")))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
                        F.lit(digest).alias("codebooks_sha256"), "label")
