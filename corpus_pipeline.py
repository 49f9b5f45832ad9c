"""From raw documents to training shards.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. `run` applies them in turn;
every result but the last is written to the shared folder and read again, so that a lost
executor costs at most one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import decontaminate, mixing, quality, sharding, simhash
from sensorlake.llm.jobs import read_table
from sensorlake.session import configure, new_run_dir
from sensorlake.sources.writers import write_and_read


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not resemble trusted text."""
    return quality.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    configure(spark)
    return simhash.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources have their target weights."""
    configure(spark)
    return mixing.mix_sources(docs)


def sharding_by_key(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard; copies of a document share one."""
    configure(spark)
    return sharding.assign_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("sharding", sharding_by_key),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded training corpus: the columns of documents and the shard of each row."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    *earlier, (_, last) = STAGES
    for number, (_, stage) in enumerate(earlier):
        docs = write_and_read(stage(spark, docs, data_dir), f"{folder}/{number}")
    return last(spark, docs, data_dir)
