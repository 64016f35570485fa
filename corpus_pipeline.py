"""Clean, deduplicate, decontaminate, mix and shard a corpus of documents.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. `run` writes
every stage's result as Parquet to the shared checkpoint folder and reads it
again for the next one, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.llm import byte_shards, decontamination, near_duplicates, source_mixing, toxicity
from clickscope.session import scratch_path
from clickscope.sources.tables import load_table

SHARDS = 40


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic after learning from all labels."""
    return toxicity.without_toxic(docs, load_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word shingles."""
    return near_duplicates.one_of_each(docs, k=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.decontaminated(docs, load_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that sources reach their target weights."""
    return source_mixing.mixed(docs, source_mixing.WEIGHTS)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every row its shard of nearly equal bytes."""
    return byte_shards.with_shards(docs, SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("source_mixing", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
