"""From raw documents to a sharded training mix, one stored table per stage.

`STAGES` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and works on everything its
predecessor kept; `run` writes each stage's result as Parquet before the next one reads it, so that a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.llm import contamination, mixing, near_duplicates, quality, sharding
from vitrina.llm.common import stored
from vitrina.llm.queries import SHARDS
from vitrina.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return near_duplicates.first_documents(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return contamination.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take and repeat documents so that the sources keep to their target weights."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.place(docs, "doc_id", SHARDS)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
