"""Corpus preparation from raw documents to training shards.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it
kept; :func:`run` applies them in turn to ``documents.parquet``, writing what each
keeps to the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from terrastat.llm.contamination import without_passages
from terrastat.llm.mixture import mixed
from terrastat.llm.neardup import without_near_duplicates
from terrastat.llm.quality import learned, with_quality
from terrastat.llm.shards import sharded
from terrastat.llm.tables import free_name
from terrastat.session import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from ``labels.parquet``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    verdict = free_name(docs, "quality")
    judged = with_quality(docs, *learned(docs, labels), result=verdict)
    return judged.where(judged[verdict]["kept"]).drop(verdict)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80 % alike."""
    return without_near_duplicates(docs, words=5, percent=80)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark.parquet``."""
    return without_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources by weights 1, 2 and 3 takes them."""
    return mixed(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard, of eight, and their slot in it."""
    return sharded(docs, 8, ["doc_id", "source"])


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixture", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, in turn, on the documents of a folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
