"""Prepare a folder's documents for training: five stages, each over all that the one before kept.

Poor texts go, one document of each group of near duplicates stays, documents that hold benchmark
items go, the sources are mixed to their target weights, and the result is dealt to shuffled
shards. Each stage is written as Parquet before the next one reads it, so a lost executor costs
no more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matchday.llm import decontaminate, jobs, mixing, quality, shards, simhash
from matchday.session import shared_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network accepts."""
    return quality.keep_good(docs.select(*COLUMNS), jobs.quality_network(spark, root))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of linked fingerprints."""
    return simhash.first_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return shards.shuffled_shards(docs, 8)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; the result is read from the last one's files."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root.rstrip("/")).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
