"""From raw documents to shards of training text.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other tables, and returns
the documents it keeps. Its result is written and read again before the next one starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from ledgerwise.llm.common import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, docs, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return decontamination.without_benchmark(docs, queries.table(spark, folder, "benchmark"), length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the sources to their target weights; some documents appear twice, some not at all."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.with_shard(docs, queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = queries.table(spark, folder, "documents")
    place = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
