"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import decontamination, extraction, language_model, line_chunks, mixing, sharding, simhash, token_files, toxicity, vectors
from ledgerwise.llm.common import shared_folder

#: Sources in code-point order weigh this much, in turn.
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mixed_sizes(table(spark, folder, "documents"), SOURCE_WEIGHTS)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, and its shard if there were one more."""
    placed = sharding.shard_slots(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"))


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The fold from 0 to ``folds`` - 1 that an id falls into, for good."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a bigram model of four fifths of them."""
    docs = table(spark, folder, "documents")
    scored = language_model.score_texts(docs, fold() != 1)
    return scored.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of a benchmark, and the items they are from."""
    found = decontamination.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ends = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("sign")), lambda s, x: F.struct((s["sum"] + s["sign"] * x).alias("sum"), (-s["sign"]).alias("sign")))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", ends["sum"].alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated")
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents outside the fold that is kept for testing."""
    return toxicity.train(docs, table(spark, folder, "labels").where(fold() != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document."""
    docs = table(spark, folder, "documents")
    score = toxicity.toxicity(toxicity_model(spark, docs, folder), F.col("text"))
    return docs.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding, and whether it stands for its group."""
    found = vectors.embedding_groups(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of several lines that an earlier one has."""
    return line_chunks.without_repeated_chunks(table(spark, folder, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", extraction.main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def tokenized_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Place and checksum of each document in files of token sequences, which are written first.

    ``vocabulary`` is a file of the tokenizers library, by default the one for lower-case words
    in ``TOKENIZER_DIR``.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as tokenizer:
        files = token_files.write_sequences(table(spark, folder, "documents"), f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}", tokenizer.read(), end_id=2)
    return token_files.read_documents(files)
