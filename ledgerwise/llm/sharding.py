"""Put documents into shards by jump consistent hashing.

The shard follows from the document's id and the number of shards alone: no table of
assignments is kept, and when a shard is appended only the rows that it takes move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import cut_lineage, whole_row


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard from 0 to ``shards`` - 1 of each 64-bit key (Lamping and Veach, 2014)."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        leap = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        after = np.floor((shard[moving] + 1) * leap).astype(np.int64)
        inside = after < shards
        moving = moving[inside]
        shard[moving] = after[inside]
    return shard.astype(np.int32)


def shard_of(doc_id: Column, shards: int) -> Column:
    """Shard of an id of any type; null ids share one shard."""

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return place(F.xxhash64(doc_id))


def shard_slots(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` their checksum; a null text
    counts as empty. Slots number the documents of a shard from 0 without gaps: each input
    partition has its own range of slots, so that no task ever sorts a whole shard.
    ``grown_shard`` is the shard if there were one more. Repeated rows keep a slot each.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    placed = cut_lineage(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.spark_partition_id().alias("part"), shard_of(F.col(f"`{doc_id}`"), shards).alias("shard"), shard_of(F.col(f"`{doc_id}`"), shards + 1).alias("grown_shard"),
    ))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("nth", nth).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth")).cast("long").alias("slot"), "grown_shard"
    )


def with_shard(docs: DataFrame, shards: int, doc_id: str = "doc_id", into: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in column ``into``, which replaces one of that name."""
    rows = docs.select(whole_row(docs)).withColumn("place", shard_of(F.col("row")[doc_id], shards))
    return rows.select(*[F.col("row")[name].alias(name) for name in docs.columns if name != into], F.col("place").alias(into))


def write_shards(docs: DataFrame, path: str, shards: int, doc_id: str = "doc_id") -> None:
    """Write one folder ``shard=N`` per shard under ``path``."""
    with_shard(docs, shards, doc_id).write.partitionBy("shard").mode("overwrite").parquet(path)
