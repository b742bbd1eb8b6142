"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has a bit set where more than half of the text's shingle hashes have it.
Documents whose fingerprints differ in few bits are linked, and linked documents form a
group. Equal fingerprints are compared once. The others meet where two of ``max_bits + 2``
blocks of the fingerprint agree, which they do for every pair within ``max_bits``. Among
those that meet, distances to fixed reference fingerprints decide: if two fingerprints are
at most d bits apart, no reference is more than d bits further from one than from the other.
Pairs that pass this test for all references are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import cut_lineage, whole_row, words_of
from ledgerwise.llm.components import connected_components

#: Fingerprints that hold the distance table's reference points: 16 fixed random ones.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)

#: Fingerprints that are compared with each other in one piece; larger meetings are split.
BLOCK_ROWS = 4096


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles; 0 without words, the whole sequence if it is short."""
    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    pairs = list(zip(starts, ends[shingle_words - 1 :])) or [(0, len(joined))]
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(pairs), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in pairs[at : at + (1 << 16)]], "<u8")
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(pairs), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, print`` (the 64 bits as a signed long) for every row."""
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def _meeting_keys(max_bits: int) -> F.Column:
    """A key for each pair of blocks: the pair's number and the bits of both blocks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    both = [signed(x | y) for x, y in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(n).alias("n"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits")) for n, mask in enumerate(both)])


def _near_pairs(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of one group (groups lie together) within ``max_bits``."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, right, at, lag = [], [], np.arange(len(prints)), 0
    while True:
        lag += 1
        at = at[at + lag < len(prints)]
        at = at[groups[at] == groups[at + lag]]
        if not len(at):
            return np.concatenate([*left, at]).astype(int), np.concatenate([*right, at]).astype(int)
        near = at[np.abs(table[at] - table[at + lag]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + lag]) <= max_bits]
        left.append(near)
        right.append(near + lag)


def near_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between different fingerprints of column ``print`` within ``max_bits``."""
    keyed = prints.select("print").distinct().select("print", F.explode(_meeting_keys(max_bits)).alias("key"))
    meetings = keyed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    # a meeting of several blocks becomes a piece for each two of them, which sees both
    pieces = keyed.join(meetings, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = pieces.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("piece"), "print")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack([kept, np.stack([batch["piece"].to_numpy(), batch["print"].to_numpy()])])
            whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0  # the last piece may go on
            yield links(rows[:, :whole])
            kept = rows[:, whole:]
        yield links(kept)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = _near_pairs(rows[1].astype(np.int64).view(np.uint64), rows[0], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(rows[1][a]), pa.array(rows[1][b])], ["a", "b"])

    return placed.repartition("piece").sortWithinPartitions("piece").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own included. Texts
    without words, null ones too, have fingerprint zero and are linked like any other. Rows
    with a null id take part, but a null id never names a group unless all its ids are null.
    """
    printed = cut_lineage(fingerprints(docs, shingle_words, doc_id, text))
    # ids take the place of fingerprints in the groups, so that the smallest id names one
    first = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_prints(printed, max_bits))
    member = first.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "component").select("print", "component_id")
    return printed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group: that of the smallest id, null ids last, and the first of those that share it."""
    rows = docs.select(F.monotonically_increasing_id().alias("number"), whole_row(docs))
    place = F.struct(F.col("row")[doc_id].isNull().alias("unnamed"), F.col("row")[doc_id].alias("id"), "number")
    groups = near_duplicate_groups(rows.select(place.alias("place"), F.col("row")[text].alias("text")), shingle_words, max_bits, "place", "text")
    kept = groups.select(F.col("component_id")["number"].alias("number")).distinct()
    return rows.join(kept, "number", "left_semi").select("row.*")
