"""Hard negatives: for an anchor and each of its nearest rows of the same label, rows of other
labels that score nearly as high.

Anchors and rows meet in blocks. A block holds its rows dimension by dimension, and each anchor
reads the dimensions in which it is largest first. What the others can still add lies between
bounds that the block's smallest and largest values give, so rows whose score can no longer
matter are struck out on the way, and only the last ones are scored in full.

Scores are inner products of whole numbers, so they are exact and ties are real ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import cut_lineage

#: Rows and anchors that meet in one task. Each row is sent once for every block of anchors and the other way round.
BLOCK_ROWS = 16384
BLOCK_ANCHORS = 32768
#: Dimensions read before rows are struck out again.
STEP = 8


class Block:
    """Vectors of whole numbers, one row of ``columns`` for each dimension, sorted by id."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        vectors = matrix(rows)
        exact = float(np.abs(vectors).max(initial=0)) ** 2 * max(1, vectors.shape[1]) < 1 << 50
        self.columns = np.ascontiguousarray(vectors.T, np.float64 if exact else np.int64)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, matters: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that still matter in the end, and their scores.

        ``matters`` gets the lowest and highest score that each row can reach.
        """
        anchor = anchor.astype(self.columns.dtype)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.most], axis=0)[:, order]
        scores = np.zeros(len(rows), self.columns.dtype)
        for start in range(0, len(order), STEP):
            read = order[start : start + STEP]
            columns = self.columns[read]
            scores = scores + anchor[read] @ (columns if len(rows) == len(self.ids) else columns[:, rows])
            low, high = ends[:, start + STEP :].sum(axis=1)
            kept = matters(scores + low, scores + high)
            rows, scores = rows[kept], scores[kept]
        return rows, scores.astype(np.int64)


def matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def whole_vectors(rows: DataFrame, scale: int, vec_id: str, vector: str, label: str) -> DataFrame:
    """``vec_id, label, vector`` with every component x as floor(scale * x); rows that can't take part are left out.

    Of rows that share an id, the one with the smallest label and vector counts.
    """
    usable = rows.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return usable.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("vec_id", "row.*")


def _best(found: DataFrame, group: tuple[str, ...], score: str, other: str, most: int) -> DataFrame:
    """The ``most`` rows of highest score in each group, ranked from 1; the smaller id comes first among equals."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), other))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``vec_id`` that says which rows are anchors. An anchor's
    positives are its best other rows of the same label, and the negatives of each are the best
    rows of other labels that score at most as high, but at least ``least_percent`` of it.
    Rows with a null id or label, a null vector or components that are null or not finite take
    no part; missing components at a vector's end count as 0. Scores must stay below 2 ** 56.
    """
    held = cut_lineage(whole_vectors(rows, scale, vec_id, vector, label))
    count, asked, size = held.agg(F.count("*"), F.count_if(anchors), F.max(F.size("vector"))).first()
    blocks, sections = max(1, math.ceil(count / BLOCK_ROWS)), max(1, math.ceil(asked / BLOCK_ANCHORS))
    filled = held.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size or 0) - F.size("vector"))))
    place = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    pieces = filled.select("*", place(blocks).alias("block"), every(sections).alias("section")).groupBy("block", "section")
    sent = filled.where(anchors).select("*", place(sections).alias("section"), every(blocks).alias("block"))
    sent = sent.toDF(*sent.columns)  # columns of their own, as rows meet rows of the same table

    def nearest(asking: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and offered.num_rows:
            block = Block(offered)
            for anchor_id, name, anchor in zip(asking["vec_id"].to_numpy(), asking["label"].to_numpy(), matrix(asking)):
                alike = np.flatnonzero((block.labels == name) & (block.ids != anchor_id))
                at, scores = block.scan(anchor, alike, lambda low, high: high >= np.partition(low, -positives)[-positives] if len(low) > positives else np.ones(len(low), bool))
                first = np.lexsort((at, -scores))[:positives]
                found += zip([anchor_id] * len(first), block.ids[at[first]], scores[first])
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 3, (*[asking["vec_id"].type] * 2, pa.int64()))], ["anchor_id", "positive_id", "positive_score"])

    def between(asking: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and offered.num_rows:
            block = Block(offered)
            for anchor_id, name, anchor, wanted in zip(asking["vec_id"].to_numpy(), asking["label"].to_numpy(), matrix(asking), asking["scores"].to_pylist()):
                floor, top = min(wanted) * least_percent, max(wanted)
                at, scores = block.scan(anchor, np.flatnonzero(block.labels != name), lambda low, high: (high * 100 >= floor) & (low <= top))
                order = np.lexsort((at, -scores))
                at, scores = at[order], scores[order]
                for score in set(wanted):
                    start = np.searchsorted(-scores, -score)
                    first = slice(start, min(start + negatives, np.searchsorted(-scores * 100, -score * least_percent, "right")))
                    found += zip([anchor_id] * len(at[first]), [score] * len(at[first]), block.ids[at[first]], scores[first])
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, (asking["vec_id"].type, pa.int64(), asking["vec_id"].type, pa.int64()))], ["anchor_id", "positive_score", "negative_id", "negative_score"])

    kind = held.schema["vec_id"].dataType.simpleString()
    near = sent.groupBy("block", "section").cogroup(pieces).applyInArrow(nearest, f"anchor_id {kind}, positive_id {kind}, positive_score long")
    near = cut_lineage(_best(near, ("anchor_id",), "positive_score", "positive_id", positives).drop("rank"))
    wanted = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores")).withColumnRenamed("anchor_id", "vec_id")
    others = sent.join(wanted, "vec_id").groupBy("block", "section").cogroup(pieces).applyInArrow(between, f"anchor_id {kind}, positive_score long, negative_id {kind}, negative_score long")
    best = _best(others, ("anchor_id", "positive_score"), "negative_score", "negative_id", negatives)
    return near.join(best, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
