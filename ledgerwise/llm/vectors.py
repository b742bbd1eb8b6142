"""Near-duplicate embeddings by product quantisation.

A coarse quantiser deals the vectors to inverted lists, and the rest of each vector, cut into
subspaces, is kept as a few codes. A vector is compared with its own list and with those whose
border runs close by. In a list, distances come from lookup tables: one per vector, with its
distance to every code. The codes' own error is known, so a pair that the tables rule out can't
be similar; what they let through is decided by the exact cosine.

The quantiser is fitted on a bounded sample; every vector is encoded. Equal vectors are
compared once. A large list is split into blocks, and each two blocks are compared by a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import cut_lineage
from ledgerwise.llm.components import connected_components

#: Vectors that the quantiser is fitted on, at most.
SAMPLE = 20_000
#: Subspaces and codes in each.
PARTS, CODES = 8, 64
#: Vectors of a list that are compared with each other in one piece.
BLOCK = 1024


def reach(least: float) -> float:
    """How far apart unit vectors with a cosine of ``least`` or more can be."""
    return float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def _kmeans(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(3)
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], 1)
        sizes = np.bincount(own, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    """Centres of the lists, and codes of what remains by subspace (``PARTS, CODES, width``)."""

    centres: np.ndarray
    codes: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, lists: int) -> Quantiser:
        centres = _kmeans(points, lists)
        rest = (points - centres[_nearest(points, centres)]).reshape(len(points), PARTS, -1)
        codes = np.zeros((PARTS, CODES, rest.shape[2]))
        for part in range(PARTS):
            found = _kmeans(rest[:, part], CODES)
            codes[part, : len(found)] = found
        return cls(centres, codes)

    def encode(self, points: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each vector and the distance between it and what the codes stand for."""
        rest = (points - self.centres[own]).reshape(len(points), PARTS, -1)
        codes = np.stack([_nearest(rest[:, part], self.codes[part]) for part in range(PARTS)], 1)
        return codes, np.sqrt(((rest - self.codes[np.arange(PARTS), codes]) ** 2).sum((1, 2)))

    def visits(self, points: np.ndarray, own: np.ndarray, border: float) -> tuple[np.ndarray, np.ndarray]:
        """Vectors and the lists before their own whose border is no further away than ``border``.

        A vector on the other side of a border is at least as far away as the border, so two
        vectors within ``border`` of each other always meet.
        """
        squares = (self.centres**2).sum(1) - 2 * points @ self.centres.T
        apart = np.sqrt(((self.centres[:, None] - self.centres[None]) ** 2).sum(2))
        beyond = squares - squares[np.arange(len(points)), own][:, None]
        near = (beyond <= 2 * border * apart[own]) & (np.arange(len(self.centres)) < own[:, None])
        return np.nonzero(near)


def _padded(vectors: np.ndarray, width: int) -> np.ndarray:
    """Unit vectors in double precision, filled with zeros to ``width``."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.pad(units, ((0, 0), (0, width - vectors.shape[1])))


def _stacked(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(x, np.float64) / np.abs(x).max() for x in column.to_numpy(zero_copy_only=False)]


def similar_pairs(points: np.ndarray, codes: np.ndarray, error: np.ndarray, rest: np.ndarray, home: np.ndarray, side: np.ndarray, book: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a piece with a cosine of ``least`` or more; at least one of each is at home in the list.

    With two blocks (``side`` 0 and 1) only pairs across them count.
    """
    radius, left, right = reach(least), [], []
    target = np.flatnonzero(home)
    for start in range(0, len(points), 256):
        ask = np.arange(start, min(start + 256, len(points)))
        tables = ((rest[ask].reshape(len(ask), PARTS, 1, -1) - book) ** 2).sum(3)
        distance = sum(tables[:, part][:, codes[target, part]] for part in range(PARTS))
        maybe = distance <= (radius + error[target]) ** 2
        # two at home meet twice: count them once
        maybe &= ~home[ask][:, None] | (ask[:, None] < target)
        if side.any() and not side.all():
            maybe &= side[ask][:, None] != side[target]
        a, b = np.nonzero(maybe)
        a, b = ask[a], target[b]
        true = np.einsum("ij,ij->i", points[a], points[b]) >= least
        left.append(a[true])
        right.append(b[true])
    return np.concatenate(left), np.concatenate(right)


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first member of each one's group under the links ``a, b``."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def embedding_groups(vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Per row: ``vec_id, n_links, component_id``.

    Vectors of one label and length are linked if their cosine is ``least`` or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id that links lead to.
    Rows with a null label, and vectors that are null, empty, zero or hold null or non-finite
    numbers, link with nothing. Ids are expected to be unique: rows that share one count as one.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{embedding}`").cast("array<double>").alias("v"), F.col(f"`{label}`").alias("label"))
    sound = F.coalesce(F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    usable = rows.where(sound)
    single = cut_lineage(usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")))
    total, width = single.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not total:
        return alone
    width = -(-width // PARTS) * PARTS
    sample = single.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toPandas()["v"]
    points = np.concatenate([_padded(x[None], width) for x in (np.asarray(v) / np.abs(v).max() for v in sample)])
    quantiser = vectors.sparkSession.sparkContext.broadcast(Quantiser.fit(points, int(min(1024, max(1, total**0.5 / 4)))))

    kind = single.schema["id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = quantiser.value
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                points = np.concatenate([_padded(x[None], width) for x in _stacked(part["v"])])
                own = _nearest(points, q.centres)
                who, where = q.visits(points, own, reach(least))
                who, where = np.concatenate([np.arange(len(points)), who]), np.concatenate([own, where])
                taken = part.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([taken["id"], taken["copies"], taken["key"], pa.array(where.astype(np.int32)), pa.array(own[who] == where), pa.array([points[n].tobytes() for n in who], pa.binary())], ["id", "copies", "key", "list", "home", "point"])

    keyed = single.select("id", "copies", F.xxhash64("label", F.size("v")).alias("key"), "v")
    dealt = cut_lineage(keyed.mapInArrow(deal, f"id {kind}, copies long, key long, list int, home boolean, point binary"))
    blocks = dealt.groupBy("key", "list").count().where("count > 1").select("key", "list", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pieces = dealt.join(blocks, ["key", "list"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pieces = pieces.select("key", "list", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), (F.col("own") > F.col("other")).alias("side"), "id", "copies", "home", "point")

    def compare(piece: pa.Table) -> pa.Table:
        q, number = quantiser.value, piece["list"][0].as_py()
        points = np.frombuffer(b"".join(piece["point"].to_pylist()), np.float64).reshape(piece.num_rows, -1)
        home, copies = piece["home"].to_numpy(), piece["copies"].to_numpy()
        codes, error = q.encode(points, np.full(len(points), number))
        a, b = similar_pairs(points, codes, error, points - q.centres[number], home, piece["side"].to_numpy(), q.codes[:, :, :], least)
        links = np.bincount(a, copies[b], len(points)) + np.bincount(b, copies[a], len(points))
        linked = np.flatnonzero(links)
        ids = piece["id"].combine_chunks()
        return pa.table({"id": ids.take(pa.array(linked)), "near": ids.take(pa.array(_roots(len(points), a, b)[linked])), "links": pa.array(links[linked].astype(np.int64))})

    found = cut_lineage(pieces.groupBy("key", "list", "a", "b").applyInArrow(compare, f"id {kind}, near {kind}, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "near")).withColumnRenamed("node", "id")
    known = single.join(links, "id", "left").join(groups, "id", "left").select("label", "v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return usable.join(known, ["label", "v"]).select("vec_id", "n_links", "component_id").union(alone.join(rows.where(~sound).select("vec_id"), "vec_id", "left_semi"))
