"""A toxicity classifier over subword embeddings.

A text's vector is the average of the embeddings of its subwords, the character n-grams of
its words with marked ends, and a softmax layer turns the vector into a score. Embeddings
and layer are trained together. A misspelt word shares most of its n-grams with the right
spelling, so it lands near it without having been seen.

Repeats of a subword count by their logarithm, so that a word said a thousand times doesn't
make up the whole text, and some neutral subwords are added to every text, so that a few
words alone don't decide. Training shrinks each embedding towards zero by a fixed amount a
step, which leaves only those that keep helping.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import whole_row, words_of

#: Subwords are hashed to so many numbers.
BITS = 18
#: Neutral subwords that every text has besides its own.
NEUTRAL = 300
#: Labelled texts of each class that the model learns from, at most.
MOST_OF_A_CLASS = 1000
#: Subwords that get an embedding: those whose use differs most between the classes.
VOCABULARY = 8000


def subwords(text: bytes | None) -> np.ndarray:
    """Numbers of the text's n-grams of 3 to 6 bytes; a gram may begin or end with a word's end."""
    signs = np.frombuffer(b" " + b" ".join(words_of(text)) + b" ", np.uint8).astype(np.uint32)
    gap, mixed, found = signs == 32, signs * np.uint32(0x01000193), []
    inside = np.ones(len(signs), bool)
    for n in range(2, 7):
        mixed = (mixed[:-1] ^ signs[n - 1 :]) * np.uint32(0x01000193)
        inside = inside[:-1] & ~gap[n - 2 : -1] if n > 2 else inside[:-1]
        if n > 2:
            spread = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            found.append((spread >> np.uint32(32 - BITS))[inside])
    return np.concatenate(found)


def bag(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The subwords that a text uses and the share of each in its vector."""
    used, times = np.unique(subwords(text), return_counts=True)
    parts = np.log1p(times)
    return used.astype(np.int32), (parts / (parts.sum() + NEUTRAL)).astype(np.float32)


@dataclass
class ToxicityModel:
    """``weights``: what each subword's embedding adds to the log-odds of a text made of it alone.

    ``informed`` is false if the labels lacked one of the classes; such a model rejects nothing."""

    weights: np.ndarray
    offset: float
    informed: bool = True

    def score(self, text: bytes | None) -> float:
        """Probability that a text is toxic; without words, what the offset says."""
        used, shares = bag(text)
        return float(1 / (1 + np.exp(-np.clip(self.weights[used] @ shares + self.offset, -500, 500))))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, size: int = 8, epochs: int = 100, rate: float = 0.3, shrink: float = 0.02) -> ToxicityModel:
    """Train embeddings of ``size`` numbers and the softmax layer together on labelled texts.

    Without both classes there is nothing to tell apart, and every text gets the share of
    toxic ones.
    """
    weights = np.zeros(1 << BITS)
    if toxic.all() or not toxic.any():
        return ToxicityModel(weights, float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))), informed=False)
    balance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    texts, square, lean = (np.zeros(1 << BITS) for _ in range(3))
    for (used, share), weight in zip(bags, np.where(toxic, balance, -balance)):
        texts[used] += 1
        square[used] += share * share
        lean[used] += weight * share
    usual = np.sqrt(square / np.maximum(texts, 1)).clip(1e-6)
    apart = np.where(texts < max(3, len(bags) // 400), 0, np.abs(lean) / usual)
    top = np.argsort(-apart, kind="stable")[:VOCABULARY]
    number = np.full(1 << BITS, -1, np.int32)
    number[top] = np.arange(len(top))
    kept = [number[used] >= 0 for used, _ in bags]
    row = np.repeat(np.arange(len(bags), dtype=np.int32), [k.sum() for k in kept])
    share = np.concatenate([b[1][k] for b, k in zip(bags, kept)])
    used, usual = np.concatenate([number[b[0][k]] for b, k in zip(bags, kept)]), usual[top]

    embeddings, push, offset, drift = np.zeros((len(top), size)), np.zeros((len(top), size)), 0.0, 0.0
    layer = np.random.default_rng(1).normal(size=size)  # toxic minus clean: all that a softmax of two classes uses
    layer /= np.linalg.norm(layer)
    for _ in range(epochs):
        odds = np.bincount(row, (embeddings @ layer)[used] * share, len(bags)) + offset
        error = balance * (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic)
        pull = np.bincount(used, error[row] * share, len(top))
        turn = pull @ embeddings
        push = 0.9 * push + np.outer(pull / usual**2, layer)
        embeddings -= rate * push
        length = np.linalg.norm(embeddings, axis=1) + 1e-12
        embeddings *= np.maximum(0, 1 - rate * shrink / usual / length)[:, None]
        layer -= rate * turn / (1 + np.linalg.norm(embeddings) ** 2)
        layer /= np.linalg.norm(layer)
        drift = 0.9 * drift + error.sum()
        offset -= 0.5 * drift
    weights[top] = embeddings @ layer
    return ToxicityModel(weights, float(offset))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit a model on labelled documents, at most ``MOST_OF_A_CLASS`` of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out). If there are more,
    those with the smallest hash of their id are taken. Executors turn the texts into bags of
    subwords, whose size is bounded, and only these reach the driver.
    """
    marked = labels.select(F.col(f"`{doc_id}`").alias("id"), (F.col(f"`{toxic}`") == 1).alias("toxic")).dropna()
    order = F.xxhash64("id", F.lit("toxicity"))
    chosen = None
    for kind in (True, False):
        some = marked.where(F.col("toxic") == F.lit(kind)).orderBy(order, "id").limit(MOST_OF_A_CLASS)
        chosen = some if chosen is None else chosen.union(some)
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text")).join(F.broadcast(chosen), "id")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [bag(t) for t in batch["text"].to_pylist()]
            columns = [batch["id"], batch["toxic"], pa.array([x.tobytes() for x, _ in made], pa.binary()), pa.array([x.tobytes() for _, x in made], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "toxic", "used", "shares"])

    found = rows.select("id", "text", "toxic").mapInArrow(bags, f"id {rows.schema['id'].dataType.simpleString()}, toxic boolean, used binary, shares binary")
    got = found.toPandas().sort_values(["id", "used"], kind="stable")
    pairs = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b in zip(got["used"], got["shares"])]
    return fit(pairs, got["toxic"].to_numpy(bool))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of each text, whole texts, null as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(t) for t in batch], dtype="float64")

    return score(text.cast("binary"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", most: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``most`` or more.

    All rows stay if the model has not seen both toxic and clean texts.
    """
    if not model.informed:
        return docs
    rows = docs.select(whole_row(docs)).withColumn("score", toxicity(model, F.col("row")[text]))
    return rows.where(F.col("score") < most).select("row.*")
