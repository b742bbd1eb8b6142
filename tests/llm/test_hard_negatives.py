"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import hard_negatives as mining


def plain(rows, every, positives, negatives, percent, scale):
    usable = {i: (label, [math.floor(scale * x) for x in v]) for i, v, label, *_ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, name == label) for i, (name, v) in usable.items() if i != anchor)
        for less, near, _ in [r for r in ranked if r[2]][:positives]:
            fitting = [(-s, i) for s, i, same in ranked if not same and percent * -less <= 100 * -s <= 100 * -less][:negatives]
            found |= {(anchor, near, n, i, -less, s) for n, (s, i) in enumerate(fitting, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(20)] for _ in range(3)]
    made = [(n, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([0, 0, 0, 1, 2, None])) for n in range(400)]
    made += [(n + 400, made[n][1], rng.choice([0, 1])) for n in range(60)]  # copies, so that scores tie
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [float("inf")] * 20, [None] * 20, [1.0], [-5.0] * 20]
    return [(*row, "r", 1) for row in made + [(500 + n, v, 0) for n, v in enumerate(odd)] + [(None, [1.0] * 20, 0)]]


@pytest.mark.parametrize("blocks, scale", [((64, 3), 256), ((1 << 14, 1 << 15), 1 << 22)])
def test_negatives_match_all_pairs(spark, rows, monkeypatch, blocks, scale):
    monkeypatch.setattr(mining, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", blocks[1])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, block string, section int").repartition(4)
    found = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 20 == 0, scale=scale).collect()]
    expected = plain(rows, 20, 5, 5, 80, scale)
    assert len(expected) > 100 and len(found) == len(expected) and set(found) == expected


def test_text_labels_repeated_ids_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0], "a"), (1, [1.0], "a"), (2, [1.0], "a"), (3, [0.9], "b"), (4, [0.1], "b")], "vec_id int, embedding array<float>, label string")
    assert [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3, 65536, 230 * 256)]
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0
