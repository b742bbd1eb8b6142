"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ledgerwise.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1 :] == b[at + (len(a) == len(b)) :] if len(a) >= len(b) else a[at:] == b[at + 1 :]


def plain_variants(words: list[str], least_length: int, least_count: int, times: int) -> set[tuple]:
    count = {w: n for w, n in Counter(w for w in words if w and len(w) >= least_length).items() if n >= least_count}
    near = {w: [x for x in count if one_edit_apart(w, x)] for w in count}
    form = {w: min(near[w], key=lambda x: (-count[x], x), default=None) for w in count}
    form = {w: f if f and count[f] >= times * count[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}


@pytest.fixture(scope="module")
def words():
    rng, letters = random.Random(5), "abcdeé"
    made = ["".join(rng.choices(letters, k=rng.choice([3, 4, 5, 6]))) for _ in range(250)]
    made += ["aaaaaa", "aaaaa", "aaaa", "z" * 3000, "z" * 2999, "日本語文字", "日本語文"]
    counts = [rng.choice([1, 2, 3, 20, 30, 300]) for _ in made]
    return [w for w, n in zip(made, counts) for _ in range(n)] + [None, ""] + ["chainword"] * 3 + ["chainwore"] * 30 + ["chainware"] * 300 + ["chaintare"] * 3000


@pytest.mark.parametrize("least_length, least_count, times", [(4, 2, 10), (3, 1, 2)])
def test_variants_match_all_pairs(spark, words, least_length, least_count, times):
    rows = spark.createDataFrame([(w, 0) for w in words], "word string, n int").repartition(5)
    found = [tuple(r) for r in spelling.spelling_variants(rows, least_length, least_count, times).collect()]
    expected = plain_variants(words, least_length, least_count, times)
    assert len(found) == len(expected) and set(found) == expected
    assert ("chainword", "chainwore", "chaintare", 3, 1, 30) in expected


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "word string")).count() == 0


def test_neighbours_are_complete():
    """Every edit of a word leads to a word whose number is among the neighbours."""
    word = "variantes"
    around = set(spelling.neighbours(spelling._symbols([word], len(word)))[0].tolist())
    edits = {word[:n] + c + word[n + cut :] for n in range(len(word) + 1) for c in ["", *"abcxyzñ"] for cut in (0, 1)}
    assert set(np.array(spelling.reduced(sorted(edits))).tolist()) <= around


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Wörterbuch ÉCOLEABC short lettersandmore1lettersx", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert {tuple(r) for r in spelling.runs_of_letters(docs).collect()} == {(1, "wörterbuch"), (1, "Écoleabc"), (1, "lettersandmore"), (1, "lettersx")}
