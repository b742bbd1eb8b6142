"""Spelling variants: words one edit apart, the rarer of which is taken for a form of the other.

Comparing all words with each other is out of the question, and so is listing all strings one
edit away from each, which takes a letter for every place and sign of the alphabet. So letters
are first reduced to a few symbols. If two words are one edit apart, their reduced words are
equal or one edit apart too, and all neighbours of a reduced word are soon listed. They are
looked up among the reduced words of the vocabulary, and what is found is verified letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import cut_lineage

#: Letters are reduced to so many symbols.
SYMBOLS = 8
#: Reduced words are numbers: polynomials of their symbols, 1 to SYMBOLS, at this odd place.
PLACE = 0x9E3779B97F4A7C15
BACK = pow(PLACE, -1, 1 << 64)
#: The reduced words in use are marked in a map of 2 to this many bits, 16 MB, which every worker gets.
MAP_BITS = 27


def runs_of_letters(docs: DataFrame, least: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of at least ``least`` Latin letters, with A-Z in lower case."""
    runs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))).alias("run"))
    ascii_only = F.octet_length("run") == F.length("run")
    lowered = F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return runs.select("doc_id", lowered.alias("word"))


def _symbols(words: list[str], length: int) -> np.ndarray:
    """A row of symbols for each of the words, which all have ``length`` code points."""
    signs = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length)
    return (signs % SYMBOLS + 1).astype(np.uint64)


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, PLACE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def reduced(words: list[str]) -> np.ndarray:
    """The reduced word of each word as a number."""
    codes = np.zeros(len(words), np.uint64)
    for rows in _by_length(words):
        length = len(words[rows[0]])
        codes[rows] = (_symbols([words[r] for r in rows], length) * _powers(length + 1)[:length]).sum(axis=1, dtype=np.uint64)
    return codes


def _by_length(words: list[str], most: int = 1 << 21) -> Iterator[np.ndarray]:
    """Positions of words of one length, in groups whose neighbours fit into ``most`` places or so."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, most // (2 * SYMBOLS * int(length) + SYMBOLS))
        yield from (rows[at : at + step] for at in range(0, len(rows), step))


def neighbours(symbols: np.ndarray) -> np.ndarray:
    """For each row of symbols, itself and all rows that one deletion, replacement or insertion makes of it, as numbers."""
    rows, length = symbols.shape
    powers, every = _powers(length + 1), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    terms = symbols * powers[:length]
    before = np.concatenate([np.zeros((rows, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1:]
    deleted = before[:, :-1] + (whole - before[:, 1:]) * np.uint64(BACK)
    replaced = (whole - terms)[:, :, None] + every * powers[:length, None]
    inserted = (before + (whole - before) * np.uint64(PLACE))[:, :, None] + every * powers[:, None]
    return np.concatenate([deleted, replaced.reshape(rows, -1), inserted.reshape(rows, -1)], axis=1)


def _marks(codes: Column) -> Column:
    """The bit of the map that stands for a reduced word, counted from 1."""
    return F.shiftrightunsigned(codes, 64 - MAP_BITS) + 1


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words of ``word, n`` that are exactly one edit apart, both ways."""
    spark = vocabulary.sparkSession

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = reduced(batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), batch["word"], batch["n"]], ["code", "near", "near_n"])

    known = vocabulary.select("word", "n").mapInArrow(reduce, "code long, near string, near_n long")
    pieces = known.select(_marks(F.col("code")).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    marked = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for bucket, bits in pieces.collect():  # at most 2 ** MAP_BITS bits in all
        piece = np.frombuffer(bytes(bits), np.uint8)
        marked[(bucket - 1) * len(piece) : bucket * len(piece)] = piece
    shared = spark.sparkContext.broadcast(marked)

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = shared.value
        for batch in batches:
            words = batch["word"].to_pylist()
            for rows in _by_length(words):
                codes = neighbours(_symbols([words[r] for r in rows], len(words[rows[0]])))
                mark = (codes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                row, column = np.nonzero(used[mark >> 3] >> (mark & 7).astype(np.uint8) & 1)
                found = np.unique(np.stack([rows[row], codes[row, column].view(np.int64)]), axis=1)
                yield pa.RecordBatch.from_arrays([batch["word"].take(pa.array(found[0])), pa.array(found[1])], ["word", "code"])

    around = vocabulary.select("word").mapInArrow(look_around, "word string, code long")
    return around.join(known, "code").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Per distinct word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row with column ``word`` for every occurrence; null, shorter and rarer
    words are left out. ``n`` counts the occurrences and ``n_near`` the words one edit away.
    ``form`` is the most frequent of these (the first in code-point order among equals) if it
    occurs at least ``times`` as often, else null, and ``form_n`` its count. ``root`` is where
    the forms of forms end; a word without form is its own.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counted = cut_lineage(counted)
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    found = cut_lineage(counted.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, -F.col("best.less")).alias("form_n"),
    ))
    # words grow ``times`` as frequent from form to form, so that paths are short; each step doubles what is followed
    most = found.agg(F.max("form_n")).first()[0]
    forms = found.where("form is not null").select(F.col("form").alias("word")).distinct()
    paths = found.where("form is not null").select("word", F.col("form").alias("root")).join(forms, "word", "left_semi")
    for _ in range(math.ceil(math.log2(1 + math.log(most, times))) if most else 0):
        paths = paths.join(paths.select(F.col("word").alias("root"), F.col("root").alias("further")), "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    paths = paths.select(F.col("word").alias("form"), "root")
    return found.join(paths, "form", "left").select("word", "form", F.coalesce("root", "form", "word").alias("root"), "n", "n_near", "form_n")
