"""Find and cut benchmark passages in training documents.

A window is ``window`` consecutive words of a benchmark item, or the whole item if it is
shorter. Every batch of documents is a shard with an FM-index of its own, in which all
windows are searched. The index covers the words that benchmarks use: any other word breaks
the text, as no window can span it, and pieces too short for a window are left out.
Benchmarks are sent to the executors in blocks of bounded size. Each block is searched for in
a job of its own, so that workers hold one at a time however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import LOWER_ASCII, cut_lineage, row_chunks
from ledgerwise.llm.phrases import PhraseIndex

#: ASCII letters in lower case, digits and all bytes beyond ASCII make words; the rest parts them.
WORD_BYTES = bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else 32 for b in LOWER_ASCII)

#: Words of benchmark text in a block: its windows take about 40 bytes each.
BLOCK_WORDS = 400_000


class Windows:
    """The distinct windows of some benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[int | str | None, list[bytes]]], window: int):
        self.number: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set] = {}
        for item, words in items:
            numbers = [self.number.setdefault(word, len(self.number) + 1) for word in words]
            for at in range(max(1, len(numbers) - window + 1)):
                found.setdefault(tuple(numbers[at : at + window]), set()).add(item)
        self.lengths = np.array([len(x) for x in found])
        self.phrases = np.array([x + (0,) * (window - len(x)) for x in found], np.int64)
        self.items = [sorted(x for x in ids if x is not None) for ids in found.values()]

    def occurrences(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, list[int]]]:
        """``(text, first word, end, item ids)`` of each occurrence of a window."""
        shortest = int(self.lengths.min())
        numbers = np.fromiter(map(self.number.get, chain.from_iterable((*text, b"") for text in texts), repeat(0)), np.int64)
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        gaps = np.flatnonzero(np.concatenate([[0], numbers]) == 0)  # a break before the first word and after each text
        runs = np.diff(gaps) - 1
        long = np.flatnonzero(runs >= shortest)
        if not len(long):
            return
        spans = runs[long] + 1
        into = np.cumsum(spans) - spans
        source = np.arange(spans.sum()) + np.repeat(gaps[long] - into, spans)  # each run with the break after it
        index = PhraseIndex(np.concatenate([[0], numbers[source]]))
        low, high = index.search(self.phrases, self.lengths)
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        word = source[index.locate(rows) - 1]
        text = np.searchsorted(starts, word, "right") - 1
        for t, w, n in zip(text.tolist(), (word - starts[text]).tolist(), which.tolist()):
            yield t, w, w + int(self.lengths[n]), self.items[n]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them."""
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at : edges[2 * a]])
        at = int(edges[2 * b - 1])
    return b"".join([*kept, text[at:]])


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[Windows]:
    block, held = [], 0
    for item, body in benchmark.select(F.col(f"`{item_id}`"), F.col(f"`{text}`").cast("binary")).toLocalIterator():
        words = bytes(body or b"").translate(WORD_BYTES).split()
        if words:
            block.append((item, words))
            held += len(words)
        if held >= BLOCK_WORDS:
            yield Windows(block, window)
            block, held = [], 0
    if block:
        yield Windows(block, window)


def _no_items(benchmark: DataFrame, item_id: str) -> Column:
    return F.array().cast(f"array<{benchmark.schema[item_id].dataType.simpleString()}>")


def _marked(rows: DataFrame, windows: Windows, cut: bool) -> DataFrame:
    """``rows`` with the hits of one block of windows added, or with them cut out of the texts."""
    sent = rows.sparkSession.sparkContext.broadcast(windows)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = batch["text"].to_pylist(), batch.to_pydict()
            for chunk in row_chunks(texts, 16 << 20):
                search = list(chunk)
                while search:
                    split = [(texts[n] or b"").translate(WORD_BYTES).split() for n in search]
                    spans: dict[int, set] = {}
                    for t, a, b, items in sent.value.occurrences(split):
                        spans.setdefault(search[t], set()).add((a, b))
                        columns["items"][search[t]].extend(items)
                    for n, words in zip(search, split):
                        columns["n_words"][n] = len(words)
                    for n, found in spans.items():
                        old = columns["hits"][n]
                        whole = merged([*zip(old[::2], old[1::2]), *found])
                        if cut:
                            texts[n] = without_words(texts[n], whole)
                        else:
                            columns["hits"][n] = [x for span in whole for x in span]
                        columns["items"][n] = sorted(set(columns["items"][n]))
                    search = sorted(spans) if cut else []  # what a cut brings together may be a passage again
            yield pa.RecordBatch.from_pydict(columns | {"text": texts}, schema=batch.schema)

    return rows.mapInArrow(mark, rows.schema)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Per document: ``doc_id, n_words, hits, items``.

    ``hits`` are the merged spans of words in occurrences of a window, as first word and end in
    turn; ``items`` the ids of the items they come from. Null texts have no words; items
    without words are never found, and those with a null id have no id to report. Rows that
    repeat stay separate.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))
    rows = rows.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<long>"), "items": _no_items(benchmark, item_id)})
    found = False
    for windows in _blocks(benchmark, item_id, item_text, window):
        rows, found = _marked(cut_lineage(rows) if found else rows, windows, cut=False), True
    if not found:
        rows = rows.withColumn("n_words", F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long"))
    return rows.select(F.col("id").alias("doc_id"), "n_words", "hits", "items")


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", length: str | None = None, item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``docs`` with every benchmark passage cut out of the texts; all rows stay.

    ``length`` names a column that holds the text's number of characters and follows the cut.
    """
    rest = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("rest")
    rows = docs.select(rest, docs[f"`{text}`"].cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hits"), _no_items(benchmark, item_id).alias("items"))
    found = False
    for windows in _blocks(benchmark, item_id, item_text, window):
        rows, found = _marked(cut_lineage(rows) if found else rows, windows, cut=True), True
    cut = F.col("text").cast("string")
    new = {text: cut} | ({length: F.when(F.size("items") > 0, F.length(cut)).otherwise(F.col("rest")[length]).cast(docs.schema[length].dataType)} if length else {})
    return rows.select(*[new.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])
