"""A bigram language model in a log-frequency Bloom filter.

Training counts every word and every pair of neighbouring words. Counts are quantised to
levels half a power of two apart, and an n-gram of level q puts q marks in the filter (Talbot
and Osborne, 2007). To read a count back, a worker probes for marks 1, 2, 3 ... until one is
missing. The filter has no false negatives; its false positives can only raise a count.

The n-grams fall into ranges of their hash, and each range has a slice of the filter, sized by
what it holds. The slices stay where they are filled: texts are read once, in chunks, and every
chunk sends its different n-grams to the tasks that hold their slices, which send the levels
back. So the work grows with the texts, however large the filter gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import WordHashes, cut_lineage, row_chunks, words_of

#: Filter bits for each mark, and bits that a mark sets; all lie in one 64-bit cell.
BITS_A_MARK, BITS_SET = 10, 4
#: Bytes of text whose n-grams are sent to the filter at a time.
MOST_BYTES = 16 << 20
#: N-grams that a range holds on average.
RANGE_NGRAMS = 2_000_000
#: How many occurrences of a word it takes before its pairs weigh as much as the word alone.
PRIOR = 50.0

TEXT_START, TEXT_END = 1, 2  # stand for the hashes of words that no text has


def level_of(count: np.ndarray) -> np.ndarray:
    return 1 + np.floor(2 * np.log2(count) + 1e-9).astype(np.int64)


#: A count for each level: the middle of those that it stands for.
_LEVELS = np.arange(1, 128)
COUNT_OF = np.concatenate([[0.0], np.where(_LEVELS < 3, 1.0, (np.ceil(2 ** ((_LEVELS - 1) / 2) - 1e-9) + np.maximum(np.ceil(2 ** ((_LEVELS - 1) / 2) - 1e-9), np.ceil(2 ** (_LEVELS / 2) - 1e-9) - 1)) / 2)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def word_key(word: np.ndarray) -> np.ndarray:
    return mix(word ^ np.uint64(0xD1B54A32D192ED03))


def _range(key: np.ndarray, ranges: int) -> np.ndarray:
    return ((key >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _marks(key: np.ndarray, level: np.ndarray | int, cells: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Cell within the slice and bits of the mark of a level."""
    z = mix(key + np.uint64(0x632BE59BD9B4E019) * np.asarray(level).astype(np.uint64))
    bits = np.zeros(len(z), np.uint64)
    for n in range(BITS_SET):
        bits |= np.uint64(1) << (z >> np.uint64(6 * n) & np.uint64(63))
    return ((z >> np.uint64(32)) * np.asarray(cells).astype(np.uint64) >> np.uint64(32)).astype(np.int64), bits


def fill_slice(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Filter cells that hold the levels of different n-grams."""
    levels = level_of(counts)
    cells = np.zeros(int(levels.sum()) * BITS_A_MARK // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, bits = _marks(keys[levels >= level], level, len(cells))
        np.bitwise_or.at(cells, at, bits)
    return cells


@dataclass
class CountFilter:
    """Some slices of the filter one after the other; a range that isn't here has no cells."""

    cells: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, slices: Iterator[tuple[int, bytes]], sizes: np.ndarray) -> CountFilter:
        """Lay out slices as they come; ``sizes`` has the cells of each range, 0 for those left out."""
        starts = np.cumsum(sizes) - sizes
        cells = np.empty(int(sizes.sum()), np.uint64)
        for n, data in slices:
            cells[starts[n] : starts[n] + sizes[n]] = np.frombuffer(data, np.uint64)
        return cls(cells, starts, sizes)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self.sizes[_range(keys, len(self.sizes))] > 0

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each n-gram: 0 where the first mark is missing."""
        distinct, back = np.unique(keys, return_inverse=True)
        levels, live = np.zeros(len(distinct), np.int64), np.flatnonzero(self.holds(distinct))
        part = _range(distinct, len(self.sizes))
        level = 0
        while len(live) and level < len(COUNT_OF) - 1:
            level += 1
            at, bits = _marks(distinct[live], level, self.sizes[part[live]])
            live = live[self.cells[self.starts[part[live]] + at] & bits == bits]
            levels[live] = level
        return levels[back]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate count of each n-gram."""
        return COUNT_OF[self.levels(keys)]


def _tokens(texts: list[bytes | None], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text with its end, and the number in each."""
    words = [words_of(text) for text in texts]
    hashes = np.fromiter((x for text in words for x in (*map(known.__getitem__, text), TEXT_END)), np.uint64)
    return hashes, np.array([len(text) + 1 for text in words])


def _before(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    before = np.concatenate([[np.uint64(TEXT_START)], tokens[:-1]])
    before[np.cumsum(lengths) - lengths] = TEXT_START
    return before


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones and so on: high bytes are mostly zero and compress."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _chunks(rows: DataFrame) -> DataFrame:
    """Runs of texts with their words as numbers.

    Per chunk: ``chunk``, lists ``doc_id, learned, scored, lengths`` with an entry for each text,
    ``words`` (different hashes, ascending, as packed differences) and ``tokens`` (places in ``words``).
    """
    most = MOST_BYTES

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chunk = WordHashes(), TaskContext.get().partitionId() << 32
        for batch in batches:
            column = batch["text"].to_pylist()
            for texts in row_chunks(column, most):
                tokens, lengths = _tokens([column[n] for n in texts], known)
                words, tokens = np.unique(tokens, return_inverse=True)
                lists = [*(batch[name].slice(texts.start, len(texts)) for name in ("doc_id", "learned", "scored")), pa.array(lengths)]
                packed = [pa.compress(_planes(x), codec="zstd", asbytes=True) for x in (np.diff(words, prepend=np.uint64(0)), tokens.astype(np.uint32))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), *(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), x) for x in lists), *(pa.array([x], pa.binary()) for x in packed)],
                    ["chunk", "doc_id", "learned", "scored", "lengths", "words", "tokens"],
                )
                chunk += 1

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(number, f"chunk long, doc_id array<{kind}>, learned array<boolean>, scored array<boolean>, lengths array<long>, words binary, tokens binary")


@dataclass
class Chunk:
    """The texts of a row of ``_chunks``."""

    words: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lengths: list[int], words: bytes, tokens: bytes) -> Chunk:
        unpack = lambda data, size, kind: _from_planes(pa.decompress(data, size * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)
        places = unpack(tokens, sum(lengths), np.uint32)
        return cls(np.cumsum(unpack(words, int(places.max()) + 1, np.uint64), dtype=np.uint64), places, np.array(lengths))

    def single(self) -> tuple[np.ndarray, np.ndarray]:
        """Ascending keys of the different words, and the place of each token's key among them."""
        keys, back = np.unique(word_key(self.words), return_inverse=True)
        return keys, back[self.tokens]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The same for each token with the one before it."""
        tokens = self.words[self.tokens]
        return np.unique(pair_key(_before(tokens, self.lengths), tokens), return_inverse=True)


def _any_scored() -> Column:
    return F.exists("scored", lambda x: x)


def _ngrams(chunks: DataFrame, ranges: int, pairs: bool) -> DataFrame:
    """``chunk, part, keys, counts``: each chunk's different words or pairs by range, and how often texts to learn from have them.

    Words have parts 0 to ``ranges`` - 1, pairs those from ``ranges`` on. Chunks without a text to score have no number.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, learned, lengths, words, tokens = (column[row].as_py() for column in batch.columns)
                chunk = Chunk.of(lengths, words, tokens)
                keys, back = chunk.pairs() if pairs else chunk.single()
                counts = np.bincount(back, np.repeat(learned, lengths), len(keys)).astype(np.uint32)
                edges = np.searchsorted(_range(keys, ranges), np.arange(ranges + 1))
                out = [(number, pairs * ranges + n, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b])) for n, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["chunk", "part", "keys", "counts"])

    return chunks.select(F.when(_any_scored(), F.col("chunk")), "learned", "lengths", "words", "tokens").mapInArrow(gather, "chunk long, part int, keys binary, counts binary")


def _looked_up(ngrams: DataFrame, exact: bool) -> DataFrame:
    """``chunk, part, levels, counts, learned``: what the filter holds of each chunk's n-grams, in the order of their keys.

    The task of a range fills its slice of the filter and reads the levels from it. ``counts`` has
    the ``exact`` counts if wanted; ``learned``, on one row of each part, is how many n-grams the slice holds.
    """

    def answer(table: pa.Table) -> pa.Table:
        sent = [np.cumsum(_from_planes(x.as_py(), np.uint64), dtype=np.uint64) for x in table["keys"]]
        keys, back = np.unique(np.concatenate(sent), return_inverse=True)
        counts = np.bincount(back, np.concatenate([_from_planes(x.as_py(), np.uint32) for x in table["counts"]])).astype(np.int64)
        cells = fill_slice(keys[counts > 0], counts[counts > 0])
        levels = CountFilter.of([(0, cells.tobytes())], np.array([len(cells)])).levels(keys).astype(np.uint8)
        places = np.split(back, np.cumsum([len(x) for x in sent])[:-1])
        return pa.table({
            "chunk": table["chunk"], "part": table["part"], "levels": pa.array([levels[x].tobytes() for x in places], pa.binary()),
            "counts": pa.array([_planes(counts[x]) if exact else None for x in places], pa.binary()), "learned": pa.array([int((counts > 0).sum()), *[0] * (len(sent) - 1)]),
        })

    return ngrams.groupBy("part").applyInArrow(answer, "chunk long, part int, levels binary, counts binary, learned long")


def _scores(chunks: DataFrame, found: DataFrame, total: int, floor: float) -> DataFrame:
    """The scores of each text from what the filter holds of its chunk's words and pairs."""

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        chunk = Chunk.of(*(texts[name][0].as_py() for name in ("lengths", "words", "tokens")))
        found, starts = found.sort_by("part"), np.cumsum(chunk.lengths) - chunk.lengths
        levels = np.frombuffer(b"".join(found["levels"].to_pylist()), np.uint8)
        exact = np.concatenate([_from_planes(x, np.int64) for x in found["counts"].to_pylist() if x])
        word, pair = chunk.single()[1], chunk.pairs()[1]
        alone, both, base = COUNT_OF[levels[: len(exact)]][word], COUNT_OF[levels[len(exact) :]][pair], np.log10((exact + 0.5) / floor)[word]
        history = np.concatenate([alone[-1:], alone[:-1]])
        history[starts] = alone[-1]  # as many texts start as end
        # a false positive may count a pair more often than the word before it
        model = np.log10(np.minimum((both + PRIOR * (alone + 0.5) / floor) / (history + PRIOR), 1.0))
        scored = pa.table({
            "doc_id": texts["doc_id"].combine_chunks().flatten(), "n_tokens": chunk.lengths, "n_known": np.add.reduceat((exact > 0)[word].astype(np.int64), starts),
            "train_tokens": np.full(len(starts), total), "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(model, starts),
        })
        return scored.filter(texts["scored"].combine_chunks().flatten())

    kind = chunks.schema["doc_id"].dataType.elementType.simpleString()
    texts = chunks.where(_any_scored()).select("chunk", "doc_id", "scored", "lengths", "words", "tokens")
    return texts.groupBy("chunk").cogroup(found.where("chunk IS NOT NULL").groupBy("chunk")).applyInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts(docs: DataFrame, learn: DataFrame | Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score the texts of ``docs`` by a model of those in ``learn``.

    ``learn`` is a table with column ``text``, or a condition on the rows of ``docs``, which are
    then gone through only once. Per row: ``doc_id, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are the lower-cased words and one end of text. ``base_score`` comes from exact
    word counts, with half a count added to each word; ``score`` is the bigram model's log10
    probability, smoothed towards the single words. A null text is empty and scores its end alone.
    Without anything to learn from, every word is new and both scores follow from the added half
    counts. Rows that repeat stay separate.
    """
    texts, some = F.col(f"`{text}`").cast("binary").alias("text"), isinstance(learn, Column)
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), texts, (F.coalesce(learn, F.lit(False)) if some else F.lit(False)).alias("learned"), F.lit(True).alias("scored"))
    if not some:
        rows = rows.union(learn.select(F.lit(None).cast(rows.schema["doc_id"].dataType), texts, F.lit(True), F.lit(False)))
    chunks = cut_lineage(_chunks(rows))
    tokens = lambda lengths: F.coalesce(F.sum(F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))
    size, total = chunks.agg(tokens("lengths"), tokens(F.zip_with("lengths", "learned", lambda n, yes: F.when(yes, n).otherwise(0)))).first()
    ranges = 1 + size // RANGE_NGRAMS
    words = cut_lineage(_looked_up(_ngrams(chunks, ranges, pairs=False), exact=True))
    distinct = words.agg(F.coalesce(F.sum("learned"), F.lit(0))).first()[0]
    pairs = _looked_up(_ngrams(chunks, ranges, pairs=True), exact=False)
    return _scores(chunks, words.union(pairs), total, total + 0.5 * (distinct + 1))
