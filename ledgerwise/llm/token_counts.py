"""Token counts that follow edits without encoding the whole text again.

A text is split into pre-tokens, which the tokenizer encodes one by one. Runs of them are the
leaves of a segment tree that holds characters and tokens below each node. An edit finds its
leaf by the character sums, re-encodes from a little before it up to the first old leaf border
that the new split meets again, and updates the sums above. The leaves can be stored with the
text; later edits start from them, so that a text is encoded in full only once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text before they merge bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Least characters of a leaf, about; one of twice the size is split.
LEAF = 256
#: A pre-token depends on no more than so many characters beyond its end.
AHEAD = 2
#: Distinct pre-tokens whose counts a worker remembers.
REMEMBERED = 300_000


def load_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Merge ranks of a ``.tiktoken`` vocabulary (by default the 50k one in ``TOKENIZER_DIR``), for all workers."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return spark.sparkContext.broadcast({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class PieceCounts(dict):
    """Number of tokens of each pre-token."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encode = tiktoken.Encoding("counts", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[piece] = len(self.encode(piece))
        return count


@cache
def _splitter() -> regex.Pattern:
    return regex.compile(PRE_TOKENS)


def _leaves(chars: list[int], tokens: list[int]) -> tuple[list[int], list[int]]:
    """Characters and tokens of the leaves that these pre-tokens make up."""
    ends = np.cumsum([0, *chars])
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, max(1, ends[-1] - LEAF + 1), LEAF)), len(chars)))
    return np.diff(ends[cuts]).tolist(), np.diff(np.cumsum([0, *tokens])[cuts]).tolist()


class CountTree:
    """Sums of characters and tokens over the leaves, as a binary tree in two arrays."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.leaves = 1 << max(0, len(chars) - 1).bit_length()
        self.used = max(1, len(chars))
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        self.chars[self.leaves : self.leaves + len(chars)] = chars
        self.tokens[self.leaves : self.leaves + len(tokens)] = tokens
        for node in range(self.leaves - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @classmethod
    def of(cls, text: str, counts: PieceCounts) -> CountTree:
        pieces = _splitter().findall(text)
        return cls(*_leaves(list(map(len, pieces)), list(map(counts.__getitem__, pieces))))

    def stored(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of each leaf."""
        leaves = slice(self.leaves, self.leaves + self.used)
        return self.chars[leaves], self.tokens[leaves]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def set_leaf(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def replace(self, first: int, end: int, chars: list[int], tokens: list[int]) -> None:
        """Put new leaves in the place of those from ``first`` to before ``end``."""
        if len(chars) <= end - first:
            for leaf in range(first, end):
                new = leaf - first
                self.set_leaf(leaf, *((chars[new], tokens[new]) if new < len(chars) else (0, 0)))
        else:  # build the sums anew, without the leaves that edits have emptied
            old = list(zip(*self.stored()))
            kept = [leaf for leaf in [*old[:first], *zip(chars, tokens), *old[end:]] if leaf[0]]
            self.__init__([leaf[0] for leaf in kept], [leaf[1] for leaf in kept])

    def edit(self, text: str, start: int, length: int, new: str, counts: PieceCounts) -> tuple[str, int]:
        """Replace ``length`` characters from ``start`` by ``new``: the new text, and how much was encoded."""
        start = min(max(0, start), len(text))
        end = min(len(text), start + max(0, length))
        edited, moved = text[:start] + new + text[end:], len(new) - (end - start)
        first, begin = self.leaf_at(max(0, start - AHEAD)) if text else (0, 0)
        leaf, border, at, pieces, found = first, begin, begin, _splitter().finditer(edited, begin), []
        while True:
            if at >= start + len(new):  # from here on the text is the old one: look for an old border
                while border < at - moved and leaf < self.used:
                    border += self.chars[leaf + self.leaves]
                    leaf += 1
                if border == at - moved and leaf > first:
                    break
            piece = next(pieces, None)
            if piece is None:
                leaf = self.used
                break
            found.append(piece[0])
            at = piece.end()
        self.replace(first, leaf, *_leaves(list(map(len, found)), list(map(counts.__getitem__, found))))
        return edited, at - begin


def edited_text(text: Column, edits: Column) -> Column:
    """The text after the edits that ``count_tokens`` counts."""
    def change(body: Column, edit: Column) -> Column:
        start = F.greatest(edit["start"], F.lit(0))
        rest = F.substring(body, start.cast("long") + F.greatest(F.coalesce(edit["length"], F.lit(0)), F.lit(0)) + 1, F.length(body))
        return F.when(edit["start"].isNull(), body).otherwise(F.concat(F.substring(body, F.lit(1), start), F.coalesce(edit["text"], F.lit("")), rest))

    body = F.coalesce(text, F.lit(""))
    return F.coalesce(F.aggregate(edits, body, change), body)


def count_tokens(docs: DataFrame, ranks: Broadcast, edits: str | None = None, doc_id: str = "doc_id", text: str = "text", leaves: tuple[str, str] | None = None) -> DataFrame:
    """Per row: ``doc_id, n_tokens, leaf_chars, leaf_tokens``, and what ``edits`` change.

    ``edits`` names a column of ``array<struct<start int, length int, text string>>``. They apply
    in order, each to the text that the one before left; positions beyond the text count as its
    end. With them come ``edited_tokens``, the count afterwards, and ``encoded_chars``, the
    characters encoded again for it. The leaves are those of the last text. A null text is empty,
    and null edits or those without a start change nothing.

    ``leaves`` names two columns with the ``leaf_chars`` and ``leaf_tokens`` that an earlier call
    returned for the text as it is now (see ``edited_text``). Texts that have them are not encoded
    but where edits touch them; those with none, or with leaves of another length, are counted in full.
    """
    changes = F.col(f"`{edits}`") if edits else F.lit(None).cast("array<struct<start:int,length:int,text:string>>")
    stored = [F.col(f"`{name}`") for name in leaves] if leaves else [F.lit(None).cast("array<int>")] * 2
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), changes.alias("edits"), *[column.alias(name) for column, name in zip(stored, ("chars", "tokens"))])
    names = ["doc_id", "n_tokens", "edited_tokens", "encoded_chars", "leaf_chars", "leaf_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(ranks.value)
        for batch in batches:
            found = []
            for body, changes, chars, tokens in zip(batch["text"], batch["edits"], batch["chars"], batch["tokens"]):
                body, chars, tokens = body.as_py() or "", chars.as_py() or [], tokens.as_py() or []
                known = len(chars) == len(tokens) and None not in chars + tokens and sum(chars) == len(body)
                tree = CountTree(chars, tokens) if known else CountTree.of(body, counts)
                before, encoded = tree.tokens[1], 0
                for change in changes.as_py() or ():
                    if change and change["start"] is not None:
                        body, again = tree.edit(body, change["start"], change["length"] or 0, change["text"] or "", counts)
                        encoded += again
                found.append((before, tree.tokens[1], encoded, *tree.stored()))
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int32())] * 2
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(x, kind) for x, kind in zip(zip(*found), kinds))], names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_tokens long, edited_tokens long, encoded_chars long, leaf_chars array<int>, leaf_tokens array<int>")
    return counted if edits else counted.drop("edited_tokens", "encoded_chars")
