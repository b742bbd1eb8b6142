"""Helpers shared by the corpus operators: lineage cuts, word splitting, row packing."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Maps A-Z to a-z and leaves every other byte, so UTF-8 text stays intact.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and tables between stages, which all executors share.

    It is the one that ``spark.checkpoint.dir`` names. A local session that names none gets a
    fresh one.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named:
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        named = tempfile.mkdtemp(prefix="ledgerwise-llm-")
        context.setCheckpointDir(named)
    return named.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it from there.

    Later jobs then start from the written rows, whichever executors are lost.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, so that working columns can't clash with them."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row")


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; none for a null text."""
    # bytes.split() parts at exactly \x20 and \x09-\x0D
    return text.translate(LOWER_ASCII).split() if text else []


class WordHashes(dict):
    """Remembers the 64-bit hash of each word seen, up to ``most`` words at a time."""

    most = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def row_chunks(texts: list[bytes | None], most: int = 4 << 20) -> Iterator[range]:
    """Row numbers in runs of about ``most`` bytes of text, so that working arrays stay small."""
    start, held = 0, 0
    for n, text in enumerate(texts):
        held += len(text or b"")
        if held >= most:
            yield range(start, n + 1)
            start, held = n + 1, 0
    if start < len(texts):
        yield range(start, len(texts))
