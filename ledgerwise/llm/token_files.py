"""Training sequences in Arrow files.

Texts are turned into token ids, joined in the order of their ids and cut into sequences of
one length. A file holds them in batches of fixed-size lists, beside a mask that is 0 where
the last sequence is only filled up. As all lists of a column lie side by side, any
sequence can be used where the file is mapped into memory, without copying (:class:`Sequences`).

Documents are sorted and dealt out by ranges of their ids, one file per range. Whatever
happens to a task, the list of files names only those of tasks that succeeded.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

#: Sequences in a batch.
BATCH = 1024

#: A word of Latin letters and the marks after it.
MARKED_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class WordIds(dict):
    """Token ids, as bytes, of each word seen; up to ``most`` short words at a time are remembered.

    Words of Latin letters need only the tokenizer's merges, which takes a third of the time.
    Other forms of one, as ``Word.``, are put together from it if the tokenizer sees them so.
    """

    most = 1_000_000

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = np.dtype("u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "u4")
        self.code, self.merges = self.kind.char, self.tokenizer.model
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        sign = lambda letter: "".join(piece for piece, _ in split.pre_tokenize_str(normal.normalize_str(letter)))
        self.signs = {ord(letter): sign(letter) for letter in map(chr, range(256)) if letter.isalpha()} if normal and split else {}
        probe = "".join(map(chr, self.signs))
        self.plain = self.signs and all(self.encode(f"{probe}{mark}X") == self.merge(probe) + self.encode(mark) + self.merge("X") for mark in ".,;:!?")

    def encode(self, word: str) -> bytes:
        return array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def merge(self, letters: str) -> bytes:
        """The ids of a word of one piece, whose letters the merges know by signs of their own."""
        return array(self.code, [token.id for token in self.merges.tokenize(letters.translate(self.signs))]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        known = self.plain and MARKED_WORD.fullmatch(text)
        if not known:
            ids = self.encode(text)
        elif known[2] or not text.islower():
            ids = self[known[1].lower().encode()] + (self[known[2].encode()] if known[2] else b"")
        else:
            ids = self.merge(text)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


@cache
def word_ids(tokenizer: str) -> WordIds:
    """One per worker process, so that later tasks know the words of earlier ones."""
    return WordIds(tokenizer)


def stretches(text: bytes, least: int = 1 << 20) -> Iterator[bytes]:
    """The text in parts of about ``least`` bytes that end before white space."""
    space, start = re.compile(rb"[\x20\x09-\x0D]"), 0
    while start < len(text):
        cut = space.search(text, start + least)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _sequence_batch(ids: np.ndarray, length: int, documents: list, starts: list[int], schema: pa.Schema) -> pa.RecordBatch:
    """Sequences of ``ids``, the last one filled up, with the documents that start in each."""
    count = -(-len(ids) // length)
    filled, mask = np.zeros(count * length, ids.dtype), np.zeros(count * length, np.uint8)
    filled[: len(ids)], mask[: len(ids)] = ids, 1
    at = np.array(starts, np.int64)
    edges = np.searchsorted(at, np.arange(count + 1) * length).astype(np.int32)
    begun = pa.StructArray.from_arrays([pa.array(documents, schema.field("documents").type.value_type.field(0).type), pa.array((at % length).astype(np.int32))], ["id", "at"])
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (filled, mask)]
    return pa.RecordBatch.from_arrays([*lists, pa.ListArray.from_arrays(pa.array(edges), begun)], schema=schema)


def write_sequences(docs: DataFrame, path: str, tokenizer: str, end_id: int, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all texts as sequences under ``path``; returns ``part, file, n_tokens, start`` of each file.

    ``tokenizer`` is the JSON text of a tokenizer of the tokenizers library that drops white
    space. Every document ends with ``end_id``; a null or empty text has this token alone.
    Rows that share an id keep their order in the table, null ids come first. ``start`` is
    the number of tokens in earlier files. An empty table gives no file.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"), F.monotonically_increasing_id().alias("number"))
    rows = rows.repartitionByRange("id", "number").sortWithinPartitions("id", "number").select("id", "text")
    id_type = to_arrow_type(rows.schema["id"].dataType)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(shared.value)
        schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(known.kind), length)), ("mask", pa.list_(pa.uint8(), length)), ("documents", pa.list_(pa.struct([("id", id_type), ("at", pa.int32())])))])
        end, whole = np.array([end_id], known.kind).tobytes(), BATCH * length * known.kind.itemsize
        part, writer, total = TaskContext.get().partitionId(), None, 0
        held, documents, starts = bytearray(), [], []
        file = f"{path}/{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if writer is None and batch.num_rows:
                system, place = FileSystem.from_uri(file)
                system.create_dir(place.rsplit("/", 1)[0])
                out = system.open_output_stream(place)
                writer = pa.ipc.new_file(out, schema)
            for name, body in zip(batch["id"].to_pylist(), batch["text"]):
                documents.append(name)
                starts.append(len(held) // known.kind.itemsize)
                for stretch in stretches(body.as_py() or b""):
                    held += b"".join(map(known.__getitem__, stretch.split()))
                held += end
                while len(held) >= whole:
                    inside = int(np.searchsorted(starts, BATCH * length))
                    writer.write_batch(_sequence_batch(np.frombuffer(bytes(held[:whole]), known.kind), length, documents[:inside], starts[:inside], schema))
                    total += BATCH * length
                    del held[:whole], documents[:inside]
                    starts = [at - BATCH * length for at in starts[inside:]]
        if writer is not None:
            if held:
                writer.write_batch(_sequence_batch(np.frombuffer(bytes(held), known.kind), length, documents, starts, schema))
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [file], "n_tokens": [total + len(held) // known.kind.itemsize]})

    rows.mapInArrow(write, "part int, file string, n_tokens long").write.parquet(f"{path}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{path}/files").withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_documents(files: DataFrame, id_type: str = "long") -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files that :func:`write_sequences` lists.

    ``start`` counts the tokens before the document; ``ids_crc32`` is the checksum of its ids
    as little-endian numbers of 32 bits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                yield from checksums(file, start)

    def checksums(file: str, start: int) -> Iterator[pa.RecordBatch]:
        system, place = FileSystem.from_uri(file)
        last = None  # id, start, tokens and checksum of the document that may go on
        with system.open_input_file(place) as source:
            reader = pa.ipc.open_file(source)
            kind = reader.schema.field("documents").type.value_type.field("id").type
            for n in range(reader.num_record_batches):
                batch, found = reader.get_batch(n), []
                mask = batch["mask"].flatten().to_numpy()
                ids = batch["ids"].flatten().to_numpy()[: np.count_nonzero(mask)].astype("<u4")
                begun = batch["documents"].flatten()
                row = np.repeat(np.arange(batch.num_rows), batch["documents"].value_lengths().to_numpy())
                cuts = (row * batch.schema.field("ids").type.list_size + begun.field("at").to_numpy()).tolist()
                if last:
                    piece = ids[: cuts[0] if cuts else len(ids)]
                    last = (*last[:2], last[2] + len(piece), zlib.crc32(piece, last[3]))
                for name, a, b in zip(begun.field("id").to_pylist(), cuts, [*cuts[1:], len(ids)]):
                    if last:
                        found.append(last)
                    last = (name, start + a, b - a, zlib.crc32(ids[a:b]))
                start += len(ids)
                if n == reader.num_record_batches - 1 and last:
                    found.append(last)
                columns = list(zip(*found)) or [(), (), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, *[pa.int64()] * 3))], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartitionByRange(max(1, files.count()), "part")  # a task for each file
    return spread.select("file", "start").mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


class Sequences:
    """The sequences of one file on this machine; ``sequences[n]`` gives the ids and mask of the n-th
    as arrays over the mapped file."""

    def __init__(self, file: str):
        reader = pa.ipc.open_file(pa.memory_map(file))
        batches = [reader.get_batch(n) for n in range(reader.num_record_batches)]
        self.columns = [tuple(b[name].flatten().to_numpy(zero_copy_only=True).reshape(b.num_rows, -1) for name in ("ids", "mask")) for b in batches]

    def __len__(self) -> int:
        return sum(len(ids) for ids, _ in self.columns)

    def __getitem__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if not 0 <= n < len(self):
            raise IndexError(n)
        ids, mask = self.columns[n // BATCH]
        return ids[n % BATCH], mask[n % BATCH]
