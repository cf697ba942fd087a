"""Token files: ids packed into the fewest bits the vocabulary needs, in blocks.

A token file is a Parquet table with one row per block, so that every store
Spark writes to can hold it.  A block holds whole documents, in order, and:

* ``shard``, ``block``: the place of the block; shards and blocks follow document order
* ``first``, ``size``: tokens in earlier blocks of the shard, and in this one
* ``bits``: bits per id
* ``docs``, ``ends``: ids of its documents and where each one ends, in tokens
* ``data``: all token ids, little end first, padded to a whole byte

Token ``i`` of a block starts at bit ``i * bits``, so any span can be unpacked
with numpy without reading what lies before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.tables import read, tokenizer_file
from crease.session import run_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: A block is closed once it holds so many tokens; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 17
REMEMBERED = 400_000
MARKS = ".,;:!?*#$%&"
#: Letters before this one, the Latin ones, have simple small forms.
PLAIN_LETTERS = "\u0250"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits as one string of bits, little end first."""
    if bits % 8 == 0:
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :bits // 8].tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` up to ``end`` of packed data."""
    first, last = start * bits // 8, -(-end * bits // 8)
    raw = np.frombuffer(data, dtype=np.uint8)[first:last]
    if bits % 8 == 0:
        wide = np.zeros((end - start, 4), dtype=np.uint8)
        wide[:, :bits // 8] = raw.reshape(-1, bits // 8)
        return wide.view("<u4").ravel()
    skip = start * bits - first * 8
    each = np.unpackbits(raw, bitorder="little")[skip:skip + (end - start) * bits].reshape(-1, bits)
    wide = np.zeros((end - start, 32), dtype=np.uint8)
    wide[:, :bits] = each
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write bytes in: printable ones stand for themselves, others come after them."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Ids of each word, as the tokenizers library gives them, encoded when first seen.

    The vocabulary drops white space and merges nothing across it, so a text's ids
    are those of its words in turn.  It is lower case and cuts marks from letters, so
    forms of a word share its ids; a word of Latin letters alone is one piece for the merges."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = Tokenizer.from_buffer(model)
        self.merge, self.byte_letters = self.library.model.tokenize, _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        letters = word.rstrip(MARKS)
        if letters.isalpha() and max(letters) < PLAIN_LETTERS and "\u0130" not in letters:
            if letters != word:
                value = self[letters] + self[word[len(letters):]]
            elif not word.islower():
                value = self[word.lower()]
            else:
                spelt = word if word.isascii() else normalize("NFC", word).encode().decode("latin-1").translate(self.byte_letters)
                value = np.array([token.id for token in self.merge(spelt)], dtype="<u4").tobytes()
        else:
            value = np.array(self.library.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = value
        return value

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _words(model: bytes) -> WordIds:
    return WordIds(model)


LAYOUT = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("size", pa.int64()),
                    ("bits", pa.int32()), ("docs", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                    ("data", pa.binary())])
BLOCKS = "shard int, block int, first long, size long, bits int, docs array<long>, ends array<long>, data binary"


def write_token_file(docs: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = END_ID,
                     block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text of ``docs`` and write a new token file in ascending ``doc_id`` order.

    Each document ends with ``end_id``; null and empty texts have that id alone.
    Null ids come first; rows that share an id stay separate, ordered by text.
    An empty table gives an empty file.  Only ``doc_id`` and ``text`` are read."""
    model = tokenizer_file(VOCABULARY, tokenizer_dir)
    bits = max(Tokenizer.from_buffer(model).get_vocab_size() - 1, end_id).bit_length()
    close = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, block, first = _words(model), TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        ends: list[int] = []
        parts: list[bytes] = []

        def closed() -> pa.RecordBatch:
            data = pack(np.frombuffer(b"".join(parts), dtype="<u4"), bits)
            return pa.RecordBatch.from_pylist([{"shard": shard, "block": block, "first": first, "size": ends[-1],
                                                "bits": bits, "docs": names, "ends": ends, "data": data}], LAYOUT)

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py()) + close
                if ends and ends[-1] + len(ids) // 4 > block_tokens:
                    yield closed()
                    block, first = block + 1, first + ends[-1]
                    names, ends, parts = [], [], []
                names.append(name)
                ends.append((ends[-1] if ends else 0) + len(ids) // 4)
                parts.append(ids)
        if ends:
            yield closed()

    # The text breaks ties, so that rows sharing an id have one order wherever they run.
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start (tokens of all documents before it),
    n_tokens and ids (binary, little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each task that wrote, so small enough to be sent to all.
    shards = blocks.groupBy("shard").agg(F.sum("size").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ends = np.array(b["ends"], dtype=np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                ids = unpack(b["data"], b["bits"], 0, b["size"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["docs"], pa.int64()), pa.array(b["start"] + begins), pa.array(ends - begins),
                     pa.array([ids[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(before), "shard")
            .select((F.col("before") + F.col("first")).alias("start"), "size", "bits", "docs", "ends", "data")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to a token file and read it back: doc_id, start, n_tokens, ids_crc32."""
    path = run_dir(spark, "token-file")
    write_token_file(read(spark, base, "documents"), path)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
