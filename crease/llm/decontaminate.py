"""Benchmark decontamination: test items found inside documents of any length.

An item is contained in a document if the document has at least a given share
of the item's distinct word shingles.  Comparing MinHash signatures of whole
sets would miss a short item in a long document, so the search is one-sided:
items are partitioned by size, and each keeps its k least shingle hashes, with k
set by its partition so that any document with enough of its shingles must hold
one of the k.  Documents that do are candidates, and their shingles are then
compared with the item's as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import read
from crease.session import run_dir, write_table

SHINGLE_WORDS = 5
CONTAINED = 0.8


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingles(words: list[bytes], size: int) -> list[bytes]:
    """All runs of ``size`` words, joined by a space; runs longer than the text give none."""
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def _word_hashes(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    if len(known) > 500_000:
        known.clear()
    for w in words:
        if w not in known:
            known[w] = xxhash.xxh3_64_intdigest(w)
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash below 2**63 for each run of ``size`` words, from the words' hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = (total ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total >> np.uint64(1)


def item_sketches(items: DataFrame, size: int, share: float) -> DataFrame:
    """Rows (words, hash, item_id): the least shingle hashes of each item.

    Items shorter than a shingle are searched as one shingle of their own length, in
    ``words``.  Items without words are left out.  Partition p holds items of 2**p up to
    2**(p+1) - 1 shingles; n - ceil(share * n) + 1 hashes suffice for n shingles, and a
    partition keeps as many as its largest size needs."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = words_of(text)
                span = min(size, len(words))
                if span:
                    found = np.unique(shingle_hashes(_word_hashes(words, known), span))
                    largest = (1 << len(found).bit_length()) - 1
                    keep = largest - int(np.ceil(share * largest - 1e-9)) + 1
                    rows += [(span, h, name) for h in found[:keep].view(np.int64).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                              enumerate((pa.int32(), pa.int64(), pa.int64()))],
                                             ["words", "hash", "item_id"])

    return items.where("item_id IS NOT NULL").select("item_id", "text").mapInArrow(
        sketch, "words int, hash long, item_id long")


def find_leaks(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, share: float = CONTAINED) -> DataFrame:
    """Rows (doc_id, item_id, containment) for every item contained in a document.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are not
    read.  Null texts count as empty: such documents contain nothing, and such items are
    in none.  Rows without an id are not searched, as they could not be named.  Rows
    that share an id are compared on their own and the greatest containment is given."""
    spark = docs.sparkSession
    sketches = write_table(item_sketches(items, size, share).distinct(), run_dir(spark, "item-sketches"))
    # Hashes above the greatest one kept can't match; this also lists the shingle lengths in use.
    tops = {r["words"]: np.uint64(r["top"]) for r in sketches.groupBy("words").agg(F.max("hash").alias("top")).collect()}

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            parts = []
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = _word_hashes(words_of(text.as_py()), known)
                for span, top in tops.items():
                    found = shingle_hashes(words, span)
                    found = np.unique(found[found <= top]).view(np.int64)
                    parts.append((np.full(len(found), name), np.full(len(found), span, np.int32), found))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)],
                                                 ["doc_id", "words", "hash"])

    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    candidates = (named.mapInArrow(hashes, "doc_id long, words int, hash long")
                  .join(sketches, ["words", "hash"]).select("doc_id", "item_id").distinct())
    candidates = write_table(candidates, run_dir(spark, "leak-candidates"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                item = words_of(r["item_text"])
                span = min(size, len(item))
                wanted = set(shingles(item, span)) if item else set()
                shared = wanted.intersection(shingles(words_of(r["text"]), span)) if item else wanted
                rows.append((r["doc_id"], r["item_id"], len(shared) / max(1, len(wanted))))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                              enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                             ["doc_id", "item_id", "containment"])

    texts = items.select("item_id", F.col("text").alias("item_text"))
    return (named.join(candidates, "doc_id").join(texts, "item_id")
            .mapInArrow(verify, "doc_id long, item_id long, containment double")
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
            .where(F.col("containment") >= share))


def without_leaks(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, share: float = CONTAINED) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that contain no item.  Rows without an id stay."""
    return docs.join(find_leaks(docs, items, size, share).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, containment."""
    return find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))
