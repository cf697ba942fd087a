"""SimHash near-duplicates: fingerprints that differ in a few bits, found by shared blocks.

A fingerprint is cut into more blocks than two close ones can differ in, so
these agree in all but a few blocks.  For each choice of blocks to agree in,
fingerprints meet on those blocks and their distance is then measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import components
from crease.llm.tables import read, set_aside
from crease.session import run_dir, write_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCKS = 6
#: Up to so many fingerprints with the same blocks are compared pair by pair; more are looked up by flipped bits.
COMPARED = 256


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text as a signed 64-bit integer; a text without words gives 0.

    Words are split at ASCII white space after A-Z are lower-cased.  A bit is set if
    it is set in more than half of the hashes of all word shingles, repeats included."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    n = len(words) - k + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 15):
        part = hashes[start:start + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The :func:`simhash` of a text column."""

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([simhash(t, shingle_words) for t in part], dtype="int64")

    return prints(text)


def _block_masks(free_blocks: int) -> list[int]:
    """For each choice of ``free_blocks`` of the blocks, the bits of all others."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [((1 << 64) - 1) ^ sum(free) for free in combinations(bits, free_blocks)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _close(prints: np.ndarray, mask: int, max_bits: int) -> np.ndarray:
    """Pairs at most ``max_bits`` apart among sorted distinct fingerprints that agree on ``mask``."""
    if len(prints) <= COMPARED:
        i, j = np.triu_indices(len(prints), 1)
        near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        return np.stack([prints[i[near]], prints[j[near]]])
    free = [np.uint64(1 << b) for b in range(64) if not mask >> b & 1]
    found = []
    for size in range(1, max_bits + 1):
        for bits in combinations(free, size):
            other = prints ^ np.bitwise_or.reduce(np.array(bits))
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            hit = (prints[at] == other) & (prints < other)
            found.append(np.stack([prints[hit], other[hit]]))
    return np.concatenate(found, axis=1)


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (``a``, ``b``) of different fingerprints at most ``max_bits`` (below 6) bits apart.

    ``prints`` has one column, ``print``.  Those sharing their fixed blocks differ
    in the free ones only, which bounds both the size of a group and its links."""
    masks = _block_masks(max_bits)
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("fixed"))
                     for i, m in enumerate(masks)))
    groups = (prints.where("print IS NOT NULL").distinct().select("print", F.explode(keys).alias("key"))
              .groupBy("key.choice", "key.fixed").agg(F.collect_list("print").alias("prints"))
              .where(F.size("prints") > 1).select("choice", "prints"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for choice, members in zip(batch.column("choice").to_pylist(), batch.column("prints")):
                found = _close(np.sort(members.values.to_numpy().view(np.uint64)), masks[choice], max_bits)
                if found.size:
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return groups.mapInArrow(pairs, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, print, component_id.

    Texts whose fingerprints are linked by steps of at most ``max_bits`` bits share a
    ``component_id``, the least ``doc_id`` among them.  Texts without words (null ones
    too) have fingerprint 0 and are linked like others.  Null ids are ignored in the
    minimum, which is null only if all ids are.  Other columns are not read."""
    found = write_table(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")),
                        run_dir(docs.sparkSession, "simhash"))
    # Equal fingerprints, copies above all, are one node from here on.
    nodes = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(close_pairs(nodes.select("print"), max_bits)).withColumnRenamed("node", "print")
    placed = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return (found.join(placed.select("print", "root").join(least, "root").drop("root"), "print")
            .select("doc_id", "print", "component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the one with the least ``doc_id`` stays.

    Rows without an id come last, and a hash of the text tells apart rows with the same id or
    none.  Rows repeating both id and text collapse to one; columns stay as they are."""
    docs, restored = set_aside(docs, ["doc_id", "text"])
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text"))
    named = docs.withColumn("_row", row)
    first = (near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
             .select(F.col("component_id").alias("_first")).distinct())
    return restored(named.join(first, F.col("_row") == F.col("_first"), "left_semi").dropDuplicates(["_row"]).drop("_row"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents by close fingerprints: doc_id, fingerprint (16 hex digits), component_id."""
    groups = near_duplicates(read(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
