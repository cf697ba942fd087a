"""Line dedup: an exact set-similarity join on the word shingles of lines.

Two lines match if their sets of five-word shingles have a Jaccard similarity of
at least 0.8.  Shingles of a line are ordered from rare to common; two matching
lines then share one among their first few, and the place of that one and the
sizes of the sets rule out most other pairs before the sets are compared.

All work is done by built-in functions.  Arrays are exploded with the outer form of
``explode``, as the plain one adds a filter that computes them a second time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.tables import read
from crease.session import run_dir, write_table

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Words are counted in so many buckets (2 to this power) to tell common ones from rare ones.
BUCKET_BITS = 14
#: Characters other than blanks and line ends that part words.
SPACES = "\t\v\f\r"


class Corpus(NamedTuple):
    """What is known of all texts: rank of each bucket of words, rarest first, and the range of ids."""

    ranks: list[int]
    first_doc: int
    last_doc: int


def _lower(text: str) -> Column:
    """The text in lower case, with blanks and line ends as the only white space."""
    lower = F.lower(text)
    odd = [F.contains(F.col(text), F.lit(c)) for c in SPACES]
    return F.when(odd[0] | odd[1] | odd[2] | odd[3], F.translate(lower, SPACES, " " * len(SPACES))).otherwise(lower)


def _text_lines(text: str) -> Column:
    return F.split(_lower(text), "\n")


def _bucket(word: Column) -> Column:
    """The bucket of a word's hash."""
    return word.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)).cast("int")


def _shingled(lines: DataFrame, number: Callable[[Column, Column], Column] = lambda shingle, first: shingle) -> DataFrame:
    """``lines`` with hashes of the words of ``line`` and a number for each run of five words.

    ``number`` makes it from the hashes of the run and of its first word.  A line of fewer
    words has one shingle, of all its words."""
    words = F.transform(F.array_remove(F.split("line", " "), ""), lambda word: F.xxhash64(word))
    runs = F.slice("words", F.lit(1), F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1)))
    # Missing words after the end of a short line don't change a hash.
    return lines.withColumn("words", words).drop("line").withColumn("shingles", F.transform(
        runs, lambda word, i: number(F.xxhash64(word, *[F.get("words", i + k) for k in range(1, SHINGLE_WORDS)]), word)))


def _survey(texts: DataFrame) -> Corpus:
    """Count the words of all texts in buckets, and find the range of their ids."""
    words = F.split(F.replace(_lower("text"), F.lit("\n"), F.lit(" ")), " ")
    found = (texts.select(F.explode_outer(words).alias("word")).where("word <> ''")
             .groupBy(_bucket(F.xxhash64("word")).alias("bucket")).agg(F.count("*").alias("n")).collect())
    counts = {r["bucket"]: r["n"] for r in found}
    ranks = [0] * (1 << BUCKET_BITS)
    for rank, bucket in enumerate(sorted(range(len(ranks)), key=lambda b: counts.get(b, 0))):
        ranks[bucket] = rank
    return Corpus(ranks, *(n or 0 for n in texts.agg(F.min("doc_id"), F.max("doc_id")).first()))


def _place(corpus: Corpus) -> Column:
    """One number that orders lines by document, then from top to bottom: a long where all places fit, else a decimal."""
    lines = 1 << 31  # more than a text can have
    if (corpus.last_doc - corpus.first_doc + 1) * lines < 1 << 63:
        return (F.col("doc_id") - F.lit(corpus.first_doc)) * F.lit(lines).cast("long") + F.col("line_no")
    return F.col("doc_id").cast("decimal(20,0)") * F.lit(lines).cast("decimal(10,0)") + F.col("line_no")


def _parities(shingles: str) -> Column:
    """64 bits, each telling whether an odd number of the shingles falls to it.

    A shingle that only one of two sets has changes one bit, so sets differ in at least as many
    shingles as their parities in bits."""
    bit = lambda shingle: F.call_function("shiftleft", F.lit(1).cast("long"), shingle.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda bits, shingle: bits.bitwiseXOR(bit(shingle)))


def _rare_shingles(lines: DataFrame, corpus: Corpus) -> DataFrame:
    """For each line: doc_id, line_no, place, a digest of its words, size and parities of its set, and its rarest shingles in order.

    These are as many as a matching line can't all lack.  The rank of its first word's bucket leads
    a shingle's number, as a shingle is at most as common as each of its words."""
    ranks = F.lit(np.array(corpus.ranks))
    room = 63 - BUCKET_BITS
    ranked = lambda shingle, first: F.shiftleft(F.get(ranks, _bucket(first)), room).bitwiseOR(F.shiftrightunsigned(shingle, 64 - room))
    size = F.size("tokens")
    return (_shingled(lines, ranked).withColumn("tokens", F.sort_array(F.array_distinct("shingles")))
            .select("doc_id", "line_no", _place(corpus).alias("place"), F.xxhash64("words").alias("digest"),
                    F.xxhash64(F.lit(1), "words").alias("digest_2"), size.alias("size"), _parities("tokens").alias("bits"),
                    F.slice("tokens", F.lit(1), size - F.ceil(size * SIMILARITY - 1e-9).cast("int") + 1).alias("tokens")))


def _needed(a: Column, b: Column) -> Column:
    """Shingles that sets of these sizes must share to match."""
    return F.ceil(SIMILARITY / (1 + SIMILARITY) * (a + b) - 1e-9)


def _may_match(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """False only for sets that can't match, by their sizes and parities."""
    total = a["size"] + b["size"]
    return ((F.least(a["size"], b["size"]) >= SIMILARITY * F.greatest(a["size"], b["size"]) - 1e-9)
            & (F.bit_count(a["bits"].bitwiseXOR(b["bits"])) <= total - 2 * _needed(a["size"], b["size"])))


def _whole_sets(places: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """All different shingles of the lines at these places: place, shingles."""
    chosen = (lines.select("doc_id", "line_no", "place").join(places, "place", "left_semi")
              .groupBy("doc_id").agg(F.collect_set(F.struct("line_no", "place")).alias("chosen")))
    # The lines are bound to a name first, so that a text is split once.
    picked = F.transform(F.array(_text_lines("text")), lambda all_lines: F.transform("chosen", lambda c: F.struct(
        c["place"].alias("place"), F.get(all_lines, c["line_no"]).alias("line"))))[0]
    return (_shingled(texts.join(chosen, "doc_id").select(F.explode_outer(picked).alias("at")).select("at.place", "at.line"))
            .select("place", F.array_distinct("shingles").alias("shingles")))


def _matches(pairs: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """The later lines of those pairs (place, first) whose whole sets are similar enough."""
    spark = pairs.sparkSession
    pairs = write_table(pairs.distinct(), run_dir(spark, "line-pairs"))
    places = pairs.select("place").union(pairs.select("first")).distinct()
    sets = write_table(_whole_sets(places, lines, texts), run_dir(spark, "compared-lines"))
    firsts = sets.select(F.col("place").alias("first"), F.col("shingles").alias("first_shingles"))
    shared = F.size(F.array_intersect("shingles", "first_shingles"))
    return write_table(pairs.join(sets, "place").join(firsts, "first")
                       .where(shared >= _needed(F.size("shingles"), F.size("first_shingles"))).select("place").distinct(),
                       run_dir(spark, "repeated-lines"))


def repeated_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Of different lines (doc_id, line_no, place, size, bits, tokens) of ``texts``, the places of those that match an earlier one.

    Every line is first compared with the earliest line of each of its rare
    shingles, which settles large groups of near-copies without pairing them up; lines that
    match none of these are then compared with all others they may match.  Sizes and parities
    rule out nearly all pairs that don't match before whole sets are made."""
    spark = lines.sparkSession
    # One shuffle finds the first line of each token and drops tokens of a single line.
    of_token = Window.partitionBy("token").orderBy("place")
    shared = write_table(lines.select("place", F.posexplode("tokens").alias("at", "token"))
                         .withColumns({"first": F.first("place").over(of_token), "next": F.lead("place").over(of_token)})
                         .where("first < place OR next IS NOT NULL").drop("next"), run_dir(spark, "shared-shingles"))
    shared = write_table(shared.join(lines.select("place", "size", "bits"), "place"), run_dir(spark, "sized-shingles"))
    other = shared.withColumnsRenamed({c: f"other_{c}" for c in ("place", "first", "at", "size", "bits")})
    one, two = ({c: F.col(start + c) for c in ("place", "first", "at", "size", "bits")} for start in ("", "other_"))

    def pairs(later: DataFrame, others: DataFrame, *conditions: Column) -> DataFrame:
        met = later.withColumnRenamed("token", "own_token").join(others, reduce(and_, conditions, F.col("own_token") == F.col("token")) & _may_match(one, two))
        return met.select("place", two["place"].alias("first"))

    settled = _matches(pairs(shared.where("first < place"), other.where("other_first = other_place")), lines, texts)
    left = F.least(one["size"] - one["at"], two["size"] - two["at"])
    open_pairs = pairs(shared.join(settled, "place", "left_anti"), other, two["place"] < one["place"], two["place"] != one["first"],
                       left >= _needed(one["size"], two["size"]))
    return settled.union(_matches(open_pairs, lines, texts))


def _without(text: str, removed: str) -> Column:
    """The text without the lines of these numbers."""
    return F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed)), lambda i: F.get(lines, i)), "\n"))[0]


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each line of ``text`` removed that matches an earlier one, plus ``n_removed``.

    Earlier means a smaller doc_id, or the same and further up.  Lines are compared in
    lower case and without regard to white space.  Blank lines always stay, so null and
    empty texts are unchanged; a text all of whose lines are repeats becomes empty, and its
    row stays.  Rows without an id are returned as they are.  Rows sharing an id must have
    equal texts and are treated alike.  An existing ``n_removed`` is replaced."""
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    worded = (texts.select("doc_id", F.posexplode_outer(_text_lines("text")).alias("line_no", "line"))
              .where(F.trim("line") != ""))
    lines = write_table(_rare_shingles(worded, _survey(texts)), run_dir(spark, "lines"))
    # Copies are settled by digest; only the first of each goes on.
    firsts = write_table(lines.groupBy("digest", "digest_2").agg(F.min("place").alias("place")).select("place"), run_dir(spark, "first-lines"))
    different = lines.drop("digest", "digest_2").join(firsts, "place", "left_semi")
    kept = firsts.join(repeated_lines(different, texts), "place", "left_anti")
    # Written first, so that what these joins put on disk is gone before whole texts are shuffled.
    removed = write_table(lines.select("doc_id", "line_no", "place").join(kept, "place", "left_anti")
                          .groupBy("doc_id").agg(F.collect_set("line_no").alias("_removed")), run_dir(spark, "removed-lines"))
    # Other columns go by number meanwhile, so that none can clash with those made here.
    others = {c: f"other {i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_removed")}
    return (docs.drop("n_removed").withColumnsRenamed(others).join(removed, "doc_id", "left")
            .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(_without("text", "_removed")))
            .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)))
            .select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns if c != "n_removed"], "n_removed"))


def dedup_document_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without lines that match an earlier one: doc_id, n_removed, text."""
    return drop_repeated_lines(read(spark, base, "documents").select("doc_id", "text")).select("doc_id", "n_removed", "text")
