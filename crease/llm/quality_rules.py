"""Quality rules: plain counts, and how much likelier a text is under trusted text than under the raw corpus.

Words and word pairs are hashed into buckets.  Two multinomials over the
buckets are estimated, one from documents marked as good and one from all
documents; a text's score is the mean log-likelihood ratio of its own words and
pairs.  Every document is judged against the same threshold, with no random draw.
The threshold lies below the ratios of nearly all trusted texts.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import hash_with_later, read, set_aside
from crease.session import run_dir, write_table

BUCKETS = 1 << 14
#: Trusted texts are counted for at most so many documents, those with the smallest hashed ids.
TRUSTED_ROWS = 20_000
#: Added to the count of each bucket, as a share of the mean count.
SMOOTHING = 0.1
#: The threshold lies below this quantile of the trusted ratios, by so many times the quantile's distance from their median.
LOW_QUANTILE = 0.01
MARGIN = 2
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SPACES = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"


def _text(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def _with_repeated_words(df: DataFrame, windows: str) -> DataFrame:
    """Add ``n_repeat_words``: words that lie in a three-word window found at least twice.

    Window hashes are sorted with their places, and places with an equal neighbour are
    repeats.  Each covers three words, less those that the next one covers.  Texts
    whose windows all differ, most of them, are not sorted."""
    numbered = F.zip_with(windows, F.sequence(F.lit(1), F.size(windows)), lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.transform("_order", lambda o: o["h"]))
    after = F.transform(F.slice("_order", 2, F.greatest(F.size("_order"), F.lit(1))), lambda o: o["h"])
    return (df
            .withColumn("_order", F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(numbered))
                        .otherwise(none))
            .withColumn("_near", F.zip_with(before, after, lambda b, a: F.struct(b.alias("b"), a.alias("a"))))
            .withColumn("_places", F.sort_array(F.array_compact(F.zip_with(
                "_order", "_near", lambda o, n: F.when((o["h"] == n["b"]) | (o["h"] == n["a"]), o["i"])))))
            .withColumn("n_repeat_words", F.aggregate(
                F.zip_with("_places", F.slice("_places", 2, F.greatest(F.size("_places"), F.lit(1))),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
                F.lit(0), lambda total, x: total + x).cast("long"))
            .drop("_order", "_near", "_places"))


def _grams(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with hashes of words and of neighbouring pairs."""
    return (docs.withColumn("_words", F.transform(_words(_text(text)), lambda w: F.xxhash64(w)))
            .withColumn("_pairs", hash_with_later(F.col("_words"), F.col("_words"), 1)))


def _bucket(h: Column) -> Column:
    return F.pmod(h, F.lit(BUCKETS)).cast("int")


def gram_weights(docs: DataFrame, trusted: DataFrame, text: str = "text") -> list[float]:
    """Log-likelihood ratio of each bucket: documents listed in ``trusted`` (doc_id) against all.

    The corpus counts cover all documents, those of trusted text at most ``TRUSTED_ROWS``, so that their ids
    can be sent to all tasks and texts stay where they are.  Counts are summed within tasks before they are
    shuffled; the result has a fixed length.  Without trusted documents, every weight is 0."""
    marks = (trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(TRUSTED_ROWS).withColumn("_good", F.lit(1)))
    grams = _grams(docs.select("doc_id", text).join(F.broadcast(marks), "doc_id", "left"), text)
    counts = (grams.select("_good", F.explode_outer(F.concat("_words", "_pairs")).alias("h")).where("h IS NOT NULL")
              .groupBy(_bucket(F.col("h")).alias("bucket"))
              .agg(F.count("*").alias("raw"), F.count("_good").alias("good")).collect())
    raw, good = [0] * BUCKETS, [0] * BUCKETS
    for c in counts:
        raw[c.bucket], good[c.bucket] = c.raw, c.good
    if not sum(good):
        return [0.0] * BUCKETS
    share = lambda n, total: (n + SMOOTHING * total / BUCKETS) / (total * (1 + SMOOTHING))
    return [math.log(share(g, sum_good) / share(r, sum_raw)) for sum_good, sum_raw in [(sum(good), sum(raw))]
            for g, r in zip(good, raw)]


def with_quality_rules(docs: DataFrame, weights: list[float], text: str = "text") -> DataFrame:
    """Add the counts, ``likelihood_ratio`` and ``base_failed`` to every row.

    Null texts count as empty; a text without words has ratio 0 and fails for its
    length.  Columns of ``docs`` with the same names are replaced."""
    docs, restored = set_aside(docs, ["doc_id", text])
    table = F.lit(np.array(weights))
    add = lambda total, h: total + F.get(table, _bucket(h))
    own = _text(text)
    lines = F.filter(F.split(own, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    n = F.size("_words")
    grams = _grams(docs, text).withColumn("_windows", hash_with_later(F.col("_pairs"), F.col("_words"), 2))
    return restored(_with_repeated_words(grams, "_windows")
                    .withColumns({
                        "n_words": n.cast("long"),
                        "word_chars": F.length(F.regexp_replace(own, SPACES, "")).cast("long"),
                        "n_symbols": (F.length(own) - F.length(F.translate(own, SYMBOLS, ""))).cast("long"),
                        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                        "likelihood_ratio": F.aggregate("_pairs", F.aggregate("_words", F.lit(0.0), add), add)
                        / F.greatest(F.size("_words") + F.size("_pairs"), F.lit(1)),
                    })
                    .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                                | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
                    .drop("_words", "_pairs", "_windows"))


def least_ratio(judged: DataFrame, trusted: DataFrame) -> float:
    """The threshold for ``likelihood_ratio``, from all documents listed in ``trusted`` that pass the counts.

    Ratios are rounded, which bounds how many values the quantiles hold.  Without
    such documents there is no threshold (minus infinity)."""
    good = judged.where("NOT base_failed").join(trusted.select("doc_id").distinct(), "doc_id", "left_semi")
    found = good.agg(F.percentile(F.round("likelihood_ratio", 4), F.array(F.lit(LOW_QUANTILE), F.lit(0.5)))).first()[0]
    return found[0] - MARGIN * (found[1] - found[0]) if found else -math.inf


def with_verdict(judged: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add ``kept``: the text passes the counts, and its ratio is at least the threshold.

    ``judged`` comes from :func:`with_quality_rules` and is read twice."""
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("likelihood_ratio") >= least_ratio(judged, trusted)))


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document by counts and likelihood ratio; labels of quality 1 mark the trusted ones."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    trusted = read(spark, base, "labels").where("quality = 1")
    judged = with_quality_rules(docs, gram_weights(docs, trusted)).drop("text")
    return (with_verdict(write_table(judged, run_dir(spark, "quality-rules")), trusted)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likelihood_ratio"))
