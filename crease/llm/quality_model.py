"""Quality classifier: a factorisation machine over hashed words and text structure.

A text becomes a sparse vector of hashed words (term share, unit length) and a
few figures on its structure and size.  The machine adds to a linear model one
product per pair of features, whose weights are inner products of short factor
vectors; the sum over all pairs is half of (sum of factors)^2 - (sum of squared
factors), so scoring costs one pass over the features that a text has.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import read

WORD_BUCKETS = 1 << 11
FACTORS = 8
#: At most so many labelled texts are used for fitting, those with the smallest keyed hashes.
FIT_ROWS = 4000
ACCEPT = 0.7
HELD_OUT_OF_FOUR = 2

SYMBOLS = b"#*$%&|<>"
STRUCTURE = ("log characters", "log words", "characters per word", "symbols", "exclamation marks", "capitals",
             "digits", "distinct words", "commonest word", "words equal to the one before", "log line length",
             "distinct lines")


def _byte_classes() -> np.ndarray:
    table = np.zeros((256, 4))
    for column, members in enumerate((SYMBOLS, b"!", bytes(range(65, 91)), bytes(range(48, 58)))):
        table[list(members), column] = 1
    return table


BYTE_CLASSES = _byte_classes()


def features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, their weights, and the structure figures of a whole text (null: empty)."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    n, chars = max(1, len(words)), max(1, len(text))
    same = sum(map(str.__eq__, words, words[1:]))
    shares = (np.bincount(raw, minlength=256) @ BYTE_CLASSES) / chars
    shape = np.array([math.log1p(len(text)), math.log1p(len(words)), chars / n, *shares, len(counts) / n,
                      max(counts.values(), default=0) / n, same / n, math.log1p(chars / len(lines)),
                      len(set(lines)) / len(lines)])
    buckets = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % WORD_BUCKETS for w in counts), np.int64, len(counts))
    weights = np.fromiter(counts.values(), np.float64, len(counts))
    return buckets, weights / max(1e-9, math.sqrt(float(weights @ weights))), shape


@dataclass
class FactorisationMachine:
    """Bias, linear weights and factors; structure figures follow the word buckets."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def scaled(self, shape: np.ndarray) -> np.ndarray:
        return np.clip((shape - self.centre) / self.spread, -4, 4) / math.sqrt(len(STRUCTURE))

    def score(self, text: str | None) -> float:
        buckets, weights, shape = features(text)
        at = np.concatenate([buckets, np.arange(WORD_BUCKETS, WORD_BUCKETS + len(STRUCTURE))])
        x = np.concatenate([weights, self.scaled(shape)])
        v = self.factors[at]
        pairs = 0.5 * float(((x @ v) ** 2 - (x**2) @ (v**2)).sum())
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + float(x @ self.linear[at]) + pairs)))))


def fit(rows: list[tuple], rounds: int = 40, step: float = 0.02, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit on rows of (buckets, weights, structure, label) with Adam on the logistic loss.

    No rows, or rows of one label only, give a constant score: the smoothed share of label 1."""
    rng = np.random.default_rng(seed)
    width = WORD_BUCKETS + len(STRUCTURE)
    labels = np.array([r[3] for r in rows], dtype=np.float64)
    share = (labels.sum() + 1) / (len(rows) + 2)
    shapes = np.array([r[2] for r in rows]) if rows else np.zeros((1, len(STRUCTURE)))
    model = FactorisationMachine(math.log(share / (1 - share)), np.zeros(width), np.zeros((width, FACTORS)),
                                 shapes.mean(0), shapes.std(0) + 1e-3)
    if len(set(labels)) < 2:
        return model
    x = np.zeros((len(rows), width))
    for i, (buckets, weights, shape, _) in enumerate(rows):
        np.add.at(x[i], np.asarray(buckets, dtype=np.int64), weights)
        x[i, WORD_BUCKETS:] = model.scaled(np.asarray(shape))
    p = {"b": np.array([model.bias]), "w": model.linear, "v": rng.normal(0, 0.05, (width, FACTORS))}
    mean, square, t = {k: 0.0 for k in p}, {k: 0.0 for k in p}, 0
    for _ in range(rounds):
        order = rng.permutation(len(rows))
        for part in np.array_split(order, max(1, len(rows) // 256)):
            a, t = x[part], t + 1
            s = a @ p["v"]
            z = p["b"][0] + a @ p["w"] + 0.5 * (s**2 - (a**2) @ (p["v"] ** 2)).sum(1)
            g = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[part]) / len(part)
            grad = {"b": np.array([g.sum()]), "w": a.T @ g + decay * p["w"],
                    "v": a.T @ (s * g[:, None]) - ((a**2).T @ g)[:, None] * p["v"] + decay * p["v"]}
            for k in p:
                mean[k] = 0.9 * mean[k] + 0.1 * grad[k]
                square[k] = 0.999 * square[k] + 0.001 * grad[k] ** 2
                p[k] = p[k] - step * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
    return FactorisationMachine(float(p["b"][0]), p["w"], p["v"], model.centre, model.spread)


def _fold():
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))


def train(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled texts outside the held-out fold.

    The sample is drawn from the labels by keyed hash, so only its texts are
    fetched, and only their feature vectors, a bounded amount, leave the tasks."""
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
              .where((_fold() != HELD_OUT_OF_FOUR) & F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "buckets": [f[0] for f in found],
                                "weights": [f[1] for f in found], "shape": [f[2] for f in found],
                                "quality": batch["quality"]})

    # The limit above bounds what is broadcast.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .mapInPandas(vectors, "doc_id long, buckets array<long>, weights array<double>, "
                                    "shape array<double>, quality int").collect())
    sample.sort(key=lambda r: (r.doc_id, r.quality, r.buckets))
    return fit([(r.buckets, r.weights, r.shape, r.quality) for r in sample[:rows]])


def with_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a score of 0.7 on).

    Every row is scored on its whole text; null counts as empty and gets a score
    too.  Equal texts get equal scores.  Columns of those names are replaced."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([model.score(t) for t in part], dtype="float64")

    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's quality: doc_id, held_out, score, predicted."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    model = train(docs, read(spark, base, "labels"))
    return with_quality(docs, model).select("doc_id", (_fold() == HELD_OUT_OF_FOUR).alias("held_out"),
                                            "score", "predicted")
