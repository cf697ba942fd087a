"""The corpus pipeline: from raw documents to token ids, one stage at a time.

Each stage takes (spark, docs, base) and returns a table that is written as
Parquet and read again as the next stage's input.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontaminate, line_dedup, quality_model, sentencepieces, simhash
from crease.llm.tables import read
from crease.session import run_dir, write_table


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model.train(docs, read(spark, base, "labels"))
    return quality_model.with_quality(docs, model).where("predicted = 1").select(docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove lines that match an earlier one; ``n_chars`` follows the text."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, read(spark, base, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document that is left, with the text they decode to."""
    return sentencepieces.tokenize(docs)


STAGES = [
    ("quality", quality),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over the documents of a folder; each stage's table stays in the run's folder."""
    folder, docs = run_dir(spark, "corpus"), read(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, base), f"{folder}/{number}")
    return docs
