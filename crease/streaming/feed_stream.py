"""Structured Streaming over the ball feed.

Every micro-batch is kept as plain Parquet in a folder named by its batch id.
Current balls, and the scores and counts over them, are grouped from all kept
batches when they are read, so they include each batch as soon as it is in.
"Latest version wins" gives the same balls for any split of the feed into
batches, any order, any lateness and any repeated batch; no watermark is used.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.innings import innings_totals
from crease.sources.feed import FEED_COLUMNS, latest_per_delivery, rejection_reason, trim_names
from crease.sources.tables import DELIVERIES_SCHEMA


class KeptFeed:
    """All batches of the feed under one folder, each in ``batch=<id>``.

    A batch that is written again after a failure adds a second copy: copies of
    valid balls change nothing, and of rejected rows only the last copy counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Keep a batch: its rows as sent, each with the rule it breaks, if any."""
        (batch.select(*FEED_COLUMNS, rejection_reason().alias("reason"), F.lit(time.time_ns()).alias("copy"))
         .write.mode("append").parquet(f"{self.folder}/batch={batch_id}"))

    def _rows(self) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DELIVERIES_SCHEMA) + ", reason string, copy bigint, batch bigint"
        try:
            return self.spark.read.schema(columns).parquet(self.folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], columns)  # no batch has come yet

    def balls(self) -> DataFrame:
        """The current balls: per delivery_id the latest valid version, names trimmed."""
        return trim_names(latest_per_delivery(self._rows().where("reason IS NULL").select(*FEED_COLUMNS)))

    def rejected(self) -> DataFrame:
        """Every rejected row with the first rule it breaks."""
        rows = self._rows().where("reason IS NOT NULL")
        last = rows.groupBy("batch").agg(F.max("copy").alias("copy"))
        return rows.join(last, ["batch", "copy"], "left_semi").select(*FEED_COLUMNS, "reason")


def live_scores(balls: DataFrame) -> DataFrame:
    """Runs, wickets and balls of each innings so far, and when its last ball was recorded."""
    return innings_totals(balls, F.max("recorded_at").alias("last_recorded_at"))


def matchup_counts(balls: DataFrame) -> DataFrame:
    """Balls, runs and dismissals of each batter and bowler, both known."""
    b = balls.filter(F.col("batsman").isNotNull() & F.col("bowler").isNotNull())
    return b.groupBy("batsman", "bowler").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("runs").cast("long").alias("runs"),
        F.count_if(F.col("is_wicket") & (F.col("player_out") == F.col("batsman"))).alias("dismissals"))


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ball feed as a stream with its declared schema (a folder or a glob of Parquet files)."""
    reader = spark.readStream.schema(DELIVERIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_feed_stream(spark: SparkSession, source: str, kept: KeptFeed, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the feed, batch by batch, with checkpointed progress.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query.  A batch is
    kept before its progress is recorded, so a restart repeats it or moves on.
    """
    stream = feed_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(kept.add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
