"""Jobs that keep the current balls up to date: batch merges and streaming ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import run_dir
from crease.sources.tables import read_table, table_path
from crease.streaming.feed_stream import KeptFeed, live_scores, matchup_counts, run_feed_stream

# Batches the feed is split into when a whole table is merged as a batch job.
UPSERT_BATCHES = 2


def upsert_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Merge the feed in several batches into fresh current balls by delivery_id; latest version wins."""
    feed = read_table(spark, base, "deliveries")
    part = F.pmod(F.xxhash64("delivery_id", "recorded_at"), F.lit(UPSERT_BATCHES))
    kept = KeptFeed(spark, run_dir(spark, "upsert_deliveries"))
    for i in range(UPSERT_BATCHES):
        kept.add(feed.filter(part == i), i)
    return kept.balls()


def _streamed(spark: SparkSession, base: str, job: str) -> KeptFeed:
    out = run_dir(spark, job)
    kept = KeptFeed(spark, f"{out}/feed")
    # A glob lets the file stream source read a single-file table as well as a folder.
    run_feed_stream(spark, table_path(base, "deliveries") + "*", kept, f"{out}/checkpoint")
    return kept


def stream_ingest_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed into current balls; rejected rows are kept beside them with the rule they break."""
    return _streamed(spark, base, "stream_ingest_deliveries").balls()


def stream_live_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed and keep runs, wickets and balls per innings up to date."""
    return live_scores(_streamed(spark, base, "stream_live_scores").balls())


def stream_matchup_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed and keep batter-bowler balls, runs and dismissals up to date."""
    return matchup_counts(_streamed(spark, base, "stream_matchup_counts").balls())
