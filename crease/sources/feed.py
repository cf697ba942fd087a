"""The ball feed: validation, trimming, quarantine and the current-ball view.

A feed row is one legal ball as sent by the scoring service.  The feed repeats
rows, sends corrections of a ball later (same ``delivery_id``, later
``recorded_at``) and carries a few malformed rows.  Every statistic in the
library is computed over *current balls*: valid rows, names trimmed, and per
``delivery_id`` only the latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import RUN_VALUES, ball_number, trim_name
from crease.session import write_table

FEED_COLUMNS = ("delivery_id", "match_id", "innings", "over_no", "ball_in_over", "batsman",
                "non_striker", "bowler", "runs", "is_wicket", "dismissal_kind", "player_out",
                "recorded_at")

NAME_COLUMNS = ("batsman", "non_striker", "bowler", "player_out")

# Validation rules in the order they are checked; a row's reason is the first it breaks.
RULES = ("runs_null", "runs_range", "innings_range", "over_range", "ball_range", "batsman_missing")


def _fails(pred: Column) -> Column:
    """True unless the predicate is definitely true (a null check fails)."""
    return ~F.coalesce(pred, F.lit(False))


def rejection_reason() -> Column:
    """Name of the first validation rule a feed row breaks, or null for a valid row."""
    runs, innings = F.col("runs"), F.col("innings")
    over_no, ball = F.col("over_no"), F.col("ball_in_over")
    return (F.when(runs.isNull(), F.lit("runs_null"))
            .when(_fails(runs.isin(*RUN_VALUES)), F.lit("runs_range"))
            .when(_fails(innings.isin(1, 2)), F.lit("innings_range"))
            .when(_fails(over_no.between(1, 20)), F.lit("over_range"))
            .when(_fails(ball.between(1, 6)), F.lit("ball_range"))
            .when(trim_name("batsman").isNull(), F.lit("batsman_missing")))


def is_valid() -> Column:
    """Predicate form of the validation rules."""
    return (F.col("runs").isin(*RUN_VALUES) & F.col("innings").isin(1, 2)
            & F.col("over_no").between(1, 20) & F.col("ball_in_over").between(1, 6)
            & trim_name("batsman").isNotNull())


def quarantine(feed: DataFrame) -> DataFrame:
    """Rows failing validation, unchanged, with the first rule broken as ``reason``."""
    return (feed.select(*FEED_COLUMNS, rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def trim_names(df: DataFrame) -> DataFrame:
    return df.withColumns({c: trim_name(c) for c in NAME_COLUMNS})


def _valid_untrimmed(feed: DataFrame) -> DataFrame:
    return feed.select(*FEED_COLUMNS).filter(is_valid())


def valid_rows(feed: DataFrame) -> DataFrame:
    """Valid rows with trimmed names; repeats and corrections still present."""
    return trim_names(_valid_untrimmed(feed))


def clean_rows(feed: DataFrame) -> DataFrame:
    """One row per distinct valid trimmed row; every corrected version of a ball stays."""
    return valid_rows(feed).dropDuplicates()


def latest_per_delivery(rows: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """Per delivery_id the row with the latest recorded_at.

    Rows are shuffled once by delivery_id and the top row of each key is
    kept by a row_number window.  Nothing is sorted or combined before the
    shuffle: delivery_id is nearly unique, so map-side combining would sort
    every row for almost no reduction.  Rows equal in (delivery_id,
    recorded_at) are copies, so the pick is deterministic.

    Pass ``cluster_by`` (columns that are functions of delivery_id, such as a
    storage bucket) to shuffle by those instead, so rows leave the step
    grouped for writing.
    """
    keys = list(cluster_by or [])
    latest = Window.partitionBy(*keys, "delivery_id").orderBy(F.col("recorded_at").desc())
    return (rows.repartition(*(keys or ["delivery_id"]))
            .withColumn("_rank", F.row_number().over(latest))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def current_balls(feed: DataFrame) -> DataFrame:
    """The current ball table: valid, trimmed, latest version of each delivery.

    Names are trimmed after the shuffle, so that work is spread over the
    reduce tasks; trimming never changes which version is the latest.
    """
    return trim_names(latest_per_delivery(_valid_untrimmed(feed)))


def current_balls_by_match(feed: DataFrame, folder: str) -> DataFrame:
    """The same rows as :func:`current_balls`, written with the balls of a match together.

    Versions of a ball are compared within their match first, so whole rows are shuffled once,
    and sums per player or over then start from few rows per task.  Balls that a correction moved
    to another match are found by their ids alone and compared once more."""
    balls = write_table(trim_names(latest_per_delivery(_valid_untrimmed(feed), ["match_id"])), f"{folder}/balls")
    moved = write_table(balls.groupBy(F.col("delivery_id").alias("moved")).count().where("count > 1").select("moved"), f"{folder}/moved")
    if moved.isEmpty():
        return balls
    is_moved = F.col("delivery_id").eqNullSafe(F.col("moved"))
    return balls.join(moved, is_moved, "left_anti").unionByName(latest_per_delivery(balls.join(moved, is_moved, "left_semi")))


def with_ball_number(balls: DataFrame) -> DataFrame:
    return balls.withColumn("ball_number", ball_number())
