"""Per-innings batting and bowling cards, partnerships and batting positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import ball_number

INNINGS_KEY = ("match_id", "innings")


def _count(pred) -> F.Column:
    return F.count_if(pred)


def batting_scorecards(balls: DataFrame) -> DataFrame:
    """Each batter's runs, balls, fours, sixes, dots and dismissal per innings.

    A ball yields a facing row for its striker and, when someone is out, an
    out row for that player; one aggregate per (innings, player) combines
    them, so the balls are scanned and shuffled once.  A player out on
    several balls takes the kind of the first.
    """
    b = balls.withColumn("ball_number", ball_number())
    facing = F.struct(F.col("batsman").alias("player_name"), F.col("runs"), F.col("is_wicket"),
                      F.lit(True).alias("faced"), F.lit(None).cast("struct<bn:int,id:long,kind:string>").alias("out"))
    out = F.struct(F.col("player_out").alias("player_name"), F.lit(0).alias("runs"), F.lit(False).alias("is_wicket"),
                   F.lit(False).alias("faced"),
                   F.struct(F.col("ball_number").alias("bn"), F.col("delivery_id").alias("id"),
                            F.col("dismissal_kind").alias("kind")).alias("out"))
    rows = (b.select(*INNINGS_KEY, F.inline(F.array(facing, F.when(F.col("player_out").isNotNull(), out))))
            .filter(F.col("player_name").isNotNull()))
    faced = F.col("faced")
    cards = rows.groupBy(*INNINGS_KEY, "player_name").agg(
        F.sum(F.when(faced, F.col("runs"))).cast("long").alias("runs"),
        F.count_if(faced).alias("balls"),
        F.count_if(faced & (F.col("runs") == 4)).alias("fours"),
        F.count_if(faced & (F.col("runs") == 6)).alias("sixes"),
        F.count_if(faced & (F.col("runs") == 0) & ~F.col("is_wicket")).alias("dots"),
        F.min("out").alias("_first_out"))
    return (cards.filter(F.col("balls") > 0)
            .select(*INNINGS_KEY, "player_name", "runs", "balls", "fours", "sixes", "dots",
                    F.col("_first_out").isNotNull().alias("out"), F.col("_first_out.kind").alias("dismissal_kind")))


def bowler_wicket() -> F.Column:
    """A wicket credited to the bowler: every wicket ball except run outs."""
    return F.col("is_wicket") & F.coalesce(F.col("dismissal_kind") != "run out", F.lit(True))


def bowling_scorecards(balls: DataFrame) -> DataFrame:
    """Each bowler's balls, runs, wickets, dot balls and maidens per innings.

    Aggregates per over first (one shuffle with map-side combine), so a
    maiden is known from the over's ball set and runs, then rolls the overs up
    per bowler.
    """
    overs = (balls.filter(F.col("bowler").isNotNull())
             .groupBy(*INNINGS_KEY, F.col("bowler").alias("player_name"), "over_no")
             .agg(F.count(F.lit(1)).alias("balls"),
                  F.sum("runs").cast("long").alias("runs"),
                  _count(bowler_wicket()).alias("wickets"),
                  _count(F.col("runs") == 0).alias("dots"),
                  F.bit_or(F.expr("shiftleft(1, ball_in_over)")).alias("_ball_set")))
    all_six = 0b1111110
    return overs.groupBy(*INNINGS_KEY, "player_name").agg(
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
        F.sum("dots").alias("dots"),
        _count((F.col("_ball_set") == all_six) & (F.col("runs") == 0)).alias("maidens"))


def partnerships(balls: DataFrame) -> DataFrame:
    """Runs and balls per unordered pair of batters at the crease, per innings."""
    b = balls.filter(F.col("batsman").isNotNull() & F.col("non_striker").isNotNull())
    return b.groupBy(*INNINGS_KEY,
                     F.least("batsman", "non_striker").alias("player_a"),
                     F.greatest("batsman", "non_striker").alias("player_b")).agg(
        F.sum("runs").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("balls"))


def runs_by_batting_position(lineups: DataFrame, cards: DataFrame) -> DataFrame:
    """Runs and balls by batting position for lineup entries whose batter faced a ball."""
    joined = lineups.join(cards.select(*INNINGS_KEY, "player_name", "runs", "balls"),
                          [*INNINGS_KEY, "player_name"], "inner")
    return (joined.groupBy("position").agg(
                F.count(F.lit(1)).alias("innings_batted"),
                F.sum("runs").alias("runs"),
                F.sum("balls").alias("balls"))
            .withColumn("runs_per_innings", F.col("runs") / F.col("innings_batted")))
