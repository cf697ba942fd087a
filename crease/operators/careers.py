"""Career and season figures per player from current balls.

Player-level aggregates are hash aggregates with a partial step, so a star
batter who faces a tenth of all balls is pre-combined on every map task and
never concentrates rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import ratio_half_up
from crease.operators.scorecards import bowler_wicket
from crease.operators.windows import ranked_trailing_sum, sums_before


def _dismissed_batsman() -> F.Column:
    return F.col("is_wicket") & (F.col("player_out") == F.col("batsman"))


def batting_stats(balls: DataFrame) -> DataFrame:
    """Runs, balls, outs, average and strike rate per batter.

    ``outs`` counts balls (faced by anyone) whose player_out is the batter, so
    run outs at the non-striker's end count too.  Each ball contributes a
    facing row for its striker and an out row for its player_out, and one
    aggregate sums both: one scan, one shuffle.
    """
    sides = balls.select(F.inline(F.array(
        F.struct(F.col("batsman").alias("player_name"), F.col("runs").cast("long").alias("runs"),
                 F.lit(1).alias("faced"), F.lit(0).alias("out")),
        F.struct(F.col("player_out").alias("player_name"), F.lit(0).cast("long").alias("runs"),
                 F.lit(0).alias("faced"), F.lit(1).alias("out")))))
    s = (sides.filter(F.col("player_name").isNotNull())
         .groupBy("player_name").agg(F.sum("runs").alias("runs"), F.sum("faced").cast("long").alias("balls"),
                                     F.sum("out").cast("long").alias("outs"))
         .filter(F.col("balls") > 0))
    return s.select("player_name", "runs", "balls", "outs",
                    ratio_half_up("runs", "outs").alias("batting_average"),
                    ratio_half_up(F.col("runs") * 100, "balls").alias("strike_rate"))


def bowling_stats(balls: DataFrame) -> DataFrame:
    """Runs conceded, balls, wickets, overs, average, economy and strike rate per bowler."""
    s = (balls.filter(F.col("bowler").isNotNull())
         .groupBy(F.col("bowler").alias("player_name")).agg(
             F.sum("runs").cast("long").alias("runs_conceded"),
             F.count(F.lit(1)).alias("balls"),
             F.count_if(bowler_wicket()).alias("wickets")))
    return s.select("player_name", "runs_conceded", "balls", "wickets",
                    (F.col("balls") / 6.0).alias("overs"),
                    ratio_half_up("runs_conceded", "wickets").alias("bowling_average"),
                    ratio_half_up(F.col("runs_conceded") * 6, "balls").alias("economy_rate"),
                    ratio_half_up("balls", "wickets").alias("bowling_strike_rate"))


def figures_before_match(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Career figures of each player as they stood before each match they appear in.

    Only matches with an earlier start count, so those that start together do not count for each
    other.  Each ball gives a row to its batter, partner, bowler and whoever is out; they are summed per match first.
    """
    counts = ("runs", "balls", "outs", "runs_conceded", "balls_bowled", "wickets")

    def share(name: str, appears: bool, **own) -> F.Column:
        return F.struct(F.col(name).alias("player_name"), F.lit(appears).alias("appears"),
                        *(own.get(c, F.lit(0)).cast("long").alias(c) for c in counts))

    sides = F.array(share("batsman", True, runs=F.col("runs"), balls=F.lit(1)), share("non_striker", True),
                    share("bowler", True, runs_conceded=F.col("runs"), balls_bowled=F.lit(1), wickets=bowler_wicket()),
                    share("player_out", False, outs=F.lit(1)))
    # Balls are brought together by match first: one narrow row each, where their players would be four.
    together = balls.select("match_id", "batsman", "non_striker", "bowler", "player_out", "runs", "is_wicket", "dismissal_kind").repartition("match_id")
    per_match = (together.select("match_id", F.inline(sides)).where("player_name IS NOT NULL").groupBy("match_id", "player_name")
                 .agg(F.max("appears").alias("appears"), *(F.sum(c).alias(c) for c in counts))
                 .join(matches.select("match_id", "start_at"), "match_id"))
    s = sums_before(per_match, "player_name", F.year("start_at"), F.unix_micros("start_at"), list(counts)).where("appears")
    return s.select("match_id", "player_name", "start_at", "runs", "balls", "outs",
                    ratio_half_up("runs", "outs").alias("batting_average"), ratio_half_up(F.col("runs") * 100, "balls").alias("strike_rate"),
                    "runs_conceded", "balls_bowled", "wickets", ratio_half_up("runs_conceded", "wickets").alias("bowling_average"),
                    ratio_half_up(F.col("runs_conceded") * 6, "balls_bowled").alias("economy_rate"))


def batter_outcome_rates(balls: DataFrame) -> DataFrame:
    """Share of dot balls, boundaries and dismissals per ball faced, per batter."""
    s = balls.groupBy(F.col("batsman").alias("player_name")).agg(
        F.count(F.lit(1)).alias("balls"),
        F.count_if((F.col("runs") == 0) & ~F.col("is_wicket")).alias("_dots"),
        F.count_if(F.col("runs").isin(4, 6)).alias("_bounds"),
        F.count_if(F.col("player_out") == F.col("batsman")).alias("_outs"))
    return s.select("player_name", "balls",
                    (F.col("_dots") / F.col("balls")).alias("dot_share"),
                    (F.col("_bounds") / F.col("balls")).alias("boundary_share"),
                    (F.col("_outs") / F.col("balls")).alias("dismissal_rate"))


def bowler_outcome_rates(balls: DataFrame) -> DataFrame:
    """Share of dot balls, boundaries conceded and wickets per ball, per bowler."""
    s = (balls.filter(F.col("bowler").isNotNull())
         .groupBy(F.col("bowler").alias("player_name")).agg(
             F.count(F.lit(1)).alias("balls"),
             F.count_if(F.col("runs") == 0).alias("_dots"),
             F.count_if(F.col("runs").isin(4, 6)).alias("_bounds"),
             F.count_if(bowler_wicket()).alias("_wkts")))
    return s.select("player_name", "balls",
                    (F.col("_dots") / F.col("balls")).alias("dot_share"),
                    (F.col("_bounds") / F.col("balls")).alias("boundary_share"),
                    (F.col("_wkts") / F.col("balls")).alias("wicket_rate"))


def dismissal_kind_counts(balls: DataFrame) -> DataFrame:
    """Wicket balls per bowler and kind of dismissal; a missing kind counts as ``unknown``."""
    return (balls.filter(F.col("is_wicket") & F.col("bowler").isNotNull())
            .groupBy(F.col("bowler").alias("player_name"),
                     F.coalesce("dismissal_kind", F.lit("unknown")).alias("dismissal_kind"))
            .agg(F.count(F.lit(1)).alias("wickets")))


def player_match_counts(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches each name appears in (batsman, non-striker or bowler) and its first and last season."""
    appear = (balls.select("match_id", F.explode(F.array("batsman", "non_striker", "bowler")).alias("player_name"))
              .filter(F.col("player_name").isNotNull())
              .distinct())
    seasons = appear.join(matches.select("match_id", "season"), "match_id", "left")
    return seasons.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"))


def batter_form_rolling(balls: DataFrame, matches: DataFrame, span: int = 5) -> DataFrame:
    """Each batter's runs per match and the rolling total over their last ``span`` innings.

    Innings are ordered by match start, then match_id.  They are ranked and
    summed year by year, so no task holds more than a year of a batter.
    """
    per = (balls.groupBy(F.col("batsman").alias("player_name"), "match_id")
           .agg(F.sum("runs").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls"))
           .join(matches.select("match_id", "start_at"), "match_id", "inner"))
    ranked = ranked_trailing_sum(per, "player_name", F.year("start_at"), ["start_at", "match_id"], "runs", span,
                                 rank_col="innings_no", sum_col="rolling_runs_5")
    return ranked.select("player_name", "match_id", "start_at", "innings_no", "runs", "balls", "rolling_runs_5")


def top_matchups(balls: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` batter-bowler pairs with the most balls (then runs, then names)."""
    pairs = (balls.filter(F.col("batsman").isNotNull() & F.col("bowler").isNotNull())
             .groupBy("batsman", "bowler").agg(
                 F.count(F.lit(1)).alias("balls"),
                 F.sum("runs").cast("long").alias("runs"),
                 F.count_if(_dismissed_batsman()).alias("dismissals")))
    order = [F.col("balls").desc(), F.col("runs").desc(), F.col("batsman").asc(), F.col("bowler").asc()]
    top = pairs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "batsman", "bowler", "balls", "runs", "dismissals")
