"""Jobs over the ball feed: ingest, quarantine, innings measures, cards and career figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import careers, innings, matchups, quality, scorecards, seasons
from crease.session import reused, run_dir, write_table
from crease.sources import feed
from crease.sources.csv_io import csv_scan_typed, csv_sink_indexed
from crease.sources import records
from crease.sources.tables import read_table


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "deliveries")


def current(spark: SparkSession, base: str) -> DataFrame:
    """Current balls: valid, trimmed, latest version of each delivery."""
    return feed.current_balls(_feed(spark, base))


def _matches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "matches")


# -- ingest and quarantine ---------------------------------------------------

def ingest_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Validate and trim the feed, drop exact repeats, write the clean table and the quarantine."""
    raw = _feed(spark, base)
    out = run_dir(spark, "ingest_deliveries")
    write_table(feed.quarantine(raw), f"{out}/quarantine")
    # Sorting each output partition by match and ball order keeps Parquet
    # min/max statistics tight, so later reads filtered by match skip row groups.
    clean = feed.clean_rows(raw).sortWithinPartitions("match_id", "innings", "over_no", "ball_in_over")
    return write_table(clean, f"{out}/clean")


def quarantine_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the feed rows that fail validation, with the first rule broken."""
    return write_table(feed.quarantine(_feed(spark, base)), run_dir(spark, "quarantine_deliveries"))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per match: input rows, distinct rows, exact repeats, corrected balls and invalid rows."""
    return quality.duplicate_delivery_report(_feed(spark, base))


def late_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per match: clean rows recorded more than six hours after the start, and the longest delay."""
    return quality.late_delivery_report(feed.clean_rows(_feed(spark, base)), _matches(spark, base))


# -- innings measures --------------------------------------------------------

def innings_totals(spark: SparkSession, base: str) -> DataFrame:
    """Runs, wickets and balls per match innings over current balls."""
    return innings.innings_totals(current(spark, base))


def innings_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Per innings, the runs of every ball in ball order and the ball numbers of wickets."""
    return innings.innings_sequences(current(spark, base))


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Score and wickets after every ball of every innings."""
    return innings.running_totals(current(spark, base))


def over_by_over_scores(spark: SparkSession, base: str) -> DataFrame:
    """Runs and wickets in each over, its bowler, and the running score after it."""
    return innings.over_by_over_scores(current(spark, base))


def over_number_run_rates(spark: SparkSession, base: str) -> DataFrame:
    """Average runs and wickets in each over number across the innings that reached it."""
    return innings.over_number_run_rates(current(spark, base))


def missing_ball_report(spark: SparkSession, base: str) -> DataFrame:
    """Innings whose current balls leave gaps in the ball sequence, with the missing numbers."""
    return innings.missing_balls(current(spark, base))


def strike_rotation_check(spark: SparkSession, base: str) -> DataFrame:
    """Balls whose striker breaks the rotation implied by the previous ball and the over's end."""
    return innings.strike_rotation_breaks(current(spark, base))


def balls_after_innings_end(spark: SparkSession, base: str) -> DataFrame:
    """Balls the feed recorded after the innings was already over."""
    return innings.balls_after_innings_end(current(spark, base))


# -- cards -------------------------------------------------------------------

def batting_scorecards(spark: SparkSession, base: str) -> DataFrame:
    """Batting card per innings: runs, balls, fours, sixes, dots and how each batter was out."""
    return scorecards.batting_scorecards(current(spark, base))


def bowling_scorecards(spark: SparkSession, base: str) -> DataFrame:
    """Bowling card per innings: balls, runs, wickets, dots and maidens per bowler."""
    return scorecards.bowling_scorecards(current(spark, base))


def partnerships(spark: SparkSession, base: str) -> DataFrame:
    """Runs and balls per unordered pair of batters at the crease, per innings."""
    return scorecards.partnerships(current(spark, base))


# -- careers and seasons -----------------------------------------------------

def player_figures_before_match(spark: SparkSession, base: str) -> DataFrame:
    """Career figures of every player before each of their matches, so that models can train without knowing the future."""
    return careers.figures_before_match(current(spark, base), read_table(spark, base, "matches"))


def batting_stats(spark: SparkSession, base: str) -> DataFrame:
    """Career batting figures from the feed: runs, balls, outs, average and strike rate."""
    return careers.batting_stats(current(spark, base))


def bowling_stats(spark: SparkSession, base: str) -> DataFrame:
    """Career bowling figures from the feed: runs, balls, wickets, overs, average, economy, strike rate."""
    return careers.bowling_stats(current(spark, base))


def batter_outcome_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of dot balls, boundaries and dismissals per ball faced, per batter."""
    return careers.batter_outcome_rates(current(spark, base))


def bowler_outcome_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of dot balls, boundaries conceded and wickets per ball, per bowler."""
    return careers.bowler_outcome_rates(current(spark, base))


def dismissal_kind_counts(spark: SparkSession, base: str) -> DataFrame:
    """Wicket balls per bowler and kind of dismissal (unknown when the kind is missing)."""
    return careers.dismissal_kind_counts(current(spark, base))


def player_match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Matches each name appears in and its first and last season."""
    return careers.player_match_counts(current(spark, base), _matches(spark, base))


def batter_form_rolling(spark: SparkSession, base: str) -> DataFrame:
    """Each batter's runs per match and the rolling total over their last five innings."""
    return careers.batter_form_rolling(current(spark, base), _matches(spark, base))


def top_matchups(spark: SparkSession, base: str) -> DataFrame:
    """The twenty batter-bowler pairs with the most balls, with runs and dismissals."""
    return careers.top_matchups(current(spark, base))


def team_season_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs and wickets per team and season, batting and fielding."""
    return seasons.team_season_runs(current(spark, base), _matches(spark, base))


def phase_run_rates(spark: SparkSession, base: str) -> DataFrame:
    """Runs, wickets, dots and run rate per batting team, season and phase (overs 1-6, 7-15, 16-20)."""
    return seasons.phase_run_rates(current(spark, base), _matches(spark, base))


def venue_first_innings(spark: SparkSession, base: str) -> DataFrame:
    """Average and highest first-innings total per venue over completed matches."""
    return seasons.venue_first_innings(current(spark, base), _matches(spark, base))


def season_batting_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Top ten run scorers of each season."""
    return seasons.season_batting_leaders(current(spark, base), _matches(spark, base))


def season_bowling_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Top ten wicket takers of each season."""
    return seasons.season_bowling_leaders(current(spark, base), _matches(spark, base))


def approx_innings_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of first-innings totals per season."""
    return seasons.approx_innings_total_quantiles(current(spark, base), _matches(spark, base))


def approx_distinct_matchups(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct batter-bowler pairs per season."""
    return seasons.approx_distinct_matchups(current(spark, base), _matches(spark, base))


def resolve_player_names(spark: SparkSession, base: str) -> DataFrame:
    """Every feed name with its smallest registry id and number of registry matches."""
    return quality.resolve_player_names(current(spark, base), read_table(spark, base, "players"))


# -- matchups ----------------------------------------------------------------

def _pair_counts(spark: SparkSession, base: str) -> DataFrame:
    return matchups.pair_counts(current(spark, base))


def pair_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Share of each batter-bowler pair's balls scoring 0, 1, 2, 3, 4 and 6."""
    return matchups.pair_outcomes(_pair_counts(spark, base))


def pair_dismissals(spark: SparkSession, base: str) -> DataFrame:
    """Dismissals, balls and per-ball out and survival chances for pairs with a dismissal."""
    return matchups.pair_dismissals(_pair_counts(spark, base))


def pair_survival_all_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Dismissal chances per ball for every pair, including pairs never dismissed."""
    return matchups.pair_dismissals(_pair_counts(spark, base), dismissed_only=False)


def pair_matchup_table(spark: SparkSession, base: str) -> DataFrame:
    """Seven rounded outcome probabilities per batter-bowler pair."""
    return matchups.pair_matchup_table(_pair_counts(spark, base))


def standin_cluster_table(balls: DataFrame) -> DataFrame:
    """Cluster matchup table over stand-in clusters derived from player names.

    Pair counts are written first.  In one plan Spark drops players without a cluster before it
    counts, and so works out the clusters of both names for every ball instead of every pair.
    """
    counts = write_table(matchups.pair_counts(balls), run_dir(balls.sparkSession, "pair_counts"))
    return matchups.cluster_matchup_table(matchups.with_standin_clusters(counts))


def cluster_matchup_table(spark: SparkSession, base: str) -> DataFrame:
    """The flagship: seven probabilities per bowler-cluster and batter-cluster cell, written out."""
    table = standin_cluster_table(current(spark, base))
    return write_table(table.coalesce(1), run_dir(spark, "cluster_matchup_table"))


# Types of the cluster table when read back from CSV.
CLUSTER_TABLE_CSV_SCHEMA = ("index long, bowler_cluster int, batsman_cluster int, P0 double, P1 double, "
                            "P2 double, P3 double, P4 double, P6 double, p_not_out double")


def cluster_matchup_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export the cluster table as CSV with a 0-based row index in cell order, and read it back typed."""
    out = run_dir(spark, "cluster_matchup_csv")
    table = write_table(standin_cluster_table(current(spark, base)), f"{out}/table")
    csv_sink_indexed(table, f"{out}/csv", ["bowler_cluster", "batsman_cluster"])
    return csv_scan_typed(spark, f"{out}/csv", CLUSTER_TABLE_CSV_SCHEMA)


def batter_vs_bowler_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Each batter against each bowler cluster: balls, runs, dismissals and strike rate."""
    return matchups.cluster_versus(current(spark, base), by="batsman")


def bowler_vs_batter_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Each bowler against each batter cluster: balls, runs, wickets and economy."""
    return matchups.cluster_versus(current(spark, base), by="bowler")


# What the jobs on resolved balls need of a ball: its place, its pair and what pairs are counted by.
RESOLVED_BALL_COLUMNS = ("delivery_id", "match_id", "innings", "over_no", "ball_in_over", "batsman", "bowler",
                         "runs", "is_wicket", "player_out")


def _resolved_balls(balls: DataFrame, counts: DataFrame, folder: str) -> DataFrame:
    """Balls with their matchup's probabilities, from kept ``balls`` and ``counts``.

    The small cluster table is written first, which fills both caches one after the other.
    Left to one plan, counting and joining would start together and executors would each
    compute balls that another one is still working on.
    """
    pair_table = matchups.pair_matchup_table(counts)
    cells = write_table(matchups.cluster_matchup_table(matchups.with_standin_clusters(counts)), f"{folder}/cells")
    return matchups.resolve_balls(balls, pair_table, cells)


def _with_resolved_balls(spark: SparkSession, base: str, job: str, build) -> DataFrame:
    """Run ``build`` over resolved balls, computing current balls and pair counts once."""
    out = run_dir(spark, job)
    with reused(current(spark, base).select(*RESOLVED_BALL_COLUMNS)) as (balls,):
        with reused(matchups.pair_counts(balls)) as (counts,):
            return write_table(build(_resolved_balls(balls, counts, out)), f"{out}/balls")


def running_survival(spark: SparkSession, base: str) -> DataFrame:
    """Running survival product per batter through each innings, with the first ball below 0.05."""
    return _with_resolved_balls(spark, base, "running_survival", matchups.running_survival)


def draw_ball_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """A repeatable simulated run value for every current ball from its matchup's probabilities."""
    return _with_resolved_balls(spark, base, "draw_ball_outcomes", matchups.draw_ball_outcomes)


def reconcile_batting_records(spark: SparkSession, base: str) -> DataFrame:
    """Provider career batting figures beside the feed's, per name, with a status."""
    provider = records.clean_batting_records(read_table(spark, base, "batting_records"))
    return quality.reconcile_batting_records(provider, careers.batting_stats(current(spark, base)))

