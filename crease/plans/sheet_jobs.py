"""Jobs over uploaded score sheets, alone or checked against the ball feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.columns import winner
from crease.operators import innings, matchups, quality, scorecards, seasons
from crease.plans.ball_jobs import current
from crease.session import reused, run_dir, write_table
from crease.sources import sheets
from crease.sources.tables import read_table


def _uploads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "match_sheets")


def parsed(spark: SparkSession, base: str) -> DataFrame:
    return sheets.parse_sheets(_uploads(spark, base))


def parse_match_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Parse the latest upload of every match into innings rows; malformed uploads go to quarantine."""
    uploads = _uploads(spark, base)
    out = run_dir(spark, "parse_match_sheets")
    write_table(sheets.quarantine_sheets(uploads), f"{out}/quarantine")
    return write_table(sheets.parse_sheets(uploads), f"{out}/innings")


def quarantine_match_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Write and return every upload that cannot be parsed, with the reason."""
    return write_table(sheets.quarantine_sheets(_uploads(spark, base)), run_dir(spark, "quarantine_match_sheets"))


def explode_lineups(spark: SparkSession, base: str) -> DataFrame:
    """One row per batting-order entry on the parsed sheets, with its position."""
    return sheets.lineup_positions(parsed(spark, base))


def sheet_overs(spark: SparkSession, base: str) -> DataFrame:
    """One row per over listed on the parsed sheets, with its bowler."""
    return sheets.listed_overs(parsed(spark, base))


def match_results(spark: SparkSession, base: str) -> DataFrame:
    """Official result of each match from its sheet: scores, winner and margin."""
    return seasons.match_results(parsed(spark, base))


def season_standings(spark: SparkSession, base: str) -> DataFrame:
    """Played, won, lost and tied per team and season from the official results."""
    return seasons.season_standings(seasons.match_results(parsed(spark, base)))


def reconcile_sheets_with_feed(spark: SparkSession, base: str) -> DataFrame:
    """Official innings figures beside the feed's sums, with a status per innings."""
    return quality.reconcile_sheets_with_feed(parsed(spark, base), innings.innings_totals(current(spark, base)))


def lineup_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Feed batters missing from their innings' sheet batting order."""
    p = parsed(spark, base)
    return quality.lineup_consistency(current(spark, base), p, sheets.lineup_positions(p))


def bowler_over_check(spark: SparkSession, base: str) -> DataFrame:
    """Overs whose feed bowlers differ from the bowler the sheet lists."""
    p = parsed(spark, base)
    return quality.bowler_over_check(current(spark, base), p, sheets.listed_overs(p))


def runs_by_batting_position(spark: SparkSession, base: str) -> DataFrame:
    """Runs and balls by batting position, from sheet lineups and batting cards."""
    lineups = sheets.lineup_positions(parsed(spark, base))
    return scorecards.runs_by_batting_position(lineups, scorecards.batting_scorecards(current(spark, base)))


def unknown_player_names(spark: SparkSession, base: str) -> DataFrame:
    """Names in the feed or the sheets that the player registry does not know."""
    return quality.unknown_player_names(current(spark, base), parsed(spark, base),
                                        read_table(spark, base, "players"))


def resolve_matchups(spark: SparkSession, base: str) -> DataFrame:
    """Seven outcome probabilities for every lineup-versus-bowler request on the sheets."""
    with reused(matchups.pair_counts(current(spark, base))) as (counts,):
        cells = matchups.cluster_matchup_table(matchups.with_standin_clusters(counts))
        requests = matchups.sheet_requests(parsed(spark, base))
        resolved = matchups.resolve_matchups(requests, matchups.pair_matchup_table(counts), cells)
        return write_table(resolved, run_dir(spark, "resolve_matchups"))


def compare_forecast(parsed_sheets: DataFrame, forecast: DataFrame) -> DataFrame:
    """Official scores and winner beside forecast ones, for matches with both official scores.

    ``forecast`` has ``predicted`` runs per match_id and innings."""
    def pick(col, inn):
        return F.max(F.when(F.col("innings") == inn, F.col(col)))

    m = parsed_sheets.join(forecast, ["match_id", "innings"], "left").groupBy("match_id").agg(
        *[pick(col, inn).alias(f"{name}{inn}") for col, name in
          (("team", "team"), ("actual_runs", "actual"), ("predicted", "predicted")) for inn in (1, 2)])
    m = m.filter(F.col("actual1").isNotNull() & F.col("actual2").isNotNull())
    m = m.withColumns({c: F.coalesce(c, F.lit(0)).cast("int") for c in ("predicted1", "predicted2")})
    m = m.withColumns({"actual_winner": winner("team1", "actual1", "team2", "actual2"),
                       "predicted_winner": winner("team1", "predicted1", "team2", "predicted2")})
    return m.select("match_id", "team1", "team2", "actual1", "actual2", "actual_winner",
                    "predicted1", "predicted2", "predicted_winner",
                    (F.col("actual_winner") == F.col("predicted_winner")).alias("agree"))


def backtest(parsed_sheets: DataFrame, runs_per_over: int = 7) -> DataFrame:
    """Official scores and winner beside a flat forecast of ``runs_per_over`` per listed over.

    The chase in the forecast stops after the first over that passes the
    first innings' forecast, so it lasts at most one over longer.
    """
    overs = parsed_sheets.select("match_id", "innings", F.size("bowlers").alias("overs"))
    first = overs.filter("innings = 1").select("match_id", (F.col("overs") + 1).alias("most"))
    played = F.when(F.col("innings") == 2, F.least("overs", "most")).otherwise(F.col("overs"))
    forecast = overs.join(first, "match_id", "left").select("match_id", "innings", (played * runs_per_over).alias("predicted"))
    return compare_forecast(parsed_sheets, forecast)


def backtest_matches(spark: SparkSession, base: str) -> DataFrame:
    """Official scores and winner beside a flat seven-runs-per-over forecast, per match."""
    return backtest(parsed(spark, base))
