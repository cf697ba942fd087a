"""Data-quality reports: feed repeats and lateness, sheet-versus-feed checks, name registry checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.feed import FEED_COLUMNS, NAME_COLUMNS, is_valid
from crease.functions.columns import trim_name

INNINGS_KEY = ("match_id", "innings")

LATE_AFTER_SECONDS = 6 * 3600


def duplicate_delivery_report(feed: DataFrame) -> DataFrame:
    """Per match: input rows, distinct rows, exact repeats, corrected balls and invalid rows.

    Rows are brought together by match and sorted by ball and version, so that
    each is only compared with those before it: no task holds distinct rows or
    balls in memory, and sorting spills when memory is short.
    """
    rest = [c for c in FEED_COLUMNS if c not in ("match_id", "delivery_id", "recorded_at")]
    versions = Window.partitionBy("match_id", "delivery_id").orderBy("recorded_at", *rest)
    earlier = versions.rowsBetween(Window.unboundedPreceding, -1)
    row, valid = F.struct("recorded_at", *rest), F.coalesce(is_valid(), F.lit(False))
    recorded = F.when(valid, F.col("recorded_at"))
    flagged = feed.select(*FEED_COLUMNS).repartition("match_id").select(
        "match_id", valid.alias("_valid"), F.lag(row).over(versions).eqNullSafe(row).alias("_repeat"), recorded.alias("_recorded"),
        F.min(recorded).over(earlier).alias("_oldest"), F.max(recorded).over(earlier).alias("_latest"))
    # A ball counts as corrected once, at the first row of its second version.
    corrected = (F.col("_oldest") == F.col("_latest")) & (F.col("_recorded") > F.col("_latest"))
    return flagged.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_repeat")).alias("distinct_rows"),
        F.count_if("_repeat").alias("exact_repeats"), F.count_if(corrected).alias("corrected_balls"),
        F.count_if(~F.col("_valid")).alias("invalid_rows"))


def late_delivery_report(clean: DataFrame, matches: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per match, rows recorded more than ``late_after`` seconds after the start, and the longest delay."""
    j = clean.select("match_id", "recorded_at").join(matches.select("match_id", "start_at"), "match_id", "inner")
    micros = F.unix_micros("recorded_at") - F.unix_micros("start_at")
    delay = F.floor(micros.cast("decimal(20,0)") / F.lit(1000000)).cast("long")
    late = j.withColumn("delay", delay).filter(F.col("delay") > late_after)
    return late.groupBy("match_id").agg(F.count(F.lit(1)).alias("late_rows"),
                                        F.max("delay").alias("max_delay_seconds"))


def lineup_consistency(balls: DataFrame, parsed_sheets: DataFrame, lineups: DataFrame) -> DataFrame:
    """Feed batters (either end) missing from their innings' sheet batting order, with ball counts."""
    at_crease = (balls.select(*INNINGS_KEY, F.explode(F.array_distinct(F.array("batsman", "non_striker"))).alias("player_name"))
                 .filter(F.col("player_name").isNotNull())
                 .groupBy(*INNINGS_KEY, "player_name").agg(F.count(F.lit(1)).alias("balls")))
    with_sheet = at_crease.join(parsed_sheets.select(*INNINGS_KEY), list(INNINGS_KEY), "left_semi")
    return with_sheet.join(lineups.select(*INNINGS_KEY, "player_name"), [*INNINGS_KEY, "player_name"], "left_anti")


def bowler_over_check(balls: DataFrame, parsed_sheets: DataFrame, sheet_overs: DataFrame) -> DataFrame:
    """Overs where the feed's bowlers differ from the single bowler the sheet lists."""
    feed = (balls.filter(F.col("bowler").isNotNull())
            .groupBy(*INNINGS_KEY, "over_no")
            .agg(F.sort_array(F.collect_set("bowler")).alias("feed_bowlers")))
    feed = feed.join(parsed_sheets.select(*INNINGS_KEY), list(INNINGS_KEY), "left_semi")
    j = feed.join(sheet_overs.select(*INNINGS_KEY, "over_no", F.col("bowler").alias("sheet_bowler")),
                  [*INNINGS_KEY, "over_no"], "left")
    differs = F.col("sheet_bowler").isNull() | (F.col("feed_bowlers") != F.array(F.col("sheet_bowler")))
    return j.filter(differs).select(*INNINGS_KEY, "over_no", "sheet_bowler", "feed_bowlers")


def reconcile_sheets_with_feed(parsed_sheets: DataFrame, totals: DataFrame) -> DataFrame:
    """Official score, wickets and balls per innings beside the feed's sums, with a status."""
    sheet = parsed_sheets.select(*INNINGS_KEY, "actual_runs", "actual_wickets", "actual_balls",
                                 F.lit(True).alias("_sheet"))
    feed = totals.select(*INNINGS_KEY, F.col("runs").alias("feed_runs"), F.col("wickets").alias("feed_wickets"),
                         F.col("balls").alias("feed_balls"), F.lit(True).alias("_feed"))
    j = sheet.join(feed, list(INNINGS_KEY), "full")
    gap = (F.col("actual_runs").cast("long") - F.col("feed_runs"))
    ok = ((F.col("actual_wickets") == F.col("feed_wickets")) & (F.col("actual_balls") == F.col("feed_balls"))
          & (gap >= 0))
    status = (F.when(F.col("_sheet").isNull(), F.lit("feed_only"))
              .when(F.col("_feed").isNull(), F.lit("sheet_only"))
              .when(F.coalesce(ok, F.lit(False)), F.lit("ok"))
              .otherwise(F.lit("mismatch")))
    return j.select(*INNINGS_KEY, "actual_runs", "feed_runs", "actual_wickets", "feed_wickets",
                    "actual_balls", "feed_balls", gap.alias("extras_gap"), status.alias("status"))


def feed_names(balls: DataFrame) -> DataFrame:
    """Distinct non-null names used as batsman, non-striker, bowler or player out."""
    return (balls.select(F.explode(F.array(*NAME_COLUMNS)).alias("player_name"))
            .filter(F.col("player_name").isNotNull()).distinct())


def registry_names(players: DataFrame) -> DataFrame:
    """Registry ids per trimmed name: the number of rows and the smallest id."""
    return (players.select(trim_name("player_name").alias("player_name"), "player_id")
            .filter(F.col("player_name").isNotNull())
            .groupBy("player_name").agg(F.count(F.lit(1)).cast("int").alias("n_matches"),
                                        F.min("player_id").alias("player_id")))


def resolve_player_names(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Every feed name with its smallest registry id and the number of registry matches."""
    return (feed_names(balls).join(registry_names(players), "player_name", "left")
            .select("player_name", "player_id", F.coalesce("n_matches", F.lit(0)).cast("int").alias("n_matches")))


def unknown_player_names(balls: DataFrame, parsed_sheets: DataFrame, players: DataFrame) -> DataFrame:
    """Names in the feed or the sheets that the registry does not know, and where they were seen."""
    feed = feed_names(balls).select("player_name", F.lit(True).alias("in_feed"), F.lit(False).alias("in_sheets"))
    sheet = (parsed_sheets.select(F.explode(F.concat("batting_order", "bowlers")).alias("player_name"))
             .filter(F.col("player_name").isNotNull()).distinct()
             .select("player_name", F.lit(False).alias("in_feed"), F.lit(True).alias("in_sheets")))
    seen = feed.unionByName(sheet).groupBy("player_name").agg(F.bool_or("in_feed").alias("in_feed"),
                                                              F.bool_or("in_sheets").alias("in_sheets"))
    return seen.join(registry_names(players).select("player_name"), "player_name", "left_anti")


def reconcile_batting_records(provider: DataFrame, feed_stats: DataFrame) -> DataFrame:
    """Provider career batting figures beside those derived from the feed, per name."""
    p = provider.select("player_name", F.col("runs_scored").alias("provider_runs"),
                        F.col("balls_faced").alias("provider_balls"), F.col("times_out").alias("provider_outs"),
                        F.lit(True).alias("_p"))
    f = feed_stats.select("player_name", F.col("runs").alias("feed_runs"), F.col("balls").alias("feed_balls"),
                          F.col("outs").alias("feed_outs"), F.lit(True).alias("_f"))
    j = p.join(f, "player_name", "full")
    status = (F.when(F.col("_p").isNull(), F.lit("feed_only"))
              .when(F.col("_f").isNull(), F.lit("provider_only"))
              .otherwise(F.lit("both")))
    return j.select("player_name", "provider_runs", "feed_runs", "provider_balls", "feed_balls",
                    "provider_outs", "feed_outs", status.alias("status"))
