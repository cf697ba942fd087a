"""Jobs that fit, save, load and apply models: segments, elbow curve, over trees, innings forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators import careers, innings, matchups, models, segments
from crease.plans.ball_jobs import current
from crease.plans.sheet_jobs import compare_forecast, parsed
from crease.session import run_dir, write_table
from crease.sources import feed, records, sheets
from crease.sources.csv_io import csv_sink, csv_sink_indexed
from crease.sources.tables import read_table


def _usable(spark: SparkSession, base: str, role: str) -> DataFrame:
    if role == "batting":
        return records.clean_batting_records(read_table(spark, base, "batting_records"))
    return records.clean_bowling_records(read_table(spark, base, "bowling_records"))


def _segment_role(spark: SparkSession, base: str, role: str, job: str) -> DataFrame:
    features, k = segments.ROLES[role]
    points = _usable(spark, base, role)
    labelled, model = segments.segment(points, features, k)
    out = run_dir(spark, job)
    table = write_table(labelled, f"{out}/clusters")
    csv_sink_indexed(table.select("player_name", "cluster"), f"{out}/cluster_csv", ["player_name"])
    csv_sink(segments.centroid_table(spark, model, features).coalesce(1), f"{out}/centroids")
    if model:
        model.write().save(f"{out}/model")
    return table


def segment_batters(spark: SparkSession, base: str) -> DataFrame:
    """Ten k-means clusters of batters; writes the cluster table, centroids and the model."""
    return _segment_role(spark, base, "batting", "segment_batters")


def segment_bowlers(spark: SparkSession, base: str) -> DataFrame:
    """Seven k-means clusters of bowlers; writes the cluster table, centroids and the model."""
    return _segment_role(spark, base, "bowling", "segment_bowlers")


def elbow_curve(spark: SparkSession, base: str) -> DataFrame:
    """K-means cost on all players for k = 2..19 per role, each fitted on a 10% sample."""
    return segments.elbow_curve({"batting": _usable(spark, base, "batting"),
                                 "bowling": _usable(spark, base, "bowling")})


def _fixed(spark: SparkSession, base: str):
    for role, (features, k) in segments.ROLES.items():
        points = _usable(spark, base, role)
        # Without usable records any centre will do, as there is no row to assign.
        yield role, features, k, points, segments.first_by_name(points, features, k) or [[0.0] * len(features)]


def assign_clusters_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Nearest of the first k players' figures, per role, with the distance."""
    out = None
    for role, features, _k, points, centers in _fixed(spark, base):
        a = segments.assign_clusters(points, features, centers).select(
            F.lit(role).alias("role"), "player_name", "cluster", "distance")
        out = a if out is None else out.unionByName(a)
    return out


def clustering_cost_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Cost of each role's players against the first k players' figures."""
    out = None
    for role, features, k, points, centers in _fixed(spark, base):
        c = points.agg(F.count(F.lit(1)).alias("n_rows"), segments.clustering_cost(points, features, centers).alias("cost"))
        c = c.where("n_rows > 0")
        c = c.select(F.lit(role).alias("role"), F.lit(k).alias("k"), "n_rows", "cost")
        out = c if out is None else out.unionByName(c)
    return out


def batter_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per batter: stand-in cluster, registry id, average and strike rate."""
    return models.batter_profiles(careers.batting_stats(current(spark, base)), read_table(spark, base, "players"))


def bowler_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per bowler: stand-in cluster, registry id, wickets and average."""
    return models.bowler_profiles(careers.bowling_stats(current(spark, base)), read_table(spark, base, "players"))


def _profiles(spark: SparkSession, base: str, balls: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Batter and bowler profiles from these balls, written under ``out``."""
    players = read_table(spark, base, "players")
    # Figures are written first: else the clusters that profiles filter by are worked out per ball, not per player.
    batting = write_table(careers.batting_stats(balls), f"{out}/batting_stats")
    bowling = write_table(careers.bowling_stats(balls), f"{out}/bowling_stats")
    return (write_table(models.batter_profiles(batting, players), f"{out}/batters"),
            write_table(models.bowler_profiles(bowling, players), f"{out}/bowlers"))


def _overs_and_profiles(spark: SparkSession, base: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Overs with the players at their first ball, batter profiles and bowler profiles, each written once."""
    balls = feed.current_balls_by_match(read_table(spark, base, "deliveries"), out)
    return write_table(models.first_ball_of_overs(balls), f"{out}/overs"), *_profiles(spark, base, balls, out)


def over_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per over with its nine player features, runs and wickets (written out)."""
    out = run_dir(spark, "over_training_rows")
    return write_table(models.over_training_rows(*_overs_and_profiles(spark, base, out)), f"{out}/rows")


def _train_and_save(rows: DataFrame, out: str):
    """Fit both trees, save them under ``out`` and load them again; no overs give no trees (None)."""
    names = ("runs_model", "wickets_model")
    for name, model in zip(names, models.train_over_models(rows)):
        if model is None:
            return None, None
        models.save_model(model, f"{out}/{name}")
    return tuple(models.load_tree(f"{out}/{name}") for name in names)


def train_over_models(spark: SparkSession, base: str) -> DataFrame:
    """Fit and save the runs and wickets trees; return in-sample predictions of the reloaded models."""
    rows = over_training_rows(spark, base)
    scored = models.predict_overs(rows, *_train_and_save(rows, run_dir(spark, "train_over_models")))
    return scored.select("match_id", "innings", "over_no", "runs", "wickets", "pred_runs", "pred_wickets")


def predict_overs(spark: SparkSession, base: str) -> DataFrame:
    """Score every training over with the saved trees, raw and as whole numbers."""
    rows = over_training_rows(spark, base)
    scored = models.predict_overs(rows, *_train_and_save(rows, run_dir(spark, "predict_overs")))
    return scored.select("match_id", "innings", "over_no", "pred_runs", "pred_wickets", "runs_whole", "wickets_whole")


def holdout_over_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Forecast the overs of the latest season with trees and player profiles from earlier seasons only.

    Writes each tree's error on that season, beside that of forecasting the mean (table ``errors``)."""
    out = run_dir(spark, "holdout_over_forecasts")
    seasons = read_table(spark, base, "matches").select("match_id", "season")
    balls = write_table(feed.current_balls_by_match(read_table(spark, base, "deliveries"), out).join(seasons, "match_id"), f"{out}/season_balls")
    latest = F.lit(balls.agg(F.max("season")).first()[0])
    profiles = _profiles(spark, base, balls.where(F.col("season") < latest), out)
    rows = write_table(models.over_training_rows(models.first_ball_of_overs(balls), *profiles).join(seasons, "match_id"), f"{out}/overs")
    earlier = rows.where(F.col("season") < latest).drop("season")
    trees = _train_and_save(earlier, out)
    scored = write_table(models.predict_overs(rows.where(F.col("season") == latest), *trees)
                         .select("match_id", "innings", "over_no", "runs", "wickets", "pred_runs", "pred_wickets"), f"{out}/forecasts")
    write_table(models.forecast_errors(scored, earlier), f"{out}/errors")
    return scored


def forecast_innings(planned_overs: DataFrame, batters: DataFrame, bowlers: DataFrame,
                     runs_model, wickets_model) -> DataFrame:
    """Predicted total per innings from planned overs with their batters and bowler.

    Each over is scored by both trees; the innings is then cut as a real one
    would be (ten predicted wickets, twenty overs, or the chase passing the
    first total) and summed.  A player without a profile counts as an average
    one, so no over is lost.
    """
    featured = models.attach_profiles(planned_overs, batters, bowlers, on_missing="average")
    # Written, as the cut reads the overs twice: for the first innings' total and for the overs before each.
    scored = write_table(models.predict_overs(featured, runs_model, wickets_model)
                         .select("match_id", "innings", "over_no", "runs_whole", "wickets_whole"),
                         run_dir(planned_overs.sparkSession, "over_forecasts"))
    kept = innings.truncate_innings(scored, ["over_no"], max_rows=20, runs_col="runs_whole", wickets_col="wickets_whole")
    return kept.groupBy("match_id", "innings").agg(
        F.count(F.lit(1)).alias("predicted_overs"),
        F.sum("runs_whole").cast("long").alias("predicted_runs"),
        F.sum("wickets_whole").cast("long").alias("predicted_wickets"))


def with_planned_batters(listed: DataFrame, batters: DataFrame, bowlers: DataFrame, runs_model, wickets_model) -> DataFrame:
    """Listed overs with the batters who start them: match_id, innings, over_no, bowler, striker, non_striker.

    ``listed`` has ``batting_order`` and the feed's ``fed_striker`` and
    ``fed_non_striker``, null for overs that the feed lacks.  Such overs start with
    the two batters that the order has reached after the wickets predicted for earlier
    overs.  These are predicted with the openers in, for innings that have such an over.
    """
    key = ["match_id", "innings", "over_no"]

    def planned(overs: DataFrame, fallen: F.Column) -> DataFrame:
        reached = lambda nth: F.try_element_at("batting_order", (fallen + nth).cast("int"))
        return overs.select(*key, "bowler", F.coalesce("fed_striker", reached(1)).alias("striker"),
                            F.coalesce("fed_non_striker", reached(2)).alias("non_striker"))

    unfed = F.col("fed_striker").isNull() | F.col("fed_non_striker").isNull()
    open_innings = listed.where(unfed).select("match_id", "innings").distinct()
    first = models.predict_overs(models.attach_profiles(planned(listed.join(open_innings, ["match_id", "innings"], "left_semi"), F.lit(0)),
                                                        batters, bowlers, on_missing="average"), runs_model, wickets_model)
    before = Window.partitionBy("match_id", "innings").orderBy("over_no").rowsBetween(Window.unboundedPreceding, -1)
    fallen = first.select(*key, F.coalesce(F.sum("wickets_whole").over(before), F.lit(0)).alias("fallen"))
    return planned(listed.where(~unfed), F.lit(0)).union(
        planned(listed.where(unfed).join(fallen, key, "left"), F.coalesce("fallen", F.lit(0))))


def predict_innings(spark: SparkSession, base: str) -> DataFrame:
    """Forecast every sheet innings, recorded or scheduled, over by over with the saved trees.

    Overs and bowlers come from the sheet.  The batters of an over are those
    the feed has at its first ball; where the feed has none (scheduled
    matches, or overs missing from the feed) they come from the sheet's
    batting order (see :func:`with_planned_batters`).
    """
    out = run_dir(spark, "predict_innings")
    overs, bat, bowl = _overs_and_profiles(spark, base, out)
    trees = _train_and_save(write_table(models.over_training_rows(overs, bat, bowl), f"{out}/training_rows"), out)
    p = write_table(parsed(spark, base), f"{out}/sheets")
    fed = overs.select("match_id", "innings", "over_no", F.col("striker").alias("fed_striker"), F.col("non_striker").alias("fed_non_striker"))
    listed = write_table(sheets.listed_overs(p).join(fed, ["match_id", "innings", "over_no"], "left"), f"{out}/listed_overs")
    # Only overs without fed batters look at the order.
    unfed = F.col("fed_striker").isNull() | F.col("fed_non_striker").isNull()
    listed = (listed.where(unfed).join(p.select("match_id", "innings", "batting_order"), ["match_id", "innings"], "left")
              .unionByName(listed.where(~unfed).withColumn("batting_order", F.lit(None).cast("array<string>"))))
    forecast = forecast_innings(with_planned_batters(listed, bat, bowl, *trees), bat, bowl, *trees)
    result = (p.select("match_id", "innings", "team", "actual_runs", F.size("bowlers").alias("listed_overs"))
              .join(forecast, ["match_id", "innings"], "left"))
    return write_table(result, f"{out}/forecast")


def backtest_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Official scores and winner beside the fitted forecast of each match."""
    forecast = predict_innings(spark, base).select("match_id", "innings", F.col("predicted_runs").alias("predicted"))
    return compare_forecast(parsed(spark, base), forecast)


def matchup_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Records to k-means clusters, balls to pair outcomes, then pair and cluster tables written out."""
    out = run_dir(spark, "matchup_tables_job")
    bat_points = _usable(spark, base, "batting")
    bowl_points = _usable(spark, base, "bowling")
    bat_f, bat_k = segments.ROLES["batting"]
    bowl_f, bowl_k = segments.ROLES["bowling"]
    bat_clusters, _ = segments.segment(bat_points, bat_f, bat_k)
    bowl_clusters, _ = segments.segment(bowl_points, bowl_f, bowl_k)
    bat_clusters = write_table(bat_clusters, f"{out}/batter_clusters")
    bowl_clusters = write_table(bowl_clusters, f"{out}/bowler_clusters")

    counts = write_table(matchups.pair_counts(current(spark, base)), f"{out}/pair_counts")
    pair_table = write_table(matchups.pair_matchup_table(counts), f"{out}/pair_probs")
    clustered = matchups.with_clusters(counts, bat_clusters, bowl_clusters)
    cell_table = write_table(matchups.cluster_matchup_table(clustered).coalesce(1), f"{out}/clusters_prob")
    csv_sink(pair_table, f"{out}/pair_probs_csv")
    csv_sink(cell_table.orderBy("bowler_cluster", "batsman_cluster"), f"{out}/clusters_prob_csv")
    return cell_table


