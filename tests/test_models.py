"""Laws of the fitted models: k-means segments, the elbow curve, fixed centroids and over trees."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import segments
from crease.plans import model_jobs
from crease.sources import records
from crease.sources.tables import DELIVERIES_SCHEMA, MATCHES_SCHEMA, PLAYERS_SCHEMA, read_table


def test_segments_obey_kmeans_laws(spark, small_base):
    df = model_jobs.segment_batters(spark, small_base)
    features = list(segments.BATTING_FIGURES)
    rows = df.collect()
    centers = {}
    for r in rows:
        centers.setdefault(r.cluster, tuple(r.centroid))
        assert tuple(r.centroid) == centers[r.cluster]
    assert len(centers) <= 10 and all(0 <= c < 10 for c in centers)
    ids = sorted(centers)
    cmat = np.array([centers[i] for i in ids])
    for r in rows:
        x = np.array([r[f] for f in features])
        d = ((cmat - x) ** 2).sum(axis=1)
        assert d[ids.index(r.cluster)] <= d.min() + 1e-6 * max(1.0, d.min())
    for c in ids:
        pts = np.array([[r[f] for f in features] for r in rows if r.cluster == c])
        mean = pts.mean(axis=0)
        assert np.all(np.abs(mean - np.array(centers[c])) <= 1e-4 * np.maximum(1.0, np.abs(mean)))


def test_elbow_curve_costs_agree_with_centers(spark, small_base):
    df = model_jobs.elbow_curve(spark, small_base)
    rows = df.collect()
    assert len(rows) == 36
    pts = {role: np.array([[r[f] for f in segments.ROLES[role][0]]
                           for r in model_jobs._usable(spark, small_base, role).collect()])
           for role in ("batting", "bowling")}
    for r in rows:
        assert r.n_centers == len(r.centers) <= r.k and r.cost >= 0
        c = np.array(r.centers)
        p = pts[r.role]
        cost = ((p[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
        assert math.isclose(cost, r.cost, rel_tol=1e-9)


def test_fixed_centroids_assign_nearest_and_cost(spark, small_base):
    assigned = model_jobs.assign_clusters_fixed(spark, small_base).collect()
    costs = {r.role: r for r in model_jobs.clustering_cost_fixed(spark, small_base).collect()}
    for role, (features, k) in segments.ROLES.items():
        recs = sorted(model_jobs._usable(spark, small_base, role).collect(), key=lambda r: r.player_name.encode())
        cents = np.array([[r[f] for f in features] for r in recs[:k]])
        by_name = {r.player_name: r for r in assigned if r.role == role}
        total = 0.0
        for rec in recs:
            d2 = ((cents - np.array([rec[f] for f in features])) ** 2).sum(axis=1)
            a = by_name[rec.player_name]
            assert a.cluster == int(np.argmin(d2))
            assert math.isclose(a.distance, math.sqrt(d2.min()), rel_tol=1e-9, abs_tol=1e-9)
            total += d2.min()
        assert costs[role].n_rows == len(recs) and costs[role].k == k
        assert math.isclose(costs[role].cost, total, rel_tol=1e-9)


def test_fixed_centres_give_no_rows_without_usable_records(spark, tmp_path):
    for role in ("batting", "bowling"):
        schema = ", ".join(f"{c} string" for c in ("player_name", *getattr(records, f"{role.upper()}_FIGURES")))
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{role}_records.parquet"))
    assert model_jobs.assign_clusters_fixed(spark, str(tmp_path)).collect() == []
    assert model_jobs.clustering_cost_fixed(spark, str(tmp_path)).collect() == []


def test_jobs_that_fit_give_no_rows_without_anything_to_fit_on(spark, tmp_path):
    for role in ("batting", "bowling"):
        schema = ", ".join(f"{c} string" for c in ("player_name", *getattr(records, f"{role.upper()}_FIGURES")))
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{role}_records.parquet"))
    for name, schema in (("deliveries", DELIVERIES_SCHEMA), ("players", PLAYERS_SCHEMA), ("matches", MATCHES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (model_jobs.segment_batters, model_jobs.segment_bowlers, model_jobs.elbow_curve, model_jobs.train_over_models,
                model_jobs.predict_overs, model_jobs.holdout_over_forecasts):
        assert job(spark, str(tmp_path)).collect() == [], job.__name__


def test_segments_repeat_on_a_rerun(spark, small_base):
    a = {r.player_name: tuple(r.centroid) for r in model_jobs.segment_bowlers(spark, small_base).collect()}
    b = {r.player_name: tuple(r.centroid) for r in model_jobs.segment_bowlers(spark, small_base).collect()}
    assert a == b


def test_elbow_curve_repeats_on_a_rerun(spark, small_base):
    a = sorted((r.role, r.k, r.n_centers, round(r.cost, 6)) for r in model_jobs.elbow_curve(spark, small_base).collect())
    b = sorted((r.role, r.k, r.n_centers, round(r.cost, 6)) for r in model_jobs.elbow_curve(spark, small_base).collect())
    assert a == b


class _Fixed:
    """A made-up tree that forecasts the same for every over."""

    def __init__(self, column, value):
        self.column, self.value = column, value

    def transform(self, overs):
        return overs.withColumn(self.column, F.lit(float(self.value)))


def test_planned_overs_advance_through_the_batting_order(spark):
    order = list("ABCDEFG")
    rows = [(1, 1, o, "X", order, "fed" if o == 2 else None, "also fed" if o == 2 else None) for o in range(1, 7)]
    listed = spark.createDataFrame(rows, "match_id long, innings int, over_no int, bowler string, batting_order array<string>, "
                                         "fed_striker string, fed_non_striker string")
    bat = spark.createDataFrame([(1, "A", 20.0, 100.0)], "cluster int, player_name string, average double, strike_rate double")
    bowl = spark.createDataFrame([(3, "X", 12, 25.0)], "cluster int, player_name string, wickets int, average double")
    planned = model_jobs.with_planned_batters(listed, bat, bowl, _Fixed("pred_runs", 8), _Fixed("pred_wickets", 1.9))
    got = {r.over_no: (r.striker, r.non_striker) for r in planned.collect()}
    # One whole wicket falls in each over; after the last name nobody is left.
    assert got == {1: ("A", "B"), 2: ("fed", "also fed"), 3: ("C", "D"), 4: ("D", "E"), 5: ("E", "F"), 6: ("F", "G")}


class _FailsOn(_Fixed):
    """A made-up tree that can't forecast the overs of one match."""

    def __init__(self, column, value, match_id):
        super().__init__(column, value)
        self.match_id = match_id

    def transform(self, overs):
        fail = F.raise_error(F.lit("this match needs no forecast")).cast("double")
        return overs.withColumn(self.column, F.when(F.col("match_id") == self.match_id, fail).otherwise(F.lit(float(self.value))))


def test_batters_are_planned_only_in_innings_that_lack_some(spark):
    rows = [(m, 1, o, "X", list("ABCDE"), None if (m, o) == (1, 2) else "fed", "also fed") for m in (1, 2) for o in (1, 2)]
    listed = spark.createDataFrame(rows, "match_id long, innings int, over_no int, bowler string, batting_order array<string>, "
                                         "fed_striker string, fed_non_striker string")
    bat = spark.createDataFrame([(1, "A", 20.0, 100.0)], "cluster int, player_name string, average double, strike_rate double")
    bowl = spark.createDataFrame([(3, "X", 12, 25.0)], "cluster int, player_name string, wickets int, average double")
    planned = model_jobs.with_planned_batters(listed, bat, bowl, _Fixed("pred_runs", 8), _FailsOn("pred_wickets", 1, match_id=2))
    got = {(r.match_id, r.over_no): (r.striker, r.non_striker) for r in planned.collect()}
    assert got == {(1, 1): ("fed", "also fed"), (1, 2): ("B", "also fed"), (2, 1): ("fed", "also fed"), (2, 2): ("fed", "also fed")}


def test_held_out_forecasts_know_nothing_of_the_season_they_are_for(spark, small_base, tmp_path):
    tables = {name: read_table(spark, small_base, name) for name in ("deliveries", "matches", "players")}
    latest = tables["matches"].join(tables["deliveries"], "match_id").agg(F.max("season")).first()[0]
    last = tables["matches"].where(F.col("season") == latest).select("match_id", F.lit(True).alias("last"))
    changed = (tables["deliveries"].join(last, "match_id", "left")
               .withColumn("runs", F.when(F.col("last") & F.col("runs").isin(0, 1, 2, 3, 4, 6) & ~F.col("is_wicket"), 6 - F.least("runs", F.lit(4)))
                           .otherwise(F.col("runs"))).withColumn("runs", F.when(F.col("runs") == 5, 4).otherwise(F.col("runs"))))
    tables["deliveries"].write.parquet(str(tmp_path / "a" / "deliveries.parquet"))
    changed.select(tables["deliveries"].columns).write.parquet(str(tmp_path / "b" / "deliveries.parquet"))
    found = []
    for folder in ("a", "b"):
        for name in ("matches", "players"):
            tables[name].write.parquet(str(tmp_path / folder / f"{name}.parquet"))
        rows = model_jobs.holdout_over_forecasts(spark, str(tmp_path / folder)).collect()
        found.append({(r.match_id, r.innings, r.over_no): (r.pred_runs, r.pred_wickets, r.runs) for r in rows})
    assert len(found[0]) > 10 and found[0].keys() == found[1].keys()
    assert all(found[0][k][:2] == found[1][k][:2] for k in found[0])
    assert sum(found[0][k][2] != found[1][k][2] for k in found[0]) > 5
