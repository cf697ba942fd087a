"""Column functions: rounding, clusters, uniform draws, whole numbers, winners."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from crease.functions import columns as C


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_ratio_half_up_from_exact_quotient(spark):
    rows = [(85, 8), (23, 40), (1, 0), (200, 3)]
    got = _one(spark, C.ratio_half_up("a", "b"), "a long, b long", rows)
    assert got == [10.63, 0.58, None, 66.67]


def test_ratio_half_even_breaks_ties_to_even(spark):
    rows = [(1, 8), (5, 8), (3, 8), (1, 3)]     # 0.125, 0.625, 0.375, 0.333...
    got = _one(spark, C.ratio_half_even("a", "b"), "a long, b long", rows)
    assert got == [0.12, 0.62, 0.38, 0.33]


def test_mean_half_even_treats_near_ties_as_ties(spark):
    rows = [(0.375,), (0.125 + 1e-13,), (0.126,), (0.3749,)]
    got = _one(spark, C.mean_half_even("x"), "x double", rows)
    assert got == [0.38, 0.12, 0.13, 0.37]


def test_code_point_sum_and_standin_clusters(spark):
    names = ["TR Ñoniha", "abc", "日本", None]
    expected = [sum(map(ord, n)) if n else None for n in names]
    got = _one(spark, C.code_point_sum("n"), "n string", [(n,) for n in names])
    assert got == expected
    bat = _one(spark, C.batter_standin_cluster("n"), "n string", [(n,) for n in names])
    assert bat == [None if s is None or s % 23 == 0 else s % 10 for s in expected]
    bowl = _one(spark, C.bowler_standin_cluster("n"), "n string", [(n,) for n in names])
    assert bowl == [None if s is None or s % 11 == 9 else s % 7 for s in expected]


def test_keyed_uniform_matches_md5_prefix(spark):
    keys = ["42|draw|5000000002001", "42|bat|Ñandu", ""]
    got = _one(spark, C.keyed_uniform("k"), "k string", [(k,) for k in keys])
    want = [int(hashlib.md5(k.encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
    assert got == want


def test_keyed_uniform_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.u for r in df.select("k", C.keyed_uniform("k").alias("u")).collect()}
    b = {r.k: r.u for r in df.repartition(7).select("k", C.keyed_uniform("k").alias("u")).collect()}
    assert a == b


def test_weighted_draw_walks_running_sums(spark):
    probs = (0.55, 0.4, 0.02, 0.0, 0.01, 0.0)
    us = [0.5, 0.55, 0.96, 0.975, 0.99]
    rows = [(*probs, u) for u in us]
    schema = "p0 double, p1 double, p2 double, p3 double, p4 double, p6 double, u double"
    expr = C.weighted_draw(["p0", "p1", "p2", "p3", "p4", "p6"], [0, 1, 2, 3, 4, 6], "u")
    assert _one(spark, expr, schema, rows) == [0, 1, 2, 4, 0]


def test_weighted_draw_counts_null_as_zero(spark):
    schema = "p0 double, p1 double, u double"
    rows = [(None, 0.5, 0.2), (None, None, 0.2)]
    assert _one(spark, C.weighted_draw(["p0", "p1"], [0, 1], "u"), schema, rows) == [1, 0]


def test_whole_runs_and_wickets(spark):
    assert _one(spark, C.whole_runs("x"), "x double", [(6.5,), (7.5,), (6.4,)]) == [6, 8, 6]
    assert _one(spark, C.whole_wickets("x"), "x double", [(0.99,), (1.0,), (2.7,)]) == [0, 1, 2]


def test_winner_names_both_on_a_tie(spark):
    rows = [("a", 150, "b", 150), ("a", 151, "b", 150), ("a", 100, "b", 101), ("a", None, "b", 1)]
    got = _one(spark, C.winner("t1", "s1", "t2", "s2"), "t1 string, s1 int, t2 string, s2 int", rows)
    assert got == ["BOTH", "a", "b", None]


def test_changes_strike_on_odd_runs(spark):
    got = _one(spark, C.changes_strike("r"), "r int", [(0,), (1,), (2,), (3,), (4,), (6,)])
    assert got == [False, True, False, True, False, False]


def test_keyed_sample_is_stable_and_near_its_fraction(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("name"))
    a = {r.name for r in df.filter(C.keyed_sample(0.1, 42, "name")).collect()}
    b = {r.name for r in df.repartition(9).filter(C.keyed_sample(0.1, 42, "name")).collect()}
    assert a == b
    assert 1700 < len(a) < 2300
