"""Approximate queries against exact brute-force answers, within their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from crease.plans import ball_jobs
from crease.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_matchups_within_five_percent(spark, dataset):
    from tests.conftest import data_root
    base = f"{data_root()}/{dataset}"
    got = {r.season: r.distinct_matchups for r in ball_jobs.approx_distinct_matchups(spark, base).collect()}
    balls = ball_jobs.current(spark, base).filter("batsman IS NOT NULL AND bowler IS NOT NULL")
    seasons = read_table(spark, base, "matches").select("match_id", "season")
    exact = {r.season: r.n for r in balls.join(seasons, "match_id").groupBy("season")
             .agg(F.countDistinct("batsman", "bowler").alias("n")).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n
