"""End-to-end jobs on the small tables: forecasts, the matchup tables job and the backtest rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.plans import model_jobs, sheet_jobs


def test_matchup_tables_job_writes_a_probability_table(spark, small_base):
    cells = model_jobs.matchup_tables_job(spark, small_base).collect()
    assert 0 < len(cells) <= 70
    for c in cells:
        assert 0 <= c.bowler_cluster < 7 and 0 <= c.batsman_cluster < 10
        shares = [c.P0, c.P1, c.P2, c.P3, c.P4, c.P6]
        assert all(0.0 <= p <= 1.0 for p in shares)
        assert 0.9 <= sum(shares) <= 1.1


def test_predict_innings_covers_every_sheet_innings(spark, small_base):
    forecast = model_jobs.predict_innings(spark, small_base)
    innings = sheet_jobs.parsed(spark, small_base)
    assert forecast.count() == innings.count()
    bad = forecast.filter((F.col("predicted_runs") < 0) | (F.col("predicted_overs") > F.col("listed_overs")))
    assert bad.count() == 0
    assert forecast.filter("listed_overs > 0 AND predicted_runs IS NULL").count() == 0


def test_backtest_chase_stops_one_over_after_passing(spark):
    rows = [(1, 1, "A", 150, ["x"] * 17), (1, 2, "B", 151, ["y"] * 20),
            (2, 1, "C", 100, ["x"] * 20), (2, 2, "D", 100, ["y"] * 12)]
    parsed = spark.createDataFrame(rows, "match_id long, innings int, team string, actual_runs int, bowlers array<string>")
    got = {r.match_id: r for r in sheet_jobs.backtest(parsed).collect()}
    assert (got[1].predicted1, got[1].predicted2, got[1].predicted_winner, got[1].actual_winner) == (119, 126, "B", "B")
    assert got[1].agree
    assert (got[2].predicted1, got[2].predicted2, got[2].predicted_winner, got[2].actual_winner) == (140, 84, "C", "BOTH")
    assert not got[2].agree
