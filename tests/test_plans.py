"""Plan checks: built-in expressions only, no all-pairs joins, no unbounded global windows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from crease.plans import ball_jobs, record_jobs, sheet_jobs

JOBS = [
    ball_jobs.innings_totals, ball_jobs.innings_sequences, ball_jobs.running_totals, ball_jobs.over_by_over_scores,
    ball_jobs.over_number_run_rates, ball_jobs.missing_ball_report, ball_jobs.strike_rotation_check,
    ball_jobs.batting_scorecards, ball_jobs.bowling_scorecards, ball_jobs.partnerships, ball_jobs.batting_stats,
    ball_jobs.bowling_stats, ball_jobs.batter_outcome_rates, ball_jobs.bowler_outcome_rates,
    ball_jobs.dismissal_kind_counts, ball_jobs.player_match_counts, ball_jobs.batter_form_rolling,
    ball_jobs.top_matchups, ball_jobs.team_season_runs, ball_jobs.venue_first_innings,
    ball_jobs.season_batting_leaders, ball_jobs.season_bowling_leaders, ball_jobs.approx_innings_total_quantiles,
    ball_jobs.approx_distinct_matchups, ball_jobs.resolve_player_names, ball_jobs.pair_outcomes,
    ball_jobs.pair_dismissals, ball_jobs.pair_matchup_table, ball_jobs.batter_vs_bowler_cluster,
    ball_jobs.bowler_vs_batter_cluster, ball_jobs.duplicate_delivery_report, ball_jobs.late_delivery_report,
    ball_jobs.balls_after_innings_end, ball_jobs.phase_run_rates, sheet_jobs.explode_lineups, sheet_jobs.sheet_overs,
    sheet_jobs.match_results, sheet_jobs.season_standings, sheet_jobs.reconcile_sheets_with_feed,
    sheet_jobs.lineup_consistency_check, sheet_jobs.bowler_over_check, sheet_jobs.runs_by_batting_position,
    sheet_jobs.unknown_player_names, sheet_jobs.backtest_matches, record_jobs.clean_batting_records,
]

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_plan_has_no_slow_or_unbounded_operators(spark, small_base, job):
    plan = job(spark, small_base)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan
    # A window with an empty partition spec runs in one task; only the top-k
    # ranking after a global limit of a few rows may do that.
    global_windows = re.findall(r"Window \[.*?\], \[\], \[", plan)
    if global_windows:
        assert job is ball_jobs.top_matchups


def test_scans_read_only_needed_columns_and_push_filters(spark, small_base):
    plan = ball_jobs.innings_totals(spark, small_base)._jdf.queryExecution().executedPlan().toString()
    scan = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)[0]
    for unused in ("non_striker", "bowler", "dismissal_kind", "player_out"):
        assert unused not in scan
    assert "PushedFilters: [IsNotNull(over_no)" in plan and "In(runs, [0,1,2,3,4,6])" in plan


@pytest.mark.parametrize("job", [ball_jobs.duplicate_delivery_report, ball_jobs.player_figures_before_match], ids=lambda f: f.__name__)
def test_balls_are_brought_together_by_match_before_they_are_counted(spark, small_base, job):
    plan = job(spark, small_base)._jdf.queryExecution().executedPlan().toString()
    _, together, below = plan.partition("REPARTITION_BY_COL")
    assert together and "Aggregate" not in below.split("REPARTITION_BY_COL")[0]


def test_clusters_are_worked_out_for_pairs_that_are_counted_already(spark, small_base, monkeypatch):
    plans, run = [], ball_jobs.matchups.with_standin_clusters

    def planned(pairs):
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return run(pairs)

    monkeypatch.setattr(ball_jobs.matchups, "with_standin_clusters", planned)
    ball_jobs.cluster_matchup_table(spark, small_base)
    assert len(plans) == 1 and "FileScan" in plans[0] and "Exchange" not in plans[0]
