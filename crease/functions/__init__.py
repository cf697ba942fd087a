"""Column expressions shared by the operators."""

from crease.functions.columns import (
    ball_number,
    batter_standin_cluster,
    bowler_standin_cluster,
    changes_strike,
    code_point_sum,
    exact_ratio,
    impute_cluster,
    keyed_sample,
    keyed_uniform,
    mean_half_even,
    ratio_half_even,
    ratio_half_up,
    trim_name,
    weighted_draw,
    whole_runs,
    whole_wickets,
    winner,
)
