"""Builders for small hand-made ball feeds used across tests."""

from __future__ import annotations

import datetime as dt

from crease.sources.tables import DELIVERIES_SCHEMA

T0 = dt.datetime(2024, 4, 1, 14, 0, 0)


def ball(delivery_id, match_id=1, innings=1, over_no=1, ball_in_over=1, batsman="A", non_striker="B",
         bowler="X", runs=0, is_wicket=False, dismissal_kind=None, player_out=None, seconds=0):
    return (delivery_id, match_id, innings, over_no, ball_in_over, batsman, non_striker, bowler, runs,
            is_wicket, dismissal_kind, player_out, T0 + dt.timedelta(seconds=seconds))


def feed(spark, rows):
    return spark.createDataFrame(rows, DELIVERIES_SCHEMA)


def innings_balls(match_id, innings, runs_list, start_id=0, wickets=(), batsman="A", non_striker="B",
                  bowler="X"):
    """Consecutive balls of one innings with the given runs; ``wickets`` are 1-based ball numbers."""
    rows = []
    for i, r in enumerate(runs_list):
        n = i + 1
        w = n in wickets
        rows.append(ball(start_id + n, match_id, innings, (n - 1) // 6 + 1, (n - 1) % 6 + 1, batsman,
                         non_striker, bowler, 0 if w else r, w, "bowled" if w else None,
                         batsman if w else None, seconds=n))
    return rows
