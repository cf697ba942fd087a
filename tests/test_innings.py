"""Innings measures, cards and their boundary cases."""

from __future__ import annotations

from crease.operators import careers, scorecards
from crease.sources.feed import current_balls
from tests.helpers import ball, feed, innings_balls


def test_scorecards_and_maidens(spark):
    rows = innings_balls(1, 1, [0, 0, 0, 0, 0, 0, 4, 6, 0, 1], wickets=(2,), bowler="X")
    rows.append(ball(50, 1, 1, 2, 5, batsman="B", non_striker="A", bowler="X", runs=0, is_wicket=True,
                     dismissal_kind="run out", player_out="A", seconds=99))
    balls = current_balls(feed(spark, rows))
    bowl = scorecards.bowling_scorecards(balls).collect()[0]
    assert (bowl.balls, bowl.runs, bowl.wickets, bowl.dots, bowl.maidens) == (11, 11, 1, 8, 1)
    bat = {r.player_name: r for r in scorecards.batting_scorecards(balls).collect()}
    a = bat["A"]
    assert (a.runs, a.balls, a.fours, a.sixes, a.dots, a.out, a.dismissal_kind) == (11, 10, 1, 1, 6, True, "bowled")
    assert (bat["B"].balls, bat["B"].out) == (1, False)


def test_batting_and_bowling_stats_rounding(spark):
    rows = innings_balls(1, 1, [4] * 17 + [1] * 51, wickets=(), batsman="P", bowler="Q")
    balls = current_balls(feed(spark, rows))
    bat = careers.batting_stats(balls).filter("player_name = 'P'").first()
    assert (bat.runs, bat.balls, bat.outs, bat.batting_average, bat.strike_rate) == (119, 68, 0, None, 175.0)
    bowl = careers.bowling_stats(balls).first()
    assert (bowl.wickets, bowl.bowling_average, bowl.economy_rate) == (0, None, 10.5)
