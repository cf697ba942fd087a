"""The kept feed: batch order, replays, restarts and what is derived from it."""

from __future__ import annotations

import pyspark.sql.functions as F
from crease.sources.feed import current_balls, quarantine
from crease.streaming.feed_stream import KeptFeed, live_scores, matchup_counts
from tests.conftest import as_multiset
from tests.helpers import ball, feed


def _rows(df):
    return as_multiset(df.select(*sorted(df.columns)).collect())


def test_current_balls_are_the_same_for_any_split_and_order(spark, tmp_path):
    rows = [ball(1, runs=1, seconds=0), ball(1, runs=4, seconds=60), ball(1, runs=8, seconds=90),
            ball(2, runs=2), ball(2, runs=2), ball(3, runs=6, seconds=5), ball(3, runs=0, seconds=1)]
    expected = _rows(current_balls(feed(spark, rows)))
    forward, backward = KeptFeed(spark, str(tmp_path / "a")), KeptFeed(spark, str(tmp_path / "b"))
    for i, part in enumerate((rows[:3], rows[3:])):
        forward.add(feed(spark, part), i)
    for i, row in enumerate(reversed(rows)):
        backward.add(feed(spark, [row]), i)
    assert _rows(forward.balls()) == expected
    assert _rows(backward.balls()) == expected


def test_replaying_a_batch_changes_nothing(spark, tmp_path):
    kept = KeptFeed(spark, str(tmp_path / "s"))
    first = feed(spark, [ball(1, runs=1), ball(2, runs=4, seconds=3), ball(3, runs=9), ball(3, runs=9)])
    second = feed(spark, [ball(1, runs=6, seconds=10), ball(5, innings=2, runs=2)])
    tables = lambda: (_rows(kept.balls()), _rows(live_scores(kept.balls())), _rows(kept.rejected()))
    kept.add(first, 0)
    kept.add(second, 1)
    before = tables()
    kept.add(second, 1)       # a replay after a failure
    kept.add(first, 0)
    assert tables() == before
    assert {r.innings: (r.runs, r.balls) for r in live_scores(kept.balls()).collect()} == {1: (10, 2), 2: (2, 1)}
    assert [r.reason for r in kept.rejected().collect()] == ["runs_range"] * 2


def test_a_correction_can_move_a_ball_to_another_innings_and_bowler(spark, tmp_path):
    kept = KeptFeed(spark, str(tmp_path / "s"))
    kept.add(feed(spark, [ball(1, bowler="X", runs=4)]), 0)
    kept.add(feed(spark, [ball(1, bowler="Y", innings=2, runs=2, seconds=60)]), 1)
    pairs = matchup_counts(kept.balls()).select("batsman", "bowler", "balls", "runs").collect()
    assert [tuple(r) for r in pairs] == [("A", "Y", 1, 2)]
    assert [(r.innings, r.runs) for r in live_scores(kept.balls()).collect()] == [(2, 2)]


def test_nothing_has_arrived(spark, tmp_path):
    kept = KeptFeed(spark, str(tmp_path / "none"))
    assert (kept.balls().count(), kept.rejected().count()) == (0, 0)
