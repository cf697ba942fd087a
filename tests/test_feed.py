"""Validation, trimming, quarantine and the current-ball view."""

from __future__ import annotations

from crease.plans import ball_jobs
from crease.sources import feed as feed_mod
from crease.sources.tables import read_table
from tests.conftest import as_multiset
from tests.helpers import ball, feed


def test_quarantine_reasons_in_rule_order(spark):
    rows = [
        ball(1, runs=None),                 # runs missing
        ball(2, runs=5),                    # runs out of range
        ball(3, runs=8, innings=3),         # both wrong: runs rule comes first
        ball(4, innings=3),
        ball(5, over_no=21),
        ball(6, over_no=0, ball_in_over=7),  # over rule before ball rule
        ball(7, ball_in_over=0),
        ball(8, batsman="   "),
        ball(9, batsman=None),
        ball(10),                           # valid
        ball(10),                           # valid repeat
        ball(2, runs=5),                    # invalid repeat counts again
    ]
    q = feed_mod.quarantine(feed(spark, rows)).select("delivery_id", "reason").collect()
    got = sorted((r.delivery_id, r.reason) for r in q)
    assert got == [(1, "runs_null"), (2, "runs_range"), (2, "runs_range"), (3, "runs_range"),
                   (4, "innings_range"), (5, "over_range"), (6, "over_range"), (7, "ball_range"),
                   (8, "batsman_missing"), (9, "batsman_missing")]


def test_quarantine_and_valid_rows_account_for_every_row(spark, odd_base):
    raw = read_table(spark, odd_base, "deliveries")
    n_bad = feed_mod.quarantine(raw).count()
    n_good = feed_mod.valid_rows(raw).count()
    assert n_bad + n_good == raw.count()


def test_names_trimmed_and_empty_becomes_null(spark):
    rows = [ball(1, batsman="  Ñandu Ré ", non_striker=" ", bowler="\tX\t", player_out="")]
    r = feed_mod.valid_rows(feed(spark, rows)).collect()[0]
    assert (r.batsman, r.non_striker, r.bowler, r.player_out) == ("Ñandu Ré", None, "X", None)


def test_clean_rows_keep_corrections_and_drop_exact_repeats(spark):
    rows = [ball(1, runs=1), ball(1, runs=1), ball(1, batsman=" A", runs=1),  # same after trimming
            ball(1, runs=4, seconds=60)]                                       # a later correction
    clean = feed_mod.clean_rows(feed(spark, rows)).collect()
    assert sorted(r.runs for r in clean) == [1, 4]


def test_current_balls_take_latest_valid_version(spark):
    rows = [ball(1, runs=1, seconds=0), ball(1, runs=4, seconds=60),
            ball(1, runs=8, seconds=120),                  # invalid: never replaces a valid row
            ball(2, runs=2), ball(2, runs=2)]
    cur = {r.delivery_id: r.runs for r in feed_mod.current_balls(feed(spark, rows)).collect()}
    assert cur == {1: 4, 2: 2}


def test_ingest_rerun_gives_the_same_table(spark, odd_base):
    first = ball_jobs.ingest_deliveries(spark, odd_base)
    second = ball_jobs.ingest_deliveries(spark, odd_base)
    assert as_multiset(first.collect()) == as_multiset(second.collect())
    assert first.count() == feed_mod.clean_rows(read_table(spark, odd_base, "deliveries")).count()


def test_balls_by_match_are_the_current_ones_even_if_moved_to_another_match(spark, tmp_path):
    rows = [ball(1, match_id=1, runs=1), ball(1, match_id=1, runs=2, seconds=5), ball(1, match_id=1, runs=2, seconds=5),
            ball(2, match_id=1, runs=3, seconds=9), ball(2, match_id=2, runs=4), ball(2, match_id=2, runs=6, seconds=12),
            ball(3, match_id=2, batsman=" C "), ball(4, match_id=2, runs=5), ball(5, match_id=3)]
    got = feed_mod.current_balls_by_match(feed(spark, rows), str(tmp_path / "balls")).select(*feed_mod.FEED_COLUMNS)
    assert as_multiset(got.collect()) == as_multiset(feed_mod.current_balls(feed(spark, rows)).collect())
    assert {r.delivery_id: (r.match_id, r.runs) for r in got.collect()} == {1: (1, 2), 2: (2, 6), 3: (2, 0), 5: (3, 0)}
