"""Pair and cluster outcome tables, request resolution, survival and draws."""

from __future__ import annotations
from crease.plans import ball_jobs
from crease.sources.feed import current_balls
from tests.helpers import ball, feed

CELL_SCHEMA = ("bowler_cluster int, batsman_cluster int, P0 double, P1 double, P2 double, P3 double, "
               "P4 double, P6 double, p_not_out double")
PAIR_SCHEMA = ("batsman string, bowler string, P0 double, P1 double, P2 double, P3 double, P4 double, "
               "P6 double, p_not_out double")


def _batter_cluster(name: str) -> int | None:
    s = sum(map(ord, name))
    return None if s % 23 == 0 else s % 10


def test_balls_and_pair_counts_are_kept_before_the_balls_are_resolved(spark, tmp_path):
    feed(spark, [ball(i, over_no=i) for i in range(1, 11)]).write.parquet(str(tmp_path / "deliveries.parquet"))
    kept = []

    def resolved_balls(resolved):
        tables = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        kept.extend((t.numCachedPartitions(), t.numPartitions()) for t in tables)
        return resolved.select("delivery_id")

    assert ball_jobs._with_resolved_balls(spark, str(tmp_path), "kept", resolved_balls).count() == 10
    assert len(kept) == 2 and all(done == parts for done, parts in kept)


def test_running_survival_of_repeated_corrected_and_nameless_balls(spark, tmp_path):
    out = dict(is_wicket=True, dismissal_kind="bowled", player_out="A")
    rows = [ball(1, **out), ball(1, **out), ball(2, over_no=2, runs=4), ball(2, over_no=2, runs=1, seconds=60),
            ball(3, over_no=3, bowler=None), ball(4, over_no=3, bowler="  "), ball(5, over_no=4, batsman=None),
            ball(None, over_no=5), ball(6, match_id=None), ball(7, over_no=6, batsman=" A ", player_out=" ", is_wicket=None)]
    feed(spark, rows).write.parquet(str(tmp_path / "deliveries.parquet"))
    got = {r.delivery_id: (r.match_id, r.ball_number, r.p_not_out, round(r.survival, 6), r.first_below)
           for r in ball_jobs.running_survival(spark, str(tmp_path)).collect()}
    assert got == {1: (1, 1, 0.8, 0.8, False), 2: (1, 7, 0.8, 0.64, False), None: (1, 25, 0.8, 0.512, False),
                   7: (1, 31, 0.8, 0.4096, False), 6: (None, 1, 0.8, 0.8, False)}
