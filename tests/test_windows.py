"""Ranks and trailing sums across stretches agree with plain Python sums, however the plan runs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crease.operators.windows import ranked_trailing_sum


def _rows():
    rng = random.Random(7)
    rows = [("hot", i, rng.randint(0, 50)) for i in range(3000)]                  # one key with most rows
    return rows + [(f"k{k}", i * 37, rng.randint(0, 50)) for k in range(40) for i in range(rng.randint(1, 12))]


def _expected(rows):
    by_key, want = defaultdict(list), []
    for key, t, v in sorted(rows):
        by_key[key].append(v)
        want.append((key, t, v, len(by_key[key]), sum(by_key[key][-5:])))
    return want


@pytest.mark.parametrize("cached,reuse", [(False, "true"), (True, "true"), (False, "false")])
def test_ranks_and_sums_match_plain_python(spark, cached, reuse):
    rows = _rows()
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.createDataFrame(rows, "key string, t long, v long").repartition(5)
        got = ranked_trailing_sum(df, "key", F.floor(F.col("t") / 100), ["t"], "v", 5, "rank", "total")
        if cached:
            got = got.persist()
            got.count()
        assert sorted(map(tuple, got.select("key", "t", "v", "rank", "total").collect())) == _expected(rows)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
