"""Provider career records: typed, usable rows, one per player name.

The provider ships every figure as text.  A figure parses when, trimmed, it is
an optional minus, digits and an optional decimal part; anything else
(``-``, ``n/a``, ``1,024``, ``9..1``) is unusable.  A record is usable when all
its figures parse.  When a name has several different usable records, the
one with the most balls (batting) or overs (bowling) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import WHITESPACE, trim_name

FIGURE_RE = r"^-?[0-9]+(\.[0-9]+)?$"

BATTING_FIGURES = ("runs_scored", "balls_faced", "times_out", "batting_average", "strike_rate")
BOWLING_FIGURES = ("runs_conceded", "wickets_taken", "overs_bowled", "bowling_average",
                   "economy_rate", "bowling_strike_rate")

# Order in which figures break ties between a name's usable records (greatest wins).
BATTING_PREFERENCE = ("balls_faced", "runs_scored", "times_out", "batting_average", "strike_rate")
BOWLING_PREFERENCE = ("overs_bowled", "runs_conceded", "wickets_taken", "bowling_average",
                      "economy_rate", "bowling_strike_rate")


def parse_figure(c: Column | str) -> Column:
    """Text figure to double, null when it does not parse."""
    t = F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))
    return F.when(t.rlike(FIGURE_RE), t.cast("double"))


def _clean(records: DataFrame, figures: tuple[str, ...], preference: tuple[str, ...]) -> DataFrame:
    typed = records.select(trim_name("player_name").alias("player_name"),
                           *[parse_figure(c).alias(c) for c in figures])
    usable = typed.dropna(subset=["player_name", *figures])
    best = (usable.groupBy("player_name")
            .agg(F.max(F.struct(*preference)).alias("_best")))
    return best.select("player_name", *[F.col(f"_best.{c}").alias(c) for c in figures])


def clean_batting_records(records: DataFrame) -> DataFrame:
    """One usable typed batting record per trimmed player name."""
    return _clean(records, BATTING_FIGURES, BATTING_PREFERENCE)


def clean_bowling_records(records: DataFrame) -> DataFrame:
    """One usable typed bowling record per trimmed player name; overs read as a plain decimal."""
    return _clean(records, BOWLING_FIGURES, BOWLING_PREFERENCE)
