"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation (or, for the lambda-based ones, run JVM-side without any
Python round trip).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run values a legal ball can score off the bat.
RUN_VALUES = (0, 1, 2, 3, 4, 6)

# Characters treated as outer white space when trimming names.
WHITESPACE = " \t\n\r\f\u000b"

# Exact quotients are computed on DECIMAL(20,0) operands, which gives a
# DECIMAL(38,18) result: 18 fractional digits are enough to decide rounding
# ties at 2 places for any denominator below 10^16.
_EXACT = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_name(c: Column | str) -> Column:
    """Trim outer white space; an empty result becomes null.  Case and accents are kept."""
    return F.nullif(F.trim(_col(c), F.lit(WHITESPACE)), F.lit(""))


def ball_number(over_no: Column | str = "over_no", ball_in_over: Column | str = "ball_in_over") -> Column:
    """1-based position of a ball in its innings."""
    return (_col(over_no) - 1) * 6 + _col(ball_in_over)


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as an exact DECIMAL(38,18); null when den is 0 or null."""
    return F.try_divide(_col(num).cast(_EXACT), _col(den).cast(_EXACT))


def ratio_half_up(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """num / den rounded half up from the exact quotient, as a double."""
    return F.round(exact_ratio(num, den), places).cast("double")


def ratio_half_even(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """num / den rounded half to even from the exact quotient, as a double."""
    return F.bround(exact_ratio(num, den), places).cast("double")


def code_point_sum(name: Column | str) -> Column:
    """Sum of the Unicode code points of a string; null for null."""
    n = _col(name)
    points = F.transform(F.sequence(F.lit(1), F.length(n)), lambda i: F.ascii(F.substring(n, i, 1)))
    return F.when(n.isNotNull() & (F.length(n) > 0),
                  F.aggregate(points, F.lit(0).cast("long"), lambda acc, x: acc + x))


def batter_cluster_from_sum(s: Column | str) -> Column:
    """Stand-in batter cluster from a code-point sum: mod 10, none for multiples of 23."""
    s = _col(s)
    return F.when(F.pmod(s, F.lit(23)) != 0, F.pmod(s, F.lit(10)).cast("int"))


def bowler_cluster_from_sum(s: Column | str) -> Column:
    """Stand-in bowler cluster from a code-point sum: mod 7, none when the sum mod 11 is 9."""
    s = _col(s)
    return F.when(F.pmod(s, F.lit(11)) != 9, F.pmod(s, F.lit(7)).cast("int"))


def batter_standin_cluster(name: Column | str) -> Column:
    """Stand-in batter cluster of a name (see :func:`batter_cluster_from_sum`)."""
    return batter_cluster_from_sum(code_point_sum(name))


def bowler_standin_cluster(name: Column | str) -> Column:
    """Stand-in bowler cluster of a name (see :func:`bowler_cluster_from_sum`)."""
    return bowler_cluster_from_sum(code_point_sum(name))


def with_standin_clusters(df, batsman: str = "batsman", bowler: str = "bowler"):
    """Add batsman_cluster and bowler_cluster, computing each name's code-point sum once.

    The sums are materialised in their own projection; a lambda expression is
    not cheap, so Spark keeps it there instead of inlining it into both uses.
    """
    sums = df.withColumns({"_bat_sum": code_point_sum(batsman), "_bowl_sum": code_point_sum(bowler)})
    return sums.withColumns({"bowler_cluster": bowler_cluster_from_sum("_bowl_sum"),
                             "batsman_cluster": batter_cluster_from_sum("_bat_sum")}) \
        .drop("_bat_sum", "_bowl_sum")


def keyed_uniform(key: Column | str) -> Column:
    """Uniform number in [0, 1) from a string key.

    The first 8 hex digits of the MD5 of the UTF-8 key, read as an unsigned
    integer and divided by 2^32.  It depends on the key alone, never on
    partitioning or row order, so draws are repeatable anywhere.
    """
    head = F.substring(F.md5(_col(key).cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(4294967296.0)


def keyed_sample(fraction: float, seed: int, *keys: Column | str) -> Column:
    """Bernoulli sample predicate: true for about ``fraction`` of rows, chosen by the keys alone.

    Unlike ``DataFrame.sample`` the chosen rows do not depend on partitioning
    or row order, so a sample repeats exactly on any cluster layout.
    """
    key = F.concat_ws("|", F.lit(str(seed)), F.lit("sample"), *[_col(k).cast("string") for k in keys])
    return keyed_uniform(key) < F.lit(float(fraction))


def impute_cluster(cluster: Column | str, k: int, u: Column) -> Column:
    """Keep a known cluster, else draw one uniformly from 0..k-1 with u."""
    return F.coalesce(_col(cluster), F.floor(u * k).cast("int"))


def weighted_draw(probs: list[Column | str], values: list[int], u: Column | str, default: int = 0) -> Column:
    """First value whose running probability sum, left to right, is strictly above u.

    Null probabilities count as 0 and nothing is renormalised: a shortfall
    falls through to ``default`` and an excess comes off the last value.
    """
    u = _col(u)
    running = None
    expr = None
    for p, v in zip(probs, values):
        p = F.coalesce(_col(p), F.lit(0.0))
        running = p if running is None else running + p
        expr = F.when(running > u, F.lit(v)) if expr is None else expr.when(running > u, F.lit(v))
    return expr.otherwise(F.lit(default)).cast("int")


def whole_runs(pred: Column | str) -> Column:
    """Predicted runs to a whole number, ties to even (6.5 gives 6)."""
    return F.bround(_col(pred), 0).cast("int")


def whole_wickets(pred: Column | str) -> Column:
    """Predicted wickets truncated toward zero (0.99 gives 0)."""
    return _col(pred).cast("int")


def changes_strike(runs: Column | str) -> Column:
    """True when the batters cross: an odd number of runs."""
    return F.pmod(_col(runs), F.lit(2)) == 1


def winner(team1: Column | str, score1: Column | str, team2: Column | str, score2: Column | str,
           tie: str = "BOTH") -> Column:
    """Team with the higher score, ``tie`` on equal scores, null if a score is null."""
    s1, s2 = _col(score1), _col(score2)
    return (F.when(s1 > s2, _col(team1))
            .when(s2 > s1, _col(team2))
            .when(s1 == s2, F.lit(tie)))


def mean_half_even(mean: Column | str, places: int = 2, tolerance: float = 1e-9) -> Column:
    """Round a mean of exact fractions half to even, as a double.

    A mean of many fractions cannot be held exactly, so a value within
    ``tolerance`` (in units of the last kept place) of a half-way point is
    treated as the tie it almost surely is.
    """
    scale = 10 ** places
    x = _col(mean).cast("double") * scale
    k = F.floor(x)
    tie = F.abs(x - k - F.lit(0.5)) < tolerance
    rounded = F.when(tie, k + F.pmod(k, F.lit(2))).otherwise(F.floor(x + 0.5))
    return rounded / F.lit(float(scale))
