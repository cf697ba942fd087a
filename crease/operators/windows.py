"""Running figures per key that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_trailing_sum(df: DataFrame, key: str, time: Column, order: list[str], value: str, span: int,
                        rank_col: str, sum_col: str) -> DataFrame:
    """Add each row's 1-based rank within its key and the sum of ``value`` over it and the
    ``span - 1`` rows before it.

    ``time`` cuts a key into stretches that follow one another in ``order`` order, such
    as years.  Rows are ranked and summed within a stretch; what earlier stretches
    add, their row counts and last few values, comes from a table with one row for each
    stretch.  So no task holds more than a stretch of a key.  ``value`` is never null.
    """
    rows = df.withColumn("_stretch", time)
    inside = Window.partitionBy(key, "_stretch").orderBy(*order)
    from_end = Window.partitionBy(key, "_stretch").orderBy(*[F.desc(c) for c in order])
    rows = rows.withColumns({"_no": F.row_number().over(inside), "_from_end": F.row_number().over(from_end),
                             "_sum": F.sum(value).over(inside.rowsBetween(1 - span, 0))})

    # Each stretch has at least one row, so the last span - 1 of them hold all values needed.
    earlier = Window.partitionBy(key).orderBy("_stretch")
    last = F.sort_array(F.collect_list(F.when(F.col("_from_end") < span, F.struct("_from_end", value))))
    before = (rows.groupBy(key, "_stretch").agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
              .select(key, "_stretch",
                      F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_rows"),
                      F.flatten(F.reverse(F.collect_list("_last").over(earlier.rowsBetween(1 - span, -1)))).alias("_values")))
    missing = F.greatest(F.lit(span) - F.col("_no"), F.lit(0))
    carried = F.aggregate(F.slice("_values", F.lit(1), missing), F.lit(0).cast("long"), lambda total, v: total + v[value])
    return (rows.join(before, [key, "_stretch"])
            .withColumns({rank_col: (F.col("_rows") + F.col("_no")).cast("int"), sum_col: F.col("_sum") + carried})
            .drop("_stretch", "_no", "_from_end", "_sum", "_rows", "_values"))


def sums_before(df: DataFrame, key: str, stretch: Column, time: Column, values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over the key's rows with an earlier ``time`` (0 without any).

    ``time`` is a whole number and ``stretch`` cuts it into parts that follow one another, such as years.
    Sums run within a part, and what earlier parts add comes from a table with one row for each,
    so no task holds more than one part of a key."""
    rows = df.withColumns({"_stretch": stretch, "_time": time})
    inside = Window.partitionBy(key, "_stretch").orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(key, "_stretch").agg(*(F.sum(v).alias(v) for v in values))
              .select(key, "_stretch", *(F.coalesce(F.sum(v).over(parts), F.lit(0)).alias(f"_{v}") for v in values)))
    return (rows.withColumns({v: F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
            .join(before, [key, "_stretch"]).withColumns({v: F.col(v) + F.col(f"_{v}") for v in values})
            .drop("_stretch", "_time", *(f"_{v}" for v in values)))
