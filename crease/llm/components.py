"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import run_dir, write_table


def _least(links: DataFrame) -> DataFrame:
    """The least neighbour of each node, itself included."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (least node of its component) for every node that has a link.

    ``links`` has two columns, its ends; direction, repeats, loops and nulls don't
    matter.  Rounds alternate two steps that hang neighbours under their least one:
    first those greater than a node, then those smaller.  The number of links never
    grows, and rounds grow with the logarithm of the longest chain.  Each round is
    written to the shared folder, so lost executors cost no earlier round."""
    spark = links.sparkSession
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` <> `{b}`").distinct()
    folder, state, rounds = run_dir(spark, "components"), None, 0
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = (both.join(_least(both), "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _least(hung)
        now = (hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
               .union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        now = write_table(now, f"{folder}/{rounds}")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state, rounds = seen, rounds + 1
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
