"""Merkle manifest: one digest for a whole dataset, and a short proof for every row.

The rows of each source form a tree: 16 neighbouring digests are hashed into one, level
by level, until one is left.  The trees' last digests form a tree of their own, whose last
digest stands for the dataset.  A row's proof lists the digests beside its path to the
top, so that anyone can recompute the top from the row alone.

Proofs grow by pointer jumping: each node knows the siblings on its way to an ancestor.
Joining the table of nodes with itself doubles that distance and puts the siblings end
to end, until every node has reached the top.  Rows join their parents last, so the jumps
cover a sixteenth of the dataset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import run_dir, write_table

FAN_OUT = 16
#: At most so many ancestors, each with 15 digests for every level it has climbed, are sent to all tasks.
SENT_NODES = 2048
#: The tree over the last digests of all sources.
TOP = -1
NO_STEPS = "array<struct<left:string,right:string>>"
NO_NODE = "struct<tree:bigint,level:int,at:bigint>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record, as hex digits.  Each value gives its bytes after their number and ``:``, a null gives ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The digest at the top that follows from a row's digest and its proof."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _node(tree: Column, level: int, at: Column) -> Column:
    return F.struct(tree.cast("bigint").alias("tree"), F.lit(level).alias("level"), at.cast("bigint").alias("at"))


def _above(level: int) -> Column:
    """The parent on the next level."""
    return _node(F.col("tree"), level + 1, F.floor(F.col("at") / FAN_OUT))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``: the joined digests before and after each node under its parent ``up``."""
    run = Window.partitionBy("up").orderBy("at")
    joined = lambda first, last: F.array_join(F.collect_list("digest").over(run.rowsBetween(first, last)), "")
    return nodes.withColumn("left", joined(Window.unboundedPreceding, -1)).withColumn("right", joined(1, Window.unboundedFollowing))


def _parents(siblings: DataFrame) -> DataFrame:
    """The nodes one level up: tree, at, n (nodes of the tree on that level), digest.

    Only a row that is alone in its source has a parent of one; that one takes over its digest."""
    alone = F.col("n") == 1
    return (siblings.where(F.col("at") % FAN_OUT == 0)
            .select("tree", F.floor(F.col("at") / FAN_OUT).alias("at"), F.ceil(F.col("n") / FAN_OUT).alias("n"),
                    F.when(alone, F.col("digest")).otherwise(F.sha2(F.concat("digest", "right"), 256)).alias("digest")))


def _task(row: str) -> Column:
    return F.shiftright(row, 33)


def _ordered_rows(leaves: DataFrame, folder: str) -> DataFrame:
    """All rows with ``tree`` (one number per source, rising with it), ``n`` (rows of the source) and ``at`` (place there).

    Rows are sorted over many tasks, so a source may fill any number of them; places follow
    from how many rows of the source earlier tasks hold."""
    order = ["row.source", "row.doc_id", "row.leaf"]
    rows = write_table(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("place", F.monotonically_increasing_id()), f"{folder}/rows")
    parts = rows.groupBy(_task("place").alias("part"), F.col("row.source").alias("source")).agg(
        F.count("*").alias("n"), F.min("place").alias("first"))
    source = Window.partitionBy("source")
    spans = parts.select("part", "source", F.min("first").over(source).alias("tree"), F.sum("n").over(source).alias("n"),
                         (F.sum("n").over(source.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (rows.join(spans, (_task("place") == F.col("part")) & F.col("row.source").eqNullSafe(F.col("source")))
            .select("row", F.col("row.leaf").alias("digest"), "tree", "n", (F.col("place") + F.col("shift")).alias("at")))


def _ranked(trees: DataFrame) -> DataFrame:
    """``trees`` with ``at``, their rank by ``tree``, and ``n``, how many there are."""
    # One row for each task that sorted rows, so the window without a key stays small.
    tasks = trees.groupBy(_task("tree").alias("part")).agg(F.count("*").alias("size"))
    all_tasks = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = tasks.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"),
                          F.sum("size").over(all_tasks).alias("n"))
    rank = F.row_number().over(Window.partitionBy(_task("tree")).orderBy("tree"))
    return (trees.drop("n", "at").withColumn("rank", rank).join(before, _task("tree") == F.col("part"))
            .select("node", "digest", "n", (F.col("before") + F.col("rank") - 1).alias("at")))


def _climb(nodes: DataFrame, level: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Hash nodes (node, tree, at, n, digest) level by level until every tree has one left.

    Returns the steps of all others (node, up, steps, subroot), and what is left."""
    steps, tops = [], []
    while True:
        nodes = write_table(nodes, f"{folder}/level-{level}")
        tops.append(nodes.where("n = 1"))
        if nodes.where("n > 1").isEmpty():
            return steps, reduce(DataFrame.union, tops)
        siblings = _with_siblings(nodes.where("n > 1").withColumn("up", _above(level)))
        steps.append(siblings.select("node", "up", F.array(F.struct("left", "right")).alias("steps"), "subroot"))
        level += 1
        nodes = (_parents(siblings).withColumn("node", _node(F.col("tree"), level, F.col("at")))
                 .withColumn("subroot", F.lit(None).cast("string")).select(nodes.columns))


def _jump(nodes: DataFrame, folder: str) -> DataFrame:
    """Nodes (node, up, steps, subroot) with the steps of their whole way to the top."""
    nodes, distance = write_table(nodes, f"{folder}/jump-0"), 1
    while not nodes.where("up IS NOT NULL").isEmpty():
        # An ancestor so far away lies at least so many levels higher; few nodes do, and many point to each.
        targets = nodes.where(F.col("node.level") > distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("subroot").alias("higher"))
        if targets.count() <= SENT_NODES:
            targets = F.broadcast(targets)
        jumped = nodes.where("up IS NOT NULL").join(targets, "up").select(
            "node", F.col("next").alias("up"), F.concat("steps", "more").alias("steps"), F.coalesce("subroot", "higher").alias("subroot"))
        nodes, distance = write_table(jumped.union(nodes.where("up IS NULL")), f"{folder}/jump-{distance}"), 2 * distance
    return nodes


def prove_rows(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot`` (digest of the row's source), ``root`` (of all rows) and ``steps``, the row's proof.

    ``leaves`` needs ``source``, ``doc_id`` and ``leaf``, the row's digest; other columns
    (no maps) are kept, those with the names added here are replaced.  Within a source, rows
    go by doc_id, then by digest; null ids come first, and rows without a source are one
    source, the first.  Repeated rows each count.  An empty table has no root and gives no rows.
    Each step holds the digests to the ``left`` and ``right``; see :func:`fold`."""
    folder = run_dir(leaves.sparkSession, "merkle")
    kept = leaves.drop("subroot", "root", "steps")
    rows = _with_siblings(_ordered_rows(kept.select(F.struct("*").alias("row")), folder).withColumn("up", _above(0)))
    first = (_parents(rows).withColumn("node", _node(F.col("tree"), 1, F.col("at")))
             .select("node", "tree", "at", "n", "digest", F.lit(None).cast("string").alias("subroot")))
    steps, subroots = _climb(first, 1, folder)
    # The higher tree starts above the highest of the sources' trees, so that levels rise on every way.
    level = len(steps) + 1
    ranked = _ranked(subroots).select("node", F.lit(TOP).alias("tree"), "at", "n", "digest", F.col("digest").alias("subroot"))
    more, top = _climb(ranked, level, f"{folder}/top")
    root = top.select("node", F.lit(None).cast(NO_NODE).alias("up"), F.array().cast(NO_STEPS).alias("steps"), "subroot")
    ways = _jump(reduce(DataFrame.union, [*steps, *more, root]), folder)
    digest = top.first()
    own = F.when(F.col("n") == 1, F.array().cast(NO_STEPS)).otherwise(F.array(F.struct("left", "right")))
    return (rows.join(ways.where("node.level = 1").select(F.col("node").alias("up"), F.col("steps").alias("more"), "subroot"), "up")
            .select("row.*", F.coalesce("subroot", F.lit(digest and digest["digest"])).alias("subroot"),
                    F.lit(digest and digest["digest"]).alias("root"), F.concat(own, "more").alias("steps")))
