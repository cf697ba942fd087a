"""Prefix trie of conversations: every distinct opening, and who shares it.

A node is a distinct sequence of first turns.  The trie is found from its deepest nodes
up: the nodes of one depth lose their last turn, meet there with the conversations that
join at that depth, and are grouped anew.  Each pass thus finds the nodes of a depth and
adds up, from those below, what lies under them.

The turns that a conversation shares with no other form a single branch, which is cut off
in one go.  So there is one pass for each turn of the longest opening that different
conversations share, however long the longest of them is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import run_dir, write_table

#: The nodes from the first turn on to the last: a digest of the turns so far, and the characters of the last one.
PATH = "array<struct<key:string,chars:bigint>>"
#: Ids of equal conversations are joined in runs of so many before they are hashed.
RUN_IDS = 256
NO_IDS = hashlib.sha256(b"").hexdigest()


def keyed_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, turns.

    A turn becomes a ``key``, equal for equal role and text, and its ``chars``, so that texts
    aren't shuffled.  Turns go by number, null first; turns of one number go by key.  Null roles and
    texts count as empty.  Rows without conv_id belong to no conversation and are left out."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
                    F.length(text).cast("bigint").alias("chars"))
    return (turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["chars"].alias("chars"))).alias("turns")))


def _path(turns: Column) -> Column:
    def step(path: Column, turn: Column) -> Column:
        before = F.coalesce(F.try_element_at(path, F.lit(-1))["key"], F.lit(""))
        return F.concat(path, F.array(F.struct(F.md5(F.concat(before, turn["key"])).alias("key"), turn["chars"].alias("chars"))).cast(PATH))

    return F.aggregate(turns, F.array().cast(PATH), step)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path of rows (path, n, conv_id, ids) that are sorted by path; ids are hashed as they come."""
    names = ["path", "n", "conv_id", "ends"]
    path, n, first, digest = None, 0, None, None
    schema = None
    for batch in batches:
        schema = batch.schema.field("path").type
        done: list[tuple] = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("path", "n", "conv_id", "ids")))
        for own, same in groupby(rows, key=lambda r: r[0]):
            if own != path:
                if digest:
                    done.append((path, n, first, digest.hexdigest()))
                path, n, first, digest = own, 0, None, hashlib.sha256()
            for _, size, conv_id, ids in same:
                digest.update((b"," if n else b"") + ids.encode())
                n, first = n + size, conv_id if first is None else min(first, conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (schema, pa.int64(), pa.int64(), pa.string()))], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
            (path, n, first, digest.hexdigest()), (schema, pa.int64(), pa.int64(), pa.string()))], names)


def _equal_conversations(paths: DataFrame) -> DataFrame:
    """One row per distinct conversation: path, n, conv_id (the least), ends (SHA-256 of their ids in order).

    Ids are joined in runs before they meet in one task, which reads these as a stream."""
    runs = (paths.groupBy("path", F.floor(F.col("conv_id") / RUN_IDS).alias("run"))
            .agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    return (runs.repartition("path").sortWithinPartitions("path", "run").select("path", "n", "conv_id", "ids")
            .mapInArrow(_hashed, f"path {PATH}, n bigint, conv_id bigint, ends string"))


def _with_shared(ended: DataFrame, folder: str) -> DataFrame:
    """Add ``shared``: how many first turns a distinct conversation has in common with any other.

    Sorted by their turns, conversations have most in common with a neighbour.  Rows at the edge of a task
    find theirs in a table with the first and last row of each task."""
    task = F.shiftright("place", 33).alias("task")
    rows = write_table(ended.repartitionByRange("path").sortWithinPartitions("path")
                       .withColumn("place", F.monotonically_increasing_id()), f"{folder}/sorted").withColumn("task", task)
    tasks = Window.orderBy("task")
    edges = (rows.groupBy("task").agg(F.min_by("path", "place").alias("first"), F.max_by("path", "place").alias("last"))
             .select("task", F.lag("last").over(tasks).alias("above"), F.lead("first").over(tasks).alias("below")))
    keys = lambda path: F.transform(path, lambda p: p["key"])
    # A key stands for all turns up to it, so paths part where their keys begin to differ.
    common = lambda other: F.coalesce(F.size(F.array_intersect(keys(F.col("path")), keys(other))), F.lit(0))
    near = Window.partitionBy("task").orderBy("place")
    return (rows.withColumn("before", F.lag("path").over(near)).withColumn("after", F.lead("path").over(near)).join(edges, "task")
            .withColumn("shared", F.greatest(common(F.coalesce("before", "above")), common(F.coalesce("after", "below"))))
            .select("path", "n", "conv_id", "ends", "shared"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie over ``conversations`` (conv_id, turns as in :func:`keyed_turns`).

    ``conv_id`` is the least conversation that starts so and ``depth`` the number of turns:
    together they lead to the node's text.  ``n_convs`` conversations start so.
    ``n_children``, ``n_leaves`` (nodes without children) and ``saved_tokens`` (characters
    of last turns, times the conversations that need not repeat them) describe what lies under the node, itself
    included.  ``ends`` is a SHA-256 of the ids, comma-joined, of the conversations without further turns.

    Conversation ids are distinct whole numbers.  One without turns (null or none) ends at the root; no
    conversations give no root.  Other columns are not read."""
    spark = conversations.sparkSession
    folder = run_dir(spark, "conversation-trie")
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), _path(F.coalesce("turns", F.array().cast(PATH))).alias("path"))
    whole = write_table(_with_shared(_equal_conversations(paths), folder), f"{folder}/conversations")
    deepest = whole.agg(F.max("shared")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], "conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, "
                                         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string")
    size, none = F.size("path"), F.lit(0).cast("bigint")
    own = lambda path: F.coalesce(F.try_element_at(path, F.lit(-1))["chars"], F.lit(0))
    under = lambda depth: (F.col("n") - 1) * F.aggregate(F.slice("path", depth + 1, size), none, lambda total, p: total + p["chars"])
    key = lambda depth: F.coalesce(F.try_element_at("path", F.nullif(depth, F.lit(0)))["key"], F.lit(""))

    branches = whole.where(size > F.col("shared")).select("conv_id", F.inline(F.transform(
        F.sequence(F.col("shared") + 1, size), lambda d: F.struct(
            d.alias("depth"), key(d).alias("key"), key(d - 1).alias("parent"), F.col("n").alias("n_convs"),
            (d < size).cast("bigint").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"),
            under(d - 1).alias("saved_tokens"), F.when(d == size, F.col("ends")).alias("ends")))))
    cut = (size > F.col("shared")).cast("bigint")
    joining = write_table(whole.select(F.slice("path", F.lit(1), F.col("shared")).alias("path"), "n", "conv_id",
                                       F.when(cut == 0, F.col("ends")).alias("ends"), cut.alias("child"), cut.alias("leaves"),
                                       under(F.col("shared")).alias("saved"), F.col("shared").alias("depth")), f"{folder}/joining", ["depth"])
    below = None
    for depth in range(deepest, -1, -1):
        here = joining.where(F.col("depth") == depth).drop("depth")
        if below is not None:
            here = here.union(below.select(F.slice("path", 1, depth), "n_convs", "conv_id", F.lit(None), F.lit(1), "n_leaves", "saved_tokens"))
        nodes = here.groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("child").alias("n_children"),
            F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved"), F.max("ends").alias("ends"))
        below = write_table(nodes.withColumn("saved_tokens", F.col("saved") + (F.col("n_convs") - 1) * own("path")).drop("saved"),
                            f"{folder}/nodes/depth={depth}")
    found = spark.read.parquet(f"{folder}/nodes")
    found = found.select("conv_id", "depth", key(F.col("depth")).alias("key"), key(F.col("depth") - 1).alias("parent"), *branches.columns[4:])
    return _with_parents(found.union(branches), below.first()["conv_id"])


def _with_parents(nodes: DataFrame, least: int) -> DataFrame:
    """Nodes with the conv_id of their parent; ``least`` is the root's."""
    named = nodes.withColumn("ends", F.coalesce("ends", F.lit(NO_IDS)))
    parents = nodes.where("depth > 0 AND n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # All first turns hang on the root, so they are not joined with it.
    deep = named.where("depth > 1").join(parents, "parent")
    high = named.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(least)))
    shown = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    return deep.select(shown).union(high.select(shown))
