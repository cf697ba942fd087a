"""Player segments: k-means over unscaled career figures.

Fitting uses ``pyspark.ml.clustering.KMeans`` (distributed Lloyd iterations
with k-means|| initialisation).  Only centroids, at most k rows of a few
numbers, ever reach the driver; points are labelled and costed by Column
expressions against those centroids, so one pass over the points serves
any number of centroid sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crease.functions.columns import keyed_sample
from crease.sources.records import BATTING_FIGURES, BOWLING_FIGURES

# Cluster counts used for the two roles.
BATTING_K = 10
BOWLING_K = 7

ROLES = {"batting": (BATTING_FIGURES, BATTING_K), "bowling": (BOWLING_FIGURES, BOWLING_K)}

# Points per partition for fitting: k-means runs one job per iteration, so
# partitions are sized by rows rather than by the shuffle setting.
ROWS_PER_PARTITION = 250_000

# Independent fits (one per k) run as concurrent Spark jobs.
FIT_THREADS = 8


def sized(points: DataFrame, rows: int | None = None) -> DataFrame:
    """Lay out a point table for fitting: about ROWS_PER_PARTITION rows per partition,
    range partitioned and sorted by player_name.

    K-means initialisation samples per partition, so a fixed layout and row
    order make a rerun on the same records fit the same model.
    """
    n = points.count() if rows is None else rows
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    return points.repartitionByRange(parts, "player_name").sortWithinPartitions("player_name")


def assemble(points: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack the feature columns, unscaled, into one ML vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(points)


def fit_kmeans(points: DataFrame, features: Sequence[str], k: int, seed: int = 1,
               max_iter: int = 1000, tol: float = 0.0) -> KMeansModel:
    """Fit k-means with Euclidean distance.

    The defaults run Lloyd iterations until no centroid moves, so every
    centroid is the mean of the points nearest to it.
    """
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                predictionCol="cluster", distanceMeasure="euclidean")
    return km.fit(assemble(points, features))


def centers_literal(centers: Sequence[Sequence[float]]) -> Column:
    """Centroids as an array<array<double>> literal (k rows of a few numbers)."""
    return F.array(*[F.array(*[lit(float(x)) for x in c]) for c in centers])


def _squared_distances(features: Sequence[str], centers: Column) -> Column:
    """Array of (squared distance, id) structs from a point to each centroid."""
    point = F.array(*[F.col(f).cast("double") for f in features])

    def dist(c: Column, i: Column) -> Column:
        sq = F.zip_with(c, point, lambda a, b: (a - b) * (a - b))
        return F.struct(F.aggregate(sq, lit(0.0), lambda acc, x: acc + x).alias("d2"), i.cast("int").alias("id"))

    return F.transform(centers, dist)


def nearest(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Struct (d2, id) of the nearest centroid; ties go to the lower id."""
    return F.array_min(_squared_distances(features, centers_literal(centers)))


def assign_clusters(points: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]]) -> DataFrame:
    """Label each point with its nearest centroid and the Euclidean distance to it."""
    n = nearest(features, centers)
    return points.withColumn("_n", n).withColumns({
        "cluster": F.col("_n.id"), "distance": F.sqrt("_n.d2")}).drop("_n")


def clustering_cost(points: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Aggregate: sum of squared distances from each point to its nearest centroid."""
    return F.sum(nearest(features, centers)["d2"])


def segment(points: DataFrame, features: Sequence[str], k: int, seed: int = 1) -> tuple[DataFrame, KMeansModel | None]:
    """Fit k-means and return every point with its cluster id and centroid, plus the model.

    Without points there are no rows and no model (None)."""
    pts = sized(points).persist()
    try:
        if pts.isEmpty():
            nobody = F.lit(None)
            return points.select("player_name", nobody.cast("int").alias("cluster"),
                                 nobody.cast("array<double>").alias("centroid"), *features), None
        model = fit_kmeans(pts, features, k, seed)
    finally:
        pts.unpersist()
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    labelled = (model.transform(assemble(points, features))
                .withColumn("centroid", F.element_at(centers_literal(centers), F.col("cluster") + 1))
                .select("player_name", F.col("cluster").cast("int"), "centroid", *features))
    return labelled, model


def centroid_table(spark, model: KMeansModel | None, features: Sequence[str]) -> DataFrame:
    """The fitted centroids as a k-row table (cluster, one column per feature); no model gives no rows."""
    rows = [(i, *[float(x) for x in c]) for i, c in enumerate(model.clusterCenters() if model else [])]
    return spark.createDataFrame(rows, ", ".join(["cluster bigint", *(f"{f} double" for f in features)]))


def first_by_name(points: DataFrame, features: Sequence[str], k: int) -> list[list[float]]:
    """Figures of the first k points by player_name in code-point order (a bounded top-k)."""
    rows = points.orderBy("player_name").select(*features).limit(k).collect()
    return [[float(r[f]) for f in features] for r in rows]


def elbow_curve(points_by_role: dict[str, DataFrame], ks: Sequence[int] = range(2, 20),
                fraction: float = 0.1, sample_seed: int = 42, seed: int = 1) -> DataFrame:
    """For each role and k: fit on a Bernoulli sample, cost on all points.

    The sample keeps each player with probability ``fraction``, decided by a
    hash of the seed and the player name, so it is the same on any
    partitioning.

    Fits run one per (role, k) on the cached sample (or all points when the
    sample holds fewer than k rows); a role without points has no costs.  All costs of a role come from a single
    pass over its points, each point measured against every centroid set.
    """
    rows = []
    for role, points in points_by_role.items():
        features, _ = ROLES[role]
        pts = sized(points.select("player_name", *features)).persist()
        sample = pts.filter(keyed_sample(fraction, sample_seed, "player_name")).persist()
        try:
            if pts.isEmpty():
                continue
            n_sample = sample.count()

            def fit(k: int) -> tuple[int, list[list[float]]]:
                data = sample if n_sample >= k else pts
                model = fit_kmeans(data, features, k, seed, max_iter=20, tol=1e-4)
                return k, [list(map(float, c)) for c in model.clusterCenters()]

            with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
                fitted = dict(pool.map(fit, list(ks)))
            costs = F.array(*[F.struct(lit(k).alias("k"), nearest(features, c)["d2"].alias("d2"))
                              for k, c in fitted.items()])
            per_k = pts.select(F.inline(costs)).groupBy("k").agg(F.sum("d2").alias("cost")).collect()
        finally:
            sample.unpersist()
            pts.unpersist()
        for r in per_k:
            rows.append((role, int(r["k"]), len(fitted[r["k"]]), float(r["cost"]), fitted[r["k"]]))
    spark = next(iter(points_by_role.values())).sparkSession
    schema = "role string, k int, n_centers int, cost double, centers array<array<double>>"
    return spark.createDataFrame(sorted(rows), schema)
