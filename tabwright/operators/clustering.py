"""Clustering: repeated k-means fits, sampled silhouettes and density clusters.

* k-means runs MLlib's distributed Lloyd iterations; several starts are fitted
  concurrently from driver threads over one cached feature table, and the
  start with the lowest inertia wins.
* Silhouettes use plain Euclidean distance on a bounded, seeded sample. The
  sample (a fixed number of rows) is shipped to every task; each task takes
  a slice of the sample, computes its distances to all sample points once and
  scores every labelling from that one distance block.
* DBSCAN finds neighbours with a grid join (cells of side eps, each point
  probing its 3^d neighbouring cells), counts degrees, links core points by
  iterated minimum-label propagation and gives each border point the cluster
  of its nearest core point.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.ordered import value_rank_table
from tabwright.session import checkpoint_root, saved

# Largest sample a silhouette may ship to every task (rows).
MAX_SILHOUETTE_SAMPLE = 20_000


def feature_vectors(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit_kmeans(vectors: DataFrame, k: int, seed: int, init: str = "k-means||", max_iter: int = 300,
               tol: float = 1e-4) -> KMeansModel:
    return KMeans(k=k, seed=seed, initMode=init, maxIter=max_iter, tol=tol, featuresCol="features").fit(vectors)


def kmeans_runs(vectors: DataFrame, configs: Sequence[tuple[int, int, str]], parallelism: int = 8) -> list[KMeansModel]:
    """Fit one model per (k, seed, init), several at a time; ``vectors`` should be cached."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda c: fit_kmeans(vectors, c[0], c[1], c[2]), configs))


def best_kmeans(vectors: DataFrame, k: int, starts: int = 10, init: str = "k-means||", parallelism: int = 8) -> KMeansModel:
    """The lowest-inertia model of ``starts`` seeded starts."""
    models = kmeans_runs(vectors, [(k, s, init) for s in range(starts)], parallelism)
    return min(models, key=lambda m: m.summary.trainingCost)


def assign_clusters(models: Sequence[KMeansModel], points: np.ndarray) -> np.ndarray:
    """Labels of ``points`` (rows) under each model's centres, shape (models, rows)."""
    out = np.empty((len(models), len(points)), dtype=np.int32)
    for i, m in enumerate(models):
        centres = np.array([c for c in m.clusterCenters()])
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        out[i] = d.argmin(axis=1)
    return out


def silhouettes(sample: DataFrame, cols: Sequence[str], labellings: np.ndarray, id_col: str) -> list[float | None]:
    """Mean silhouette of each labelling of a bounded sample (plain Euclidean; a singleton scores 0).

    ``labellings`` has one row per labelling, aligned with the sample sorted
    by ``id_col``. A labelling with fewer than two clusters gives None.
    """
    pts = sample.select(id_col, *cols).orderBy(id_col).collect()
    n = len(pts)
    if n > MAX_SILHOUETTE_SAMPLE:
        raise ValueError(f"silhouette sample of {n} rows exceeds {MAX_SILHOUETTE_SAMPLE}")
    x = np.array([[float(r[c]) for c in cols] for r in pts])
    labs = np.asarray(labellings, dtype=np.int64)
    spark = sample.sparkSession
    bx = spark.sparkContext.broadcast((x, labs))
    n_slices = max(1, min(64, n // 500))
    slices = spark.range(0, n, numPartitions=n_slices).withColumnRenamed("id", "row")

    def score(batches):
        xs, ls = bx.value
        for b in batches:
            rows = b["row"].to_numpy()
            d = np.sqrt(((xs[rows, None, :] - xs[None, :, :]) ** 2).sum(axis=2))
            out_l, out_s = [], []
            for li, lab in enumerate(ls):
                ks = int(lab.max()) + 1
                onehot = np.zeros((len(xs), ks))
                onehot[np.arange(len(xs)), lab] = 1.0
                sums, sizes = d @ onehot, onehot.sum(axis=0)
                own = lab[rows]
                own_size = sizes[own]
                a = np.where(own_size > 1, sums[np.arange(len(rows)), own] / np.maximum(own_size - 1, 1), 0.0)
                mean_other = np.where(sizes[None, :] > 0, sums / np.maximum(sizes[None, :], 1), np.inf)
                mean_other[np.arange(len(rows)), own] = np.inf
                bb = mean_other.min(axis=1)
                s = np.where((own_size > 1) & np.isfinite(bb), (bb - a) / np.maximum(np.maximum(a, bb), 1e-300), 0.0)
                out_l.append(np.full(len(rows), li))
                out_s.append(s)
            yield pd.DataFrame({"labelling": np.concatenate(out_l), "s": np.concatenate(out_s)})

    scored = slices.mapInPandas(score, "labelling long, s double")
    means = {r["labelling"]: r["m"] for r in scored.groupBy("labelling").agg(F.avg("s").alias("m")).collect()}
    return [means.get(i) if len(np.unique(labs[i])) > 1 else None for i in range(len(labs))]


def _cells(cols: Sequence[str], eps: float) -> list:
    return [F.floor(F.col(c) / F.lit(eps)).cast("long") for c in cols]


def radius_pairs(points: DataFrame, id_col: str, cols: Sequence[str], eps: float) -> DataFrame:
    """All ordered pairs (a, b) with distance ≤ eps, self pairs included, with their distance.

    Points are keyed by grid cell; each point probes its own and the
    neighbouring cells, so only nearby points are compared.
    """
    d = len(cols)
    keyed = points.select(F.col(id_col).alias("b"), *[F.col(c).alias(f"b_{c}") for c in cols],
                          F.array(*_cells(cols, eps)).alias("cell"))
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=d)]
    probes = points.select(F.col(id_col).alias("a"), *[F.col(c).alias(f"a_{c}") for c in cols],
                           F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])).alias("_o"),
                           F.array(*_cells(cols, eps)).alias("_c"))
    probes = probes.select("*", F.zip_with("_c", "_o", lambda x, y: x + y).alias("cell")).drop("_o", "_c")
    pairs = probes.join(keyed, "cell")
    dist = F.sqrt(sum(((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in cols), F.lit(0.0)))
    return pairs.select("a", "b", dist.alias("dist")).where(F.col("dist") <= F.lit(eps))


def connected_min_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node id in each connected component of an undirected graph.

    Every round each node takes the smallest label among itself and its
    neighbours, then the label of that label (pointer jumping, so long
    chains need few rounds); the table is checkpointed to the shared checkpoint folder
    each round so lineage stays short on long chains.
    """
    checkpoint_root(nodes.sparkSession)
    labels = nodes.select(F.col("node"), F.col("node").alias("label"))
    while True:
        offers = edges.join(labels, edges["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        spread = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: a label is itself a node of the same component, so taking its label too
        # keeps every label inside the component and halves the distance to the minimum.
        hop = spread.select(F.col("node").alias("label"), F.col("label").alias("_hop"))
        new = spread.join(hop, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            return labels


def dbscan(points: DataFrame, id_col: str, cols: Sequence[str], eps: float, min_samples: int) -> DataFrame:
    """(id, cluster, is_core): DBSCAN with clusters numbered 0, 1, … by their smallest id; noise is −1.

    A core point has at least ``min_samples`` points within ``eps``, itself
    included. A border point joins the cluster of its nearest core point
    (smaller id on equal distance).
    """
    pairs = saved(radius_pairs(points, id_col, cols, eps), "close-points")
    degree = pairs.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    core = degree.where(F.col("deg") >= min_samples).select("node")
    core_ids = core.select(F.col("node").alias("a"))
    core_edges = (pairs.join(core_ids, "a").join(core_ids.withColumnRenamed("a", "b"), "b")
                  .where(F.col("a") != F.col("b")).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    comp = connected_min_labels(core, core_edges)
    core_label = comp.select(F.col("node").alias("b"), "label")
    border = (pairs.join(core_label, "b").join(core_ids, "a", "left_anti")
              .groupBy("a").agg(F.min_by("label", F.struct("dist", "b")).alias("label"))
              .select(F.col("a").alias("node"), "label"))
    members = saved(comp.select("node", "label", F.lit(True).alias("is_core")).unionByName(
        border.withColumn("is_core", F.lit(False))), "cluster-members")
    # Clusters are numbered once their border points are known, as one of these may have the smallest id.
    least = members.groupBy("label").agg(F.min("node").alias("least"))
    order = value_rank_table(least, "least").select("least", F.col("rows_before").cast("int").alias("cluster"))
    assigned = members.join(least.join(order, "least"), "label").select("node", "cluster", "is_core")
    out = points.select(F.col(id_col).alias("node")).join(assigned, "node", "left").select(
        F.col("node").alias(id_col), F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"),
        F.coalesce("is_core", F.lit(False)).alias("is_core"))
    return out


def standardize_population(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x − mean) / population deviation per column; a constant column becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(stats))
    return j.withColumns({c: F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
                          .otherwise(F.lit(0.0)) for c in cols}).drop(*[f"_{p}_{c}" for c in cols for p in "ms"])



def dbscan_grid(points: DataFrame, id_col: str, cols: Sequence[str], settings: Sequence[tuple[float, int]]) -> DataFrame:
    """Cluster and noise counts of DBSCAN for every (eps, min_samples) setting, all in one pass.

    Neighbour pairs are found once at the largest eps and tagged with each
    setting they satisfy; components of every setting are found by one
    shared label propagation over (setting, id) nodes, so the number of
    rounds is that of the slowest setting, not the sum.
    """
    spark = points.sparkSession
    grid = spark.createDataFrame([(i, float(e), int(m)) for i, (e, m) in enumerate(settings)],
                                 "setting int, eps double, min_samples int")
    pairs = radius_pairs(points, id_col, cols, max(e for e, _ in settings))
    tagged = pairs.crossJoin(F.broadcast(grid)).where(F.col("dist") <= F.col("eps")).persist()
    degree = tagged.groupBy("setting", "a").agg(F.count(F.lit(1)).alias("deg"), F.first("min_samples").alias("ms"))
    core = degree.where(F.col("deg") >= F.col("ms")).select("setting", "a")
    node = F.struct(F.col("setting"), F.col("a")).alias("node")
    nodes = core.select(node)
    core_b = core.withColumnRenamed("a", "b")
    edges = (tagged.join(core, ["setting", "a"]).join(core_b, ["setting", "b"]).where(F.col("a") != F.col("b"))
             .select(F.struct("setting", "a").alias("src"), F.struct(F.col("setting"), F.col("b").alias("a")).alias("dst")))
    comp = connected_min_labels(nodes, edges)
    clusters = comp.groupBy(F.col("node.setting").alias("setting")).agg(F.count_distinct("label").alias("clusters"),
                                                                        F.count(F.lit(1)).alias("core_points"))
    near_core = (tagged.join(core_b, ["setting", "b"]).select("setting", "a").distinct()
                 .groupBy("setting").agg(F.count(F.lit(1)).alias("clustered")))
    n = points.count()
    out = grid.join(clusters, "setting", "left").join(near_core, "setting", "left")
    return out.select("setting", "eps", "min_samples", F.coalesce("clusters", F.lit(0)).cast("int").alias("clusters"),
                      F.coalesce("core_points", F.lit(0)).alias("core_points"),
                      (F.lit(n) - F.coalesce("clustered", F.lit(0))).alias("noise"))
