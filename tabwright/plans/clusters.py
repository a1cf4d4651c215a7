"""Clustering jobs: the k-means elbow and start stability on body measures, density clusters of sensor sites.

Body measures are weight, height and waist of examined people with all three
present, each standardised with its population deviation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.clustering import (assign_clusters, best_kmeans, dbscan, dbscan_grid, feature_vectors,
                                            kmeans_runs, silhouettes, standardize_population)
from tabwright.operators.sampling import sample_rows
from tabwright.plans.sensors import flag_readings, split_lat_long
from tabwright.session import saved
from tabwright.sources.tables import load_table

MEASURES = ["BMXWT", "BMXHT", "BMXWAIST"]
SILHOUETTE_SAMPLE = 5000


def standardized_measures(spark: SparkSession, folder: str) -> DataFrame:
    exams = load_table(spark, folder, "exams", ["SEQN", *MEASURES]).na.drop(subset=MEASURES)
    return standardize_population(exams, MEASURES)


def _sample_points(df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    sample = sample_rows(df, "SEQN", SILHOUETTE_SAMPLE)
    pts = np.array([[r[c] for c in MEASURES] for r in sample.orderBy("SEQN").collect()])
    return sample, pts


def kmeans_elbow(spark: SparkSession, folder: str, ks: range = range(2, 11), starts: int = 10) -> DataFrame:
    """Inertia (best of ``starts`` seeded starts) and sampled silhouette for each k, and the elbow.

    The elbow is the k where the inertia curve bends most: the largest second
    difference I(k−1) − 2·I(k) + I(k+1).
    """
    vectors = feature_vectors(standardized_measures(spark, folder), MEASURES).select("SEQN", "features").cache()
    models = [best_kmeans(vectors, k, starts) for k in ks]
    inertia = [m.summary.trainingCost for m in models]
    sample, pts = _sample_points(standardized_measures(spark, folder))
    sil = silhouettes(sample, MEASURES, assign_clusters(models, pts), "SEQN")
    vectors.unpersist()
    second = {ks[i]: inertia[i - 1] - 2 * inertia[i] + inertia[i + 1] for i in range(1, len(ks) - 1)}
    elbow = max(second, key=second.get) if second else None
    rows = [(k, float(inertia[i]), sil[i], k == elbow) for i, k in enumerate(ks)]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, elbow boolean")


def kmeans_init_stability(spark: SparkSession, folder: str, k: int = 3, seeds: int = 50) -> DataFrame:
    """Mean and population deviation of inertia and silhouette over seeded starts, per initialiser.

    Random starts pick k rows at random; the k-means|| starts are the
    parallel form of k-means++ seeding.
    """
    vectors = feature_vectors(standardized_measures(spark, folder), MEASURES).select("SEQN", "features").cache()
    configs = [(k, s, init) for init in ("random", "k-means||") for s in range(seeds)]
    models = kmeans_runs(vectors, configs)
    sample, pts = _sample_points(standardized_measures(spark, folder))
    sil = silhouettes(sample, MEASURES, assign_clusters(models, pts), "SEQN")
    vectors.unpersist()
    runs = spark.createDataFrame([(c[2], c[1], float(m.summary.trainingCost), s) for c, m, s in zip(configs, models, sil)],
                                 "init string, seed int, inertia double, silhouette double")
    return runs.groupBy("init").agg(F.count(F.lit(1)).alias("runs"), F.avg("inertia").alias("mean_inertia"),
                                    F.stddev_pop("inertia").alias("std_inertia"),
                                    F.avg("silhouette").alias("mean_silhouette"),
                                    F.stddev_pop("silhouette").alias("std_silhouette"))


SITE_FEATURES = ["lat", "lon", "mean_temp"]


def sensor_site_points(spark: SparkSession, folder: str) -> DataFrame:
    """One point per device: its first reported position and its mean temperature over valid readings."""
    flagged = flag_readings(load_table(spark, folder, "sensor_readings"))
    lat, lon = split_lat_long(F.col("LatLong"))
    per_device = flagged.groupBy("Device_id").agg(
        F.min_by("LatLong", F.when(F.col("LatLong").isNotNull(), F.col("received_at"))).alias("LatLong"),
        F.avg(F.when(F.col("valid"), F.col("AirTemperature"))).alias("mean_temp"))
    return per_device.select("Device_id", lat.alias("lat"), lon.alias("lon"), "mean_temp")


def dbscan_sensor_sites(spark: SparkSession, folder: str, eps: float = 0.5, min_samples: int = 3) -> DataFrame:
    """DBSCAN of devices on standardised position and mean temperature; noise is −1."""
    sites = saved(sensor_site_points(spark, folder), "sites")
    points = saved(standardize_population(sites.na.drop(subset=SITE_FEATURES), SITE_FEATURES), "site-points")
    clustered = dbscan(points, "Device_id", SITE_FEATURES, eps, min_samples)
    return sites.select("Device_id").join(clustered, "Device_id", "left").select(
        "Device_id", F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"),
        F.coalesce("is_core", F.lit(False)).alias("is_core"))


DBSCAN_EPS_GRID = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7)
DBSCAN_MIN_SAMPLES_GRID = (3, 5, 10, 20)


def dbscan_parameter_search(spark: SparkSession, folder: str, target: int = 2,
                            eps_grid: Sequence[float] = DBSCAN_EPS_GRID,
                            min_samples_grid: Sequence[int] = DBSCAN_MIN_SAMPLES_GRID) -> DataFrame:
    """DBSCAN cluster and noise counts for each (eps, min_samples) on standardised body measures.

    ``chosen`` marks the first setting in grid order (eps outer, min_samples
    inner) whose cluster count is closest to ``target``.
    """
    points = standardized_measures(spark, folder)
    settings = [(e, m) for e in eps_grid for m in min_samples_grid]
    res = dbscan_grid(points, "SEQN", MEASURES, settings)
    gap = F.abs(F.col("clusters") - F.lit(target))
    best = Window.orderBy(gap, "setting")
    return res.withColumn("chosen", F.row_number().over(best) == 1).drop("setting")
