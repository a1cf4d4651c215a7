import numpy as np
from pyspark.sql import functions as F

from tabwright.operators.clustering import dbscan, silhouettes
from tabwright.plans import clusters


def brute_dbscan(x, eps, min_samples):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    nb = d <= eps
    core = nb.sum(axis=1) >= min_samples
    label = np.full(n, -1)
    for i in range(n):
        if core[i] and label[i] == -1:
            stack, label[i] = [i], i
            while stack:
                j = stack.pop()
                for m in np.where(nb[j] & core)[0]:
                    if label[m] == -1:
                        label[m] = i
                        stack.append(m)
    out = label.copy()
    for i in range(n):
        if not core[i]:
            cand = [(d[i, j], j) for j in np.where(nb[i] & core)[0]]
            if cand:
                out[i] = label[min(cand)[1]]
    order = sorted(set(out[out >= 0]), key=lambda r: min(np.where(out == r)[0]))
    out = np.array([order.index(r) if r >= 0 else -1 for r in out])
    return out, core


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    blobs = [rng.normal(c, 0.3, size=(60, 2)) for c in ((0, 0), (3, 3), (0, 4))]
    x = np.vstack(blobs + [rng.uniform(-2, 6, size=(30, 2)), np.array([[0.0, 0.0]] * 3)])
    ids = [f"p{i:04d}" for i in range(len(x))]
    df = spark.createDataFrame([(ids[i], float(x[i, 0]), float(x[i, 1])) for i in range(len(x))], "id string, a double, b double")
    for eps, ms in ((0.5, 5), (0.3, 3), (1.5, 10)):
        got = {r["id"]: (r["cluster"], r["is_core"]) for r in dbscan(df, "id", ["a", "b"], eps, ms).collect()}
        want, core = brute_dbscan(x, eps, ms)
        assert got == {ids[i]: (int(want[i]), bool(core[i])) for i in range(len(x))}


def test_border_point_with_the_smallest_id_numbers_its_cluster(spark):
    rows = [("a", 5.9), ("b1", 0.0), ("b2", 0.1), ("b3", 0.2), ("c1", 5.0), ("c2", 5.1), ("c3", 4.9), ("c4", 5.0)]
    got = {r.id: r.cluster for r in dbscan(spark.createDataFrame(rows, "id string, x double"), "id", ["x"], 0.85, 3).collect()}
    assert got == {"a": 0, "b1": 1, "b2": 1, "b3": 1, "c1": 0, "c2": 0, "c3": 0, "c4": 0}


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (40, 3)), rng.normal(4, 1, (35, 3)), [[9.0, 9.0, 9.0]]])
    df = spark.createDataFrame([(i, *map(float, x[i])) for i in range(len(x))], "id long, u double, v double, w double")
    labs = np.array([(x[:, 0] > 2).astype(int), (x[:, 1] > 2).astype(int) + (x[:, 2] > 8).astype(int),
                     np.zeros(len(x), dtype=int)])
    got = silhouettes(df, ["u", "v", "w"], labs, "id")
    assert abs(got[0] - brute_silhouette(x, labs[0])) < 1e-9
    assert abs(got[1] - brute_silhouette(x, labs[1])) < 1e-9
    assert got[2] is None


def test_kmeans_elbow_laws(spark, odd):
    rows = clusters.kmeans_elbow(spark, odd).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(2, 11))
    inertia = [r["inertia"] for r in rows]
    assert all(b <= a * 1.02 for a, b in zip(inertia, inertia[1:]))
    assert sum(r["elbow"] for r in rows) == 1
    assert all(-1 <= r["silhouette"] <= 1 for r in rows)


def test_dbscan_sites_one_row_per_device(spark, odd):
    got = clusters.dbscan_sensor_sites(spark, odd)
    devices = spark.read.parquet(f"{odd}/sensor_readings.parquet").select("Device_id").distinct().count()
    assert got.count() == devices == got.select("Device_id").distinct().count()
    assert got.where(F.col("is_core") & (F.col("cluster") < 0)).count() == 0


def test_dbscan_grid_counts_match_brute_force(spark):
    from tabwright.operators.clustering import dbscan_grid
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal((0, 0), 0.3, (50, 2)), rng.normal((3, 0), 0.3, (40, 2)), rng.uniform(-2, 5, (20, 2))])
    df = spark.createDataFrame([(i, float(x[i, 0]), float(x[i, 1])) for i in range(len(x))], "id long, a double, b double")
    settings = [(0.3, 3), (0.5, 5), (0.8, 10), (0.2, 20)]
    got = {(r["eps"], r["min_samples"]): (r["clusters"], r["noise"]) for r in dbscan_grid(df, "id", ["a", "b"], settings).collect()}
    for eps, ms in settings:
        lab, _ = brute_dbscan(x, eps, ms)
        assert got[(eps, ms)] == (len(set(lab[lab >= 0])), int((lab < 0).sum()))
