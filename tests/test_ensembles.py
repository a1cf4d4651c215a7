"""Model selection and ensembles: against plain versions where there are any, else by what they must find in made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tabwright.plans.imbalance import thinned


def plain_f1(pairs) -> float:
    true, told, hits = Counter(y for y, _ in pairs), Counter(p for _, p in pairs), Counter(y for y, p in pairs if y == p)
    return sum(n * 2 * hits[c] / (n + told[c]) for c, n in true.items()) / len(pairs)


def made_up_rows(spark, count: int = 600, classes: int = 3, noise: float = 0.5, seed: int = 1):
    """Rows whose class is the largest of the first features, up to some noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(count, classes + 1))
    y = (x[:, :classes] + noise * rng.normal(size=(count, classes))).argmax(axis=1)
    return spark.createDataFrame([(i, float(label), Vectors.dense(row)) for i, (row, label) in enumerate(zip(x, y))], ["id", "label", "features"]).cache()


def test_thinning(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 4 == 0).cast("int").alias("label"))
    for ratio in (2, 3, 10, 100, 10_000):
        found = {r.label: r["count"] for r in thinned(rows, "id", "label", ratio).groupBy("label").count().collect()}
        assert found[0] == 3000 and abs(found[1] - min(1000, max(1, 3000 / ratio))) <= 1
