"""How well models find rare heart disease, as it gets rarer."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import seeded_uniform
from tabwright.operators.ensembles import for_fitting, together
from tabwright.operators.imbalance import Score, balanced_forest, chance_of, easy_ensemble, undersampled_boosting
from tabwright.operators.metrics import binary_scores, confusion_counts, roc_auc
from tabwright.operators.preparation import class_number, fit_preparation
from tabwright.operators.sampling import even_classes, stratified_split
from tabwright.plans.risk import FEATURES, KEY, LABEL, load_patients
from tabwright.session import fresh_dir, saved

RATIOS = (5, 10, 20, 50, 100)
MODELS: dict[str, Callable[[DataFrame], Score]] = {
    "balanced_forest": lambda rows: balanced_forest(rows, KEY),
    "oversampled_forest": lambda rows: chance_of(RandomForestClassifier(numTrees=100, maxDepth=12, seed=1).fit(even_classes(rows, KEY, "label"))),
    "easy_ensemble": lambda rows: easy_ensemble(rows, KEY),
    "rusboost": lambda rows: undersampled_boosting(rows, KEY),
    "logistic_regression": lambda rows: chance_of(LogisticRegression(maxIter=100).fit(rows)),
    "boosted_trees": lambda rows: chance_of(GBTClassifier(maxIter=20, maxDepth=3, seed=1).fit(rows)),
}


def thinned(rows: DataFrame, key: str, label: str, ratio: int, seed: str = "42") -> DataFrame:
    """All rows of class 0 and so many of class 1, chosen by a seeded hash, that there are about ``ratio`` times as many of class 0.

    If class 1 is rarer than that already, all of it stays; one row of it always does.
    """
    draw = seeded_uniform(F.col(key), f"{seed}-ratio")
    counts = rows.agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).first()
    share = min(1.0, counts[0] / ratio / max(1, counts[1]))
    limit = rows.where(F.col(label) == 1).agg(F.percentile_approx(draw, F.lit(share), 10_000)).first()[0]
    return rows.where((F.col(label) == 0) | (draw <= F.lit(limit)))


def chances_at(patients: DataFrame, ratio: int, models: dict[str, Callable[[DataFrame], Score]]) -> DataFrame:
    """``ratio, model, fit_seconds, label, chance`` for the held-out fifth of the patients thinned to ``ratio``; saved."""
    train, test = (saved(part, "patients") for part in stratified_split(thinned(patients, KEY, LABEL, ratio), KEY, LABEL, 0.2, "42"))
    ready = fit_preparation(train, FEATURES)
    label = class_number(LABEL, ["0", "1"])
    train, test = (for_fitting(ready.transform(part.withColumn(LABEL, F.col(LABEL).cast("string"))).select(KEY, label, "features")) for part in (train, test))
    parts = []
    for name, fit in models.items():
        start = time.monotonic()
        score = fit(train)
        seconds = time.monotonic() - start
        parts.append(saved(score(test).select(F.lit(ratio).alias("ratio"), F.lit(name).alias("model"), F.lit(seconds).alias("fit_seconds"), "label", "chance"), "chances"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def ratio_benchmark(spark: SparkSession, folder: str, ratios: Sequence[int] = RATIOS) -> DataFrame:
    """``ratio, model, g_mean, kappa, roc_auc, fit_seconds`` for each class ratio and model.

    Every data set has its own split, preparation and models. The results are written as they are and with a column
    for each model and score.
    """
    patients = saved(load_patients(spark, folder), "patients")
    parts = together([lambda r=r: chances_at(patients, r, MODELS) for r in ratios], threads=len(ratios))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    by = ["ratio", "model", "fit_seconds"]
    counts = confusion_counts(found.withColumn("guess", (F.col("chance") >= 0.5).cast("int")), "label", "guess", by)
    rates = binary_scores(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"), zero_division=0.0)
    result = counts.select(*by, rates["g_mean"].alias("g_mean"), rates["kappa"].alias("kappa")).join(roc_auc(found, "label", "chance", by[:2]), by[:2])
    out = fresh_dir(spark, "imbalance-benchmark")
    result.select("ratio", "model", "g_mean", "kappa", "roc_auc", "fit_seconds").write.parquet(f"{out}/long")
    result = spark.read.parquet(f"{out}/long")
    result.groupBy("ratio").pivot("model", list(MODELS)).agg(*[F.first(c).alias(c) for c in ("g_mean", "kappa", "roc_auc")]).write.parquet(f"{out}/wide")
    return result
