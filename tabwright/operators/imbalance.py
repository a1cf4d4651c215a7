"""Two-class models for rare positives: ensembles over balanced bags, and boosting on balanced samples.

A bag keeps every positive row and, by a seeded hash, about as many of the negative ones. Bags are filters on one table,
so nothing is copied. All functions take rows with ``features`` and a ``label`` of 0 or 1 and give a function that adds
the column ``chance``, the probability of 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import seeded_uniform
from tabwright.operators.ensembles import together
from tabwright.session import saved

Score = Callable[[DataFrame], DataFrame]


def balance(rows: DataFrame) -> float:
    """How many positive rows there are for each negative one, 1 at most and also if one kind is missing."""
    found = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    return min(1.0, found.get(1, 0) / max(1, found.get(0, 0))) or 1.0


def in_bag(key: str, share: float, bag: int, seed: str = "42") -> Column:
    """Whether a row belongs to a bag: all positive rows do, and that share of the negative ones."""
    return (F.col("label") == 1) | (seeded_uniform(F.col(key), f"{seed}-bag-{bag}") < share)


def chance_of(model, name: str = "chance") -> Score:
    """A fitted model as a function that adds its probability of 1 as ``name``."""
    return lambda rows: model.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias(name))


def bagged(rows: DataFrame, key: str, model: Callable[[int], Estimator], bags: int = 10) -> Score:
    """The mean of models that were each fitted on a balanced bag of their own."""
    share = balance(rows)
    fitted = together([lambda b=b: model(b).fit(rows.where(in_bag(key, share, b))) for b in range(bags)])

    def score(found: DataFrame) -> DataFrame:
        kept, names = found.columns, [f"chance_{b}" for b in range(bags)]
        for name, one in zip(names, fitted):
            found = chance_of(one, name)(found)
        return found.select(*kept, (sum((F.col(n) for n in names), F.lit(0.0)) / bags).alias("chance"))

    return score


def balanced_forest(rows: DataFrame, key: str, bags: int = 10, trees: int = 10) -> Score:
    """A random forest whose trees are all grown on balanced bags."""
    return bagged(rows, key, lambda b: RandomForestClassifier(numTrees=trees, maxDepth=12, seed=b), bags)


def easy_ensemble(rows: DataFrame, key: str, bags: int = 10, rounds: int = 10) -> Score:
    """Boosted trees on each of several balanced bags."""
    return bagged(rows, key, lambda b: GBTClassifier(maxIter=rounds, maxDepth=2, seed=b), bags)


def undersampled_boosting(rows: DataFrame, key: str, rounds: int = 10, depth: int = 3) -> Score:
    """Boosting in which every round sees all positives and a new sample of as many negatives.

    Both classes start with the same total weight, and sampled negatives stand for those left out. The rows' weights are a column of a saved table. After each round the weights of all rows that the new tree gets
    wrong grow, also of those that it wasn't fitted on. Rounds end early when a tree is no better than chance.
    """
    share = balance(rows)
    rare = F.col("label") == 1
    weighted = saved(rows.withColumn("weight", F.when(rare, 1 / share).otherwise(1.0)), "boosting-weights")
    trees = []
    for number in range(rounds):
        bag = weighted.where(in_bag(key, share, number, "boost")).withColumn("weight", F.when(rare, F.col("weight")).otherwise(F.col("weight") / share))
        tree = DecisionTreeClassifier(maxDepth=depth, weightCol="weight", seed=number).fit(bag)
        told = tree.transform(weighted).withColumn("wrong", F.col("prediction") != F.col("label"))
        total, lost = told.agg(F.sum("weight"), F.sum(F.when(F.col("wrong"), F.col("weight")).otherwise(0.0))).first()
        error = min(max(lost / total, 1e-9), 1 - 1e-9) if total else 0.5
        if error >= 0.5 and trees:
            break
        trees.append((tree, math.log((1 - error) / error) / 2))
        growth = F.when(F.col("wrong"), F.lit((1 - error) / error)).otherwise(1.0)
        # Dividing by the mean keeps the weights near 1, however many rounds there are.
        mean = (total - lost + lost * (1 - error) / error) / max(1, weighted.count())
        weighted = saved(told.select(*rows.columns, (F.col("weight") * growth / mean).alias("weight")), "boosting-weights")

    def score(found: DataFrame) -> DataFrame:
        kept, margin = found.columns, F.lit(0.0)
        for number, (tree, trust) in enumerate(trees):
            told = tree.transform(found)
            found = told.select(*found.columns, (F.lit(trust) * (2 * F.col("prediction") - 1)).alias(f"vote_{number}"))
            margin = margin + F.col(f"vote_{number}")
        return found.select(*kept, (1 / (1 + F.exp(-2 * margin))).alias("chance"))

    return score
