"""The most profitable mix of materials for each product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blend_plan(demand: DataFrame, materials: DataFrame) -> DataFrame:
    """``product, material, share, amount, profit`` from ``product, demand`` and ``product, material, margin, min_share``.

    No limit links two products, so each has a closed answer: every material gets its least share, the one with the
    best margin (the first by name on ties) gets the rest, and the whole demand is made if that mix earns
    anything. Shares, amounts and profits are null for a product whose least shares exceed one.
    """
    best = materials.groupBy("product").agg(
        F.min_by("material", F.struct(-F.col("margin"), "material")).alias("best"), (1 - F.sum("min_share")).alias("rest"),
        (F.sum(F.col("margin") * F.col("min_share")) + (1 - F.sum("min_share")) * F.max("margin")).alias("earned"))
    share = F.when(F.col("rest") >= -1e-9, F.col("min_share") + F.when(F.col("material") == F.col("best"), F.col("rest")).otherwise(0.0))
    made = F.when(F.col("earned") > 0, F.col("demand")).otherwise(0.0)
    plan = materials.join(best, "product").join(demand, "product").withColumn("share", share).withColumn("amount", made * F.col("share"))
    return plan.select("product", "material", "share", "amount", (F.col("amount") * F.col("margin")).alias("profit"))
