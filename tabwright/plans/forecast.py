"""Forecasting heating load from a building's shape by a weighted mean of evened-out inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.operators.means import fit_l1_weights
from tabwright.operators.quality import check_expectations
from tabwright.operators.stats import exact_quantiles_by_rank, melt
from tabwright.operators.transforms import (from_unit_score, load_text, mirrored_log_log, save_text, score_statistics, shifted_inverse,
                                            unit_score)
from tabwright.session import saved
from tabwright.sources.columns import read_columns, write_columns

COLUMNS = T.StructType([T.StructField("building_id", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in
                                                                      ["X1", "X2", "X3", "X4", "X5", "X6", "X7", "X8", "Y1", "Y2"]]])
FENCED = ["X1", "X2", "X3", "X4", "X5", "Y1"]
INPUTS = ["t1", "t2", "t4", "t5"]


def within_fences(rows: DataFrame, names: list[str]) -> Column:
    """Whether all of these columns lie within one and a half interquartile ranges of their quartiles."""
    found = exact_quantiles_by_rank(melt(rows, [], names), "value", [0.25, 0.75], by=["column_name"]).collect()
    inside = F.lit(len(found) == len(names))
    for r in found:
        reach = 1.5 * (r["p1"] - r["p0"])
        inside = inside & F.coalesce(F.col(r["column_name"]).between(r["p0"] - reach, r["p1"] + reach), F.lit(False))
    return inside


def fit_forecast(spark: SparkSession, table: str, out: str) -> DataFrame:
    """``building_id, kept`` and the evened-out values of every building in the text table ``table``; saved.

    Buildings with an outlying value take no part in any statistic or in the fit, but get values too. The transformed
    rows, and the weights and statistics that a forecast needs, are written as text under ``out``. A table with a
    missing value or a repeated row is refused.
    """
    rows = saved(read_columns(spark, table, COLUMNS, numbered=True), "buildings")
    broken = check_expectations(rows, not_null=rows.columns, unique_rows=True).where("not passed").collect()
    if broken:
        raise ValueError(f"{table}: " + ", ".join(f"not kept: {r['rule']} ({r['observed']:.0f} rows)" for r in broken))
    rows = saved(rows.withColumn("kept", within_fences(rows, FENCED)), "fenced-buildings")
    low, high = rows.where("kept").agg(F.min("X2"), F.max("X2")).first()
    even = {"t1": F.col("X1"), "t2": mirrored_log_log(F.col("X2"), low, high), "t4": shifted_inverse(F.col("X4")), "t5": F.col("X5"), "ty": F.log("Y1")}
    rows = rows.select("building_id", "kept", *[value.alias(name) for name, value in even.items()])
    statistics = score_statistics(rows.where("kept"), list(even))
    rows = saved(rows.withColumns({name: unit_score(F.col(name), statistics[name]) for name in even}), "even-buildings")
    weights, _ = fit_l1_weights(rows.where("kept"), [F.col(c) for c in INPUTS], F.col("ty"))
    write_columns(rows, f"{out}/transformed")
    save_text(spark, f"{out}/model", {"weights": dict(zip(INPUTS, map(float, weights))), "load": statistics["ty"]})
    return rows


def forecast(rows: DataFrame, out: str) -> DataFrame:
    """``rows`` with the weighted mean of their inputs and the heating load that it stands for, by the model saved under ``out``."""
    model = load_text(rows.sparkSession, f"{out}/model")
    scaled = sum((F.lit(w) * F.col(c) for c, w in model["weights"].items()), F.lit(0.0))
    return rows.withColumn("scaled", scaled).withColumn("forecast", F.exp(from_unit_score(F.col("scaled"), model["load"])))
