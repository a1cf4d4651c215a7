"""Order jobs over lineitem and part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.blending import blend_plan
from tabwright.sources.tables import load_table


def brand_blend(spark: SparkSession, folder: str, kept_share: float = 0.5) -> DataFrame:
    """Which mix of part types would earn each brand most, at the quantity it sold.

    A type's margin is what a unit brought after discount, less its list price; each type keeps at least
    ``kept_share`` of its present share. Sales are summed by part before they are joined.
    """
    sold = load_table(spark, folder, "lineitem", ["l_partkey", "l_quantity", "l_extendedprice", "l_discount"]).groupBy("l_partkey").agg(
        F.sum("l_quantity").alias("quantity"), F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    parts = load_table(spark, folder, "part", ["p_partkey", "p_brand", "p_type", "p_retailprice"])
    types = sold.join(parts, F.col("l_partkey") == F.col("p_partkey")).groupBy(
        F.col("p_brand").alias("product"), F.col("p_type").alias("material")).agg(
        F.sum("quantity").alias("quantity"),
        (F.sum(F.col("revenue") - F.col("quantity") * F.col("p_retailprice")) / F.sum("quantity")).alias("margin"))
    demand = types.groupBy("product").agg(F.sum("quantity").alias("demand"))
    least = types.join(demand, "product").withColumn("min_share", kept_share * F.col("quantity") / F.col("demand"))
    return blend_plan(demand, least.select("product", "material", "margin", "min_share"))


BRAND_BLEND_SQL = """
WITH t AS (SELECT p_brand AS product, p_type AS material, sum(l_quantity) AS quantity,
                  sum(l_extendedprice * (1 - l_discount) - l_quantity * p_retailprice) / sum(l_quantity) AS margin
           FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY ALL),
s AS (SELECT *, sum(quantity) OVER w AS demand, 0.5 * quantity / sum(quantity) OVER w AS least,
             row_number() OVER (PARTITION BY product ORDER BY margin DESC, material) AS place
      FROM t WINDOW w AS (PARTITION BY product)),
m AS (SELECT *, least + CASE WHEN place = 1 THEN 0.5 ELSE 0 END AS share FROM s),
e AS (SELECT product, sum(margin * share) > 0 AS earns FROM m GROUP BY product)
SELECT product, material, share, CASE WHEN earns THEN demand * share ELSE 0 END AS amount,
       CASE WHEN earns THEN demand * share * margin ELSE 0 END AS profit
FROM m JOIN e USING (product)
"""
