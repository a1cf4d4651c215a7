"""Hourly station weather: cleaning, unit conversion, calendar roll-ups and top-k hours.

Cleaning, shared by every job: exact repeated rows are removed, the clock is
moved back one hour (``time_hour`` runs one hour ahead of local time), and the
single impossible wind speed — the table-wide maximum — is set to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.scalars import (fahrenheit_to_celsius, inches_to_mm, miles_to_m, month_label, mph_to_ms,
                                         shift_timestamp)
from tabwright.operators.ordered import running_sum
from tabwright.operators.quality import null_extreme
from tabwright.sources.tables import load_table

COLUMNS = ["origin", "time_hour", "temp", "humid", "wind_speed", "precip", "visib"]


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, clock-corrected observations in metric units."""
    w = load_table(spark, folder, "weather_obs").distinct().select(*COLUMNS)
    w = null_extreme(w, "wind_speed")
    return w.select("origin", shift_timestamp("time_hour", -1).alias("time"),
                    fahrenheit_to_celsius("temp").alias("temp_c"), F.col("humid"),
                    inches_to_mm("precip").alias("precip_mm"), miles_to_m("visib").alias("visib_m"),
                    mph_to_ms("wind_speed").alias("wind_ms"))


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means per station: hours observed, temperature, total precipitation, wind and visibility."""
    c = cleaned(spark, folder)
    return c.groupBy("origin", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("temp_c").alias("mean_temp_c"),
        F.sum("precip_mm").alias("total_precip_mm"), F.avg("wind_ms").alias("mean_wind_ms"),
        F.avg("visib_m").alias("mean_visib_m"))


_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM weather_obs),
mx AS (SELECT max(wind_speed) AS m FROM d),
c AS (SELECT origin, time_hour - INTERVAL 1 HOUR AS time, (temp - 32) * 5 / 9 AS temp_c, humid,
             precip * 25.4 AS precip_mm, visib * 1609.34 AS visib_m,
             CASE WHEN wind_speed = mx.m THEN NULL ELSE wind_speed END * 0.44704 AS wind_ms
      FROM d, mx)
"""

DAILY_ROLLUP_SQL = _CLEAN_SQL + """
SELECT origin, CAST(time AS DATE) AS day, count(*) AS hours, avg(temp_c) AS mean_temp_c,
       sum(precip_mm) AS total_precip_mm, avg(wind_ms) AS mean_wind_ms, avg(visib_m) AS mean_visib_m
FROM c GROUP BY 1, 2
"""


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean temperature and humidity per station, rounded half-even to 2 decimals."""
    c = cleaned(spark, folder)
    return c.groupBy("origin", month_label("time").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.bround(F.avg("temp_c"), 2).alias("mean_temp_c"),
        F.bround(F.avg("humid"), 2).alias("mean_humid"))


MONTHLY_ROLLUP_SQL = _CLEAN_SQL + """
SELECT origin, strftime(time, '%Y-%m') AS month, count(*) AS readings, round_even(avg(temp_c), 2) AS mean_temp_c,
       round_even(avg(humid), 2) AS mean_humid
FROM c GROUP BY 1, 2
"""


def windiest_hours(spark: SparkSession, folder: str, k: int = 10, threshold: float = 10.0) -> DataFrame:
    """The k windiest valid hours across stations strictly above ``threshold`` m/s.

    A global top-k: each task keeps its own k best rows before the single
    final merge, so no full sort of the table happens.
    """
    c = cleaned(spark, folder).where(F.col("wind_ms") > threshold)
    order = [F.col("wind_ms").desc(), F.col("origin").asc(), F.col("time").asc()]
    top = c.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "origin", "time", F.bround("wind_ms", 2).alias("wind_ms"))


WINDIEST_HOURS_SQL = _CLEAN_SQL + """
SELECT CAST(row_number() OVER (ORDER BY wind_ms DESC, origin, time) AS INTEGER) AS rank, origin, time,
       round_even(wind_ms, 2) AS wind_ms
FROM c WHERE wind_ms > 10 ORDER BY rank LIMIT 10
"""


def running_precip(spark: SparkSession, folder: str, segment_rows: int | None = None) -> DataFrame:
    """Running precipitation total per station, hour by hour, in inches."""
    w = load_table(spark, folder, "weather_obs").distinct().select("origin", "time_hour", "precip")
    kwargs = {} if segment_rows is None else {"segment_rows": segment_rows}
    return running_sum(w, ["origin"], ["time_hour"], "precip", "running_total", **kwargs).select(
        "origin", "time_hour", "precip", "running_total")


RUNNING_PRECIP_SQL = """
WITH d AS (SELECT DISTINCT * FROM weather_obs)
SELECT origin, time_hour, precip,
       sum(precip) OVER (PARTITION BY origin ORDER BY time_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM d
"""
