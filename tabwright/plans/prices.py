"""Daily asset prices: quarter summaries, day-to-day changes with outlier fences, monthly pivot.

Exact repeated rows are removed first: a day that appears twice is one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.ordered import lag_in_group
from tabwright.session import saved
from tabwright.sources.tables import load_table

Q3_START, Q3_END = "2023-07-01", "2023-09-30"


def _quarter(spark: SparkSession, folder: str) -> DataFrame:
    p = load_table(spark, folder, "price_bars").distinct()
    return p.where(F.col("Date").between(F.lit(Q3_START).cast("date"), F.lit(Q3_END).cast("date"))).select(
        "symbol", "Date", "Close")


def quarter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol in the third quarter of 2023: days, mean, quartiles, population deviation, range and extreme days.

    The extreme days are the first date holding the maximum (minimum) close,
    found with ``min_by`` over (−close, date) and (close, date).
    """
    v = F.col("Close")
    q = _quarter(spark, folder)
    agg = q.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), F.avg(v).alias("mean"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"), F.stddev_pop(v).alias("std_pop"),
        (F.max(v) - F.min(v)).alias("range"),
        F.min_by(F.col("Date"), F.struct(-v, F.col("Date"))).alias("high_date"),
        F.min_by(F.col("Date"), F.struct(v, F.col("Date"))).alias("low_date"))
    return agg.select("symbol", "days", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"), "std_pop", "range", "high_date", "low_date")


QUARTER_SUMMARY_SQL = """
WITH q AS (SELECT DISTINCT * FROM price_bars WHERE Date BETWEEN DATE '2023-07-01' AND DATE '2023-09-30')
SELECT symbol, count(*) AS days, avg(Close) AS mean, quantile_cont(Close, 0.25) AS q1, quantile_cont(Close, 0.5) AS median,
       quantile_cont(Close, 0.75) AS q3, stddev_pop(Close) AS std_pop, max(Close) - min(Close) AS range,
       arg_min(Date, (-Close, Date)) AS high_date, arg_min(Date, (Close, Date)) AS low_date
FROM q GROUP BY symbol
"""


def changes(spark: SparkSession, folder: str, segment_rows: int | None = None) -> DataFrame:
    """Close minus the previous row's close per symbol in date order; the first day has no change."""
    kwargs = {} if segment_rows is None else {"segment_rows": segment_rows}
    q = lag_in_group(_quarter(spark, folder), ["symbol"], ["Date"], "Close", "prev_close", **kwargs)
    return q.select("symbol", "Date", (F.col("Close") - F.col("prev_close")).alias("change")).where(
        F.col("change").isNotNull())


def change_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol with two or more days: change count, mean, fences and outlying change counts."""
    c = changes(spark, folder)
    v = F.col("change")
    q = c.groupBy("symbol").agg(F.count(v).alias("changes"), F.avg(v).alias("mean_change"),
                                F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    f = q.select("symbol", "changes", "mean_change",
                 (F.col("_q")[0] - 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("lower_fence"),
                 (F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("upper_fence"))
    counts = c.join(f.select("symbol", "lower_fence", "upper_fence"), "symbol").groupBy("symbol").agg(
        F.count_if(v < F.col("lower_fence")).alias("low_outliers"), F.count_if(v > F.col("upper_fence")).alias("high_outliers"))
    return f.join(counts, "symbol").select("symbol", "changes", "mean_change", "lower_fence", "upper_fence",
                                           "low_outliers", "high_outliers")


CHANGE_OUTLIERS_SQL = """
WITH q AS (SELECT DISTINCT * FROM price_bars WHERE Date BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'),
c AS (SELECT symbol, Close - lag(Close) OVER (PARTITION BY symbol ORDER BY Date) AS change FROM q),
c2 AS (SELECT * FROM c WHERE change IS NOT NULL),
f AS (SELECT symbol, count(*) AS changes, avg(change) AS mean_change,
             quantile_cont(change, 0.25) - 1.5 * (quantile_cont(change, 0.75) - quantile_cont(change, 0.25)) AS lower_fence,
             quantile_cont(change, 0.75) + 1.5 * (quantile_cont(change, 0.75) - quantile_cont(change, 0.25)) AS upper_fence
      FROM c2 GROUP BY symbol)
SELECT f.symbol, f.changes, f.mean_change, f.lower_fence, f.upper_fence,
       count(*) FILTER (WHERE c2.change < f.lower_fence) AS low_outliers,
       count(*) FILTER (WHERE c2.change > f.upper_fence) AS high_outliers
FROM f JOIN c2 USING (symbol) GROUP BY ALL
"""

MONTHS = list(range(1, 13))


def monthly_pivot(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Mean close of each symbol per month of ``year``, one column per month (m01..m12).

    The month list is given to ``pivot`` so Spark needs no extra pass to
    discover the values.
    """
    p = load_table(spark, folder, "price_bars").distinct().where(F.year("Date") == year)
    wide = p.withColumn("m", F.month("Date")).groupBy("symbol").pivot("m", MONTHS).agg(F.avg("Close"))
    return wide.select("symbol", *[F.col(str(m)).alias(f"m{m:02d}") for m in MONTHS])


MONTHLY_PIVOT_SQL = "WITH d AS (SELECT DISTINCT * FROM price_bars WHERE year(Date) = 2023) SELECT symbol, " + ", ".join(
    f"avg(Close) FILTER (WHERE month(Date) = {m}) AS m{m:02d}" for m in MONTHS) + " FROM d GROUP BY symbol"


def comovers(spark: SparkSession, folder: str, k: int = 10, least_days: int = 30) -> DataFrame:
    """The ``k`` pairs of symbols whose relative daily changes correlate most, by absolute value.

    Days are matched by date; pairs with fewer than ``least_days`` common days, or with a series that is
    constant on them, don't compete.
    """
    p = load_table(spark, folder, "price_bars", ["symbol", "Date", "Close"]).dropDuplicates(["symbol", "Date"])
    p = lag_in_group(p, ["symbol"], ["Date"], "Close", "before").where("before <> 0 and Close is not null")
    p = saved(p.select("symbol", "Date", (F.col("Close") / F.col("before") - 1).alias("change")), "price-changes")
    a, b = (p.select("Date", F.col("symbol").alias(f"symbol_{s}"), F.col("change").alias(s)) for s in "ab")
    pairs = a.join(b, "Date").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("days"), F.corr("a", "b").alias("correlation"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("vary"))
    order = [F.abs("correlation").desc(), "symbol_a", "symbol_b"]
    top = pairs.where((F.col("days") >= least_days) & F.col("vary")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "symbol_a", "symbol_b", "days", "correlation")


COMOVERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_bars),
l AS (SELECT symbol, Date, Close, lag(Close) OVER (PARTITION BY symbol ORDER BY Date) AS before FROM d),
c AS (SELECT symbol, Date, Close / before - 1 AS change FROM l WHERE before <> 0),
p AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days, corr(a.change, b.change) AS correlation
      FROM c a JOIN c b ON a.Date = b.Date AND a.symbol < b.symbol GROUP BY ALL
      HAVING count(*) >= 30 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, symbol_a, symbol_b) AS INTEGER) AS rank, *
FROM p ORDER BY rank LIMIT 10
"""
