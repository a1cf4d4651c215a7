"""Descriptive statistics returned as long, flat tables.

Every statistic is one grouped aggregate over a long (unpivoted) view of the
columns, so Spark computes partial aggregates before the shuffle and the work
is one pass however many columns are summarised. Quantiles are exact and
linearly interpolated (``percentile``); :func:`exact_quantiles_by_rank` is the
fully distributed alternative for groups too large for one task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.special import chi2_tail
from tabwright.operators.ordered import value_rank_table


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str = "column_name",
         value: str = "value") -> DataFrame:
    """Wide to long: one row per (ids, column) with the value cast to double."""
    cast = df.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in values])
    return cast.unpivot(list(ids), list(values), var, value)


def corr_expr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when either side is constant."""
    both = a.isNotNull() & b.isNotNull()
    aa, bb = F.when(both, a), F.when(both, b)
    return F.try_divide(F.covar_samp(aa, bb), F.stddev_samp(aa) * F.stddev_samp(bb))


def moments(values: Column, n: Column | None = None) -> dict[str, Column]:
    """g1, g2 and the sample-size corrected G1, G2, b1, b2 as aggregate expressions.

    Spark's ``skewness`` and ``kurtosis`` are the population g1 and excess g2;
    a constant input gives null.
    """
    cnt = F.count(values).cast("double") if n is None else n
    g1 = F.skewness(values)
    g2 = F.kurtosis(values)
    out = {
        "g1": g1,
        "adj_G1": F.when(cnt > 2, g1 * F.sqrt(cnt * (cnt - 1)) / (cnt - 2)),
        "b1": g1 * F.pow((cnt - 1) / cnt, 1.5),
        "g2": g2,
        "adj_G2": F.when(cnt > 3, ((cnt + 1) * g2 + 6) * (cnt - 1) / ((cnt - 2) * (cnt - 3))),
        "b2": (g2 + 3) * F.pow(1 - 1 / cnt, 2) - 3,
    }
    return out


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), ddof: int = 1) -> DataFrame:
    """Count, mean, deviation (``ddof`` 0 or 1), min, interpolated quartiles, max, IQR and range.

    One row per (group, column) over the column's non-null values.
    """
    long = melt(df, by, cols).where(F.col("value").isNotNull())
    v = F.col("value")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    std = F.stddev_pop(v) if ddof == 0 else F.stddev_samp(v)
    agg = long.groupBy(*by, "column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), std.alias("std"), F.min(v).alias("min"),
        q.alias("_q"), F.max(v).alias("max"))
    return agg.select(*by, "column_name", "count", "mean", "std", "min",
                      F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
                      "max", (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"), (F.col("max") - F.col("min")).alias("range"))


def shape_moments(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), min_n: int = 1) -> DataFrame:
    """Skewness and excess kurtosis per column in the g, G and b conventions.

    The sample-size adjusted G1 and G2 come back as ``adj_G1`` and ``adj_G2``:
    Spark resolves names without regard to case, so ``g1`` and ``G1`` cannot
    both be referenced by name.
    """
    long = melt(df, by, cols).where(F.col("value").isNotNull())
    v = F.col("value")
    m = moments(v)
    agg = long.groupBy(*by, "column_name").agg(F.count(v).alias("n"), *[e.alias(k) for k, e in m.items()])
    return agg.where(F.col("n") >= min_n)


def quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (), prefix: str = "q") -> DataFrame:
    """Linearly interpolated quantiles of ``col`` per group, one column per probability."""
    agg = df.where(F.col(col).isNotNull()).groupBy(*by).agg(
        F.percentile(F.col(col), F.array(*[F.lit(float(p)) for p in probs])).alias("_q"))
    names = [f"{prefix}{str(p).replace('0.', '').ljust(2, '0')}" for p in probs]
    return agg.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_quantiles_by_rank(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Interpolated quantiles by distributed selection instead of an in-memory buffer.

    Distinct values are counted and ranked in ordered segments; the values at
    positions floor(p·(n−1)) and ceil(p·(n−1)) are picked by a filter, so no
    task ever holds a whole group's values.
    """
    ranks = value_rank_table(df, col, by)
    if by:
        sizes = ranks.groupBy(*by).agg(F.sum("ties").alias("_n"))
        joined = ranks.join(sizes, list(by), "inner")
    else:
        total = ranks.agg(F.sum("ties")).first()[0] or 0
        joined = ranks.withColumn("_n", F.lit(total))
    picks = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        start, end = F.col("rows_before"), F.col("rows_before") + F.col("ties") - 1
        picks.append(F.max(F.when((lo >= start) & (lo <= end), F.col(col))).alias(f"_lo{i}"))
        picks.append(F.max(F.when((hi >= start) & (hi <= end), F.col(col))).alias(f"_hi{i}"))
        picks.append(F.first(h - lo).alias(f"_f{i}"))
    agg = joined.groupBy(*by).agg(*picks)
    return agg.select(*by, *[(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(
        f"p{i}") for i in range(len(probs))])


def pair_long(df: DataFrame, cols: Sequence[str], ordered: bool = True, include_self: bool = False,
              ids: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column pair) with both values, for pairwise-complete statistics."""
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if (i == j and not include_self) or (not ordered and j < i) or (not ordered and i == j and not include_self):
                continue
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col(f"`{a}`").cast("double").alias("a"), F.col(f"`{b}`").cast("double").alias("b")))
    return df.select(*ids, F.explode(F.array(*pairs)).alias("_p")).select(*ids, "_p.*")


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All ordered pairs a ≠ b: rows with both non-null and their Pearson correlation.

    Each task multiplies its rows' centred values and non-null masks as matrices, so the work is a few
    products for each batch, not an aggregate for each pair. A constant column has no correlation.
    """
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    centre = np.array([m or 0.0 for m in values.agg(*[F.avg(c) for c in values.columns]).first()])
    first, second = np.nonzero(~np.eye(len(cols), dtype=bool))
    sums = ["n", "a", "b", "aa", "bb", "ab"]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = x = xx = xy = np.zeros((len(cols), len(cols)))
        for batch in batches:
            v = batch.to_numpy("float64") - centre
            there = (~np.isnan(v)).astype("float64")
            v = np.nan_to_num(v)
            n, x, xx, xy = n + there.T @ there, x + v.T @ there, xx + (v * v).T @ there, xy + v.T @ v
        found = [n, x, x.T, xx, xx.T, xy]
        yield pd.DataFrame({"i": first, "j": second} | {k: m[first, second] for k, m in zip(sums, found)})

    total = values.mapInPandas(products, "i int, j int, " + ", ".join(f"{k} double" for k in sums)).groupBy("i", "j").agg(
        *[F.sum(k).alias(k) for k in sums])
    va, vb = F.col("n") * F.col("aa") - F.col("a") ** 2, F.col("n") * F.col("bb") - F.col("b") ** 2
    varies = (va > 1e-11 * F.col("n") * F.col("aa")) & (vb > 1e-11 * F.col("n") * F.col("bb"))
    names = F.array(*[F.lit(c) for c in cols])
    return total.select(F.get(names, F.col("i")).alias("col_a"), F.get(names, F.col("j")).alias("col_b"), F.col("n").cast("long").alias("pairs"),
                        F.when(varies, (F.col("n") * F.col("ab") - F.col("a") * F.col("b")) / F.sqrt(va) / F.sqrt(vb)).alias("pearson"))


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance for every ordered pair including a = b, over pairwise-complete rows."""
    exprs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            ca, cb = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
            both = ca.isNotNull() & cb.isNotNull()
            exprs.append(F.when(F.count_if(both) >= 2, F.covar_samp(F.when(both, ca), F.when(both, cb))).alias(f"{a}|{b}"))
    row = df.agg(*exprs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{a}|{b}" if i <= j else f"{b}|{a}"
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{key}`").alias("covariance")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def spearman_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman correlation for each unordered pair: Pearson of average ranks within pairwise-complete rows.

    The rank tables compress so well that Spark takes them for small ones, so shuffled joins are asked for.
    """
    long = pair_long(df, cols, ordered=False).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    ra = value_rank_table(long, "a", ["col_a", "col_b"]).select("col_a", "col_b", "a", F.col("avg_rank").alias("ra"))
    rb = value_rank_table(long, "b", ["col_a", "col_b"]).select("col_a", "col_b", "b", F.col("avg_rank").alias("rb"))
    ranked = long.join(ra.hint("merge"), ["col_a", "col_b", "a"]).join(rb.hint("merge"), ["col_a", "col_b", "b"])
    return ranked.groupBy("col_a", "col_b").agg(corr_expr(F.col("ra"), F.col("rb")).alias("spearman"))


def column_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of each column in one aggregate, returned to the driver (2 numbers per column)."""
    row = df.agg(*[F.min(F.col(f"`{c}`").cast("double")).alias(f"lo|{c}") for c in cols],
                 *[F.max(F.col(f"`{c}`").cast("double")).alias(f"hi|{c}") for c in cols]).first()
    return {c: (row[f"lo|{c}"], row[f"hi|{c}"]) for c in cols}


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin 1..bins over [lo, hi], last bin closed; one bin when lo == hi."""
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi <= lo:
        return F.when(x.isNotNull(), F.lit(1))
    return F.least(F.width_bucket(x, F.lit(lo), F.lit(hi), F.lit(bins)), F.lit(bins)).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 30, by: Sequence[str] = (), lo: float | None = None,
              hi: float | None = None) -> DataFrame:
    """Equal-width counts over the overall range, zero-filled per group: by, bin, lo, hi, count."""
    data = df.where(F.col(col).isNotNull())
    if lo is None or hi is None:
        (blo, bhi) = column_bounds(data, [col])[col]
        lo = blo if lo is None else lo
        hi = bhi if hi is None else hi
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")
    nb = 1 if hi <= lo else bins
    width = (hi - lo) / nb if nb else 0.0
    counts = data.groupBy(*by, bin_index(F.col(col), lo, hi, nb).alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    groups = data.select(*by).distinct() if by else spark.range(1).select()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(1), F.lit(nb))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    b = F.col("bin")
    return out.select(*by, b, (F.lit(lo) + (b - 1) * width).alias("lo"),
                      F.when(b == nb, F.lit(hi)).otherwise(F.lit(lo) + b * width).alias("hi"),
                      F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count"))


def kde(df: DataFrame, col: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density on ``grid`` points from min to max, Scott bandwidth s·n^(−1/5).

    Values are first counted per distinct value; each distinct value then adds
    its weighted kernel to every grid point inside a partial aggregate, so only
    ``grid`` rows per task reach the shuffle.
    """
    data = df.where(F.col(col).isNotNull())
    st = data.agg(F.count(F.col(col)).alias("n"), F.stddev_samp(col).alias("s"), F.min(col).alias("lo"),
                  F.max(col).alias("hi")).first()
    spark = df.sparkSession
    if not st["n"] or st["s"] is None or st["s"] == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    h = s * n ** (-0.2)
    step = (hi - lo) / (grid - 1) if grid > 1 else 0.0
    weights = data.groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("w"))
    pts = weights.select("v", "w", F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("point"))
    x = F.lit(lo) + (F.col("point") - 1) * step
    z = (x - F.col("v")) / h
    dens = pts.groupBy("point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("_k"))
    return dens.select(F.col("point").cast("int"), (F.lit(lo) + (F.col("point") - 1) * step).alias("x"),
                       (F.col("_k") / (n * h * math.sqrt(2 * math.pi))).alias("density"))


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """2-D bin counts for each unordered pair over pairwise-complete rows; non-empty cells only."""
    bounds = column_bounds(df, cols)
    long = pair_long(df, cols, ordered=False)
    ba = None
    bb = None
    for c in cols:
        lo, hi = bounds[c]
        ea = bin_index(F.col("a"), lo, hi, bins)
        eb = bin_index(F.col("b"), lo, hi, bins)
        ba = F.when(F.col("col_a") == c, ea) if ba is None else ba.when(F.col("col_a") == c, ea)
        bb = F.when(F.col("col_b") == c, eb) if bb is None else bb.when(F.col("col_b") == c, eb)
    cells = long.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "col_a", "col_b", ba.alias("bin_a"), bb.alias("bin_b"))
    return cells.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))


def independence_test(table: Sequence[Sequence[int]]) -> tuple[float | None, int, float | None]:
    """Pearson's chi-squared statistic (uncorrected), degrees of freedom and p-value of a small table of counts.

    Empty rows and columns don't count; the statistic and the p-value are None without a degree of freedom.
    """
    rows = [r for r in table if sum(r)]
    columns = [c for c in zip(*rows) if sum(c)]
    df = max(0, len(rows) - 1) * max(0, len(columns) - 1)
    if not df:
        return None, 0, None
    total, row_sums = sum(map(sum, columns)), [sum(r) for r in rows]
    chi2 = sum((n - r * sum(c) / total) ** 2 / (r * sum(c) / total) for c in columns for n, r in zip(c, row_sums))
    return chi2, df, chi2_tail(chi2, df)
