"""Body-measure jobs over exams, joined to respondents for gender where needed.

Statistics come back long and flat: one row per (group, column) or per
column pair, so any number of measures is summarised in a single pass.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import body_mass_index, cut, interval_band
from tabwright.operators import stats
from tabwright.plans.survey import gender_label
from tabwright.sources.tables import load_table

MEASURES = ["BMXWT", "BMXHT", "BMXARML", "BMXLEG", "BMXARMC", "BMXHIP", "BMXWAIST"]
MEASURES_BMI = MEASURES + ["BMXBMI"]


def _with_gender(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    e = load_table(spark, folder, "exams", ["SEQN", *cols])
    r = load_table(spark, folder, "respondents", ["SEQN", "RIAGENDR"])
    return e.join(r, "SEQN", "inner").select(gender_label().alias("gender"), *cols).where(F.col("gender").isNotNull())


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, population deviation, quartiles and range of each measure per gender."""
    d = stats.describe(_with_gender(spark, folder, MEASURES), MEASURES, by=["gender"], ddof=0)
    return d.select("gender", "column_name", "count", "mean", F.col("std").alias("std_pop"), "min", "q1", "median",
                    "q3", "max", "range")


def _unpivot_sql(select: str, cols: list[str]) -> str:
    return f"UNPIVOT ({select}) ON {', '.join(cols)} INTO NAME column_name VALUE value"


SUMMARY_SQL = f"""
WITH j AS (SELECT CASE r.RIAGENDR WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender, {', '.join('e.' + c for c in MEASURES)}
           FROM exams e JOIN respondents r USING (SEQN)),
l AS ({_unpivot_sql("SELECT * FROM j WHERE gender IS NOT NULL", MEASURES)})
SELECT gender, column_name, count(value) AS count, avg(value) AS mean, stddev_pop(value) AS std_pop, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max, max(value) - min(value) AS range
FROM l GROUP BY gender, column_name
"""


def moments(spark: SparkSession, folder: str) -> DataFrame:
    """Skewness and excess kurtosis of each measure in the g, G and b conventions (n ≥ 4).

    Some column names differ only by case. The table belongs to a session of its own that tells them apart, so
    that it can be written; the settings of ``spark`` stay as they are.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    e = load_table(exact, folder, "exams", MEASURES_BMI)
    m = stats.shape_moments(e, MEASURES_BMI, min_n=4)
    return m.select("column_name", "n", "g1", "adj_G1", "b1", "g2", "adj_G2", "b2").toDF(
        "column_name", "n", "g1", "G1", "b1", "g2", "G2", "b2")


MOMENTS_SQL = f"""
WITH l AS ({_unpivot_sql("SELECT " + ", ".join(MEASURES_BMI) + " FROM exams", MEASURES_BMI)}),
s AS (SELECT column_name, count(*) AS n, avg(value) AS mu FROM l GROUP BY 1),
m AS (SELECT l.column_name, s.n, avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3,
             avg(power(value - mu, 4)) AS m4 FROM l JOIN s USING (column_name) GROUP BY 1, 2),
g AS (SELECT column_name, n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1,
             CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS g2 FROM m)
SELECT column_name, n, g1, g1 * sqrt(n * (n - 1.0)) / (n - 2) AS G1, g1 * power((n - 1.0) / n, 1.5) AS b1, g2,
       ((n + 1) * g2 + 6) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) AS G2, (g2 + 3) * power(1 - 1.0 / n, 2) - 3 AS b2
FROM g WHERE n >= 4
"""


def correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman correlation of every ordered pair of measures over pairwise-complete rows."""
    e = load_table(spark, folder, "exams", MEASURES)
    pear = stats.pearson_matrix(e, MEASURES)
    sp = stats.spearman_pairs(e, MEASURES)
    sp_both = sp.unionByName(sp.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "spearman"))
    return pear.join(sp_both, ["col_a", "col_b"], "left").select("col_a", "col_b", "pairs", "pearson", "spearman")


def _pairs_sql(cols: list[str], ordered: bool) -> str:
    parts = []
    for a, b in (((x, y) for x in cols for y in cols if x != y) if ordered else combinations(cols, 2)):
        parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS a, {b} AS b FROM exams "
                     f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
    return " UNION ALL ".join(parts)


CORRELATIONS_SQL = f"""
WITH p AS ({_pairs_sql(MEASURES, True)}),
r AS (SELECT col_a, col_b, a, b,
             rank() OVER (PARTITION BY col_a, col_b ORDER BY a) + (count(*) OVER (PARTITION BY col_a, col_b, a) - 1) / 2.0 AS ra,
             rank() OVER (PARTITION BY col_a, col_b ORDER BY b) + (count(*) OVER (PARTITION BY col_a, col_b, b) - 1) / 2.0 AS rb
      FROM p)
SELECT col_a, col_b, count(*) AS pairs,
       CASE WHEN stddev_samp(a) > 0 AND stddev_samp(b) > 0 THEN covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END AS pearson,
       CASE WHEN stddev_samp(ra) > 0 AND stddev_samp(rb) > 0 THEN covar_samp(ra, rb) / (stddev_samp(ra) * stddev_samp(rb)) END AS spearman
FROM r GROUP BY col_a, col_b
"""


def covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance matrix of the measures, pairwise-complete, diagonal included."""
    return stats.covariance_matrix(load_table(spark, folder, "exams", MEASURES), MEASURES)


COVARIANCE_SQL = f"""
WITH p AS ({" UNION ALL ".join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS a, {b} AS b FROM exams" for a in MEASURES for b in MEASURES)})
SELECT col_a, col_b, CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) >= 2
                          THEN covar_samp(a, b) END AS covariance
FROM p GROUP BY col_a, col_b
"""


def bmi_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of body-mass index per gender over the overall range, zero-filled."""
    j = _with_gender(spark, folder, ["BMXBMI"])
    h = stats.histogram(j, "BMXBMI", bins=bins, by=["gender"])
    return h.select("gender", "bin", "lo", "hi", "count")


BMI_HISTOGRAM_SQL = """
WITH j AS (SELECT CASE r.RIAGENDR WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender, e.BMXBMI AS v
           FROM exams e JOIN respondents r USING (SEQN) WHERE e.BMXBMI IS NOT NULL),
j2 AS (SELECT * FROM j WHERE gender IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN max(v) > min(v) THEN 30 ELSE 1 END AS nb FROM j2),
g AS (SELECT DISTINCT gender FROM j2),
c AS (SELECT gender, CASE WHEN nb = 1 THEN 1 ELSE least(CAST(floor(nb * (v - lo) / (hi - lo)) AS INTEGER) + 1, nb) END AS bin,
             count(*) AS n FROM j2, b GROUP BY 1, 2),
grid AS (SELECT g.gender, CAST(r.range + 1 AS INTEGER) AS bin, b.* FROM g, b, range(30) r WHERE r.range < b.nb)
SELECT grid.gender, grid.bin, lo + (grid.bin - 1) * (hi - lo) / nb AS lo,
       CASE WHEN grid.bin = nb THEN hi ELSE lo + grid.bin * (hi - lo) / nb END AS hi, coalesce(c.n, 0) AS count
FROM grid LEFT JOIN c ON grid.gender = c.gender AND grid.bin = c.bin
"""


def bmi_density_curve(spark: SparkSession, folder: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density of body-mass index on an evenly spaced grid from min to max."""
    return stats.kde(load_table(spark, folder, "exams", ["BMXBMI"]), "BMXBMI", grid)


BMI_DENSITY_SQL = """
WITH v AS (SELECT BMXBMI AS x FROM exams WHERE BMXBMI IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(range + 1 AS INTEGER) AS point FROM range(200))
SELECT point, lo + (point - 1) * (hi - lo) / 199 AS x,
       sum(exp(-0.5 * power((lo + (point - 1) * (hi - lo) / 199 - v.x) / (sd * power(n, -0.2)), 2)))
         / (n * sd * power(n, -0.2) * sqrt(2 * pi())) AS density
FROM g, s, v GROUP BY point, lo, hi, n, sd
"""


def bmi_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Population z-scores of BMI and waist per exam row, and whether either lies beyond three deviations."""
    e = load_table(spark, folder, "exams", ["SEQN", "BMXBMI", "BMXWAIST"])
    st = e.agg(F.avg("BMXBMI").alias("mb"), F.stddev_pop("BMXBMI").alias("sb"),
               F.avg("BMXWAIST").alias("mw"), F.stddev_pop("BMXWAIST").alias("sw")).first()

    def z(col, mean, sd):
        if mean is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.when(F.col(col).isNotNull(), F.lit(0.0))
        return (F.col(col) - F.lit(mean)) / F.lit(sd)

    out = e.select("SEQN", z("BMXBMI", st["mb"], st["sb"]).alias("z_bmi"), z("BMXWAIST", st["mw"], st["sw"]).alias("z_waist"))
    return out.withColumn("outlier", F.coalesce(F.abs("z_bmi") > 3, F.lit(False)) | F.coalesce(F.abs("z_waist") > 3, F.lit(False)))


BMI_ZSCORES_SQL = """
WITH s AS (SELECT avg(BMXBMI) mb, stddev_pop(BMXBMI) sb, avg(BMXWAIST) mw, stddev_pop(BMXWAIST) sw FROM exams),
z AS (SELECT SEQN, CASE WHEN sb = 0 AND BMXBMI IS NOT NULL THEN 0.0 ELSE (BMXBMI - mb) / sb END AS z_bmi,
             CASE WHEN sw = 0 AND BMXWAIST IS NOT NULL THEN 0.0 ELSE (BMXWAIST - mw) / sw END AS z_waist FROM exams, s)
SELECT SEQN, z_bmi, z_waist, coalesce(abs(z_bmi) > 3, false) OR coalesce(abs(z_waist) > 3, false) AS outlier FROM z
"""


def pair_density(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """2-D bin counts of every pair of measures, the numbers behind a scatter matrix."""
    return stats.pair_density(load_table(spark, folder, "exams", MEASURES), MEASURES, bins)


def _pair_density_sql(bins: int = 20) -> str:
    bounds = " , ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in MEASURES)

    def b(c, v):
        return (f"CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE least(CAST(floor({bins} * ({v} - lo_{c}) / (hi_{c} - lo_{c})) AS INTEGER) + 1, {bins}) END")
    parts = [f"SELECT '{a}' AS col_a, '{bb}' AS col_b, {b(a, a)} AS bin_a, {b(bb, bb)} AS bin_b FROM exams, bnd "
             f"WHERE {a} IS NOT NULL AND {bb} IS NOT NULL" for a, bb in combinations(MEASURES, 2)]
    return (f"WITH bnd AS (SELECT {bounds} FROM exams), p AS ({' UNION ALL '.join(parts)}) "
            "SELECT col_a, col_b, bin_a, bin_b, count(*) AS count FROM p GROUP BY 1, 2, 3, 4")


PAIR_DENSITY_SQL = _pair_density_sql()


def pca(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Explained variance of the principal components of the complete-case measures.

    Spark computes the sample covariance matrix in one aggregate; only the
    7 × 7 matrix reaches the driver for the eigen-decomposition.
    """
    e = load_table(spark, folder, "exams", MEASURES).na.drop(subset=MEASURES)
    cov = stats.covariance_matrix(e, MEASURES).collect()
    d = len(MEASURES)
    idx = {c: i for i, c in enumerate(MEASURES)}
    m = np.zeros((d, d))
    for r in cov:
        m[idx[r["col_a"]], idx[r["col_b"]]] = r["covariance"] if r["covariance"] is not None else np.nan
    schema = "component int, variance double, ratio double, cumulative double, needed boolean"
    if np.isnan(m).any():
        return spark.createDataFrame([], schema)
    vals = np.sort(np.linalg.eigvalsh(m))[::-1]
    vals = np.clip(vals, 0.0, None)
    total = vals.sum()
    ratio = vals / total if total > 0 else np.zeros(d)
    cum = np.cumsum(ratio)
    first = int(np.argmax(cum >= threshold - 1e-12)) if (cum >= threshold - 1e-12).any() else -1
    rows = [(i + 1, float(vals[i]), float(ratio[i]), float(cum[i]), i == first) for i in range(d)]
    return spark.createDataFrame(rows, schema)


BMI_BANDS_LEFT = ([18.5, 25.0, 30.0], ["underweight", "normal", "overweight", "obese"])
BMI_BANDS_RIGHT = ([18.5, 24.9, 29.9], ["underweight", "normal", "overweight", "obese"])


def revised_index(spark: SparkSession, folder: str) -> DataFrame:
    """Classic and revised body-mass index from weight and height, with the left-closed band."""
    e = load_table(spark, folder, "exams", ["SEQN", "BMXWT", "BMXHT"]).where((F.col("BMXWT") > 0) & (F.col("BMXHT") > 0))
    bmi = body_mass_index("BMXWT", "BMXHT")
    return e.select("SEQN", bmi.alias("bmi"), body_mass_index("BMXWT", "BMXHT", "revised").alias("revised"),
                    cut(bmi, *BMI_BANDS_LEFT, closed="left").alias("band"))


REVISED_INDEX_SQL = """
SELECT SEQN, BMXWT / power(BMXHT / 100, 2) AS bmi, 1.3 * BMXWT / power(BMXHT / 100, 2.5) AS revised,
       CASE WHEN BMXWT / power(BMXHT / 100, 2) < 18.5 THEN 'underweight' WHEN BMXWT / power(BMXHT / 100, 2) < 25 THEN 'normal'
            WHEN BMXWT / power(BMXHT / 100, 2) < 30 THEN 'overweight' ELSE 'obese' END AS band
FROM exams WHERE BMXWT > 0 AND BMXHT > 0
"""


def band_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of examined adults in each right-closed BMI band per gender; every band listed, zero-filled."""
    e = load_table(spark, folder, "exams", ["SEQN", "BMXBMI"])
    r = load_table(spark, folder, "respondents", ["SEQN", "RIAGENDR", "RIDAGEYR"])
    j = e.join(r, "SEQN", "inner").where(F.col("RIDAGEYR") >= 18).select(
        gender_label().alias("gender"), cut(F.col("BMXBMI"), *BMI_BANDS_RIGHT, closed="right").alias("band"))
    j = j.where(F.col("gender").isNotNull())
    totals = j.groupBy("gender").agg(F.count(F.lit(1)).alias("_total"))
    counts = j.where(F.col("band").isNotNull()).groupBy("gender", "band").agg(F.count(F.lit(1)).alias("_n"))
    grid = totals.select("gender", "_total", F.explode(F.array(*[F.lit(b) for b in BMI_BANDS_RIGHT[1]])).alias("band"))
    out = grid.join(counts, ["gender", "band"], "left").select(
        "gender", "band", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count"), "_total")
    return out.select("gender", "band", "count", (F.lit(100.0) * F.col("count") / F.col("_total")).alias("share_pct"))


BAND_SHARES_SQL = """
WITH j AS (SELECT CASE r.RIAGENDR WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender,
                  CASE WHEN e.BMXBMI IS NULL THEN NULL WHEN e.BMXBMI <= 18.5 THEN 'underweight' WHEN e.BMXBMI <= 24.9 THEN 'normal'
                       WHEN e.BMXBMI <= 29.9 THEN 'overweight' ELSE 'obese' END AS band
           FROM exams e JOIN respondents r USING (SEQN) WHERE r.RIDAGEYR >= 18),
j2 AS (SELECT * FROM j WHERE gender IS NOT NULL),
t AS (SELECT gender, count(*) AS total FROM j2 GROUP BY 1),
b AS (SELECT unnest(['underweight', 'normal', 'overweight', 'obese']) AS band),
c AS (SELECT gender, band, count(*) AS n FROM j2 WHERE band IS NOT NULL GROUP BY 1, 2)
SELECT t.gender, b.band, coalesce(c.n, 0) AS count, 100.0 * coalesce(c.n, 0) / t.total AS share_pct
FROM t CROSS JOIN b LEFT JOIN c ON c.gender = t.gender AND c.band = b.band
"""
