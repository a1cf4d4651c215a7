"""Health-survey jobs over respondents (demographics), exams (body measures) and questionnaires.

The three tables share the respondent number ``SEQN``. Sentinel answers
(refused, don't know) are recoded before any statistic, and gender codes 1 and
2 become 'male' and 'female'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.scalars import annualise, any_flag, cut, interval_band, recode, sentinel_to_null
from tabwright.operators.stats import exact_quantiles_by_rank, independence_test
from tabwright.sources.tables import load_table

GENDER = {1.0: "male", 2.0: "female"}
CONDITIONS = ["MCQ160B", "MCQ160C", "MCQ160D", "MCQ160E", "MCQ220"]
# Past-year drinking frequency code (ALQ121) to drinking days per year.
ALCOHOL_DAYS_PER_YEAR = {1: 365, 2: 312, 3: 182, 4: 104, 5: 52, 6: 30, 7: 12, 8: 9, 9: 4.5, 10: 1.5}
# Current smoking status (SMQ040) to smoking days per year: every day, some days.
SMOKING_DAYS_PER_YEAR = {1: 365, 2: 52}


def gender_label(c="RIAGENDR"):
    return recode(F.col(c), GENDER, unmatched="null")


def tertile_cuts(df: DataFrame, col: str) -> tuple[float, float]:
    """Interpolated 1/3 and 2/3 quantiles (two scalars)."""
    row = df.agg(F.percentile(F.col(col), F.array(F.lit(1 / 3), F.lit(2 / 3))).alias("q")).first()
    return (row["q"][0], row["q"][1]) if row["q"] is not None else (None, None)


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of adults with any of five chronic conditions per gender and income tertile.

    Respondents join questionnaires (adults only) and, for body-mass index,
    exams. Income tertiles are equal-frequency thirds of the income-to-poverty
    ratio, right-closed so a value equal to a cut point falls in the lower third.
    """
    r = load_table(spark, folder, "respondents", ["SEQN", "RIAGENDR", "INDFMPIR"])
    q = load_table(spark, folder, "questionnaires", ["SEQN", *CONDITIONS])
    e = load_table(spark, folder, "exams", ["SEQN", "BMXBMI"])
    joined = (r.join(q, "SEQN", "inner").join(e, "SEQN", "left")
              .where(F.col("RIAGENDR").isNotNull() & F.col("INDFMPIR").isNotNull()))
    c1, c2 = tertile_cuts(joined, "INDFMPIR")
    tertile = cut(F.col("INDFMPIR"), [c1, c2], [1, 2, 3], closed="right") if c1 is not None else F.lit(None)
    rows = joined.select(gender_label().alias("gender"), tertile.cast("int").alias("income_tertile"),
                         any_flag(CONDITIONS, 1).alias("has_condition"), "BMXBMI")
    out = rows.groupBy("gender", "income_tertile").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("has_condition").cast("long").alias("with_condition"),
        F.avg("BMXBMI").alias("mean_bmi"))
    return out.select("gender", "income_tertile", "respondents", "with_condition",
                      (F.lit(100.0) * F.col("with_condition") / F.col("respondents")).alias("prevalence_pct"), "mean_bmi")


CONDITION_PREVALENCE_SQL = """
WITH j AS (
  SELECT r.RIAGENDR, r.INDFMPIR, e.BMXBMI,
         CASE WHEN coalesce(q.MCQ160B = 1, false) OR coalesce(q.MCQ160C = 1, false) OR coalesce(q.MCQ160D = 1, false)
                OR coalesce(q.MCQ160E = 1, false) OR coalesce(q.MCQ220 = 1, false) THEN 1 ELSE 0 END AS has_condition
  FROM respondents r JOIN questionnaires q USING (SEQN) LEFT JOIN exams e USING (SEQN)
  WHERE r.RIAGENDR IS NOT NULL AND r.INDFMPIR IS NOT NULL),
cuts AS (SELECT quantile_cont(INDFMPIR, 1.0/3) AS c1, quantile_cont(INDFMPIR, 2.0/3) AS c2 FROM j)
SELECT CASE RIAGENDR WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender,
       CAST(CASE WHEN INDFMPIR <= c1 THEN 1 WHEN INDFMPIR <= c2 THEN 2 ELSE 3 END AS INTEGER) AS income_tertile,
       count(*) AS respondents, CAST(sum(has_condition) AS BIGINT) AS with_condition,
       100.0 * sum(has_condition) / count(*) AS prevalence_pct, avg(BMXBMI) AS mean_bmi
FROM j, cuts GROUP BY 1, 2
"""


def yearly_drinks(spark: SparkSession, folder: str) -> DataFrame:
    """Adult drinkers with their yearly drinks: drinks per drinking day × drinking days per year.

    Rows with a missing or sentinel frequency (77, 99) or amount (777, 999),
    and non-drinkers (frequency 0), are left out.
    """
    r = load_table(spark, folder, "respondents", ["SEQN", "RIAGENDR"])
    q = load_table(spark, folder, "questionnaires", ["SEQN", "ALQ121", "ALQ130"])
    j = r.join(q, "SEQN", "inner").where(
        F.col("ALQ121").isNotNull() & ~F.col("ALQ121").isin(77.0, 99.0, 0.0)
        & F.col("ALQ130").isNotNull() & ~F.col("ALQ130").isin(777.0, 999.0))
    drinks = annualise(F.col("ALQ121"), F.col("ALQ130"), ALCOHOL_DAYS_PER_YEAR, unmatched="null")
    return j.select("SEQN", "RIAGENDR", gender_label().alias("gender"), drinks.alias("yearly_drinks")).where(
        F.col("yearly_drinks").isNotNull())


def _fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[float, float]:
    row = df.agg(F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.75))).alias("q")).first()
    if row["q"] is None:
        return None, None
    q1, q3 = row["q"]
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def alcohol_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of yearly drinks per gender after trimming outliers of the whole sample.

    Rows outside the overall inclusive fences are dropped first; each gender's
    quartiles, floored lower fence and the survivors still outside it follow.
    """
    d = yearly_drinks(spark, folder)
    lo, hi = _fences(d, "yearly_drinks")
    kept = d.where(F.col("yearly_drinks").between(lo, hi)) if lo is not None else d.limit(0)
    v = F.col("yearly_drinks")
    stats = kept.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n"), F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    stats = stats.select("gender", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    stats = stats.withColumn("lower_fence", F.greatest(F.lit(0.0), F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))) \
                 .withColumn("upper_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    flagged = kept.join(stats.select("gender", "lower_fence", "upper_fence"), "gender").groupBy("gender").agg(
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers"))
    return stats.join(flagged, "gender", "left").select(
        "gender", "n", "q1", "median", "q3", "lower_fence", "upper_fence",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"))


_DRINKS_SQL = """
WITH d AS (
  SELECT r.SEQN, CASE r.RIAGENDR WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender,
         q.ALQ130 * CASE q.ALQ121 WHEN 1 THEN 365 WHEN 2 THEN 312 WHEN 3 THEN 182 WHEN 4 THEN 104 WHEN 5 THEN 52
                    WHEN 6 THEN 30 WHEN 7 THEN 12 WHEN 8 THEN 9 WHEN 9 THEN 4.5 WHEN 10 THEN 1.5 END AS yearly_drinks
  FROM respondents r JOIN questionnaires q USING (SEQN)
  WHERE q.ALQ121 IS NOT NULL AND q.ALQ121 NOT IN (77, 99, 0) AND q.ALQ130 IS NOT NULL AND q.ALQ130 NOT IN (777, 999)),
d2 AS (SELECT * FROM d WHERE yearly_drinks IS NOT NULL)
"""

ALCOHOL_YEARLY_SQL = _DRINKS_SQL + """,
f AS (SELECT quantile_cont(yearly_drinks, 0.25) q1, quantile_cont(yearly_drinks, 0.75) q3 FROM d2),
k AS (SELECT d2.* FROM d2, f WHERE yearly_drinks BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
s AS (SELECT gender, count(*) n, quantile_cont(yearly_drinks, 0.25) q1, quantile_cont(yearly_drinks, 0.5) median,
             quantile_cont(yearly_drinks, 0.75) q3 FROM k GROUP BY gender)
SELECT s.gender, s.n, s.q1, s.median, s.q3, greatest(0.0, s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_fence,
       s.q3 + 1.5 * (s.q3 - s.q1) AS upper_fence,
       (SELECT count(*) FROM k WHERE k.gender = s.gender AND (k.yearly_drinks < greatest(0.0, s.q1 - 1.5 * (s.q3 - s.q1))
            OR k.yearly_drinks > s.q3 + 1.5 * (s.q3 - s.q1))) AS outliers
FROM s
"""


def alcohol_group_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents whose yearly drinks lie strictly outside their own gender's fences (lower floored at 0)."""
    d = yearly_drinks(spark, folder)
    v = F.col("yearly_drinks")
    q = d.groupBy("gender").agg(F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    fences = q.select(F.col("gender").alias("_g"), F.greatest(F.lit(0.0), F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("lo"),
                      (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("hi"))
    out = d.join(fences, F.col("gender").eqNullSafe(F.col("_g"))).where((v < F.col("lo")) | (v > F.col("hi")))
    return out.select("SEQN", "gender", "yearly_drinks")


ALCOHOL_GROUP_OUTLIERS_SQL = _DRINKS_SQL + """,
f AS (SELECT gender, greatest(0.0, quantile_cont(yearly_drinks, 0.25) - 1.5 * (quantile_cont(yearly_drinks, 0.75)
             - quantile_cont(yearly_drinks, 0.25))) lo,
             quantile_cont(yearly_drinks, 0.75) + 1.5 * (quantile_cont(yearly_drinks, 0.75)
             - quantile_cont(yearly_drinks, 0.25)) hi FROM d2 GROUP BY gender)
SELECT d2.SEQN, d2.gender, d2.yearly_drinks FROM d2 JOIN f ON d2.gender IS NOT DISTINCT FROM f.gender
WHERE d2.yearly_drinks < f.lo OR d2.yearly_drinks > f.hi
"""

AGE_BANDS = ([18, 30, 45, 60, 81], ["18-29", "30-44", "45-59", "60+"])


def smoking_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly smoking days of ever-smokers per gender and age band, and the share smoking daily."""
    r = load_table(spark, folder, "respondents", ["SEQN", "RIAGENDR", "RIDAGEYR"])
    q = load_table(spark, folder, "questionnaires", ["SEQN", "SMQ020", "SMQ040", "SMD641"])
    j = r.join(q, "SEQN", "inner").where((F.col("SMQ020") == 1) & F.col("SMD641").between(0, 30))
    days = annualise(F.col("SMQ040"), F.col("SMD641"), SMOKING_DAYS_PER_YEAR, unmatched="zero")
    rows = j.select(gender_label().alias("gender"), interval_band(F.col("RIDAGEYR"), *AGE_BANDS).alias("age_band"),
                    days.alias("yearly_days"), F.coalesce(F.col("SMQ040") == 1, F.lit(False)).alias("daily"))
    out = rows.groupBy("gender", "age_band").agg(F.count(F.lit(1)).alias("smokers"),
                                                 F.avg("yearly_days").alias("mean_yearly_days"),
                                                 F.count_if("daily").alias("_daily"))
    return out.select("gender", "age_band", "smokers", "mean_yearly_days",
                      (F.lit(100.0) * F.col("_daily") / F.col("smokers")).alias("share_daily_pct"))


SMOKING_YEARLY_SQL = """
SELECT CASE r.RIAGENDR WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender,
       CASE WHEN RIDAGEYR >= 18 AND RIDAGEYR < 30 THEN '18-29' WHEN RIDAGEYR >= 30 AND RIDAGEYR < 45 THEN '30-44'
            WHEN RIDAGEYR >= 45 AND RIDAGEYR < 60 THEN '45-59' WHEN RIDAGEYR >= 60 AND RIDAGEYR < 81 THEN '60+' END AS age_band,
       count(*) AS smokers,
       avg(SMD641 * CASE SMQ040 WHEN 1 THEN 365 WHEN 2 THEN 52 ELSE 0 END) AS mean_yearly_days,
       100.0 * count(*) FILTER (WHERE SMQ040 = 1) / count(*) AS share_daily_pct
FROM respondents r JOIN questionnaires q USING (SEQN)
WHERE q.SMQ020 = 1 AND q.SMD641 BETWEEN 0 AND 30
GROUP BY 1, 2
"""

RESPONDENT_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in
                                  ["SEQN", "RIAGENDR", "RIDAGEYR", "DMDEDUC2", "INDFMPIR"]])
EXAM_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in
                            ["SEQN", "BMXWT", "BMXHT", "BMXARML", "BMXLEG", "BMXARMC", "BMXHIP", "BMXWAIST", "BMXBMI"]])
QUESTIONNAIRE_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in
                                     ["SEQN", "ALQ121", "ALQ130", "SMQ020", "SMQ040", "SMD641", *CONDITIONS]])


def merge_wide(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One analysis row per respondent from the three survey files, sentinels recoded to null.

    The tables are read with declared schemas. When ``out_path`` is given the
    wide table is written there as Parquet (replacing an earlier copy).
    """
    base = folder.rstrip("/")
    r = spark.read.schema(RESPONDENT_SCHEMA).parquet(f"{base}/respondents.parquet")
    e = spark.read.schema(EXAM_SCHEMA).parquet(f"{base}/exams.parquet").select("SEQN", "BMXBMI")
    q = spark.read.schema(QUESTIONNAIRE_SCHEMA).parquet(f"{base}/questionnaires.parquet").select(
        "SEQN", "ALQ121", "ALQ130", "SMQ020")
    j = r.join(e, "SEQN", "left").join(q, "SEQN", "left")
    wide = j.select(F.col("SEQN").cast("bigint").alias("seqn"), gender_label().alias("gender"),
                    F.col("RIDAGEYR").alias("age"), sentinel_to_null(F.col("DMDEDUC2"), [7.0, 9.0]).alias("education"),
                    F.col("INDFMPIR").alias("income_ratio"), F.col("BMXBMI").alias("bmi"),
                    sentinel_to_null(F.col("ALQ121"), [77.0, 99.0]).alias("alcohol_code"),
                    sentinel_to_null(F.col("ALQ130"), [777.0, 999.0]).alias("drinks_per_day"),
                    F.when(F.col("SMQ020") == 1, 1).when(F.col("SMQ020") == 2, 0).cast("int").alias("ever_smoked"))
    if out_path:
        wide.write.mode("overwrite").parquet(out_path)
        return spark.read.parquet(out_path)
    return wide


MERGE_WIDE_SQL = """
SELECT CAST(r.SEQN AS BIGINT) AS seqn, CASE r.RIAGENDR WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender,
       r.RIDAGEYR AS age, CASE WHEN r.DMDEDUC2 IN (7, 9) THEN NULL ELSE r.DMDEDUC2 END AS education,
       r.INDFMPIR AS income_ratio, e.BMXBMI AS bmi,
       CASE WHEN q.ALQ121 IN (77, 99) THEN NULL ELSE q.ALQ121 END AS alcohol_code,
       CASE WHEN q.ALQ130 IN (777, 999) THEN NULL ELSE q.ALQ130 END AS drinks_per_day,
       CAST(CASE q.SMQ020 WHEN 1 THEN 1 WHEN 2 THEN 0 END AS INTEGER) AS ever_smoked
FROM respondents r LEFT JOIN exams e USING (SEQN) LEFT JOIN questionnaires q USING (SEQN)
"""


INCOME_GROUPS = ["lower", "middle", "upper"]


def income_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Whether heart disease, cancer and smoking differ between thirds of income by more than chance.

    One aggregate counts yes and no for every measure and income group; the
    tests then work on those 18 counts.
    """
    r = load_table(spark, folder, "respondents", ["SEQN", "INDFMPIR"]).where("INDFMPIR is not null")
    cuts = exact_quantiles_by_rank(r, "INDFMPIR", [1 / 3, 2 / 3]).first()
    q = load_table(spark, folder, "questionnaires", ["SEQN", *CONDITIONS, "SMQ020"])
    answers = {
        "heart": any_flag(CONDITIONS[:4], 1) == 1,
        "cancer": F.col("MCQ220") == 1,
        "smoked": F.when(F.col("SMQ020").isin(1, 2, 3), F.col("SMQ020") == 1)}
    group = (F.col("INDFMPIR") > F.lit(cuts["p0"])).cast("int") + (F.col("INDFMPIR") > F.lit(cuts["p1"])).cast("int")
    counts = r.join(q, "SEQN").agg(*[F.count_if((group == g) & (a == yes)).alias(f"{m}_{g}_{yes}")
                                     for m, a in answers.items() for g in range(3) for yes in (True, False)]).first()
    out = []
    for m in answers:
        table = [(counts[f"{m}_{g}_True"], counts[f"{m}_{g}_False"]) for g in range(3)]
        out.append((m, sum(map(sum, table)), *[100.0 * yes / (yes + no) if yes + no else None for yes, no in table],
                    *independence_test(table)))
    percentages = ", ".join(f"{g}_pct double" for g in INCOME_GROUPS)
    return spark.createDataFrame(out, f"measure string, respondents bigint, {percentages}, chi2 double, df int, p_value double")


INCOME_TESTS_SQL = """
WITH cuts AS (SELECT quantile_cont(INDFMPIR, 1.0/3) AS c1, quantile_cont(INDFMPIR, 2.0/3) AS c2 FROM respondents),
j AS (SELECT CASE WHEN INDFMPIR <= c1 THEN 0 WHEN INDFMPIR <= c2 THEN 1 ELSE 2 END AS g, q.*
      FROM respondents r JOIN questionnaires q USING (SEQN), cuts WHERE INDFMPIR IS NOT NULL),
a AS (SELECT 'heart' AS measure, g, coalesce(MCQ160B = 1, false) OR coalesce(MCQ160C = 1, false) OR coalesce(MCQ160D = 1, false)
             OR coalesce(MCQ160E = 1, false) AS yes FROM j
      UNION ALL SELECT 'cancer', g, MCQ220 = 1 FROM j WHERE MCQ220 IS NOT NULL
      UNION ALL SELECT 'smoked', g, SMQ020 = 1 FROM j WHERE SMQ020 IN (1, 2, 3)),
n AS (SELECT measure, g, yes, count(*) AS n FROM a GROUP BY ALL),
cells AS (SELECT r.measure, coalesce(n.n, 0) AS n, r.n * c.n / t.n AS expected
          FROM (SELECT measure, g, sum(n) AS n FROM n GROUP BY ALL) r
          JOIN (SELECT measure, yes, sum(n) AS n FROM n GROUP BY ALL) c USING (measure)
          JOIN (SELECT measure, sum(n) AS n FROM n GROUP BY ALL) t USING (measure)
          LEFT JOIN n ON n.measure = r.measure AND n.g = r.g AND n.yes = c.yes),
x AS (SELECT measure, sum((n - expected) ** 2 / expected) AS chi2 FROM cells GROUP BY measure)
SELECT measure, count(*) AS respondents, 100.0 * avg(yes::INT) FILTER (WHERE g = 0) AS lower_pct,
       100.0 * avg(yes::INT) FILTER (WHERE g = 1) AS middle_pct, 100.0 * avg(yes::INT) FILTER (WHERE g = 2) AS upper_pct,
       any_value(chi2) AS chi2, CAST((count(DISTINCT g) - 1) * (count(DISTINCT yes) - 1) AS INTEGER) AS df, exp(-any_value(chi2) / 2) AS p_value
FROM a JOIN x USING (measure) GROUP BY measure
"""
