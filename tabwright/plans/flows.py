"""Labelled IoT network-flow jobs over network_flows (label ``Attack_type``).

Exact repeated rows are removed where a job says so: a repeated flow is one
observation. Features are the table's double columns, in table order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.operators import stats
from tabwright.operators.ordered import lag_in_group, row_number_in_group, running_sum
from tabwright.operators.quality import profile_table
from tabwright.sources.tables import load_table

LABEL = "Attack_type"
NORMAL = "normal_web"
FLOW_COLUMNS = [
    ("flow_id", "bigint"), ("observed_at", "timestamp_ntz"), ("id_orig_h", "string"), ("proto", "string"),
    ("service", "string"), ("id_orig_p", "double"), ("id_resp_p", "double"), ("flow_duration", "double"),
    ("fwd_pkts_tot", "double"), ("bwd_pkts_tot", "double"), ("fwd_data_pkts_tot", "double"),
    ("bwd_data_pkts_tot", "double"), ("fwd_pkts_per_sec", "double"), ("bwd_pkts_per_sec", "double"),
    ("flow_pkts_per_sec", "double"), ("down_up_ratio", "double"), ("fwd_header_size_tot", "double"),
    ("bwd_header_size_tot", "double"), ("flow_FIN_flag_count", "double"), ("flow_SYN_flag_count", "double"),
    ("flow_RST_flag_count", "double"), ("fwd_PSH_flag_count", "double"), ("flow_ACK_flag_count", "double"),
    ("fwd_pkts_payload_min", "double"), ("fwd_pkts_payload_max", "double"), ("fwd_pkts_payload_avg", "double"),
    ("bwd_pkts_payload_avg", "double"), ("flow_pkts_payload_avg", "double"), ("fwd_iat_avg", "double"),
    ("bwd_iat_avg", "double"), ("flow_iat_avg", "double"), ("active_avg", "double"), ("idle_avg", "double"),
    ("fwd_init_window_size", "double"), ("bwd_init_window_size", "double"), ("fwd_last_window_size", "double"),
    ("payload_bytes_per_second", "double"), ("Attack_type", "string")]
FEATURES = [c for c, t in FLOW_COLUMNS if t == "double"]


def flows(spark: SparkSession, folder: str, cols: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """The flow table, optionally projected; with ``distinct`` exact repeated rows are removed.

    Repeats are whole-row copies sharing ``flow_id``, so removing them needs
    only the projected columns plus ``flow_id``.
    """
    df = load_table(spark, folder, "network_flows")
    if cols is None:
        return df.distinct() if distinct else df
    if distinct:
        return df.select(*dict.fromkeys(["flow_id", *cols])).dropDuplicates(["flow_id"]).select(*cols)
    return df.select(*cols)


def profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-null and null counts of every column over all rows (repeats counted each time)."""
    return profile_table(load_table(spark, folder, "network_flows"))


PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(\"{c}\") AS non_null, count(*) - count(\"{c}\") AS null_count "
    f"FROM network_flows" for c, t in FLOW_COLUMNS) + ")"


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flows and percentage per attack class over all rows."""
    f = flows(spark, folder, [LABEL], distinct=False)
    total = f.count()
    return f.groupBy(F.col(LABEL).alias("attack_type")).agg(F.count(F.lit(1)).alias("flows")).withColumn(
        "pct", F.lit(100.0) * F.col("flows") / F.lit(total))


CLASS_COUNTS_SQL = """
SELECT Attack_type AS attack_type, count(*) AS flows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM network_flows GROUP BY 1
"""


def proto_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flows per (protocol, attack class) pair that occurs."""
    f = flows(spark, folder, ["proto", LABEL])
    return f.groupBy("proto", F.col(LABEL).alias("attack_type")).agg(F.count(F.lit(1)).alias("flows"))


PROTO_CROSSTAB_SQL = """
SELECT proto, Attack_type AS attack_type, count(*) AS flows FROM (SELECT DISTINCT * FROM network_flows) GROUP BY 1, 2
"""


def anova_scores(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """One-way ANOVA F of each feature against the class label, over the feature's non-null rows.

    Per (feature, class) counts, means and population variances come from one
    grouped aggregate over the unpivoted features; F follows from those sums.
    """
    long = stats.melt(df, [label], features, "feature").where(F.col("value").isNotNull())
    v = F.col("value")
    per = long.groupBy("feature", label).agg(F.count(v).alias("nc"), F.avg(v).alias("mc"), F.var_pop(v).alias("vc"))
    tot = per.groupBy("feature").agg(F.sum("nc").alias("n"), (F.sum(F.col("nc") * F.col("mc")) / F.sum("nc")).alias("gm"),
                                     F.count(F.lit(1)).alias("k"))
    j = per.join(tot, "feature")
    agg = j.groupBy("feature", "n", "k").agg(F.sum(F.col("nc") * (F.col("mc") - F.col("gm")) ** 2).alias("ssb"),
                                             F.sum(F.col("nc") * F.col("vc")).alias("ssw"))
    msb = F.col("ssb") / (F.col("k") - 1)
    msw = F.col("ssw") / (F.col("n") - F.col("k"))
    f_stat = F.when((F.col("k") > 1) & (F.col("n") > F.col("k")) & (F.col("ssw") > 0), msb / msw)
    return agg.select("feature", f_stat.alias("f_stat"))


def anova_selection(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k features with the largest ANOVA F against the attack class (null F ranks last, ties by name)."""
    scores = anova_scores(flows(spark, folder, [*FEATURES, LABEL]), FEATURES, LABEL)
    w = Window.orderBy(F.col("f_stat").desc_nulls_last(), F.col("feature").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _anova_sql() -> str:
    cols = ", ".join(FEATURES)
    return f"""
WITH d AS (SELECT DISTINCT * FROM network_flows),
l AS (UNPIVOT (SELECT Attack_type, {cols} FROM d) ON {cols} INTO NAME feature VALUE value),
per AS (SELECT feature, Attack_type, count(*) AS nc, avg(value) AS mc, var_pop(value) AS vc FROM l GROUP BY 1, 2),
tot AS (SELECT feature, sum(nc) AS n, sum(nc * mc) / sum(nc) AS gm, count(*) AS k FROM per GROUP BY 1),
a AS (SELECT feature, n, k, sum(nc * power(mc - gm, 2)) AS ssb, sum(nc * vc) AS ssw FROM per JOIN tot USING (feature) GROUP BY 1, 2, 3),
f AS (SELECT feature, CASE WHEN k > 1 AND n > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f_stat FROM a),
r AS (SELECT feature, f_stat, CAST(row_number() OVER (ORDER BY f_stat DESC NULLS LAST, feature) AS INTEGER) AS rank FROM f)
SELECT * FROM r WHERE rank <= 20
"""


ANOVA_SQL = _anova_sql()


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Signed correlation of each feature with the attack indicator, and of the indicator with itself, ranked."""
    d = flows(spark, folder, [*FEATURES, LABEL]).withColumn("target", (F.col(LABEL) != NORMAL).cast("double"))
    exprs = [stats.corr_expr(F.col(c), F.col("target")).alias(c) for c in FEATURES]
    row = d.agg(F.stddev_samp("target").alias("_sd"), *exprs)
    structs = [F.struct(F.lit("target").alias("column_name"),
                        F.when(F.col("_sd") > 0, F.lit(1.0)).alias("correlation"))]
    structs += [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("correlation")) for c in FEATURES]
    long = row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    w = Window.orderBy(F.col("correlation").desc_nulls_last(), F.col("column_name").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def _target_sql() -> str:
    parts = ["SELECT 'target' AS column_name, CASE WHEN stddev_samp(t) > 0 THEN 1.0 END AS correlation FROM d"]
    for c in FEATURES:
        parts.append(f"SELECT '{c}', CASE WHEN stddev_samp(t) FILTER (WHERE {c} IS NOT NULL) > 0 AND stddev_samp({c}) > 0 "
                     f"THEN corr({c}, t) END FROM d")
    return (f"WITH d AS (SELECT *, CASE WHEN Attack_type <> '{NORMAL}' THEN 1.0 ELSE 0.0 END AS t FROM (SELECT DISTINCT * FROM network_flows)), "
            f"c AS ({' UNION ALL '.join(parts)}) SELECT column_name, correlation, "
            "CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM c")


TARGET_CORRELATIONS_SQL = _target_sql()


def drop_correlated(spark: SparkSession, folder: str, threshold: float = 0.85) -> DataFrame:
    """Flag each feature whose absolute correlation with any earlier feature exceeds ``threshold``.

    All pairwise correlations come from one aggregate; the greedy pass runs
    over the d × d matrix on the driver.
    """
    d = flows(spark, folder, FEATURES)
    pm = {(r["col_a"], r["col_b"]): r["pearson"] for r in stats.pearson_matrix(d, FEATURES).collect()}
    rows = []
    for j, b in enumerate(FEATURES):
        vals = [abs(pm[(a, b)]) for a in FEATURES[:j] if pm.get((a, b)) is not None]
        mx = max(vals) if vals else None
        rows.append((b, j + 1, bool(mx is not None and mx > threshold), mx))
    return spark.createDataFrame(rows, "feature string, position int, dropped boolean, max_abs_corr double")


def _drop_sql() -> str:
    parts = []
    for j, b in enumerate(FEATURES):
        for a in FEATURES[:j]:
            parts.append(f"SELECT '{b}' AS feature, {j + 1} AS position, CASE WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
                         f"AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN abs(corr({a}, {b})) END AS r FROM d")
    return (f"WITH d AS (SELECT DISTINCT * FROM network_flows), p AS ({' UNION ALL '.join(parts)}), "
            f"f AS (SELECT unnest({FEATURES!r}) AS feature, CAST(unnest(range(1, {len(FEATURES) + 1})) AS INTEGER) AS position) "
            "SELECT f.feature, f.position, coalesce(max(p.r) > 0.85, false) AS dropped, max(p.r) AS max_abs_corr "
            "FROM f LEFT JOIN p USING (feature) GROUP BY 1, 2")


DROP_CORRELATED_SQL = _drop_sql()


def mutual_info_selection(spark: SparkSession, folder: str, bins: int = 20, accuracy: int = 20000) -> DataFrame:
    """Mutual information (nats) between each feature's equal-frequency bin and the attack class, ranked.

    Bin edges are approximate quantiles (bounded memory per feature); a value
    equal to an edge falls in the lower bin and repeated edges merge bins.
    """
    d = flows(spark, folder, [*FEATURES, LABEL])
    probs = [i / bins for i in range(1, bins)]
    edges = d.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in FEATURES]).first()
    long = stats.melt(d, [LABEL], FEATURES, "feature").where(F.col("value").isNotNull())
    edge_map = F.create_map(*[x for c in FEATURES for x in (F.lit(c), F.array(*[F.lit(float(e)) for e in sorted(set(edges[c] or []))]))])
    arr = F.element_at(edge_map, F.col("feature"))
    binned = long.select("feature", LABEL, F.size(F.filter(arr, lambda e: e < F.col("value"))).alias("bin"))
    ct = binned.groupBy("feature", "bin", LABEL).agg(F.count(F.lit(1)).alias("n"))
    wf = Window.partitionBy("feature")
    ct = ct.withColumn("_tot", F.sum("n").over(wf)).withColumn("nb", F.sum("n").over(Window.partitionBy("feature", "bin"))) \
           .withColumn("nc", F.sum("n").over(Window.partitionBy("feature", LABEL)))
    mi = ct.groupBy("feature").agg(F.sum(F.col("n") / F.col("_tot") * F.log(F.col("n") * F.col("_tot") / (F.col("nb") * F.col("nc")))).alias("mi"))
    w = Window.orderBy(F.col("mi").desc(), F.col("feature").asc())
    return mi.withColumn("rank", F.row_number().over(w).cast("int"))


def stratified_sample(spark: SparkSession, folder: str, frac: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly ceil(m·frac) flows of each class with m flows: those with the smallest md5('seed:flow_id').

    Ranks come from segmented row numbering, so the majority class is ranked
    by many tasks rather than one.
    """
    d = flows(spark, folder, ["flow_id", LABEL]).withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("flow_id").cast("string"))))
    sizes = d.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_m"))
    ranked = row_number_in_group(d, [LABEL], ["_h", "flow_id"], "_rn")
    kept = ranked.join(sizes, LABEL).where(F.col("_rn") <= F.ceil(F.col("_m") * F.lit(frac)))
    return kept.select("flow_id", F.col(LABEL).alias("attack_type"))


STRATIFIED_SAMPLE_SQL = """
WITH d AS (SELECT DISTINCT flow_id, Attack_type FROM network_flows),
r AS (SELECT flow_id, Attack_type, row_number() OVER (PARTITION BY Attack_type ORDER BY md5('42:' || CAST(flow_id AS VARCHAR)), flow_id) AS rn,
             count(*) OVER (PARTITION BY Attack_type) AS m FROM d)
SELECT flow_id, Attack_type AS attack_type FROM r WHERE rn <= ceil(m * 0.1)
"""


def balanced_undersample(spark: SparkSession, folder: str, bags: int = 3) -> DataFrame:
    """For each bag, every class cut to the minority class's size by smallest md5('bag:flow_id')."""
    d = flows(spark, folder, ["flow_id", LABEL])
    m = d.groupBy(LABEL).count().agg(F.min("count")).first()[0] or 0
    b = d.select("flow_id", LABEL, F.explode(F.sequence(F.lit(1), F.lit(bags))).alias("bag"))
    b = b.withColumn("_h", F.md5(F.concat(F.col("bag").cast("string"), F.lit(":"), F.col("flow_id").cast("string"))))
    ranked = row_number_in_group(b, ["bag", LABEL], ["_h", "flow_id"], "_rn")
    return ranked.where(F.col("_rn") <= m).select(F.col("bag").cast("int"), "flow_id", F.col(LABEL).alias("attack_type"))


BALANCED_UNDERSAMPLE_SQL = """
WITH d AS (SELECT DISTINCT flow_id, Attack_type FROM network_flows),
m AS (SELECT min(c) AS m FROM (SELECT count(*) AS c FROM d GROUP BY Attack_type)),
b AS (SELECT CAST(bag AS INTEGER) AS bag, flow_id, Attack_type FROM d, range(1, 4) t(bag)),
r AS (SELECT *, row_number() OVER (PARTITION BY bag, Attack_type ORDER BY md5(CAST(bag AS VARCHAR) || ':' || CAST(flow_id AS VARCHAR)), flow_id) AS rn FROM b)
SELECT bag, flow_id, Attack_type AS attack_type FROM r, m WHERE rn <= m.m
"""


def smote_rebalance(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Distinct, complete flows plus SMOTE rows bringing every attack class to the majority count."""
    from tabwright.operators.sampling import smote
    d = flows(spark, folder, ["flow_id", LABEL, *FEATURES])
    out = smote(d, "flow_id", LABEL, FEATURES, k=k)
    return out.select(F.col(LABEL).alias("attack_type"), "synthetic", *FEATURES)


def traffic_bursts(spark: SparkSession, folder: str, gap: int = 3600) -> DataFrame:
    """Runs of one host's flows of one class with at most ``gap`` seconds between neighbours.

    A run begins where the flow before is missing or too long ago, and the
    running total of beginnings numbers the runs. Both steps work on ordered
    segments, so a host that sends a large share of all flows is spread over tasks.
    """
    by, order = ["host", "attack_type"], ["observed_at", "port"]
    f = flows(spark, folder, ["id_orig_h", LABEL, "observed_at", "id_resp_p"]).groupBy(
        F.col("id_orig_h").alias("host"), F.col(LABEL).alias("attack_type"), "observed_at", F.col("id_resp_p").alias("port")).agg(
        F.count(F.lit(1)).alias("n"))
    f = lag_in_group(f, by, order, "observed_at", "before")
    late = F.col("observed_at") > F.col("before") + F.make_dt_interval(secs=F.lit(gap))
    f = f.withColumn("begins", F.coalesce(late, F.lit(True)).cast("int")).drop("before")
    bursts = running_sum(f, by, order, "begins", "burst").groupBy(*by, "burst")
    return bursts.agg(F.min("observed_at").alias("started"), F.max("observed_at").alias("ended"), F.sum("n").alias("flows"),
                      F.count_distinct("port").alias("ports")).drop("burst")


TRAFFIC_BURSTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM network_flows),
p AS (SELECT id_orig_h AS host, Attack_type AS attack_type, observed_at, id_resp_p,
             lag(observed_at) OVER (PARTITION BY id_orig_h, Attack_type ORDER BY observed_at) AS before FROM f),
b AS (SELECT *, sum(CASE WHEN observed_at <= before + INTERVAL 3600 SECOND THEN 0 ELSE 1 END)
             OVER (PARTITION BY host, attack_type ORDER BY observed_at) AS burst FROM p)
SELECT host, attack_type, min(observed_at) AS started, max(observed_at) AS ended, count(*) AS flows,
       count(DISTINCT id_resp_p) AS ports
FROM b GROUP BY host, attack_type, burst
"""
