import math
import os

import duckdb
import numpy as np
import pytest

from tabwright.plans import flows
from tests.conftest import assert_matches_sql

CASES = [
    (flows.profile, flows.PROFILE_SQL, ["column_name"]),
    (flows.class_counts, flows.CLASS_COUNTS_SQL, ["attack_type"]),
    (flows.proto_crosstab, flows.PROTO_CROSSTAB_SQL, ["proto", "attack_type"]),
    (flows.anova_selection, flows.ANOVA_SQL, ["feature"]),
    (flows.target_correlations, flows.TARGET_CORRELATIONS_SQL, ["column_name"]),
    (flows.drop_correlated, flows.DROP_CORRELATED_SQL, ["feature"]),
    (flows.stratified_sample, flows.STRATIFIED_SAMPLE_SQL, ["flow_id"]),
    (flows.balanced_undersample, flows.BALANCED_UNDERSAMPLE_SQL, ["bag", "flow_id"]),
    (flows.traffic_bursts, flows.TRAFFIC_BURSTS_SQL, ["host", "attack_type", "started"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd, fn, sql, key):
    for folder in (sf01, odd):
        assert_matches_sql(fn(spark, folder), folder, sql, key=key, rel=1e-6)


def test_mutual_information_close_to_exact_binning(spark, sf01):
    got = {r.feature: r.mi for r in flows.mutual_info_selection(spark, sf01).collect()}
    pdf = duckdb.sql(f"SELECT DISTINCT * FROM '{os.path.join(sf01, 'network_flows.parquet')}'").df()
    for f in flows.FEATURES:
        sub = pdf[[f, "Attack_type"]].dropna()
        edges = np.unique(np.quantile(sub[f].to_numpy(), [i / 20 for i in range(1, 20)]))
        b = np.searchsorted(edges, sub[f].to_numpy(), side="left")
        ct = sub.assign(b=b).groupby(["b", "Attack_type"]).size()
        n = ct.sum()
        pb = ct.groupby(level=0).sum()
        pc = ct.groupby(level=1).sum()
        mi = sum(v / n * math.log(v * n / (pb[i] * pc[c])) for (i, c), v in ct.items())
        assert math.isclose(got[f], mi, rel_tol=0.05, abs_tol=1e-6), f


def test_smote_laws(spark, sf01):
    pdf = flows.smote_rebalance(spark, sf01).toPandas()
    counts = pdf.groupby("attack_type").size()
    assert counts.nunique() == 1
    real, synth = pdf[~pdf.synthetic], pdf[pdf.synthetic]
    lo = real.groupby("attack_type")[flows.FEATURES].min()
    hi = real.groupby("attack_type")[flows.FEATURES].max()
    s_lo = synth.groupby("attack_type")[flows.FEATURES].min()
    s_hi = synth.groupby("attack_type")[flows.FEATURES].max()
    assert ((s_lo >= lo.loc[s_lo.index] - 1e-9) & (s_hi <= hi.loc[s_hi.index] + 1e-9)).all().all()
    n = duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{os.path.join(sf01, 'network_flows.parquet')}' "
                   f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in flows.FEATURES)})").fetchall()[0][0]
    assert len(real) == n
