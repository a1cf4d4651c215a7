import numpy as np
import pytest

from tabwright.plans import body
from tests.conftest import assert_matches_sql

CASES = [
    (body.summary, body.SUMMARY_SQL, ["gender", "column_name"]),
    (body.moments, body.MOMENTS_SQL, ["column_name"]),
    (body.correlations, body.CORRELATIONS_SQL, ["col_a", "col_b"]),
    (body.covariance, body.COVARIANCE_SQL, ["col_a", "col_b"]),
    (body.bmi_histogram, body.BMI_HISTOGRAM_SQL, ["gender", "bin"]),
    (body.bmi_density_curve, body.BMI_DENSITY_SQL, ["point"]),
    (body.bmi_zscores, body.BMI_ZSCORES_SQL, ["SEQN"]),
    (body.pair_density, body.PAIR_DENSITY_SQL, ["col_a", "col_b", "bin_a", "bin_b"]),
    (body.revised_index, body.REVISED_INDEX_SQL, ["SEQN"]),
    (body.band_shares, body.BAND_SHARES_SQL, ["gender", "band"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_body_jobs_match_sql(spark, sf01, odd, fn, sql, key):
    for folder in (sf01, odd):
        assert_matches_sql(fn(spark, folder), folder, sql, key=key, rel=1e-6, abs_=1e-9)


def test_pca_matches_numpy(spark, sf01):
    import duckdb
    import os
    pdf = duckdb.sql(f"SELECT {', '.join(body.MEASURES)} FROM '{os.path.join(sf01, 'exams.parquet')}'").df().dropna()
    vals = np.sort(np.linalg.eigvalsh(np.cov(pdf.to_numpy().T, ddof=1)))[::-1]
    got = sorted(body.pca(spark, sf01).collect(), key=lambda r: r.component)
    assert np.allclose([r.variance for r in got], vals, rtol=1e-8)
    cum = np.cumsum(vals / vals.sum())
    assert [r.needed for r in got] == [i == int(np.argmax(cum >= 0.9)) for i in range(len(vals))]
    assert abs(got[-1].cumulative - 1.0) < 1e-9


def test_moments_can_be_written(spark, sf01, tmp_path):
    import pyarrow.dataset
    body.moments(spark, sf01).write.parquet(str(tmp_path / "moments"))
    written = pyarrow.dataset.dataset(tmp_path / "moments").to_table()
    assert written.column_names == ["column_name", "n", "g1", "G1", "b1", "g2", "G2", "b2"]
    assert written.num_rows == len(body.MEASURES_BMI)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_rank_tables_are_never_broadcast(spark, capsys):
    from pyspark.sql import functions as F

    from tabwright.operators import stats
    rows = spark.range(100).select(F.col("id").cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    ranked = stats.spearman_pairs(rows, ["x", "y"])
    ranked.explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin [col_a") == 2
