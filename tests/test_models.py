"""Saved models and class rebalancing."""

import pytest
from tabwright.session import job_dir


def test_changed_input_has_another_folder(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.range(3).write.parquet(f"{source}/a.parquet")
    before = job_dir(spark, "job", source)
    assert job_dir(spark, "job", source) == before
    spark.range(4).write.mode("append").parquet(f"{source}/a.parquet")
    assert job_dir(spark, "job", source) != before
