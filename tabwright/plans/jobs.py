"""Job wrappers whose outputs go to the session's shared work folder.

Each takes (spark, folder) like every other job; the folder for written
tables, saved models and stream checkpoints comes from the session
(``spark.checkpoint.dir``), never from a hard-coded path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans import building, forum, survey
from tabwright.session import job_dir


def survey_merge_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the wide survey table."""
    return survey.merge_wide(spark, folder, f"{job_dir(spark, 'survey_merge_wide', folder)}/wide.parquet")


def forum_dump_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the forum's posts and users into the work folder, skipping tables already written."""
    return forum.load_dump(spark, folder, f"{job_dir(spark, 'forum_dump_load', folder)}/tables")


def building_regression_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (or reuse) the heating-load regressions and score them on the held-out orientation."""
    return building.regression_models(spark, folder, f"{job_dir(spark, 'building_regression_models', folder)}/models")
