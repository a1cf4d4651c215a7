import pytest
from tabwright.plans import survey
from tests.conftest import assert_matches_sql


def test_condition_prevalence_matches_sql(spark, sf01):
    assert_matches_sql(survey.condition_prevalence(spark, sf01), sf01, survey.CONDITION_PREVALENCE_SQL,
                       key=["gender", "income_tertile"])


def test_condition_prevalence_odd_rows(spark, odd):
    assert_matches_sql(survey.condition_prevalence(spark, odd), odd, survey.CONDITION_PREVALENCE_SQL,
                       key=["gender", "income_tertile"])


def test_alcohol_yearly_matches_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_matches_sql(survey.alcohol_yearly(spark, folder), folder, survey.ALCOHOL_YEARLY_SQL, key=["gender"])


def test_alcohol_group_outliers_matches_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_matches_sql(survey.alcohol_group_outliers(spark, folder), folder, survey.ALCOHOL_GROUP_OUTLIERS_SQL,
                           key=["SEQN"])


def test_smoking_yearly_matches_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_matches_sql(survey.smoking_yearly(spark, folder), folder, survey.SMOKING_YEARLY_SQL,
                           key=["gender", "age_band"])


def test_merge_wide_matches_sql(spark, sf01, tmp_path):
    out = survey.merge_wide(spark, sf01, str(tmp_path / "wide"))
    assert_matches_sql(out, sf01, survey.MERGE_WIDE_SQL, key=["seqn"])


def test_income_tests_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_matches_sql(survey.income_tests(spark, folder), folder, survey.INCOME_TESTS_SQL, key=["measure"])
