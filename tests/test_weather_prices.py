import pytest

from tabwright.plans import prices, weather
from tests.conftest import assert_matches_sql

CASES = [
    (weather.daily_rollup, weather.DAILY_ROLLUP_SQL, ["origin", "day"]),
    (weather.monthly_rollup, weather.MONTHLY_ROLLUP_SQL, ["origin", "month"]),
    (weather.windiest_hours, weather.WINDIEST_HOURS_SQL, ["rank"]),
    (weather.running_precip, weather.RUNNING_PRECIP_SQL, ["origin", "time_hour"]),
    (prices.quarter_summary, prices.QUARTER_SUMMARY_SQL, ["symbol"]),
    (prices.change_outliers, prices.CHANGE_OUTLIERS_SQL, ["symbol"]),
    (prices.monthly_pivot, prices.MONTHLY_PIVOT_SQL, ["symbol"]),
    (prices.comovers, prices.COMOVERS_SQL, ["rank"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd, fn, sql, key):
    for folder in (sf01, odd):
        assert_matches_sql(fn(spark, folder), folder, sql, key=key)


def test_segmented_running_total_equals_plain_window(spark, sf01):
    plain = {(r.origin, r.time_hour): r.running_total for r in weather.running_precip(spark, sf01).collect()}
    seg = {(r.origin, r.time_hour): r.running_total for r in weather.running_precip(spark, sf01, segment_rows=37).collect()}
    assert plain.keys() == seg.keys()
    assert all(abs(plain[k] - seg[k]) < 1e-9 for k in plain)


def test_segmented_lag_equals_plain_window(spark, sf01):
    plain = sorted(prices.changes(spark, sf01).collect())
    seg = sorted(prices.changes(spark, sf01, segment_rows=11).collect())
    assert plain == seg
