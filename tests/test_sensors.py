import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabwright.plans import sensors
from tabwright.sources.tables import load_table
from tabwright.streaming import sensors as stream
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("fn,sql", [(sensors.validation_report, sensors.VALIDATION_REPORT_SQL),
                                    (sensors.clean_features_job, sensors.CLEAN_FEATURES_SQL)],
                         ids=["validation_report", "clean_features"])
def test_matches_sql(spark, sf01, odd, fn, sql):
    for folder in (sf01, odd):
        assert_matches_sql(fn(spark, folder), folder, sql)


def test_time_formats(spark):
    rows = [("2024-01-05T08:10:00+10:00",), ("2024-01-05 08:10:00",), ("05/01/2024 08:10",), ("31/02/2024 08:10",),
            ("2024-01-05T08:10:00",), ("yesterday",), ("",), (" 2024-01-05 08:10:00 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(
        sensors.parse_reading_time(F.col("t"))).collect()]
    t = dt.datetime(2024, 1, 5, 8, 10)
    assert got == [t, t, t, None, None, None, None, t]


def test_readings_are_never_broadcast_to_count_copies(spark, capsys):
    readings = spark.createDataFrame([("a", 1.5), ("a", 1.5), (None, None)], "device string, value double")
    counted = sensors.copy_counts(readings)
    counted.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(r.dup_count for r in counted.collect()) == [1, 2, 2]


def test_strict_mode_fails_and_quarantine_holds_failures(spark, odd):
    readings = load_table(spark, odd, "sensor_readings")
    out = tempfile.mkdtemp(prefix="tw-quarantine-")
    flagged = sensors.validate_readings(spark, readings, f"{out}/flags")
    bad = flagged.where(~F.col("valid")).count()
    assert bad > 0
    assert spark.read.parquet(f"{out}/flags/valid=false").count() == bad
    with pytest.raises(PySparkException):
        sensors.flag_readings(readings, strict=True).collect()


def test_features_csv_has_one_hot_sites(spark, odd):
    sensors.clean_features_job(spark, odd)
    run = sorted(glob.glob(os.path.join(spark.conf.get("tabwright.work.dir"), "sensor-features", "run-*")),
                 key=os.path.getmtime)[-1]
    csv = spark.read.option("header", True).csv(f"{run}/csv")
    sites = [c for c in csv.columns if c.startswith("site_")]
    assert sites and all(set(r[0] for r in csv.select(c).distinct().collect()) <= {"0", "1"} for c in sites)
    assert csv.count() == spark.read.parquet(f"{run}/features").count()


def _reading(device, time, site, temp, hum, arrived):
    return (device, time, site, "-37.81, 144.96", *([1.0] * 6), temp, hum, *([1.0] * 4), arrived)


def test_stream_intake_restarts_without_double_counting(spark):
    schema = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "sensor_readings").schema
    base = dt.datetime(2024, 1, 1, 9, 0)
    # Made-up readings for the test: one repeat, one blank device, one bad time, one hot reading, a null site.
    first = [_reading("a", "2024-01-01 09:00:00", "North", 20.0, 50.0, base),
             _reading("a", "2024-01-01 09:00:00", "North", 20.0, 50.0, base),
             _reading(" ", "2024-01-01 09:05:00", "North", 20.0, 50.0, base + dt.timedelta(minutes=5)),
             _reading("b", "1/1/24 9am", "South", 21.0, 55.0, base + dt.timedelta(minutes=6)),
             _reading("b", "01/01/2024 09:10", None, 30.0, None, base + dt.timedelta(minutes=10))]
    second = [_reading("b", "2024-01-01 09:00:00", "South", 99.0, 50.0, base + dt.timedelta(hours=2)),
              _reading("a", "2023-12-31T23:59:00+10:00", "North", 10.0, 60.0, base + dt.timedelta(hours=3)),
              _reading("a", "2023-12-31T23:59:00+10:00", "North", 10.0, 60.0, base + dt.timedelta(hours=3))]
    run = tempfile.mkdtemp(prefix="tw-stream-")
    routed_schema = StructType(schema.fields + [StructField("status", StringType()), StructField("site", StringType())])
    for rows in (first, second):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{run}/landing")
        stream.start_intake(spark, f"{run}/landing", schema, f"{run}/ck1", f"{run}/routed").awaitTermination()
        stream.start_daily_means(spark, f"{run}/routed", routed_schema, f"{run}/ck2", f"{run}/means").awaitTermination()
    counts = {r["site"]: (r["kept"], r["rejected"]) for r in stream.intake_counts(spark, f"{run}/routed").collect()}
    assert counts == {"North": (2, 1), "South": (0, 2), "(none)": (1, 0)}
    means = {(r["site"], r["day"]): (r["readings"], r["mean_temp"]) for r in stream.daily_means(spark, f"{run}/means").collect()}
    assert means == {("North", dt.date(2024, 1, 1)): (1, 20.0), ("North", dt.date(2023, 12, 31)): (1, 10.0),
                     ("(none)", dt.date(2024, 1, 1)): (1, 30.0)}
    assert len([d for d in os.listdir(f"{run}/routed/status=kept") if d.startswith("site=")]) == 2
