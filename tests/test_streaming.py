"""The sensor intake must not depend on how its files arrive."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.sources.tables import load_table
from tabwright.streaming import sensors as stream


def test_many_files_in_any_order_lose_no_reading(spark, sf01, tmp_path):
    readings = load_table(spark, sf01, "sensor_readings")
    landing, routed, checkpoint = (str(tmp_path / n) for n in ("landing", "routed", "checkpoint"))
    part = F.pmod(F.xxhash64("received_at", "Device_id"), F.lit(24))
    for half in (part % 2 == 0, part % 2 == 1):  # stops and resumes in between
        readings.where(half).repartition(12, part).write.mode("append").parquet(landing)
        stream.start_intake(spark, landing, readings.schema, checkpoint, routed, files_per_batch=4).awaitTermination()
    counts = stream.intake_counts(spark, routed).agg(F.sum("kept") + F.sum("rejected")).first()[0]
    assert counts == readings.distinct().count()


def test_many_small_files_share_a_batch(spark, odd, tmp_path):
    readings = load_table(spark, odd, "sensor_readings")
    landing, routed, means, first, second = (str(tmp_path / n) for n in ("landing", "routed", "means", "first", "second"))
    readings.repartition(24).write.parquet(landing)
    stream.start_intake(spark, landing, readings.schema, first, routed).awaitTermination()
    schema = T.StructType(readings.schema.fields + [T.StructField("status", T.StringType()), T.StructField("site", T.StringType())])
    stream.start_daily_means(spark, routed, schema, second, means).awaitTermination()
    for checkpoint in (first, second):
        assert [n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()] == ["0"]
