"""Streaming intake of micro-climate readings and a running daily mean per site.

Both jobs read a landing folder of Parquet files as a file stream and keep
their progress in a checkpoint folder, so a stopped job resumes where it left
off. Outputs go through sinks that make a restart safe:

* the intake writes through the file sink, whose commit log makes each
  micro-batch land exactly once; kept readings are routed into one folder per
  site (``status=kept/site=<name>``), rejected ones into ``status=rejected``;
* the daily means keep per-(site, day) running sums in streaming state and
  append each batch's changed groups, tagged with the batch id, to a table;
  the newest version of each group is the answer, so a replayed batch that
  rewrites the same rows changes nothing.

Exact copies of a reading are equal in every column, so deduplication keys on
the whole row. Files may come in any order, so there is no watermark: a row is
never dropped for being old, and the state holds every distinct row. Use a
RocksDB state store where that outgrows the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.plans.sensors import parse_reading_time, row_checks

NO_SITE = "(none)"
BATCH_BYTES = 1 << 30
# Into how many files at most a batch writes the readings of one site.
SITE_FILES = 16


def _read_landing(spark: SparkSession, landing: str, schema, files_per_batch: int | None) -> DataFrame:
    """The files of ``landing`` as a stream, in batches of ``files_per_batch`` files or else of ``BATCH_BYTES``.

    Every batch costs a commit of the whole state, so many small files should share one.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(landing)


def start_intake(spark: SparkSession, landing: str, schema, checkpoint: str, out_dir: str,
                 files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Start the intake stream: drop repeats, reject unreadable rows, route kept rows by site.

    With ``once`` the query processes what has landed and stops.
    """
    rows = _read_landing(spark, landing, schema, files_per_batch)
    cols = [F.col(f"`{c}`") for c in rows.columns]
    unique = rows.dropDuplicates(rows.columns)
    checks = row_checks()
    bad = checks["no_device"] | checks["bad_time"] | checks["temp_out"] | checks["humidity_out"]
    routed = unique.select(*cols, F.when(bad, F.lit("rejected")).otherwise(F.lit("kept")).alias("status"),
                           F.coalesce(F.col("SensorLocation"), F.lit(NO_SITE)).alias("site"))
    # Otherwise every task of the deduplication would write a file for every site.
    routed = routed.repartition("status", "site", F.pmod(F.xxhash64(*cols), F.lit(SITE_FILES)))
    writer = (routed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("status", "site").outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def intake_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Kept and rejected readings per site, from what the intake has committed so far."""
    routed = spark.read.parquet(out_dir)
    return routed.groupBy("site").agg(F.count_if(F.col("status") == "kept").alias("kept"),
                                      F.count_if(F.col("status") == "rejected").alias("rejected"))


def start_daily_means(spark: SparkSession, routed_dir: str, schema, checkpoint: str, out_dir: str,
                      files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Start the daily-mean stream over the intake's kept readings.

    Days are the local calendar days of the reading time, not of arrival, so
    a late reading updates its own day whenever it comes; the state holds one
    (count, sum) per site and day.
    """
    kept = (_read_landing(spark, routed_dir, schema, files_per_batch)
            .where((F.col("status") == "kept") & F.col("AirTemperature").isNotNull()))
    daily = kept.groupBy("site", F.to_date(parse_reading_time(F.col("Time"))).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("AirTemperature").alias("temp_sum"))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out_dir)

    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_changes))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest running total of each (site, day) as readings and mean temperature."""
    changes = spark.read.parquet(out_dir)
    latest = changes.groupBy("site", "day").agg(F.max_by(F.struct("readings", "temp_sum"), "batch_id").alias("v"))
    return latest.select("site", "day", F.col("v.readings").alias("readings"),
                         (F.col("v.temp_sum") / F.col("v.readings")).alias("mean_temp"))
