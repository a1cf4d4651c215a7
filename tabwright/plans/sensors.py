"""Street micro-climate readings: validation, quarantine and model-ready features.

Every reading is checked the same way by the batch and the streaming jobs:

* ``repeated``: the row has an exact copy (all columns equal);
* ``no_device``: the device id is null or blank;
* ``bad_time``: ``Time`` is in none of the three feed formats;
* ``temp_out``: air temperature outside [−10, 50] °C;
* ``humidity_out``: relative humidity outside [10, 100] %.

A null reading is missing, not a violation. Exact copies are counted with one
aggregate on a hash of the whole row that is joined back; the aggregate
combines map-side, so a row copied a million times costs one row in the
shuffle, and adaptive execution splits the hot side of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.stats import exact_quantiles_by_rank
from tabwright.session import fresh_dir
from tabwright.sources.tables import load_table

# The three reading-time formats of the feed, as regular expressions with
# groups year, month, day, hour, minute and optional second:
# ISO 8601 with a UTC offset ("2024-01-05T08:10:00+10:00"), plain
# ("2024-01-05 08:10:00") and day-first without seconds ("05/01/2024 08:10").
ISO_OFFSET_TIME = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})[+-]\d{2}:\d{2}$"
PLAIN_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
DAY_FIRST_TIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"

# Plausible ranges (inclusive) of the two checked readings.
TEMPERATURE_RANGE = (-10.0, 50.0)
HUMIDITY_RANGE = (10.0, 100.0)

FLAGS = ["repeated", "no_device", "bad_time", "temp_out", "humidity_out"]
REPORT_COLUMNS = ["Device_id", "Time", "dup_count", *FLAGS, "valid"]


def _parts_to_ts(text: Column, pattern: str, order: tuple[int, int, int, int, int, int | None]) -> Column:
    """Local clock time from regex groups; null unless the text matches and the date exists."""
    g = [F.regexp_extract(text, pattern, i).cast("int") if i else F.lit(0) for i in order]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(g[0], g[1], g[2], g[3], g[4], g[5]))


def parse_reading_time(text: Column) -> Column:
    """``Time`` as a local-clock ``timestamp_ntz``; an offset is dropped; null when unreadable."""
    t = F.trim(text)
    return F.coalesce(_parts_to_ts(t, ISO_OFFSET_TIME, (1, 2, 3, 4, 5, 6)),
                      _parts_to_ts(t, PLAIN_TIME, (1, 2, 3, 4, 5, 6)),
                      _parts_to_ts(t, DAY_FIRST_TIME, (3, 2, 1, 4, 5, None)))


def row_checks(ts: Column | None = None) -> dict[str, Column]:
    """The per-row checks other than ``repeated``, as boolean columns (never null)."""
    ts = parse_reading_time(F.col("Time")) if ts is None else ts
    temp, hum = F.col("AirTemperature"), F.col("RelativeHumidity")
    return {
        "no_device": F.col("Device_id").isNull() | (F.trim(F.col("Device_id")) == ""),
        "bad_time": ts.isNull(),
        "temp_out": F.coalesce(~temp.between(*TEMPERATURE_RANGE), F.lit(False)),
        "humidity_out": F.coalesce(~hum.between(*HUMIDITY_RANGE), F.lit(False)),
    }


def copy_counts(df: DataFrame, name: str = "dup_count") -> DataFrame:
    """Each row with the number of rows equal to it in all columns.

    Readings compress so well that a large table may look small enough to broadcast, so a shuffled join is asked for.
    """
    cols = df.columns
    keyed = df.withColumn("_rk", F.xxhash64(*[F.col(f"`{c}`") for c in cols]))
    counts = keyed.groupBy("_rk", *[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias(name))
    counts = counts.select("_rk", *[F.col(f"`{c}`").alias(f"_c_{i}") for i, c in enumerate(cols)], name)
    on = [keyed["_rk"] == counts["_rk"]] + [keyed[f"`{c}`"].eqNullSafe(counts[f"_c_{i}"]) for i, c in enumerate(cols)]
    return keyed.join(counts.hint("merge"), on, "inner").select(*[keyed[f"`{c}`"] for c in cols], counts[name])


def flag_readings(readings: DataFrame, strict: bool = False) -> DataFrame:
    """All input columns plus ``dup_count``, the five flags and ``valid``.

    With ``strict`` the job fails on the first invalid row instead.
    """
    flagged = copy_counts(readings).withColumn("repeated", F.col("dup_count") > 1).withColumns(row_checks())
    bad = F.col(FLAGS[0])
    for f in FLAGS[1:]:
        bad = bad | F.col(f)
    valid = ~bad
    if strict:
        valid = F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid reading from device "), F.coalesce(F.col("Device_id"), F.lit("null")),
                                   F.lit(" at "), F.coalesce(F.col("Time"), F.lit("null")))).cast("boolean"))
    return flagged.withColumn("valid", valid)


def validate_readings(spark: SparkSession, readings: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Flag every reading and write the flagged table under ``out_dir``, split by validity.

    ``out_dir/valid=false`` is the quarantine table: the failing rows with all
    their columns and flags. The report is read back from the written table,
    so the checks run once and later steps do not recompute them.
    """
    flagged = flag_readings(readings, strict)
    flagged.write.partitionBy("valid").parquet(out_dir)
    return spark.read.schema(flagged.schema).parquet(out_dir)


def validation_report(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """One row per reading: id, time, copy count, each check and overall validity."""
    readings = load_table(spark, folder, "sensor_readings")
    flagged = validate_readings(spark, readings, fresh_dir(spark, "sensor-validation"), strict)
    return flagged.select(*REPORT_COLUMNS)


_FLAGGED_SQL = """
WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY Device_id, Time, SensorLocation, LatLong, MinimumWindDirection,
         AverageWindDirection, MaximumWindDirection, MinimumWindSpeed, AverageWindSpeed, GustWindSpeed, AirTemperature,
         RelativeHumidity, AtmosphericPressure, PM25, PM10, Noise, received_at) AS dup_count
  FROM sensor_readings),
p AS (
  SELECT *, CASE WHEN regexp_full_match(trim(Time), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
                 THEN try_strptime(left(trim(Time), 19), '%Y-%m-%dT%H:%M:%S')
                 WHEN regexp_full_match(trim(Time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(trim(Time), '%Y-%m-%d %H:%M:%S')
                 WHEN regexp_full_match(trim(Time), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                 THEN try_strptime(trim(Time), '%d/%m/%Y %H:%M') END AS ts
  FROM c),
f AS (
  SELECT *, dup_count > 1 AS repeated, Device_id IS NULL OR trim(Device_id) = '' AS no_device, ts IS NULL AS bad_time,
         coalesce(AirTemperature NOT BETWEEN -10 AND 50, false) AS temp_out,
         coalesce(RelativeHumidity NOT BETWEEN 10 AND 100, false) AS humidity_out
  FROM p),
v AS (SELECT *, NOT (repeated OR no_device OR bad_time OR temp_out OR humidity_out) AS valid FROM f)
"""

VALIDATION_REPORT_SQL = _FLAGGED_SQL + """
SELECT Device_id, Time, dup_count, repeated, no_device, bad_time, temp_out, humidity_out, valid FROM v
"""


def split_lat_long(text: Column) -> tuple[Column, Column]:
    """Latitude and longitude from a "lat, long" string; null when a part is not a number."""
    parts = F.split(text, ",")
    return (F.trim(F.get(parts, 0)).try_cast("double"), F.trim(F.get(parts, 1)).try_cast("double"))


def _min_max(x: Column, lo: Column, hi: Column) -> Column:
    """Min-max scaling to [0, 1]; a constant column scales to 0."""
    return F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(F.lit(0.0))


def clean_features(kept: DataFrame) -> DataFrame:
    """Model-ready readings from validated rows: parsed time, position, imputed and scaled readings.

    Air temperature and humidity are filled with their means, average wind
    speed with its exact interpolated median (by distributed ranking, not an
    in-memory percentile), then the three are min-max scaled.
    """
    lat, lon = split_lat_long(F.col("LatLong"))
    base = kept.select("Device_id", parse_reading_time(F.col("Time")).alias("ts"), "SensorLocation",
                       lat.alias("lat"), lon.alias("lon"), "AirTemperature", "RelativeHumidity", "AverageWindSpeed")
    means = base.agg(F.avg("AirTemperature").alias("_mt"), F.avg("RelativeHumidity").alias("_mh"))
    median = exact_quantiles_by_rank(base, "AverageWindSpeed", [0.5]).select(F.col("p0").alias("_mw"))
    filled = base.crossJoin(F.broadcast(means.crossJoin(median))).select(
        "Device_id", "ts", "SensorLocation", "lat", "lon",
        F.coalesce("AirTemperature", "_mt").alias("t"), F.coalesce("RelativeHumidity", "_mh").alias("h"),
        F.coalesce("AverageWindSpeed", "_mw").alias("w"))
    bounds = filled.agg(*[f(c).alias(f"_{f.__name__}_{c}") for c in "thw" for f in (F.min, F.max)])
    scaled = filled.crossJoin(F.broadcast(bounds))
    return scaled.select("Device_id", "ts", "SensorLocation", "lat", "lon",
                         *[_min_max(F.col(c), F.col(f"_min_{c}"), F.col(f"_max_{c}")).alias(n)
                           for c, n in (("t", "temp_scaled"), ("h", "humidity_scaled"), ("w", "wind_scaled"))])


def one_hot_sites(features: DataFrame, sites: list[str]) -> DataFrame:
    """Append one 0/1 column per site, ``site_<name>``; a null site is all zeros."""
    return features.withColumns({f"site_{s}": (F.col("SensorLocation") == F.lit(s)).cast("int") for s in sites}).fillna(
        0, subset=[f"site_{s}" for s in sites])


def clean_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, keep one copy of each row that passes every other check, build features, write CSV.

    Copies are collapsed rather than discarded: a reading sent twice is still
    one good reading. The features are written once as Parquet (the result)
    and once as headed CSV with one-hot site columns for modelling tools.
    """
    run = fresh_dir(spark, "sensor-features")
    flagged = validate_readings(spark, load_table(spark, folder, "sensor_readings"), f"{run}/validated")
    others = [f for f in FLAGS if f != "repeated"]
    keep = ~F.col(others[0])
    for f in others[1:]:
        keep = keep & ~F.col(f)
    kept = flagged.where(keep).drop("dup_count", *FLAGS, "valid").dropDuplicates()
    clean_features(kept).write.parquet(f"{run}/features")
    features = spark.read.parquet(f"{run}/features")
    # The number of sites is small and fixed by the deployment; listing them is one aggregate.
    sites = sorted(r[0] for r in features.select("SensorLocation").distinct().where(F.col("SensorLocation").isNotNull()).collect())
    one_hot_sites(features, sites).write.option("header", True).csv(f"{run}/csv")
    return features


CLEAN_FEATURES_SQL = _FLAGGED_SQL + """,
k AS (SELECT DISTINCT * EXCLUDE (dup_count, repeated, no_device, bad_time, temp_out, humidity_out, valid)
      FROM v WHERE NOT (no_device OR bad_time OR temp_out OR humidity_out)),
b AS (SELECT Device_id, ts,
             SensorLocation, TRY_CAST(trim(split_part(LatLong, ',', 1)) AS DOUBLE) AS lat,
             TRY_CAST(trim(split_part(LatLong, ',', 2)) AS DOUBLE) AS lon,
             AirTemperature, RelativeHumidity, AverageWindSpeed FROM k),
s AS (SELECT avg(AirTemperature) AS mt, avg(RelativeHumidity) AS mh,
             quantile_cont(AverageWindSpeed, 0.5) AS mw FROM b),
g AS (SELECT Device_id, ts, SensorLocation, lat, lon, coalesce(AirTemperature, mt) AS t,
             coalesce(RelativeHumidity, mh) AS h, coalesce(AverageWindSpeed, mw) AS w FROM b, s),
m AS (SELECT min(t) AS t0, max(t) AS t1, min(h) AS h0, max(h) AS h1, min(w) AS w0, max(w) AS w1 FROM g)
SELECT Device_id, ts, SensorLocation, lat, lon,
       CASE WHEN t1 > t0 THEN (t - t0) / (t1 - t0) ELSE 0.0 END AS temp_scaled,
       CASE WHEN h1 > h0 THEN (h - h0) / (h1 - h0) ELSE 0.0 END AS humidity_scaled,
       CASE WHEN w1 > w0 THEN (w - w0) / (w1 - w0) ELSE 0.0 END AS wind_scaled
FROM g, m
"""
