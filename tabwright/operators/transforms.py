"""Transforms that even out skewed measures and can be undone from saved statistics."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CENTRE, SPREAD = 0.5, 0.15


def mirrored_log_log(value: Column, low: float | None, high: float | None) -> Column:
    """ln(ln(high + low − value)): draws in a long tail on the left; null where it isn't defined."""
    return F.log(F.log(F.lit(high) + F.lit(low) - value))


def shifted_inverse(value: Column, shift: float = 0.001) -> Column:
    """1 / (value + shift), null where that is a division by zero."""
    return F.try_divide(F.lit(1.0), value + shift)


def score_statistics(rows: DataFrame, names: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Mean and sample deviation of each column's defined values."""
    found = rows.agg(*[F.struct(F.avg(n).alias("mean"), F.stddev_samp(n).alias("sd")).alias(n) for n in names]).first()
    return {n: found[n].asDict() for n in names}


def unit_score(value: Column, statistics: Mapping[str, float | None]) -> Column:
    """The standard score shrunk and moved so that nearly all values lie between 0 and 1; 0.5 if all are equal."""
    if not statistics["sd"]:
        return F.when(value.isNotNull(), F.lit(CENTRE))
    return SPREAD * (value - statistics["mean"]) / statistics["sd"] + CENTRE


def from_unit_score(score: Column, statistics: Mapping[str, float | None]) -> Column:
    """The value that has this unit score."""
    return (statistics["sd"] or 0.0) * (score - CENTRE) / SPREAD + F.lit(statistics["mean"])


def save_text(spark: SparkSession, path: str, content: Mapping) -> None:
    """Write ``content`` as one line of JSON; doubles come back exactly."""
    spark.createDataFrame([(json.dumps(content),)], "value string").coalesce(1).write.text(path)


def load_text(spark: SparkSession, path: str) -> dict:
    """What ``save_text`` has written."""
    return json.loads(spark.read.text(path).first()["value"])
