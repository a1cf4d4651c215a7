"""Text tables whose columns are set apart by white space, without a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "NA"


def read_columns(spark: SparkSession, path: str, schema: T.StructType, numbered: bool = False) -> DataFrame:
    """The lines of a text table with the names and types of ``schema``.

    ``numbered`` tables start each line with a row number, which is left out. ``NA`` and what a line lacks at its end
    are null; anything else that doesn't fit its column's type is an error. Empty lines are no rows.
    """
    parts = F.split(F.trim(F.regexp_replace("value", r"\s+", " ")), " ")
    lines = spark.read.text(path).where(F.col("value").rlike(r"\S")).select(parts.alias("p"))
    values = [F.get("p", F.lit(i + numbered)) for i in range(len(schema))]
    return lines.select(*[F.nullif(v, F.lit(MISSING)).cast(f.dataType).alias(f.name) for v, f in zip(values, schema)])


def write_columns(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as lines of values with a space between them, null as ``NA``."""
    rows.select(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in rows.columns])).write.text(path)
