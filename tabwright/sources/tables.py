"""Loading the Parquet tables a job reads.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Floating
NaN is turned into SQL null on load: the analyses treat NaN as missing, while
Spark's aggregates would let it poison means and win maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float and double column; other columns pass through."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def load_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, optionally projecting ``columns`` first.

    Projecting before the NaN guard keeps the Parquet scan pruned to the
    listed columns.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return nan_to_null(df)
