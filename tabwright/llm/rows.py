"""Shared steps of the text operators: loading documents, telling rows apart, looking up groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``<folder>/documents.parquet``, only ``columns`` if any are named."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs


def row_keys(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Columns that tell rows apart without their texts: rows equal in both are copies of one row."""
    return [F.col(doc_id).alias("key_id"), F.xxhash64(F.col(text)).alias("key_text")]


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_keys`` are in ``keys``, each key once, with the columns of ``docs``.

    The documents are packed into one struct, so their own column names can't clash with the keys.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_keys())
    wanted = keys.select(F.col("key_id").alias("want_id"), F.col("key_text").alias("want_text"))
    match = F.col("key_id").eqNullSafe(F.col("want_id")) & (F.col("key_text") == F.col("want_text"))
    kept = rows.join(wanted, match, "left_semi")
    return kept.dropDuplicates(["key_id", "key_text"]).select("row.*")


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Each row with the columns of its group; both tables should be saved ones, as they are read more than once.

    A group that holds over a thousandth of all rows would overload one task of
    a shuffled join. There can be at most a thousand such groups, so they are
    broadcast; all others are joined by a shuffle.
    """
    large = F.col(size) * 1000 > rows.count()
    hot = F.broadcast(groups.where(large))
    cold = rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(hot, key).unionByName(cold)
