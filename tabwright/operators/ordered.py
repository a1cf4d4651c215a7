"""Order-dependent operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(group)`` puts a whole group in one task. Here the
rows are cut into ordered segments by a range partitioning on
``(group, order)``; each segment is handled by its own task and small
per-segment totals are combined afterwards. The segmented rows are saved in the
shared folder, so every later branch sees the same segments even after an
executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.session import saved

_SEG = "_tw_seg"


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def segment(df: DataFrame, by: Sequence[str], order: Sequence, segment_rows: int | None = None) -> DataFrame:
    """Add an ordered segment id ``_tw_seg`` within each group of ``by``.

    Segments of one group are contiguous, non-overlapping ranges of ``order``,
    numbered in increasing order. Spark sizes the segments by its shuffle
    settings unless ``segment_rows`` asks for about that many rows in each.
    """
    keys = [*_cols(by), *_cols(order)]
    if segment_rows:
        ranged = df.repartitionByRange(math.ceil(max(1, df.count()) / segment_rows), *keys)
    else:
        ranged = df.repartitionByRange(*keys)
    return saved(ranged.withColumn(_SEG, F.spark_partition_id()), "segments")


def _join_small(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = small.select(*[F.col(k).alias(f"_tw_k_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_tw_k_{k}"])
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"_tw_k_{k}" for k in keys])


def row_number_in_group(df: DataFrame, by: Sequence[str], order: Sequence, name: str = "rn",
                        segment_rows: int | None = None) -> DataFrame:
    """1-based row number within each group in ``order``; ``order`` should make rows unique."""
    seg = segment(df, by, order, segment_rows)
    w = Window.partitionBy(*by, _SEG).orderBy(*_cols(order))
    local = seg.withColumn("_tw_local", F.row_number().over(w))
    totals = seg.groupBy(*by, _SEG).agg(F.count(F.lit(1)).alias("_tw_cnt"))
    wo = Window.partitionBy(*by).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_tw_off", F.coalesce(F.sum("_tw_cnt").over(wo), F.lit(0))).drop("_tw_cnt")
    out = _join_small(local, offsets, [*by, _SEG])
    return out.withColumn(name, (F.col("_tw_local") + F.col("_tw_off")).cast("long")).drop("_tw_local", "_tw_off", _SEG)


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence, value: str, name: str = "running_total",
                segment_rows: int | None = None) -> DataFrame:
    """Cumulative sum of ``value`` within each group in ``order`` (rows up to and including this one)."""
    seg = segment(df, by, order, segment_rows)
    w = Window.partitionBy(*by, _SEG).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = seg.withColumn("_tw_local", F.sum(value).over(w))
    totals = seg.groupBy(*by, _SEG).agg(F.sum(value).alias("_tw_tot"))
    wo = Window.partitionBy(*by).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_tw_off", F.sum("_tw_tot").over(wo)).drop("_tw_tot")
    out = _join_small(local, offsets, [*by, _SEG])
    total = F.when(F.col("_tw_off").isNull(), F.col("_tw_local")).when(
        F.col("_tw_local").isNull(), F.col("_tw_off")).otherwise(F.col("_tw_local") + F.col("_tw_off"))
    return out.withColumn(name, total).drop("_tw_local", "_tw_off", _SEG)


def lag_in_group(df: DataFrame, by: Sequence[str], order: Sequence, value: str, name: str | None = None,
                 segment_rows: int | None = None) -> DataFrame:
    """The previous row's ``value`` within each group in ``order``; null on a group's first row."""
    name = name or f"prev_{value}"
    seg = segment(df, by, order, segment_rows)
    w = Window.partitionBy(*by, _SEG).orderBy(*_cols(order))
    local = seg.withColumn(name, F.lag(value).over(w)).withColumn("_tw_first", F.row_number().over(w) == 1)
    order_struct = F.struct(*_cols(order))
    last = seg.groupBy(*by, _SEG).agg(F.max_by(F.col(value), order_struct).alias("_tw_last"))
    wl = Window.partitionBy(*by).orderBy(_SEG)
    carried = last.withColumn("_tw_carry", F.lag("_tw_last").over(wl)).drop("_tw_last")
    out = _join_small(local, carried, [*by, _SEG])
    return out.withColumn(name, F.when(F.col("_tw_first"), F.col("_tw_carry")).otherwise(F.col(name))).drop(
        "_tw_first", "_tw_carry", _SEG)


def value_rank_table(df: DataFrame, value: str, by: Sequence[str] = (), ascending: bool = True,
                     segment_rows: int | None = None) -> DataFrame:
    """One row per distinct non-null (group, value): count and the average rank its ties share.

    Rows are counted per distinct value first, so a value repeated a third of
    all rows is one row here and ranking never holds a hot value in one task.
    """
    distinct = (df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("ties")))
    key = F.col(value).asc() if ascending else F.col(value).desc()
    seg = segment(distinct, by, [key], segment_rows)
    w = Window.partitionBy(*by, _SEG).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = seg.withColumn("_tw_before", F.coalesce(F.sum("ties").over(w), F.lit(0)))
    totals = seg.groupBy(*by, _SEG).agg(F.sum("ties").alias("_tw_tot"))
    wo = Window.partitionBy(*by).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_tw_off", F.coalesce(F.sum("_tw_tot").over(wo), F.lit(0))).drop("_tw_tot")
    out = _join_small(local, offsets, [*by, _SEG])
    before = F.col("_tw_before") + F.col("_tw_off")
    return out.select(*by, value, "ties", (before + (F.col("ties") + 1) / 2.0).alias("avg_rank"),
                      before.alias("rows_before"))


def average_rank(df: DataFrame, value: str, by: Sequence[str] = (), name: str | None = None,
                 ascending: bool = True, segment_rows: int | None = None) -> DataFrame:
    """Attach the rank of ``value`` within its group, ties sharing their mean position; null stays null."""
    name = name or f"{value}_rank"
    ranks = value_rank_table(df, value, by, ascending, segment_rows).select(*by, value, F.col("avg_rank").alias(name))
    return _join_small(df, ranks, [*by, value])
