"""Sharding along a Hilbert curve over several metadata columns.

Each column is cut into bins of near-equal row counts, the bins of a row give a
cell of a grid, and the cells are numbered along a Hilbert curve, on which
neighbours are adjacent cells. Rows sorted by that number and cut into runs
give files with narrow ranges in every one of the columns, so a reader that
filters on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.rows import documents, row_keys
from tabwright.operators.ordered import row_number_in_group
from tabwright.session import saved


def _ints(values: Sequence[int]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def curve_number(cells: DataFrame, cell: str, dimensions: int, bits: int, name: str = "curve") -> DataFrame:
    """Number grid cells (an array of ``dimensions`` integers below 2**bits) along the Hilbert curve.

    This is Skilling's method: undo the rotations from the highest bit down, Gray-encode, and interleave the bits.
    """
    pairs = lambda values: F.array(*[F.struct(F.lit(v).alias("v"), F.lit(i).alias("i")) for v in values for i in range(dimensions)])
    tops = [1 << b for b in range(bits - 1, 0, -1)]

    def turn(x: Column, step: Column) -> Column:
        low, first, own = step["v"] - 1, F.get(x, F.lit(0)), F.get(x, step["i"])
        is_set = own.bitwiseAND(step["v"]) != 0
        swap = F.when(is_set, 0).otherwise(first.bitwiseXOR(own).bitwiseAND(low))
        return F.transform(x, lambda v, j: F.when(j == 0, F.when(is_set, v.bitwiseXOR(low)).otherwise(v.bitwiseXOR(swap)))
                           .when(j == step["i"], v.bitwiseXOR(swap)).otherwise(v))

    xor = lambda a, b: a.bitwiseXOR(b)
    x = cells.withColumn("_x", F.aggregate(pairs(tops), F.col(cell), turn) if tops else F.col(cell))
    x = x.withColumn("_g", F.transform("_x", lambda v, j: F.aggregate(F.slice("_x", F.lit(1), j + 1), F.lit(0), xor)))
    last = F.element_at("_g", -1)
    flips = F.aggregate(_ints(tops), F.lit(0), lambda t, q: F.when(last.bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t)) if tops else F.lit(0)
    x = x.withColumn("_t", flips)
    bit = lambda s: F.when(F.get("_g", s["i"]).bitwiseXOR(F.col("_t")).bitwiseAND(s["v"]) != 0, 1).otherwise(0)
    number = F.aggregate(pairs([*tops, 1]), F.lit(0).cast("long"), lambda n, s: n * 2 + bit(s))
    return x.withColumn(name, number).drop("_x", "_g", "_t")


def _ordinates(rows: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Each column as a number in the same order; strings by the six bytes after what all values start with."""
    texts = [c for c in dimensions if dict(rows.dtypes)[c] == "string"]
    ends = rows.agg(F.lit(0), *[f(c) for c in texts for f in (F.min, F.max)]).first()[1:]
    shared = {c: len(commonprefix([(ends[2 * i] or "").encode(), (ends[2 * i + 1] or "").encode()])) for i, c in enumerate(texts)}

    def number(c: str) -> Column:
        if c not in shared:
            return F.col(c).cast("double")
        head = F.hex(F.substring(F.encode(F.col(c), "utf-8"), shared[c] + 1, 6))
        return F.conv(F.rpad(head, 12, "0"), 16, 10).cast("double")

    return [number(c).alias(f"_d{i}") for i, c in enumerate(dimensions)]


def assign_shards(rows: DataFrame, dimensions: Sequence[str], shards: int, tie: Sequence[str], bits: int = 5) -> DataFrame:
    """``rows`` with ``curve, shard`` and ``slot``: shard sizes differ by one row at most, slots count from 0.

    ``rows`` should be a saved table without texts; ``tie`` orders the rows of one cell. Null values are in the first bin.
    The grid has at most 2**(bits * dimensions) cells, so the table of their numbers is broadcast.
    """
    found = rows.select("*", *_ordinates(rows, dimensions))
    names = [f"_d{i}" for i in range(len(dimensions))]
    steps = [k / 2**bits for k in range(1, 2**bits)]
    cuts = found.agg(*[F.percentile_approx(n, steps, 10_000) for n in names]).first()
    above = lambda n, c: F.coalesce(F.size(F.filter(F.array(*[F.lit(float(v)) for v in c]), lambda v: v < F.col(n))), F.lit(0)) if c else F.lit(0)
    found = found.withColumn("_cell", F.array(*[F.when(F.col(n).isNull(), 0).otherwise(above(n, c)) for n, c in zip(names, cuts)])).drop(*names)
    cells = curve_number(found.select("_cell").distinct(), "_cell", len(dimensions), bits)
    placed = found.join(F.broadcast(cells), "_cell").drop("_cell")
    total = max(1, rows.count())
    ranked = row_number_in_group(placed, [], ["curve", *tie], "_at").withColumn("_at", F.col("_at") - 1)
    shard = F.floor(F.col("_at") * shards / F.lit(total)) if total * shards < 2**52 else F.expr(f"(_at * {shards}) div {total}")
    ranked = ranked.withColumn("shard", shard.cast("int"))
    begins = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("slot", F.col("_at") - begins).drop("_at")


def write_shards(docs: DataFrame, path: str, dimensions: Sequence[str], shards: int) -> DataFrame:
    """Write ``docs`` (with ``doc_id, text``) as Parquet under ``path``, a folder for each shard, sorted along the curve."""
    order = [F.col(c).alias(f"by_{i}") for i, c in enumerate(dimensions)]
    keys = saved(docs.select(*row_keys(), *order).distinct(), "shard-keys")
    placed = assign_shards(keys, [f"by_{i}" for i in range(len(dimensions))], shards, ["key_id", "key_text"])
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_keys())
    same = packed["key_id"].eqNullSafe(placed["key_id"]) & (packed["key_text"] == placed["key_text"])
    ordered = packed.join(placed, same).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("row.*", F.col("shard").alias("shard_number")).write.partitionBy("shard_number").parquet(path)
    return docs.sparkSession.read.parquet(path)


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document along a curve over source, language and size.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; the law ``rows`` says that
    shard sizes differ by one row at most, and ``grown_shard`` is null under it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(documents(spark, folder, "doc_id", "text", "source", "lang").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        "source", "lang"), "shard-rows")
    placed = assign_shards(rows, ["source", "lang", "size"], shards, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
