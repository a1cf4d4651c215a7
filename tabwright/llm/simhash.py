"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into so few segments that two linked fingerprints differ
by at most one bit in one of them. Each fingerprint is indexed under every
segment with one bit left out, an equality join on those variants finds all
candidates, and the whole fingerprints are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.components import connected_components
from tabwright.llm.rows import attach, documents, keep_rows, row_keys
from tabwright.session import saved

WIDTH = 4
DISTANCE = 4
SEED = 42


def fingerprint(text: str | None, width: int = WIDTH) -> int:
    """64-bit SimHash of the word shingles of ``text``, as a signed integer; 0 without words.

    Words lie between ASCII white space, A-Z in lower case. Fewer than ``width`` words make one shingle.
    """
    raw = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not raw:
        return 0
    gaps = np.flatnonzero(np.frombuffer(raw, np.uint8) == 32)
    ends = np.append(gaps[width - 1:], len(raw)).tolist()
    starts = np.append(0, gaps[:len(ends) - 1] + 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """One small saved row for each document: ``key_id, key_text, fp``."""

    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, width) for t in batch], dtype="int64")

    return saved(docs.select(*row_keys(), hashed("text").alias("fp")), "fingerprints")


def close_pairs(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints ``fp`` that differ in 1 to ``distance`` bits, each pair once.

    With ``distance // 2 + 1`` segments, two bits of difference in each would be too many, so one segment
    differs by one bit at most. A pair is emitted only under the first variant that it shares.
    The variants are many times larger than ``nodes``, which Spark's estimate leaves out, so a shuffled join is asked for.
    """
    count = distance // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    signed = lambda v: F.lit(v - 2**64 if v >= 2**63 else v)
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    variants = F.array(*[
        F.struct(F.lit(bit).alias("bit"), F.col("fp").bitwiseAND(signed(mask & ~(1 << bit))).alias("rest"))
        for mask, lo, hi in zip(masks, edges, edges[1:]) for bit in range(lo, hi)])
    index = nodes.select("fp", F.explode(variants).alias("v")).select("fp", "v.bit", "v.rest")
    left, right = index.withColumnRenamed("fp", "a"), index.withColumnRenamed("fp", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = [F.bit_count(differ.bitwiseAND(signed(m))) for m in masks]
    first = F.lit(False)
    for i in reversed(range(count)):
        own = (F.col("bit") >= edges[i]) & (F.col("bit") < edges[i + 1])
        here = own & ((within[i] == 1) | (F.col("bit") == edges[i]))
        first = F.when(within[i] <= 1, here).otherwise(first)
    pairs = left.join(right.hint("merge"), ["bit", "rest"]).where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= distance) & first)
    return pairs.select("a", "b")


def near_copy_groups(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``key_id, key_text, fp, root, component_id`` for every row.

    ``root`` names the component by a fingerprint, ``component_id`` by its smallest ``key_id`` (null if it has none).
    """
    nodes = saved(prints.groupBy("fp").agg(F.min("key_id").alias("least"), F.count(F.lit(1)).alias("rows")), "distinct-fingerprints")
    roots = saved(connected_components(close_pairs(nodes.select("fp"), distance)), "fingerprint-roots")
    rooted = nodes.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "least", "rows", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = saved(rooted.join(least, "root").select("fp", "rows", "root", "component_id"), "fingerprint-groups")
    return attach(prints, groups, "fp", "rows").drop("rows")


def drop_near_copies(docs: DataFrame, width: int = WIDTH, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the smallest ``doc_id`` stays.

    Rows without a ``doc_id`` stay only if their group has none with one; ties go to the smaller text hash.
    """
    groups = near_copy_groups(fingerprints(docs, width), distance)
    stays = groups.groupBy("root").agg(F.min(F.struct(F.col("key_id").isNull(), "key_id", "key_text")).alias("first"))
    return keep_rows(docs, stays.select("first.key_id", "first.key_text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and group: ``doc_id, fingerprint, component_id``."""
    groups = near_copy_groups(fingerprints(documents(spark, folder, "doc_id", "text")))
    return groups.select(F.col("key_id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
