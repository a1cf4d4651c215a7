"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each delivery of new rows is
reduced to one row per text, compared with the index by a sort-merge anti-join
that doesn't shuffle the index, and what is left is appended. Texts are equal
when they are identical after every run of ASCII white space becomes one space;
a null text counts as empty.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.rows import GAP, attach, documents, keep_rows, row_keys
from tabwright.session import checkpoint_root, fresh_dir, saved


def text_digest(text: str = "text") -> Column:
    """SHA-256 (lowercase hex) of the text with its white space normalised."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), GAP, " "), 256)


class DigestIndex:
    """The digests in the table at ``path``, which is created when it doesn't exist."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:20]
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} (key_id BIGINT, key_text BIGINT, row BIGINT, digest STRING)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def admit(self, delivery: DataFrame) -> DataFrame:
        """Append the texts that the index lacks; return the rows that stand for them.

        ``delivery`` has the columns ``key_id, key_text, row, digest``. Of equal texts the
        row with the smallest ``key_id`` stays (null last, then the smallest ``key_text`` and ``row``).
        """
        order = F.struct(F.col("key_id").isNull(), "key_id", "key_text", "row")
        firsts = delivery.groupBy("digest").agg(F.min(order).alias("first"))
        new = firsts.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
        new = saved(new.select("first.key_id", "first.key_text", "first.row", "digest"), "new-digests")
        new.write.insertInto(self.name)
        return new


def digests(docs: DataFrame) -> DataFrame:
    """One small saved row for each document: its keys, a row number and its digest."""
    numbered = docs.select(*row_keys(), F.monotonically_increasing_id().alias("row"), text_digest().alias("digest"))
    return saved(numbered, "digests")


def drop_known_texts(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs``, one for each text that ``index`` lacks; the index then has them all."""
    return keep_rows(docs, index.admit(digests(docs)))


def drop_repeated_texts(docs: DataFrame) -> DataFrame:
    """One row for each different text of ``docs``."""
    return drop_known_texts(docs, DigestIndex(docs.sparkSession, fresh_dir(docs.sparkSession, "digest-index")))


def repeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays for its text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The documents arrive in two deliveries, lower ids first, as they would over
    time; the second is compared with the index that the first has left.
    """
    checkpoint_root(spark)
    rows = digests(documents(spark, folder, "doc_id", "text"))
    index = DigestIndex(spark, fresh_dir(spark, "digest-index"))
    ends = rows.agg(F.min("key_id"), F.max("key_id")).first()
    early = F.coalesce(F.col("key_id") <= ((ends[0] or 0) + (ends[1] or 0)) // 2, F.lit(False))
    index.admit(rows.where(early))
    index.admit(rows.where(~early))
    stays = index.table().select("digest", F.col("key_id").alias("keep_id"), F.col("row").alias("keep_row"))
    sizes = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = saved(sizes.join(stays, "digest"), "text-groups")
    return attach(rows, groups, "digest", "group_size").select(
        F.col("key_id").alias("doc_id"), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))
