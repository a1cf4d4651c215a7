"""From raw documents to packed training sequences, one written table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.digest_index import drop_repeated_texts
from tabwright.llm.mixing import mix_sources
from tabwright.llm.packing import pack
from tabwright.llm.repetition import drop_repetitive
from tabwright.llm.simhash import drop_near_copies
from tabwright.llm.tokens import tokenizer_file
from tabwright.session import saved


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without junk or repetitive text."""
    return drop_repetitive(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return drop_repeated_texts(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, with their token ids."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
