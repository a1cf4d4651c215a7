"""Preparation of language-model training data: filtering, deduplication, mixing, packing and sharding of text.

Every operator takes and returns DataFrames and works on whole tables and whole texts. The functions
that take ``(spark, folder)`` run an operator over ``<folder>/documents.parquet``.
"""
