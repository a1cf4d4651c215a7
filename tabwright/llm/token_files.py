"""Token ids as flat binary files that training jobs map into memory.

A shard holds a range of document ids in three files: ``.bin`` with the token
ids one after the other as unsigned little-endian integers (16 bits if the
vocabulary allows, else 32), ``.off`` with 64-bit token offsets of its
documents, one more than there are documents, and ``.key`` with their 64-bit
document ids. A manifest lists the shards; the number of tokens before a shard
is the running total of the shards before it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.rows import documents
from tabwright.llm.tokens import shared_encoder, shipped_tokenizer, tokenizer_file
from tabwright.session import fresh_dir, saved

DOCS_PER_SHARD = 10_000
NO_KEY = -(2**63)


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _mapped(files: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array; a local one is mapped into memory, not read."""
    local = isinstance(files, fs.LocalFileSystem)
    if not files.get_file_info(path).size:
        return np.empty(0, dtype)
    with pa.memory_map(path) if local else files.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                      docs_per_shard: int = DOCS_PER_SHARD) -> DataFrame:
    """Write ``docs`` (``doc_id, text``) under ``folder`` in ascending ``doc_id`` (null first); return the manifest.

    The manifest has ``shard, stem, dtype, docs, tokens, base``. Texts are encoded where they are read, and only
    their ids are shuffled. A repeated task writes files of a new name, and the manifest names the finished ones.
    """
    shipped = shipped_tokenizer(docs.sparkSession, tokenizer_path)
    files, root = _open_folder(folder)
    files.create_dir(root, recursive=True)
    shards = max(1, -(-docs.count() // docs_per_shard))
    steps = [k / shards for k in range(1, shards)]
    cuts = np.array(docs.agg(F.percentile_approx("doc_id", steps, max(10_000, 10 * shards))).first()[0] or [] if steps else [], "int64")
    dtype = "<u2" if max(shared_encoder(shipped.value).tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else "<u4"

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(shipped.value)
        for batch in batches:
            keys = batch["doc_id"].astype("Int64").fillna(NO_KEY).astype("int64").to_numpy()
            for at in range(0, len(batch), 500):
                ids = [np.append(i, end_id).astype(dtype).tobytes() for i in encoder.encode_all(batch["text"].iloc[at:at + 500])]
                part = keys[at:at + 500]
                yield pd.DataFrame({"shard": np.searchsorted(cuts, part).astype("int32"), "key": part, "ids": ids})

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, count, total = None, 0, 0
        with ExitStack() as stack:
            for batch in batches:
                if batch.empty:
                    continue
                if shard is None:
                    shard = int(batch["shard"].iloc[0])
                    stem = f"tokens-{shard:06d}-{uuid.uuid4().hex[:12]}"
                    tokens, offsets, keys = (stack.enter_context(files.open_output_stream(f"{root}/{stem}.{end}")) for end in ("bin", "off", "key"))
                    offsets.write(np.zeros(1, "<i8").tobytes())
                ends = total + np.cumsum([len(i) // np.dtype(dtype).itemsize for i in batch["ids"]])
                for ids in batch["ids"]:
                    tokens.write(ids)
                offsets.write(ends.astype("<i8").tobytes())
                keys.write(batch["key"].to_numpy("<i8").tobytes())
                count, total = count + len(batch), int(ends[-1])
        if shard is not None:
            yield pd.DataFrame([(shard, stem, dtype, count, total)], columns=["shard", "stem", "dtype", "docs", "tokens"])

    ids = docs.select("doc_id", "text").mapInPandas(encoded, "shard int, key long, ids binary")
    sorted_ids = ids.repartitionById(shards, F.col("shard")).sortWithinPartitions("key")
    manifest = saved(sorted_ids.mapInPandas(written, "shard int, stem string, dtype string, docs long, tokens long"), "token-manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents in the files, a task for each shard: ``doc_id, start, ids`` (little-endian 32-bit integers)."""
    files, root = _open_folder(folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.itertuples():
                tokens, offsets, keys = (_mapped(files, f"{root}/{m.stem}.{end}", t) for end, t in (("bin", m.dtype), ("off", "<i8"), ("key", "<i8")))
                for at in range(0, len(keys), 500):
                    ends = offsets[at:at + 501]
                    doc_ids = pd.Series(keys[at:at + 500]).astype("Int64")
                    yield pd.DataFrame({"doc_id": doc_ids.mask(doc_ids == NO_KEY), "start": m.base + ends[:-1],
                                        "ids": [tokens[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])]})

    shards = max(1, manifest.count())
    rows = manifest.repartitionById(shards, F.col("shard"))
    return rows.mapInPandas(read, "doc_id long, start long, ids binary")


def token_file_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return ``doc_id, start, n_tokens, ids_crc32``."""
    target = fresh_dir(spark, "token-files")
    manifest = write_token_files(documents(spark, folder, "doc_id", "text"), target, tokenizer_path or tokenizer_file())
    docs = read_token_files(manifest, target)
    return docs.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
