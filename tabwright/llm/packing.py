"""Packing documents into training sequences of near-equal attention cost.

A piece of n tokens costs n + n**2 / ``even`` (a linear part for the layers and
a quadratic one for attention within the piece). Pieces go in descending
length to the cheapest sequence that still has room for them; when none has,
a piece is cut to fill the room that is left. So every sequence of a block
but the equivalent of one is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.rows import documents
from tabwright.llm.tokens import shared_encoder, shipped_tokenizer, tokenizer_file

BLOCK_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def assign(lengths: list[int], room: int, even: int = 4096) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece of documents with these token counts."""
    pieces, rest, used = [], [], 0
    for doc, n in enumerate(lengths):
        whole = n // room
        pieces += [(doc, i * room, room, used + i, 0) for i in range(whole)]
        used += whole
        if n % room:
            rest.append((n % room, doc, whole * room))
    bins = -(-sum(n for n, _, _ in rest) // room)
    cost, left = np.zeros(bins), np.full(bins, room)
    for n, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while n:
            fits = np.flatnonzero(left >= n)
            to = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(left))
            part = min(n, int(left[to]))
            pieces.append((doc, start, part, used + to, room - int(left[to])))
            cost[to] += part + part * part / even
            left[to] -= part
            n, start = n - part, start + part
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, room: int = 2048, end_id: int = 1, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of ``docs`` (``doc_id, text``) in sequences of ``room`` tokens, with their ids as little-endian 32-bit integers.

    Each document ends with ``end_id``; a null text is empty. Each task packs its documents in blocks of about
    ``block_tokens`` tokens, so nothing is shuffled and memory is bounded by a block and the longest document.
    """
    shipped = shipped_tokenizer(docs.sparkSession, tokenizer_path)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sequences = shared_encoder(shipped.value), TaskContext.get().partitionId() << 33
        keys, ids, held = [], [], 0

        def block() -> pd.DataFrame:
            nonlocal keys, ids, held, sequences
            found = assign([len(i) for i in ids], room)
            out = pd.DataFrame(
                [(keys[d], start, n, ids[d][start:start + n].tobytes(), len(ids[d]), sequences + s, at) for d, start, n, s, at in found],
                columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            sequences += 1 + max((s for _, _, _, s, _ in found), default=-1)
            keys, ids, held = [], [], 0
            return out

        for batch in batches:
            for key, found in zip(batch["doc_id"].astype("Int64"), encoder.encode_all(batch["text"])):
                keys.append(key)
                ids.append(np.append(found, np.array([end_id], "<u4")))
                held += len(ids[-1])
                if held >= block_tokens:
                    yield block()
        if keys:
            yield block()

    return docs.select("doc_id", "text").mapInPandas(packed, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    pieces = pack(documents(spark, folder, "doc_id", "text"), tokenizer_path or tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
