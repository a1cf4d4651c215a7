"""Quality rules: word counts, repeated lines and repeated passages of whole texts.

Repeated passages come from a suffix array over a text's words. The longest
prefix that a suffix shares with a neighbour in that order is the longest
passage starting there that occurs again, so the shared prefixes give all
maximal repeated passages. The union of their spans and the longest of them
are limited: a text may repeat a tenth of its words in passages of ten words
or more, while short phrases may recur more often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.rows import documents

LEAST_WORDS = 10
WINDOW = 5
PASSAGE = 10
MOST_COVERED = 0.1
MOST_REPEATED = 50
BLOCK_WORDS = 500_000
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, covered double, longest_repeat long, kept boolean")


def shared_prefixes(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of words from there that occurs again in the same text.

    ``words`` are word numbers of texts laid end to end, ``text`` the ascending text number of each.
    Suffixes are sorted by prefix doubling; only those that still share a rank are sorted again.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(text, text, side="right")
    key = text * (int(words.max()) + 1) + words
    at, rank, levels, step = np.arange(n), np.zeros(n, np.int64), [], 1
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        new = np.append(True, key[1:] != key[:-1])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(at)))
        if levels:  # a group keeps its place among all suffixes; its parts follow each other
            old = rank[at]
            group = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
            place = old + np.arange(len(at)) - np.repeat(group, np.diff(np.append(group, len(at))))
        else:
            place = np.arange(n)
        rank[at] = np.repeat(place[starts], sizes)
        levels.append(rank.copy())
        at = at[np.repeat(sizes > 1, sizes)]
        after = at + step
        tail = np.where(after < ends[at], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + tail
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    near = levels[0][a] == levels[0][b]
    a, b = a[near], b[near]
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        x, y = a + length, b + length
        same = (np.maximum(x, y) < ends[a]) & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])
        length += same * (1 << k)
    longest = np.zeros(n, np.int64)
    longest[a] = length
    longest[b] = np.maximum(longest[b], length)
    return longest


def covered(longest: np.ndarray, least: int, span: int | None = None) -> np.ndarray:
    """Which words lie in a repeated passage of ``least`` words or more (in a window of ``span`` words of one)."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + (span or longest[starts]), 1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: list[str | None]) -> pd.DataFrame:
    """One row of ``FIELDS`` for each text; a null text has no words."""
    raws = [(t or "").encode("utf-8", "replace") for t in texts]
    words = [r.split() for r in raws]
    counts = np.array([len(w) for w in words], np.int64)
    numbers: dict[bytes, int] = {}
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in words for w in ws), np.int64, int(counts.sum()))
    text = np.repeat(np.arange(len(texts)), counts)
    longest = shared_prefixes(flat, text)
    per_text = lambda marked: np.bincount(text, weights=marked, minlength=len(texts)).astype(np.int64)
    repeated, passages = per_text(covered(longest, WINDOW, WINDOW)), per_text(covered(longest, PASSAGE))
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, text, longest)

    def again(raw: bytes) -> int:
        lines = [x for x in raw.split(b"\n") if x.strip()]
        return len(lines) - len(set(lines))

    out = pd.DataFrame({
        "n_words": counts,
        "word_chars": [len(t or "") - len(r) + len(r.translate(None, b" \t\n\r\x0b\x0c")) for t, r in zip(texts, raws)],
        "n_symbols": [len(r) - len(r.translate(None, b"#*$%&|<>")) for r in raws],
        "n_dup_lines": [again(r) for r in raws], "n_repeat_words": repeated})
    out["base_failed"] = (counts < LEAST_WORDS) | (100 * repeated > 20 * counts)
    out["covered"] = passages / np.maximum(counts, 1)
    out["longest_repeat"] = most
    out["kept"] = ~out["base_failed"] & (out["covered"] <= MOST_COVERED) & (most <= MOST_REPEATED)
    return out


def repetition(column: str) -> Column:
    """``measure`` for a column of texts, in blocks of about ``BLOCK_WORDS`` words."""

    @F.pandas_udf(FIELDS)
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            sizes = batch.str.len().fillna(0).cumsum() // (6 * BLOCK_WORDS)
            yield pd.concat([measure(part.tolist()) for _, part in batch.groupby(sizes.to_numpy())] or [measure([])], ignore_index=True)

    return measured(column)


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the rules."""
    return docs.where(repetition("text")["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for every document."""
    found = documents(spark, folder, "doc_id", "text").select("doc_id", repetition("text").alias("m"))
    return found.select("doc_id", "m.*")
