"""Spelling variants: words that differ by one character, grouped under their most frequent form.

A dictionary of frequent grams cuts every word into grams of one to three characters, once from its start and once
from its end: a gram grows while it is frequent. Where a gram ends depends on its own characters alone, so one edit
affects only the grams around it; all before it (cut from the start) and after it (cut from the end) are those of the
other word too. Instead of merging long lists of words for single grams, each word is listed once for every set of
grams that an edit somewhere in it would leave unaffected. Words that meet in a list are then compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.session import saved

RUN = re.compile("[a-zÀ-ÿ]+")
LONGEST = 3
FREQUENT = 50
LEAST_LENGTH = 7
LEAST_COUNT = 2
FACTOR = 10


def letter_runs(text: str | None) -> list[str]:
    """The runs of Latin letters in ``text``, A-Z in lower case."""
    return RUN.findall(text.encode("utf-8", "replace").lower().decode()) if text else []


def word_counts(docs: DataFrame, columns: Sequence[str] = ("text",), find: Callable[..., list[str]] = letter_runs) -> DataFrame:
    """``word, n``: every word that ``find`` returns for the values of ``columns``, and how often it occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for values in zip(*(batch[c] for c in columns)):
                found.update(find(*values))
            if found:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return docs.select(*columns).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, longest: int = LONGEST, share: int = FREQUENT) -> frozenset[str]:
    """Grams shorter than ``longest`` that make up at least one in ``share`` of all grams of one character.

    There can be at most ``share`` of each length, however many words there are.
    """
    size = F.char_length("word")
    total = words.agg(F.sum(size)).first()[0] or 0
    grams = [F.when(size >= q, F.transform(F.sequence(F.lit(1), size - q + 1), lambda i, q=q: F.substring("word", i, F.lit(q))))
             for q in range(1, longest)]
    counts = words.select(F.explode(F.concat(*[F.coalesce(g, F.array().cast("array<string>")) for g in grams])).alias("gram")).groupBy("gram").count()
    return frozenset(r["gram"] for r in counts.where(F.col("count") * share >= total).collect())


def gram_ends(word: str, grams: frozenset[str], longest: int = LONGEST) -> list[int]:
    """Where each gram of ``word`` ends, after a leading 0; a last gram that the word's end cuts off is left out."""
    ends, start = [0], 0
    while True:
        end = start + 1
        while end <= len(word) and end - start < longest and word[start:end] in grams:
            end += 1
        if end > len(word):
            return ends
        ends.append(end)
        start = end


def unaffected(word: str, grams: frozenset[str], longest: int = LONGEST) -> tuple[set[tuple[int, int]], set[tuple[int, int]]]:
    """Up to where and from where ``word`` keeps its grams, for a change or loss of any character and for any insertion."""
    size = len(word)
    left, right = [0] * (size + 1), [size] * (size + 1)
    for end in gram_ends(word, grams, longest)[1:]:
        left[end] = end
    for end in gram_ends(word[::-1], grams, longest)[1:]:
        right[size - end] = size - end
    for i in range(size):
        left[i + 1] = left[i + 1] or left[i]
        right[size - i - 1] = min(right[size - i - 1], right[size - i])
    return set(zip(left, right[1:])), set(zip(left, right))


def gram_lists(words: DataFrame, grams: frozenset[str], longest: int = LONGEST) -> DataFrame:
    """``words`` (``word, n``) in every list they belong to: ``list, longer, word, n``.

    A list's key holds the unaffected grams and the length of the longer word. ``longer`` tells whether the word has
    that length itself or would get it by an insertion.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                for longer, spans in zip((True, False), unaffected(word, grams, longest)):
                    size = len(word) + (not longer)
                    rows += [(xxhash.xxh3_64_intdigest(f"{size} {word[:a]} {word[b:]}") - 2**63, longer, word, n) for a, b in spans]
            if rows:
                yield pd.DataFrame(rows, columns=["list", "longer", "word", "n"])

    return words.mapInPandas(spread, "list long, longer boolean, word string, n long")


def near_words(words: DataFrame, longest: int = LONGEST, share: int = FREQUENT) -> DataFrame:
    """``word, n, near, near_n``: every word with each other one that takes one inserted, deleted or replaced character."""
    lists = gram_lists(words, frequent_grams(words, longest, share), longest)
    other = lists.select("list", F.col("longer").alias("same"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # A word is in many lists, which Spark's estimate leaves out: without the hint it might broadcast them all.
    met = lists.where("longer").join(other.hint("merge"), "list").where(~F.col("same") | (F.col("word") < F.col("near")))
    pairs = saved(met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame, factor: int = FACTOR) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``), following forms to the last one.

    Every form occurs ``factor`` times as often as its word, which bounds the length of a chain of 64-bit counts.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(63 / math.log2(factor) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, factor: int = FACTOR,
                      columns: Sequence[str] = ("text",), find: Callable[..., list[str]] = letter_runs) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least that length and number of occurrences.

    ``n_near`` counts the near words. ``form`` is the most frequent of them (the first in code-point order if
    several are) if it occurs at least ``factor`` times as often as the word, else null; ``root`` is the last form
    that following forms leads to, or the word itself. Null and empty texts have no words.
    Words are the runs of Latin letters in ``text``, unless ``find`` returns others for the values of ``columns``. It runs
    where words are counted, which takes less memory than a Python function that prepares the texts before.
    """
    words = saved(word_counts(docs, columns, find).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    best = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    often = -F.col("best.n") >= factor * F.col("n")
    found = saved(best.select("word", "n_near", F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.n")).alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null"), factor)
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
