"""Groups of overlapping documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm import jaccard


def plain_set(text, width=5) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows, percent=80) -> list[tuple]:
    sets = [plain_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted(((doc_id, len(s), least.get(top(i))) for i, ((doc_id, _), s) in enumerate(zip(rows, sets))), key=str)


def made_up_rows(seed: int) -> list[tuple]:
    """Texts of 1 to 400 words, each with copies that lose, gain or change some words, down to just too few in common."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["The", "of", "and", "ünd", "x", "is"]) + str(rng.randrange(40))
    notice = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "a", "A ", "a b c d", "a b c d e", "a b c d e f", "same text here " * 50]
    for length in [4, 5, 6, 7, 8, 9, 10, 12, 15, 20, 30, 40, 60, 90, 140, 200, 400] * 2:
        words = [word() for _ in range(length)]
        for edits in range(0, 2 + length // 25):
            copy = list(words)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = [word()] * rng.randint(0, 1)
                copy = copy or [word()]
            texts.append(" ".join(copy) + rng.choice(["", "", " ", " " + word(), " " + notice]))
            words = copy if rng.random() < 0.5 else words
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups(spark, seed):
    rows = made_up_rows(seed) + [(None, "a b c d"), (None, "nothing else like this one here"), (5, "a b c d")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, size string, row string").repartition(3)
    found = sorted(((r.key_id, r.size, r.component_id) for r in jaccard.overlap_groups(docs).collect()), key=str)
    want = plain_groups(rows)
    assert found == want and 20 < len({c for *_, c in want}) < len(rows) - 20


def test_no_rows(spark):
    assert jaccard.overlap_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_meet_in_units_that_neither_can_spare(percent):
    """Whichever units the larger set spares, one that is left leads to the smaller set."""
    rng = np.random.default_rng(percent)
    edges = jaccard.size_bands(percent)
    for _ in range(1500):
        size = int(2 ** rng.uniform(2, 9))
        union = rng.integers(0, 2**63, size, np.uint64) * np.uint64(2)
        drop = int(rng.integers(0, size - -(-percent * size // 100) + 1))
        only = rng.permutation(size)[:drop]
        cut = rng.integers(0, drop + 1)
        a, b = sorted((np.sort(np.delete(union, only[:cut])), np.sort(np.delete(union, only[cut:]))), key=len)
        band = int(np.searchsorted(edges, len(a), "right")) - 1
        assert int(np.searchsorted(edges, len(b), "right")) - 1 - band in (0, 1)
        index = set(jaccard.segment_keys(a, band, percent)[0].tolist())
        keys, units, _, spare = jaccard.segment_keys(b, band, percent)
        hits = {int(u) for k, u in zip(keys.tolist(), units) if k in index}
        # The worst that sparing can do: drop the units that hit, a whole content only after its parts.
        lost = sum(2 if u % 2 == 0 and (units == u + 1).any() else 1 for u in hits if u % 2 == 0 or u - 1 not in hits)
        assert lost > spare


def test_long_lists_are_met_in_lots(spark):
    """The sets that ask in a long list are dealt to many tasks, and each pair of the list is still found, once."""
    count = 20 * jaccard.LOT
    lists = spark.range(count).select(
        F.lit(1).alias("key"), F.col("id").alias("node"), (20 + F.col("id") % 2).alias("size"), F.lit(True).alias("own"), F.lit(True).alias("exact"),
        F.lit(True).alias("asks"), F.lit(4).alias("units"), F.lit(1).alias("worth"), F.col("id").alias("root"), F.lit(count).alias("asking"))
    asking, others = jaccard.in_lots(lists)
    lots = [r["count"] for r in asking.groupBy("key", "lot").count().collect()]
    assert sum(lots) == count and len(lots) == 20 and max(lots) <= 3 * jaccard.LOT
    pairs = jaccard.candidates(asking, others, 80, ("key", "lot"), once=True)
    assert pairs.count() == pairs.select(F.least("node", "other"), F.greatest("node", "other")).distinct().count() == count * (count - 1) // 2
    assert pairs.where("node % 2 < other % 2").count() == 0
