"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabwright.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(texts, factor: int = 10) -> dict:
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t) for w in [lower(w)])
    n = {w: k for w, k in counts.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= factor * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    parts = ["th", "ation", "ing", "e", "a", "é", "ß", "zz", "on", "É"]
    words = ["".join(rng.choices(parts, k=rng.randint(3, 5))) for _ in range(60)]
    texts = [None, "", "12 + 3", "Short words ONLY here", "aaaaaaa aaaaaaaa " * 2]
    for word in words:
        for count in (400, 30, 2, 2):
            texts.append(" ".join([word] * count).upper() if count == 30 and word.isascii() else "-".join([word] * count))
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("aéq") + word[at:], word[:at] + "x" + word[at + 1:]])
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_variants(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    rows = spelling.spelling_variants(docs).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    want = plain_variants(texts)
    assert found == want and len(rows) == len(want)
    assert any(root != form for form, root, *_ in want.values() if form)


@pytest.mark.parametrize("longest, grams", [(1, ""), (2, "a b"), (3, "a b ab ba aa"), (4, "a b ab aba bab ba")])
def test_every_near_pair_shares_a_list(longest, grams):
    rng = random.Random(longest)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(400)}
    known = frozenset(grams.split())

    def keys(word):
        longer, shorter = spelling.unaffected(word, known, longest)
        return ({(len(word), word[:a], word[b:]) for a, b in longer}, {(len(word) + 1, word[:a], word[b:]) for a, b in shorter})

    lists = {w: keys(w) for w in words}
    for a in words:
        for b in words:
            if one_apart(a, b) and len(a) >= len(b):
                assert lists[a][0] & (lists[b][0] if len(a) == len(b) else lists[b][1]), (a, b)


def test_no_words(spark):
    for rows in ([], [(None,), ("",), ("1 2",), ("once only words",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0


def test_words_of_several_columns_are_found_while_counting(spark, capsys):
    docs = spark.createDataFrame([("a", "x y"), (None, "x"), ("b", None)], "prefix string, text string")
    counts = spelling.word_counts(docs, ["prefix", "text"], lambda prefix, text: [f"{prefix or ''}{w}" for w in (text or "").split()])
    counts.explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "EvalPython" not in plan
    assert {r.word: r.n for r in counts.collect()} == {"ax": 1, "ay": 1, "x": 1}
