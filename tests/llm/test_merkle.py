"""The manifest against a plain one that sorts and hashes everything in one place."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tabwright.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place string, tree string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node left and each first node's siblings before and after it, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            first = i - i % 8
            way.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        at = [i // 8 for i in at]
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def plain_manifest(rows) -> dict:
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        mine = sorted((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in rows if r[2] == lang)
        trees[lang] = [(m[1] if m[0] else None, m[2]) for m in mine], *plain_tree([m[2] for m in mine])
    root, tops = plain_tree([trees[lang][1] for lang in langs])
    return {(lang, i, leaf): (trees[lang][1], root, "".join(a + b for a, b in way + top))
            for lang, top in zip(langs, tops) for (i, leaf), way in zip(trees[lang][0], trees[lang][2])}


def made_up_rows(seed: int, counts: dict) -> list[tuple]:
    rng = random.Random(seed)
    ids = rng.sample(range(-500, 60_000), sum(counts.values()))
    rows = []
    for lang, n in counts.items():
        for _ in range(n):
            text = rng.choice([None, "", "Ähnlich " + str(rng.random()), "A:b"])
            rows.append((ids.pop(), rng.choice(["s", None]), lang, rng.choice([None, 5]), text, "x", "y"))
    return rows


def check(spark, rows, parts: int = 4):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    want = plain_manifest(rows)
    found = merkle.proofs(docs).collect()
    assert len(found) == len(rows)
    lang_of = {(r[0], plain_leaf(r)): r[2] for r in rows}
    for r in found:
        assert (r.subroot, r.root, r.proof) == want[lang_of[r.doc_id, r.leaf], r.doc_id, r.leaf]
        assert r.verified and r.folded_root == r.root


def test_trees_of_every_height(spark):
    check(spark, made_up_rows(1, {None: 1, "de": 8, "en": 9, "Ü": 64, "zz": 4097, "fr": 513}))


def test_more_languages_than_one_run(spark):
    check(spark, made_up_rows(2, {f"l{i}": 1 + i % 3 for i in range(11)}))


def test_one_row(spark):
    check(spark, [(7, None, None, None, None, None, None)])


def test_rows_that_share_an_id_or_have_none(spark):
    rows = made_up_rows(3, {"en": 30})
    odd = [(i, "s", "en", 1, t, "x", "y") for i in (None, 5, 6) for t in ("a", "b", "c")]
    rows = [r for r in rows if r[0] not in (5, 6)] + odd
    check(spark, rows)
    twice = merkle.proofs(spark.createDataFrame(odd + odd, SCHEMA)).collect()
    assert len(twice) == 18 and len({r.root for r in twice}) == 1 and all(r.verified for r in twice)


def test_changed_copies_are_found(spark):
    rows = made_up_rows(4, {"en": 100, "de": 20})
    docs = spark.createDataFrame(rows, SCHEMA)
    copy = merkle.leaf_digest(text=F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit(" "))).otherwise(F.col("text")))
    changed = {r[0] for r in rows if r[0] % 2 == 0 and r[4] is not None}
    assert {r.doc_id for r in merkle.proofs(docs, copy).collect() if not r.verified} == changed


def test_no_rows(spark):
    assert merkle.proofs(spark.createDataFrame([], SCHEMA)).count() == 0
