"""Operators over a documents table, each against a plain version over small made-up rows.

The rows hold nulls, empty texts, copies, near copies, repeated ids, a long text, and extra columns whose
names clash with the operators' own.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from tabwright.llm import digest_index, hilbert, language, licenses, mixing, pii, repetition, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = {"en": "the of and to in that was for with his they this have from".split(),
         "de": "der die und das nicht ist mit sich auf für über größe".split()}


def made_up_rows() -> pd.DataFrame:
    rng = random.Random(5)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "ly", "en", "a", "ot"]) for _ in range(n))
    rows = [(None, "en"), ("", "en"), (" \n\t ", None), ("one", "en"), ("...!?", "de"), ("3 4 5", None)]
    rows += [(text(lang, rng.randint(5, 300)), lang) for lang in ["en", "de", "en"] * 12]
    long = text("en", 300)
    rows += [(long + f" tail{i}", "en") for i in range(5)] + [(long.replace(" ", "  "), "en"), (long.upper(), "en"), (long, "en"), (long, "en")]
    passage = text("en", 60)
    rows += [(text("en", 500) + " " + passage + " " + text("en", 400) + " " + passage, "en"), ("line one\n" * 30, "en"), (text("de", 20_000), "de")]
    # Invented addresses and numbers.
    rows += [("write to ann.lee@mail.example.org or +1 (202) 555-0143, card 4111 1111 1111 1111", "en"),
             ("call (202) 555-0143 today from 10.20.30.40 or 10.20.30.999 by 2024-01-05 08:10", "en"),
             (text("en", 40) + "\nReleased under the MIT License.\n" + text("en", 30), "en"),
             (text("de", 90) + " this program is free software you can redistribute it and or modify it under the terms of the GNU General "
              "Public License as published by the Free Software people " + text("de", 10), "de")]
    sources = [None, "a", "a", "a", "b", "ü", "a", "c"]
    table = pd.DataFrame(rows, columns=["text", "lang"])
    table["doc_id"] = range(100, 100 + len(table))
    table["source"] = [sources[i % 8] for i in range(len(table))]
    for extra in ("row", "size", "key_id", "fp", "shard", "digest"):
        table[extra] = "extra"
    return table


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    return made_up_rows()


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("docs"))
    schema = ", ".join(f"{c} {'long' if c == 'doc_id' else 'string'}" for c in table.columns)
    rows = table.astype(object).where(table.notna(), None).values.tolist()
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{path}/none/documents.parquet")
    return path


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def words(text) -> list[str]:
    return WORD.findall(text or "")


def plain_fingerprint(text) -> int:
    w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in prints}


def check_near_copies(table, found):
    prints = {i: plain_fingerprint(t) for i, t in zip(table.doc_id, table.text)}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints, 4)


def check_repeats(table, found):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in zip(table.doc_id, table.text)}
    least, sizes = {}, Counter(norm.values())
    for i, t in norm.items():
        least[t] = min(i, least.get(t, i))
    for i, t in norm.items():
        assert tuple(found[i]) == (i, least[t], sizes[t], least[t] == i, hashlib.sha256(t.encode()).hexdigest())


def check_mix(table, found):
    size = {i: len(words(t)) for i, t in zip(table.doc_id, table.text)}
    source = dict(zip(table.doc_id, table.source.where(table.source.notna(), None)))
    names = sorted(set(source.values()), key=lambda s: (s is None, s or ""))
    total = {s: sum(size[i] for i in size if source[i] == s) for s in names}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, budget, open_ = {}, 1.5 * sum(total.values()), set(names)
    while open_:
        share = {s: budget * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * total[s]}
        if not full:
            target |= share
            break
        for s in full:
            target[s] = 2.0 * total[s]
            budget -= target[s]
        open_ -= full
    for s in names:
        of = [i for i in size if source[i] == s]
        taken = sum(found[i].taken for i in of)
        assert abs(taken - target[s]) <= max(size[i] for i in of) / 2 + 1e-6
        epochs = target[s] // total[s] if total[s] else 0
        for i in of:
            assert found[i].size == size[i] and found[i].source_size == total[s] and found[i].target == pytest.approx(target[s])
            assert epochs * size[i] <= found[i].taken <= 2 * size[i]


def check_shards(table, found, shards=8):
    counts = Counter(r.shard for r in found.values())
    assert set(counts) <= set(range(shards)) and max(counts.values()) - min(counts.get(s, 0) for s in range(shards)) <= 1
    assert sorted((r.shard, r.slot) for r in found.values()) == sorted((s, k) for s, n in counts.items() for k in range(n))
    for i, t in zip(table.doc_id, table.text):
        raw = (t or "").encode()
        assert (found[i].size, found[i].text_crc32, found[i].law, found[i].grown_shard) == (len(raw) + 1, zlib.crc32(raw), "rows", None)


def check_quality(table, found):
    for i, text in zip(table.doc_id, table.text):
        w, lines, seen, again = words(text), (text or "").split("\n"), set(), 0
        for line in lines:
            again += line in seen and bool(words(line))
            seen.add(line)
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        often = Counter(windows)
        inside = {k + d for k, x in enumerate(windows) if often[x] > 1 for d in range(5)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), again, len(inside))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w)) and not (r.base_failed and r.kept)


def test_near_copies(spark, folder, table):
    check_near_copies(table, by_id(simhash.near_duplicate_documents(spark, folder)))


def test_close_pairs_lose_none(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-2**63, 2**63 - 1, 12)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(12):
            flips = rng.choice(64, rng.integers(1, 6), replace=False)
            prints.add(int(np.bitwise_xor.reduce(np.append(np.int64(c), (np.uint64(1) << flips.astype(np.uint64)).view(np.int64)))))
    rows = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    apart = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    want = {(a, b) for a in prints for b in prints if a < b and apart(a, b) <= 4}
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_variants_of_fingerprints_are_never_broadcast(spark, capsys):
    simhash.close_pairs(spark.range(100).withColumnRenamed("id", "fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_texts(spark, folder, table):
    check_repeats(table, by_id(digest_index.repeated_documents(spark, folder)))


def test_index_remembers_earlier_deliveries(spark, tmp_path):
    rows = [(1, "a b"), (1, "a b"), (2, "a  b"), (None, "c"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = digest_index.DigestIndex(spark, str(tmp_path / "index"), buckets=2)
    assert sorted(digest_index.drop_known_texts(docs, index).collect(), key=str) == sorted(
        docs.where("doc_id in (1, 3) or doc_id is null").distinct().collect(), key=str)
    again = spark.createDataFrame([(0, "a b"), (9, "new")], "doc_id long, text string")
    assert [r.doc_id for r in digest_index.drop_known_texts(again, index).collect()] == [9]


def test_source_mix(spark, folder, table):
    check_mix(table, by_id(mixing.mixed_words(spark, folder)))


def test_words_and_weights_of_odd_texts(spark):
    """Each text is searched once for its words and once for its symbols."""
    texts = {None: (0, 0), "": (0, 0), " ": (0, 1), "\n\t a": (1, 4), " a\x00b\u00a0c \r\n": (1, 9), "\U0001f600\U0001f600 1 \u00fc": (3, 5), "$1 \\ {a}[^~] ": (3, 4)}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = docs.select("text", mixing.word_count().alias("words"), mixing.quality_weight().alias("weight"))
    for r in found.collect():
        words, plain = texts[r.text]
        assert r.words == words and r.weight == pytest.approx(0.1 + 0.9 * plain / max(1, len(r.text or ""))), r
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 2 and "translate(" not in plan


def test_shards(spark, folder, table):
    check_shards(table, by_id(hilbert.sharded_documents(spark, folder)))


def test_curve_visits_neighbouring_cells(spark):
    for dimensions, bits in ((2, 3), (3, 2)):
        side = 2**bits
        cells = [([i // side**d % side for d in range(dimensions)],) for i in range(side**dimensions)]
        rows = hilbert.curve_number(spark.createDataFrame(cells, "cell array<int>"), "cell", dimensions, bits).collect()
        path = [r.cell for r in sorted(rows, key=lambda r: r.curve)]
        assert sorted(r.curve for r in rows) == list(range(len(cells)))
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


def test_quality(spark, folder, table):
    found = by_id(repetition.document_quality(spark, folder))
    check_quality(table, found)
    repeats = found[table.doc_id[table.text.str.split().str.len().between(1000, 1100)].iloc[0]]
    assert repeats.longest_repeat >= 60 and not repeats.base_failed and not repeats.kept


def test_each_limit_on_repeats_rejects(spark):
    word = (f"w{i}" for i in range(10**6)).__next__
    fresh = lambda n: " ".join(word() for _ in range(n))
    long, short, phrases = fresh(60), [fresh(12) for _ in range(5)], [fresh(8) for _ in range(5)]
    texts = [" ".join([fresh(700), long, fresh(100), long]),  # 13% repeated, one passage of 60 words
             " ".join([fresh(900), long, fresh(900), long]),  # 6% repeated, one passage of 60 words
             " ".join(s for p in short for s in (fresh(60), p, fresh(70), p)),  # 16% repeated in short passages
             " ".join(s for p in short for s in (fresh(160), p, fresh(170), p)),  # 7% repeated in short passages
             " ".join(s for p in phrases for s in (fresh(60), p, fresh(70), p)),  # 11% repeated in phrases of 8 words
             fresh(50).replace("w", "#*|<")]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", repetition.repetition("text").alias("m"))
    found = {r.id: r.m for r in docs.collect()}
    assert not any(m.base_failed for m in found.values())
    assert [found[i].kept for i in range(6)] == [False, False, False, True, True, True]
    assert found[1].covered < 0.1 and found[2].longest_repeat == 12


def test_patterns_match_as_if_every_start_were_tried():
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choices("a1._@-% ", [3, 4, 4, 1, 3, 1, 1, 1], k=40))
        for kind in pii.KINDS:
            assert [m.span() for m in pii.matches(kind, text)] == [m.span() for m in pii.PATTERNS[kind].finditer(text)]


def test_long_runs_take_little_time():
    start = time.monotonic()
    assert pii.pattern_spans("1" * 10**6 + " " + "a" * 10**6 + "@ 10.1.1.1") == [(1, 2 * 10**6 + 3, 2 * 10**6 + 11)]
    assert time.monotonic() - start < 10


def test_languages(spark, folder, table):
    found = by_id(language.document_languages(spark, folder))
    for i, text, lang in zip(table.doc_id, table.text, table.lang):
        assert found[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= found[i].score <= 1
        if not any(c.isalpha() for c in text or ""):
            assert found[i].lang_pred == "und"
        elif len(text) > 60:
            assert found[i].lang_pred == lang


def test_licence_notices(spark, folder, table):
    found = {(r.doc_id, r.license) for r in licenses.licensed_documents(spark, folder).collect()}
    mit = table.doc_id[table.text.str.contains("MIT License", na=False)]
    gpl = table.doc_id[table.text.str.contains("free software", na=False)]
    assert found == {(mit.iloc[0], "MIT"), (gpl.iloc[0], "GPL")}


def licences_of(spark, texts) -> list[set[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    notices = spark.createDataFrame(licenses.NOTICES, licenses.NOTICE_COLUMNS)
    found = {(r.doc_id, r.license) for r in licenses.find_notices(docs, notices).collect()}
    return [{name for i, name in found if i == k} for k in range(len(texts))]


def test_every_listed_notice_is_found(spark):
    kinds = [n[0] for n in licenses.NOTICES]
    assert {"All rights reserved", "LGPL", "AGPL", "ISC", "Unlicense", "CC0-1.0", "CC-BY-SA-4.0"} <= set(kinds)
    found = licences_of(spark, [f"some words before\n{n[1]}\nand after it" for n in licenses.NOTICES] + ["All rights reserved.", "all rights", ""])
    assert found[:-3] == [{kind} for kind in kinds] and found[-3:] == [{"All rights reserved"}, set(), set()]


def test_usual_wordings_are_found(spark):
    texts = {"Licensed under the MIT License.": "MIT", "Licensed under CC BY 4.0.": "CC-BY-4.0", "Distributed under the ISC License.": "ISC",
             "Released under the BSD 3-Clause License.": "BSD", "SPDX-License-Identifier: MIT": "MIT"}
    assert licences_of(spark, [f"first line\n{t}\nlast line" for t in texts]) == [{name} for name in texts.values()]


def test_other_versions_are_other_licences(spark):
    gpl = "This work is licensed under the GNU General Public License, version {}."
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}."
    assert licences_of(spark, [gpl.format(2), gpl.format(3), gpl.format(1), mpl.format("1.1"), mpl.format("2.0")]) == [
        {"GPL-2.0"}, {"GPL-3.0"}, set(), set(), {"MPL-2.0"}]


def test_personal_data(spark, folder, table):
    found = by_id(pii.document_personal_data(spark, folder))
    first, second = (table.index[table.text.str.startswith(s, na=False)][0] for s in ("write to", "call (202)"))
    text, r = table.text[first], found[table.doc_id[first]]
    spots = [f"{k}:{text.index(s)}:{text.index(s) + len(s)}" for k, s in
             (("email", "ann.lee@mail.example.org"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"))]
    assert tuple(r)[1:5] == (1, 0, 1, 1) and r.spans == ",".join(spots) and r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
    text, r = table.text[second], found[table.doc_id[second]]
    assert tuple(r)[1:5] == (0, 1, 0, 0) and f"ip:{text.index('10.20')}:{text.index('10.20') + 11}" in r.spans.split(",")


def test_sample_for_the_field_reaches_every_kind(spark):
    # Invented numbers: 3,000 texts with years and prices, then a few phone numbers.
    texts = [f"sold in {1900 + i % 120} for {i}.50 each" for i in range(3000)] + [f"call +1 (202) 555-01{i} now" for i in range(10, 40)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    taken = pii.sample_stretches(docs, 20)
    assert len(taken) == 40 and sum(t.startswith("+1") for t in taken) == 20 and taken == pii.sample_stretches(docs.repartition(5), 20)
    field = pii.learn_field(docs)
    assert pii.find_spans("call (303) 555-0199 now", field)[1] == [(3, 5, 19)]


def test_random_field_learns_whole_spans():
    examples = [(s, []) for s in pii.OTHERS] + [
        ("+1 (202) 555-0143", [(3, 0, 17)]), ("(202) 555-0143", [(3, 0, 14)]), ("10.2.3.4", [(1, 0, 8)]), ("a1@b.example", [(0, 0, 12)])]
    field = pii.SpanField().fit(examples, rounds=60)
    assert field.best("(303) 555-0199") == [(3, 0, 14)] and field.best("2023-02-07 10:20:30") == []


def test_random_field_reads_long_lists_whole():
    # Invented numbers.
    phones = "(202) 555-0143 (303) 555-0199"
    examples = [(s, []) for s in pii.OTHERS] + [(phones, [(3, 0, 14), (3, 15, 29)]), ("(202) 555-0143", [(3, 0, 14)])]
    field = pii.SpanField().fit(examples, rounds=60)
    for lead in ("", "7.5 ", "2024-01-05 "):
        text = "numbers: " + lead + " ".join(f"({200 + i}) 555-{1000 + i}" for i in range(400))
        starts = [i for i, c in enumerate(text) if c == "("]
        assert [s for s in pii.find_spans(text, field)[1] if s[1] >= starts[0]] == [(3, i, i + 14) for i in starts]
        assert field.best(text, 37) == field.best(text, 10**6)


def test_empty_tables(spark, folder):
    for query in (simhash.near_duplicate_documents, digest_index.repeated_documents, mixing.mixed_words, hilbert.sharded_documents,
                  repetition.document_quality, language.document_languages, licenses.licensed_documents, pii.document_personal_data):
        assert query(spark, f"{folder}/none").count() == 0, query


def test_stages_keep_the_columns(spark, folder, table):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (repetition.drop_repetitive, digest_index.drop_repeated_texts, simhash.drop_near_copies, mixing.mix_sources):
        docs_out = stage(docs)
        assert docs_out.columns == docs.columns and 0 < docs_out.count()
