import os
import re

import duckdb
import pytest

from tabwright.plans import forum
from tests.conftest import assert_matches_sql

CASES = [
    (forum.posts_per_year, forum.POSTS_PER_YEAR_SQL, ["year", "post_type"]),
    (forum.top_questions_per_year, forum.TOP_QUESTIONS_SQL, ["year", "rank"]),
    (forum.code_snippets, forum.CODE_SNIPPETS_SQL, ["Id"]),
    (forum.top_answerers, forum.TOP_ANSWERERS_SQL, ["rank"]),
    (forum.hashed_user_ids, forum.HASHED_USER_IDS_SQL, ["Id"]),
    (forum.new_accounts_per_year, forum.NEW_ACCOUNTS_SQL, ["year"]),
    (forum.country_per_capita, forum.COUNTRY_PER_CAPITA_SQL, ["iso3"]),
    (forum.tag_answer_times, forum.TAG_ANSWER_TIMES_SQL, ["tag"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd, fn, sql, key):
    for folder in (sf01, odd):
        assert_matches_sql(fn(spark, folder), folder, sql, key=key)


def _brute_phrase_counts(bodies, phrases):
    """Scan each text left to right; at each position try phrases in list order."""
    counts = {}
    lowered = [p.lower() for p in phrases]
    for body in bodies:
        if body is None:
            continue
        text = body.lower()
        i = 0
        while i < len(text):
            if i > 0 and not text[i - 1].isspace():
                i += 1
                continue
            for p, low in zip(phrases, lowered):
                j = i + len(low)
                if text.startswith(low, i) and (j == len(text) or text[j].isspace()):
                    counts[p] = counts.get(p, 0) + 1
                    i = j - 1
                    break
            i += 1
    return counts


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_phrase_counts_equal_brute_force(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    bodies = [r[0] for r in duckdb.sql(f"SELECT Body FROM '{folder}/posts.parquet'").fetchall()]
    expected = _brute_phrase_counts(bodies, forum.TECH_PHRASES)
    got = {r.phrase: r.occurrences for r in forum.phrase_counts(spark, folder).collect()}
    assert got == expected


def test_phrase_rules_on_made_up_text(spark):
    # Made-up snippets covering punctuation, tags, case and overlapping phrases.
    rows = [("R, and <p>R are not counts but R is",), ("c# and C/C++ and javascript\tJava",),
            ("machine learning  deep learning",), (None,), ("R",)]
    df = spark.createDataFrame(rows, "Body string")
    from tabwright.operators.text import phrase_frequencies
    got = {r.phrase: r.occurrences for r in phrase_frequencies(df, "Body", forum.TECH_PHRASES).collect()}
    assert got == _brute_phrase_counts([r[0] for r in rows], forum.TECH_PHRASES)
    assert got["R"] == 2 and got["C#"] == 1 and got["C/C++"] == 1 and got["Java"] == 1 and got["JavaScript"] == 1


def test_phrase_trends_rank_and_offsets(spark, sf01):
    rows = forum.phrase_trends(spark, sf01).collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r)
    for year, rs in by_year.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 10
        running = 0
        for r in rs:
            running += r.occurrences
            assert r.cumulative == running
        occ = [r.occurrences for r in rs]
        assert occ == sorted(occ, reverse=True)


def test_dump_load_is_idempotent(spark, sf01, tmp_path):
    out = str(tmp_path / "dump")
    first = sorted(forum.load_dump(spark, sf01, out).collect())
    again = sorted(forum.load_dump(spark, sf01, out).collect())
    assert first == again
    for r in first:
        assert r.rows_read == r.rows_written + r.rows_rejected
    n = duckdb.sql(f"SELECT count(DISTINCT Id) FROM '{sf01}/posts.parquet'").fetchall()[0][0]
    assert {r.table_name: r.rows_written for r in first}["posts"] == n


def test_location_resolution_on_made_up_places(spark):
    # An invented gazetteer and invented user locations.
    countries = spark.createDataFrame(
        [("MRT", "Marenta", ["MT"], 100), ("MRS", "Marenta-Sul", [], 50), ("VLN", "Veloria Nova", [], 10),
         ("VLR", "Veloria", ["VL"], 10)], "iso3 string, name string, aliases array<string>, population bigint")
    users = spark.createDataFrame([("  marenta-sul ",), ("Town, MARENTA",), ("veloria nova",), ("Marentaa",),
                                   ("Earth",), (None,), ("vl",), ("Xmarenta",)], "Location string")
    got = {r.iso3: r.users for r in forum.resolve_locations(users, countries).collect()}
    assert got == {"MRS": 1, "MRT": 3, "VLN": 1, "VLR": 1}
