"""Q&A forum jobs over posts, forum_users and the countries gazetteer.

Posts are questions (type 1) or answers (type 2); an answer's ``ParentId`` is
its question and ``OwnerUserId`` refers to ``forum_users.Id``. Locations are
free text and resolve to countries only through text matching.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.scalars import hash_id, hours_between
from tabwright.operators.stats import exact_quantiles_by_rank
from tabwright.operators.text import (MAX_TERMS, closest_name, extract_matches, phrase_frequencies,
                                      top_phrases_per_group, whole_word_pattern)
from tabwright.session import saved
from tabwright.sources.tables import load_table

# Default technology vocabulary, in priority order.
TECH_PHRASES = ["Python", "R", "SQL", "C#", "C/C++", "Java", "JavaScript", "Julia", "Scala", "MATLAB",
                "machine learning", "deep learning"]
CODE_BLOCK = r"(?s)<code>(.*?)</code>"


def posts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Questions and answers created per calendar year (back-dated rows count in their stated year)."""
    p = load_table(spark, folder, "posts", ["CreationDate", "PostTypeId"])
    kind = F.when(F.col("PostTypeId") == 1, "question").when(F.col("PostTypeId") == 2, "answer").otherwise("other")
    return p.groupBy(F.year("CreationDate").alias("year"), kind.alias("post_type")).agg(F.count(F.lit(1)).alias("posts"))


POSTS_PER_YEAR_SQL = """
SELECT CAST(year(CreationDate) AS INTEGER) AS year,
       CASE WHEN PostTypeId = 1 THEN 'question' WHEN PostTypeId = 2 THEN 'answer' ELSE 'other' END AS post_type,
       count(*) AS posts
FROM posts GROUP BY 1, 2
"""


def top_questions_per_year(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k highest-scoring questions of each year, ties by smaller Id.

    The ``rank <= k`` filter over ``row_number`` lets Spark keep only k rows
    per year in each task before the shuffle.
    """
    q = load_table(spark, folder, "posts", ["Id", "PostTypeId", "CreationDate", "Score", "Title"]).where(
        F.col("PostTypeId") == 1)
    w = Window.partitionBy("year").orderBy(F.col("Score").desc(), F.col("Id").asc())
    ranked = q.withColumn("year", F.year("CreationDate")).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", F.col("rank").cast("int"), "Id", "Score", "Title")


TOP_QUESTIONS_SQL = """
WITH r AS (SELECT CAST(year(CreationDate) AS INTEGER) AS year, Id, Score, Title,
                  row_number() OVER (PARTITION BY year(CreationDate) ORDER BY Score DESC, Id) AS rank
           FROM posts WHERE PostTypeId = 1)
SELECT year, CAST(rank AS INTEGER) AS rank, Id, Score, Title FROM r WHERE rank <= 3
"""


def code_snippets(spark: SparkSession, folder: str) -> DataFrame:
    """The contents of every <code>…</code> block of each post, left to right, joined by ' & '."""
    p = load_table(spark, folder, "posts", ["Id", "Body"])
    return p.select("Id", extract_matches(F.col("Body"), CODE_BLOCK).alias("code"))


CODE_SNIPPETS_SQL = r"""
SELECT Id, coalesce(array_to_string(regexp_extract_all(Body, '(?s)<code>(.*?)</code>', 1), ' & '), '') AS code FROM posts
"""


def top_answerers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k users with most answers and their share of all answers (deleted owners count in the total).

    Answers are counted per owner with a partial aggregate, so an owner with a
    tenth of all posts is no hot spot; only the k winners are joined to users.
    """
    a = load_table(spark, folder, "posts", ["PostTypeId", "OwnerUserId"]).where(F.col("PostTypeId") == 2)
    total = a.count()
    per_owner = a.where(F.col("OwnerUserId").isNotNull()).groupBy(F.col("OwnerUserId").alias("owner_id")).agg(
        F.count(F.lit(1)).alias("answers"))
    top = per_owner.orderBy(F.col("answers").desc(), F.col("owner_id").asc()).limit(k)
    users = load_table(spark, folder, "forum_users", ["Id", "DisplayName"])
    names = users.withColumnRenamed("Id", "owner_id").join(F.broadcast(top.select("owner_id")), "owner_id", "inner")
    named = top.join(names, "owner_id", "left")
    w = Window.orderBy(F.col("answers").desc(), F.col("owner_id").asc())
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "owner_id", "DisplayName", "answers",
                        (F.lit(100.0) * F.col("answers") / F.lit(total)).alias("share_pct"))


TOP_ANSWERERS_SQL = """
WITH a AS (SELECT * FROM posts WHERE PostTypeId = 2),
t AS (SELECT count(*) AS total FROM a),
c AS (SELECT OwnerUserId AS owner_id, count(*) AS answers FROM a WHERE OwnerUserId IS NOT NULL GROUP BY 1),
r AS (SELECT owner_id, answers, row_number() OVER (ORDER BY answers DESC, owner_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, owner_id, u.DisplayName, answers, 100.0 * answers / total AS share_pct
FROM r CROSS JOIN t LEFT JOIN forum_users u ON u.Id = r.owner_id WHERE rank <= 20
"""


def hashed_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymous user ids: hex SHA-256 of 'user-' followed by the decimal Id."""
    u = load_table(spark, folder, "forum_users", ["Id"])
    return u.select("Id", hash_id(F.col("Id"), "user-").alias("hid"))


HASHED_USER_IDS_SQL = "SELECT Id, sha256('user-' || CAST(Id AS VARCHAR)) AS hid FROM forum_users"


def phrase_counts(spark: SparkSession, folder: str, phrases: list[str] | None = None) -> DataFrame:
    """Case-insensitive occurrences of each technology phrase over all post bodies."""
    p = load_table(spark, folder, "posts", ["Body"])
    f = phrase_frequencies(p, "Body", phrases or TECH_PHRASES)
    return f.select("phrase", "occurrences")


def phrase_trends(spark: SparkSession, folder: str, phrases: list[str] | None = None, k: int = 10) -> DataFrame:
    """Top k phrases per creation year with running offsets for a stacked chart; one scan for all years."""
    p = load_table(spark, folder, "posts", ["Body", "CreationDate"]).withColumn("year", F.year("CreationDate"))
    f = phrase_frequencies(p, "Body", phrases or TECH_PHRASES, by=["year"])
    t = top_phrases_per_group(f, ["year"], k)
    return t.select("year", "phrase", "occurrences", F.col("rank").cast("int"), "cumulative")


def new_accounts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null network accounts among users created in each calendar year."""
    u = load_table(spark, folder, "forum_users", ["AccountId", "CreationDate"])
    return u.groupBy(F.year("CreationDate").alias("year")).agg(F.count_distinct("AccountId").alias("accounts"))


NEW_ACCOUNTS_SQL = """
SELECT CAST(year(CreationDate) AS INTEGER) AS year, count(DISTINCT AccountId) AS accounts FROM forum_users GROUP BY 1
"""


def tag_answer_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per question tag: questions, how many are answered, and the median hours until the first answer.

    Answers dated before their question don't count. Medians are picked by rank, so a tag that most questions
    carry is spread over tasks.
    """
    p = load_table(spark, folder, "posts", ["Id", "PostTypeId", "ParentId", "CreationDate", "Tags"])
    questions = p.where("PostTypeId = 1").select("Id", "Tags", F.col("CreationDate").alias("asked"))
    answers = p.where("PostTypeId = 2").select(F.col("ParentId").alias("Id"), F.col("CreationDate").alias("answered"))
    first = (answers.join(questions.select("Id", "asked"), "Id").where("answered >= asked")
             .groupBy("Id").agg(hours_between(F.min("asked"), F.min("answered")).alias("hours")))
    tags = F.array_distinct(F.regexp_extract_all("Tags", F.lit("<([^<>]+)>"), F.lit(1)))
    tagged = saved(questions.select("Id", F.explode(tags).alias("tag")).join(first, "Id", "left").select("tag", "hours"), "tagged-questions")
    counts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"), F.count("hours").alias("answered"))
    medians = exact_quantiles_by_rank(tagged, "hours", [0.5], by=["tag"])
    return counts.join(medians, "tag", "left").select(
        "tag", "questions", "answered", (100.0 * F.col("answered") / F.col("questions")).alias("answered_pct"),
        F.col("p0").alias("median_hours"))


TAG_ANSWER_TIMES_SQL = """
WITH q AS (SELECT Id, CreationDate AS asked, unnest(list_distinct(regexp_extract_all(Tags, '<([^<>]+)>', 1))) AS tag
           FROM posts WHERE PostTypeId = 1),
f AS (SELECT q.Id, min(epoch_us(a.CreationDate) - epoch_us(q.CreationDate)) / 3.6e9 AS hours
      FROM posts q JOIN posts a ON a.ParentId = q.Id AND a.PostTypeId = 2 AND a.CreationDate >= q.CreationDate
      WHERE q.PostTypeId = 1 GROUP BY q.Id)
SELECT tag, count(*) AS questions, count(hours) AS answered, 100.0 * count(hours) / count(*) AS answered_pct,
       quantile_cont(hours, 0.5) AS median_hours
FROM q LEFT JOIN f USING (Id) GROUP BY tag
"""


def gazetteer_terms(countries: DataFrame) -> tuple[dict[str, str], dict[str, str]]:
    """(term → iso3 for names and aliases, iso3 → name), lower-cased, from the bounded countries table."""
    n = countries.count()
    if n > MAX_TERMS:
        raise ValueError(f"gazetteer of {n} rows exceeds {MAX_TERMS}")
    terms: dict[str, str] = {}
    names: dict[str, str] = {}
    for r in countries.select("iso3", "name", "aliases").orderBy("iso3").collect():
        names[r["iso3"]] = r["name"].strip().lower()
        for t in [r["name"], *(r["aliases"] or [])]:
            t = (t or "").strip().lower()
            if t:
                terms.setdefault(t, r["iso3"])
    return terms, names


def resolve_locations(users: DataFrame, countries: DataFrame, location: str = "Location",
                      cutoff: float = 0.4) -> DataFrame:
    """Resolve free-text locations to ISO-3 codes; returns (iso3, users) for resolved users.

    Locations are trimmed and case-folded and counted per distinct text first,
    so each distinct place string is matched once. A match is the leftmost
    whole-word occurrence of any country name or alias (longest wins at one
    position); otherwise the closest name within ``cutoff`` normalised edit
    distance; otherwise the user is dropped.
    """
    terms, names = gazetteer_terms(countries)
    term_map = F.create_map(*[x for t, iso in terms.items() for x in (F.lit(t), F.lit(iso))])
    locs = users.where(F.col(location).isNotNull()).groupBy(F.lower(F.trim(F.col(location))).alias("loc")).agg(
        F.count(F.lit(1)).alias("n"))
    hit = F.regexp_extract(F.col("loc"), whole_word_pattern(list(terms)), 1)
    iso = F.coalesce(F.try_element_at(term_map, F.nullif(hit, F.lit(""))), closest_name(F.col("loc"), names, cutoff))
    return locs.select(iso.alias("iso3"), "n").where(F.col("iso3").isNotNull()).groupBy("iso3").agg(
        F.sum("n").alias("users"))


def country_per_capita(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k countries with most resolved users per hundred inhabitants (population 0 is not ranked)."""
    users = load_table(spark, folder, "forum_users", ["Location"])
    countries = load_table(spark, folder, "countries", ["iso3", "name", "aliases", "population"])
    counts = resolve_locations(users, countries)
    j = counts.join(countries.select("iso3", "population"), "iso3", "inner")
    j = j.withColumn("per_100", F.when(F.col("population") > 0, F.lit(100.0) * F.col("users") / F.col("population")))
    top = j.where(F.col("per_100").isNotNull()).orderBy(F.col("per_100").desc(), F.col("iso3").asc()).limit(k)
    w = Window.orderBy(F.col("per_100").desc(), F.col("iso3").asc())
    return top.select("iso3", F.col("users").cast("long"), "population", "per_100",
                      F.row_number().over(w).cast("int").alias("rank"))


def _country_sql() -> str:
    # The same rules in DuckDB: RE2 lacks look-arounds, so word edges are matched as explicit non-word characters.
    return r"""
WITH terms AS (
  SELECT iso3, lower(trim(t)) AS term FROM (SELECT iso3, unnest(list_append(aliases, name)) AS t FROM countries)
  WHERE trim(t) <> ''),
pat AS (SELECT '(?:^|[^\pL\pN\pM_])(' || string_agg(regexp_replace(term, '([^\pL\pN ])', '\\\1', 'g'), '|'
                 ORDER BY length(term) DESC, term) || ')(?:[^\pL\pN\pM_]|$)' AS p FROM (SELECT DISTINCT term FROM terms)),
locs AS (SELECT lower(trim(Location)) AS loc, count(*) AS n FROM forum_users WHERE Location IS NOT NULL GROUP BY 1),
hit AS (SELECT loc, n, nullif(regexp_extract(loc, p, 1), '') AS term FROM locs, pat),
exact AS (SELECT h.loc, h.n, min(t.iso3) AS iso3 FROM hit h LEFT JOIN terms t ON t.term = h.term GROUP BY 1, 2),
fuzzy AS (SELECT e.loc, arg_min(c.iso3, (levenshtein(e.loc, lower(trim(c.name))) / greatest(length(e.loc), length(trim(c.name)), 1), c.iso3)) AS iso3,
                 min(levenshtein(e.loc, lower(trim(c.name))) / greatest(length(e.loc), length(trim(c.name)), 1)) AS d
          FROM exact e, countries c WHERE e.iso3 IS NULL GROUP BY 1),
res AS (SELECT coalesce(e.iso3, CASE WHEN f.d <= 0.4 THEN f.iso3 END) AS iso3, e.n FROM exact e LEFT JOIN fuzzy f USING (loc)),
u AS (SELECT iso3, sum(n) AS users FROM res WHERE iso3 IS NOT NULL GROUP BY 1),
j AS (SELECT u.iso3, CAST(u.users AS BIGINT) AS users, c.population,
             CASE WHEN c.population > 0 THEN 100.0 * u.users / c.population END AS per_100 FROM u JOIN countries c USING (iso3))
SELECT iso3, users, population, per_100, CAST(row_number() OVER (ORDER BY per_100 DESC, iso3) AS INTEGER) AS rank
FROM j WHERE per_100 IS NOT NULL ORDER BY rank LIMIT 20
"""


COUNTRY_PER_CAPITA_SQL = _country_sql()

POST_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()), T.StructField("PostTypeId", T.IntegerType()), T.StructField("ParentId", T.LongType()),
    T.StructField("CreationDate", T.TimestampNTZType()), T.StructField("Score", T.LongType()),
    T.StructField("ViewCount", T.LongType()), T.StructField("Body", T.StringType()), T.StructField("OwnerUserId", T.LongType()),
    T.StructField("Title", T.StringType()), T.StructField("Tags", T.StringType())])
USER_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()), T.StructField("AccountId", T.LongType()), T.StructField("DisplayName", T.StringType()),
    T.StructField("CreationDate", T.TimestampNTZType()), T.StructField("Location", T.StringType()),
    T.StructField("Reputation", T.LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def committed_version(spark: SparkSession, table_dir: str) -> str | None:
    """The first fully written version folder of a table (one holding Spark's _SUCCESS marker)."""
    for d in _list_dirs(spark, table_dir):
        if _exists(spark, f"{d}/_SUCCESS"):
            return d
    return None


def load_dump(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load posts and users with declared schemas, keep rows with an Id (one per Id) and write each as a table.

    A table already written (a committed version folder exists) is not
    rewritten and keeps its rows. A run stopped mid-write leaves only an
    uncommitted version folder, so the next run writes a fresh version and
    the job is restartable without deleting anything.
    """
    base = folder.rstrip("/")
    report = []
    for name, source, schema in (("posts", "posts", POST_SCHEMA), ("forum_users", "forum_users", USER_SCHEMA)):
        raw = spark.read.schema(schema).parquet(f"{base}/{source}.parquet")
        table_dir = f"{out_dir.rstrip('/')}/{name}"
        version = committed_version(spark, table_dir)
        if version is None:
            cols = [c for c in raw.columns]
            valid = raw.where(F.col("Id").isNotNull()).groupBy("Id").agg(F.min(F.struct(*cols)).alias("r")).select("r.*")
            version = f"{table_dir}/v-{uuid.uuid4().hex[:12]}"
            valid.write.mode("errorifexists").parquet(version)
        written = spark.read.parquet(version).count()
        read = raw.count()
        report.append((name, read, written, read - written))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")
