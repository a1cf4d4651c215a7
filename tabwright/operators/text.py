"""Dictionary text mining with native regular expressions.

Phrase and gazetteer lists become one alternation each, so every text is
scanned once inside Spark's generated code; the lists are literal text,
escaped, never patterns. Lists are bounded dictionaries (a vocabulary, a
gazetteer) and are checked against ``MAX_TERMS`` before a pattern is built.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TERMS = 20_000
# Characters that are not part of a word, in the sense of Java's Unicode-aware \w.
NOT_WORD_BEFORE = r"(?<!\w)"
NOT_WORD_AFTER = r"(?!\w)"


def escape_literal(text: str) -> str:
    """Escape every character that is not a letter, digit or space, so the text matches literally."""
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in text)


def _check_terms(terms: Sequence[str]) -> None:
    if len(terms) > MAX_TERMS:
        raise ValueError(f"{len(terms)} terms exceed the dictionary bound of {MAX_TERMS}")
    if any(t == "" for t in terms):
        raise ValueError("empty term")


def extract_matches(text: Column, pattern: str, group: int = 1, sep: str = " & ") -> Column:
    """All non-overlapping matches of ``pattern`` (its ``group``), left to right, joined by ``sep``; '' if none."""
    return F.coalesce(F.array_join(F.regexp_extract_all(text, F.lit(pattern), group), sep), F.lit(""))


def phrase_pattern(phrases: Sequence[str]) -> str:
    """Case-insensitive alternation of literal phrases that must stand between white space or text edges.

    Alternatives keep list order, so where several phrases could match at one
    position the earlier one in the list wins.
    """
    _check_terms(phrases)
    return r"(?iU)(?<!\S)(" + "|".join(escape_literal(p) for p in phrases) + r")(?!\S)"


def phrase_matches(df: DataFrame, text: str, phrases: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per phrase occurrence: ``keep`` columns, the phrase in its listed spelling and its list position."""
    lower_map = F.create_map(*[x for i, p in enumerate(phrases) for x in (F.lit(p.lower()), F.lit(p))])
    pos_map = F.create_map(*[x for i, p in enumerate(phrases) for x in (F.lit(p.lower()), F.lit(i))])
    found = df.select(*keep, F.explode(F.regexp_extract_all(F.col(text), F.lit(phrase_pattern(phrases)), 1)).alias("_m"))
    low = F.lower(F.col("_m"))
    return found.select(*keep, F.element_at(lower_map, low).alias("phrase"), F.element_at(pos_map, low).alias("list_pos"))


def phrase_frequencies(df: DataFrame, text: str, phrases: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each phrase per group; phrases that never occur are absent."""
    m = phrase_matches(df, text, phrases, keep=by)
    return m.groupBy(*by, "phrase", "list_pos").agg(F.count(F.lit(1)).alias("occurrences"))


def top_phrases_per_group(freq: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Rank phrases by occurrences (ties by list order) within each group; keep the top k with running offsets."""
    from pyspark.sql import Window
    w = Window.partitionBy(*by).orderBy(F.col("occurrences").desc(), F.col("list_pos").asc())
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    wc = Window.partitionBy(*by).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.withColumn("cumulative", F.sum("occurrences").over(wc))


def whole_word_pattern(terms: Sequence[str], flags: str = "(?iU)") -> str:
    """Alternation of literal terms as whole words, longest first so the longest wins at one position."""
    _check_terms(terms)
    ordered = sorted(set(terms), key=lambda t: (-len(t), t))
    return flags + NOT_WORD_BEFORE + "(" + "|".join(escape_literal(t) for t in ordered) + ")" + NOT_WORD_AFTER


def expand_abbreviations(text: Column, mapping: Mapping[str, str]) -> Column:
    """Whole-word, case-insensitive replacement of abbreviations by their expansions.

    Replacements run one after another, so a mapping whose expansion contains
    another key is rejected (the result would depend on the order).
    """
    for k, v in mapping.items():
        for k2 in mapping:
            if k2.lower() in v.lower().split():
                raise ValueError(f"expansion of {k!r} contains the key {k2!r}")
    out = text
    for k, v in sorted(mapping.items(), key=lambda kv: -len(kv[0])):
        out = F.regexp_replace(out, "(?iU)" + NOT_WORD_BEFORE + escape_literal(k) + NOT_WORD_AFTER,
                               v.replace("\\", "\\\\").replace("$", "\\$"))
    return out


def extract_entity(text: Column, names: Sequence[str]) -> Column:
    """Leftmost whole-word match of any name (longest first at one position), lower-cased; null if none."""
    return F.nullif(F.lower(F.regexp_extract(text, whole_word_pattern(names), 1)), F.lit(""))


def closest_name(text: Column, names: Mapping[str, str], cutoff: float = 0.4) -> Column:
    """Key of the name with the smallest normalised edit distance to ``text`` if it is within ``cutoff``.

    Distance is Levenshtein over the longer length; ties go to the smaller key.
    The candidates are a bounded literal list, so this is one expression per
    row with no join.
    """
    _check_terms(list(names.values()))
    cands = [F.struct((F.levenshtein(text, F.lit(n)) / F.greatest(F.length(text), F.lit(len(n)), F.lit(1))).alias("d"),
                      F.lit(k).alias("key")) for k, n in names.items()]
    best = F.array_min(F.array(*cands))
    return F.when(best["d"] <= cutoff, best["key"])
