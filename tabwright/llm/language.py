"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. A trigram's vector is
the product of its letters' vectors, each rotated by its place; a text's
vector is the sum over its trigrams, and a language's profile the sum over its
training texts. A text gets the language whose profile has the largest cosine
with it. Sums are taken over trigram counts first, which gives the same
vectors with far fewer additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.rows import documents

SLOTS = 128
SIZE = 1024
SEED = 7
TOGETHER = 64


def slots(text: str) -> np.ndarray:
    """A number for each character: 0 for what isn't a letter (runs count once), 1 to 26 for a-z, 27 to 127 for other letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    out = np.where((codes >= 97) & (codes <= 122), codes - 96, 0).astype(np.int64)
    other = np.flatnonzero(codes > 127)
    if len(other):
        found, back = np.unique(codes[other], return_inverse=True)
        letters = np.array([27 + int(c) % (SLOTS - 27) if chr(c).isalpha() else 0 for c in found])
        out[other] = letters[back]
    out = np.concatenate([[0], out, [0]])
    return out[np.append(True, (out[1:] != 0) | (out[:-1] != 0))]


def trigrams(text: str | None) -> np.ndarray:
    """Trigram numbers of the text, with word edges; none for a null text or one without letters."""
    s = slots(text or "")
    return (s[:-2] * SLOTS + s[1:-1]) * SLOTS + s[2:] if s.any() else np.zeros(0, np.int64)


def vectors(grams: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The vectors of trigram numbers: products of letter vectors rotated by 2, 1 and 0 places."""
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SLOTS, size))
    places = grams // SLOTS**2, grams // SLOTS % SLOTS, grams % SLOTS
    return np.roll(letters, 2, 1)[places[0]] * np.roll(letters, 1, 1)[places[1]] * letters[places[2]]


def learn_profiles(labelled: DataFrame, size: int = SIZE) -> tuple[list[str], np.ndarray]:
    """Languages in order and their profiles (unit length), from all rows of ``labelled`` (``text, lang``).

    Only trigram counts for each language leave the tasks; their number is bounded by the trigrams there are.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                sums = totals.setdefault(lang, np.zeros(SLOTS**3, np.int64))
                for at in range(0, len(texts), 500):
                    sums += np.bincount(np.concatenate([trigrams(t) for t in texts.iloc[at:at + 500]]), minlength=SLOTS**3)
        for lang, sums in totals.items():
            grams = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": sums[grams]})

    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = usable.mapInPandas(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                for at in range(0, len(part), 4096):
                    some = part.iloc[at:at + 4096]
                    sums[lang] = sums.get(lang, 0) + some["n"].to_numpy("float64") @ vectors(some["gram"].to_numpy(), size)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(size), "total": total})

    profile = (counts.mapInPandas(bundled, "lang string, place int, total double").groupBy("lang", "place")
               .agg(F.sum("total").alias("total")).groupBy("lang")
               .agg(F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias("v")).orderBy("lang").collect())
    found = np.array([r.v for r in profile], np.float64).reshape(len(profile), size)
    return [r.lang for r in profile], (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)


class Identifier:
    """Compares texts with profiles; remembers the vectors of trigrams that it has met."""

    def __init__(self, languages: list[str], profiles: np.ndarray):
        self.languages, self.profiles = languages, profiles
        self.place = np.full(SLOTS**3, -1, np.int32)
        self.known = np.zeros((0, profiles.shape[1]), np.float32)

    def _places(self, grams: np.ndarray) -> np.ndarray:
        places = self.place[grams]
        if (places < 0).any():
            new = np.unique(grams[places < 0])
            if len(self.known) + len(new) > 20_000:
                self.place[:], self.known = -1, self.known[:0]
                new = np.unique(grams)
            self.place[new] = len(self.known) + np.arange(len(new))
            self.known = np.concatenate([self.known, vectors(new, self.profiles.shape[1])])
            places = self.place[grams]
        return places

    def __call__(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang`` and the cosine ``score`` (0 to 1); ``und`` and 0 for a null text or one without letters."""
        found = [trigrams(t) for t in texts]
        sizes = [len(f) for f in found]
        if not self.languages or not sum(sizes):
            return pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0})
        places = self._places(np.concatenate(found))
        width = len(self.known)
        counts = np.bincount(np.repeat(np.arange(len(texts)), sizes) * width + places, minlength=len(texts) * width)
        bundles = counts.reshape(len(texts), width).astype(np.float32) @ self.known
        cosines = bundles @ self.profiles.T / np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1e-9)
        best = cosines.argmax(1)
        none = np.array(sizes) == 0
        return pd.DataFrame({"lang": np.where(none, "und", np.array(self.languages, object)[best]),
                             "score": np.where(none, 0.0, cosines[np.arange(len(best)), best].clip(0, 1)).astype(float)})


def identify(text: str, languages: list[str], profiles: np.ndarray) -> Column:
    """A column ``lang string, score double`` for a column of texts."""

    @F.pandas_udf("lang string, score double")
    def compared(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(languages, profiles)
        for batch in texts:
            parts = [identifier(batch.iloc[i:i + TOGETHER].tolist()) for i in range(0, len(batch), TOGETHER)]
            yield pd.concat(parts or [identifier([])], ignore_index=True)

    return compared(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``.

    Profiles are learnt from the two thirds of labelled documents that aren't held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = documents(spark, folder, "doc_id", "text", "lang").withColumn("held_out", held_out)
    found = identify("text", *learn_profiles(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", found.alias("m")).select("doc_id", "held_out", F.col("m.lang").alias("lang_pred"), "m.score")
