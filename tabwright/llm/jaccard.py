"""Documents whose sets of word shingles overlap by a given share, found without comparing all pairs.

Two linked sets differ in few shingles for their size. The universe of shingle hashes is cut into segments, as many
as the largest difference in a band of set sizes calls for, so that two linked sets agree in some segment. Each set is
indexed under the content of every segment; in some segments also under the contents with one shingle left out, which
lets them differ by one and so counts twice. A set needs only some of these units to meet its partners. The lengths
of the lists are known before any pair is made, and each set leaves out its longest ones. What still meets is compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.components import connected_components
from tabwright.llm.rows import attach, documents, row_keys
from tabwright.session import saved

WIDTH = 5
PERCENT = 80
REMEMBER = 1_000_000
SHORT = 20
ROUNDS = 1
PLACES = 256
STANDS = 16
TRIES = 3
LOT = 32
PRIME = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> HALF)) * PRIME
    values = (values ^ (values >> np.uint64(29))) * PRIME
    return values ^ (values >> HALF)


class WordHashes(dict):
    """The hash of every word asked for."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, width: int, known: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``.

    Words lie between ASCII white space, A-Z in lower case. Fewer than ``width`` words make one shingle, none make none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    count = min(1, len(words)) + max(0, len(words) - width)
    shingles = np.zeros(count, np.uint64)
    for i in range(min(width, len(words))):
        shingles = mixed(shingles + hashes[i:i + count])
    return np.unique(shingles)


def most_apart(a: int, b: int, percent: int) -> int:
    """How many shingles at most are in only one of two linked sets of these sizes."""
    return (100 - percent) * (a + b) // (100 + percent)


@lru_cache(maxsize=None)
def size_bands(percent: int) -> np.ndarray:
    """The smallest size of each band; a set's partners are in its own band and the one below."""
    edges = [1]
    while edges[-1] < 2**40:
        edges.append(max(edges[-1] + 1, edges[-1] * 128 // percent))
    return np.array(edges)


@lru_cache(maxsize=4096)
def band_plan(band: int, percent: int) -> tuple[int, np.ndarray, np.ndarray, int]:
    """Largest size of a band, where its segments begin, a number for each, and how many also leave one shingle out."""
    largest = int(size_bands(percent)[band + 1]) - 1
    segments = most_apart(largest * 100 // percent, largest, percent) + 1
    starts = np.array([(i << 64) // segments for i in range(segments)], np.uint64)
    return largest, starts, mixed(starts + np.uint64(band + 1)), 1 + segments // 16


def segment_keys(shingles: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """The keys of a set in a band, the unit each belongs to, how many units it has there and how many it can spare.

    Unit ``2 * s`` is the content of segment ``s``, unit ``2 * s + 1`` the contents with one shingle left out.
    """
    largest, starts, salts, deep = band_plan(band, percent)
    cuts = np.append(np.searchsorted(shingles, starts), len(shingles))
    values = mixed(shingles)
    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    contents = sums[cuts[1:]] - sums[cuts[:-1]] + salts
    owner = np.repeat(np.arange(deep), np.diff(cuts[:deep + 1]))
    keys = mixed(np.append(contents, contents[owner] - values[:len(owner)]))
    units = np.append(2 * np.arange(len(starts)), 2 * owner + 1)
    needed = most_apart(len(shingles), min(len(shingles), largest), percent) + 1
    empty = int((np.diff(cuts[:deep + 1]) == 0).sum())  # nothing to leave out, so their content counts twice
    capacity = len(starts) + deep - empty
    return keys.view(np.int64), units, capacity, capacity - needed


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of 256 equal parts of the universe, up to 255.

    Two profiles never differ by more than their sets do.
    """
    counts = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=PLACES)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def indexed_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One saved row for each document: ``row, key_id, key_text, size, digest, profile, keys, units, capacity, spare``.

    ``units`` are those of ``segment_keys``, doubled, plus one in the band below. A set that its task has met before
    gets no keys again, nor does one too small to have other partners than its copies.
    """
    alone = -(-percent // (100 - percent))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen, edges = WordHashes(), set(), size_bands(percent)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, width, known)
                size, digest = len(shingles), xxhash.xxh3_128_digest(shingles.tobytes())
                keys, units, capacity, spare = [], [], [], []
                if size >= alone and digest not in seen:
                    band = int(np.searchsorted(edges, size, "right")) - 1
                    lower = band and -(-size * percent // 100) < edges[band]
                    for role in range(2 if lower else 1):
                        k, u, c, s = segment_keys(shingles, band - role, percent)
                        keys.append(k)
                        units.append((2 * u + role).astype(np.int32))
                        capacity.append(c)
                        spare.append(s)
                    keys, units = np.concatenate(keys), np.concatenate(units)
                seen.add(digest)
                rows.append((size, digest, profile(shingles), keys, units, capacity, spare))
                if len(known) > REMEMBER:
                    known.clear()
            out = pd.DataFrame(rows, columns=["size", "digest", "profile", "keys", "units", "capacity", "spare"], index=batch.index)
            yield pd.concat([batch[["key_id", "key_text"]], out], axis=1)

    # Ids travel as text, since a null among numbers would turn them all into fractions.
    rows = docs.select(*row_keys(), "text").withColumns({c: F.col(c).cast("string") for c in ("key_id", "key_text")})
    sets = rows.mapInPandas(index, "key_id string, key_text string, size long, digest binary, profile binary, keys array<long>, units array<int>, capacity array<int>, spare array<int>")
    return saved(sets.select(F.monotonically_increasing_id().alias("row"), F.col("key_id").cast("long"), F.col("key_text").cast("long"),
                             "size", "digest", "profile", "keys", "units", "capacity", "spare"), "indexed-sets")


def shared_lists(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """All lists with more than one of the indexed ``rows``, with a row for each set in each list; saved.

    Of rows with the same set only the one in ``sets`` (``row, size, capacity, spare``) is kept. ``own`` says that the list is one
    of the set's own band, ``exact`` that it is for the whole content of a segment. A set ``asks`` in a list if it can't
    spare it; short lists are never spared. ``units`` counts what it asks for in the band, ``worth`` what the list adds.
    """
    keys = rows.select("row", F.explode(F.arrays_zip("keys", "units")).alias("k")).select(F.col("k.keys").alias("key"), "row", F.col("k.units").alias("unit"))
    met = keys.withColumn("length", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("length > 1")
    met = saved(met, "shared-lists").repartition("row").join(sets.select("row", "size", "spare", "capacity"), "row")
    met = met.withColumns({"role": F.expr("unit & 1"), "exact": F.expr("unit & 2 = 0"), "segment": F.expr("unit div 4")})
    within = Window.partitionBy("row", "role", "segment")
    whole = F.max(F.when(F.col("exact"), F.col("length"))).over(within)
    parts = F.sum(F.when(~F.col("exact"), F.col("length"))).over(within)
    # Leaving one out is of no use without the whole content, so it is spared first.
    met = met.withColumn("cost", F.when(F.col("exact"), whole).otherwise(F.greatest(whole, parts)))
    order = Window.partitionBy("row", "role").orderBy(F.desc("cost"), "exact", "segment")
    met = met.withColumn("place", F.dense_rank().over(order))
    met = met.withColumn("spared", (F.col("place") <= F.get("spare", F.col("role"))) & (F.col("cost") > SHORT))
    gone = F.coalesce(F.max(F.when(F.col("spared"), F.col("place"))).over(Window.partitionBy("row", "role")), F.lit(0))
    deep = F.max(F.when(~F.col("exact") & ~F.col("spared"), 1).otherwise(0)).over(within)
    met = met.withColumns({"gone": gone, "worth": F.when(F.col("exact"), 1 + deep).otherwise(1)})
    # A linked set shares at least so many units; most sets meet others in fewer lists than that and needn't ask at all.
    least = F.get("spare", F.col("role")) - F.col("gone") + 1
    offered = F.sum(F.when(~F.col("spared"), F.col("worth")).otherwise(0)).over(Window.partitionBy("row", "role"))
    met = saved(met.select("key", F.col("row").alias("node"), "size", (F.col("role") == 0).alias("own"), "exact", (~F.col("spared") & (offered >= least)).alias("asks"),
                           (F.get("capacity", F.col("role")) - F.col("gone")).alias("units"), "worth"), "met-lists")
    asked = saved(met.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("asks").alias("any")).where("n > 1 and any").select("key"), "asked-lists")
    return saved(met.join(asked, "key", "left_semi"), "lists")


def in_lots(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sets that ask in each list, in lots of about ``LOT``, and its band's own sets once for every lot.

    ``asking`` says how many sets ask in the list. A list is met in pairs, so a long one would keep a single task busy;
    its lots go to different tasks.
    """
    lots = F.ceil(F.col("asking") / LOT)
    asking = lists.where("asks").withColumn("lot", F.pmod(F.xxhash64("node"), lots))
    return asking, lists.where("own").withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), lots - 1)))


def candidates(asking: DataFrame, others: DataFrame, percent: int, within: Sequence[str] = ("key",), once: bool = False) -> DataFrame:
    """``node, other, shared``: pairs of different components that share as many units as linked sets of their sizes must.

    Sets meet where they agree in the columns ``within``. With ``once`` only the larger set of a pair asks for the other:
    what a set can spare is reckoned for partners up to its own size, so that the larger one finds all linked pairs.
    """
    others = others.select(*within, *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "own", "exact", "root")])
    fits = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent
    met = asking.where("asks").join(others, [*within]).where((F.col("root") != F.col("other_root")) & fits & F.expr("(own or other_own) and (exact or other_exact)"))
    if once:
        met = met.where(F.struct("size", "node") > F.struct("other_size", "other_node"))
    worth = F.when(F.col("other_exact"), F.col("worth")).otherwise(1)
    apart = F.floor((F.col("size") + F.col("other_size")) * (100 - percent) / (100 + percent))
    counted = met.groupBy("node", F.col("other_node").alias("other"), "own").agg(F.sum(worth).alias("shared"), F.first(F.col("units") - apart).alias("least"))
    return counted.where("shared >= least").select("node", "other", "shared")


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` (``a, b``) without those whose profiles alone differ too much for a link; saved."""

    @F.pandas_udf("long")
    def difference(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(column), np.uint8).reshape(-1, PLACES).astype(np.int16) for column in batch)
            yield pd.Series(np.abs(a - b).sum(axis=1, dtype=np.int64))

    a, b = (sets.select(F.col("row").alias(c), F.col("size").alias(f"{c}_size"), F.col("profile").alias(f"{c}_profile")) for c in "ab")
    apart = F.floor((F.col("a_size") + F.col("b_size")) * (100 - percent) / (100 + percent))
    return saved(pairs.distinct().join(a, "a").join(b, "b").where(difference("a_profile", "b_profile") <= apart).select("a", "b"), "pairs")


def shingles_of(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``node, shingles`` for the sets in ``pairs``, computed again from their texts; saved."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen = WordHashes(), set()
        for batch in batches:
            batch = batch[~(batch["node"].duplicated() | batch["node"].isin(seen))]
            seen.update(batch["node"])
            if len(batch):
                yield pd.DataFrame({"node": batch["node"], "shingles": [shingle_set(t, width, known).view(np.int64) for t in batch["text"]]})

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = saved(sets.select(F.col("row").alias("node"), F.col("key_id").alias("want_id"), F.col("key_text").alias("want_text"))
                   .join(nodes, "node"), "wanted-sets")
    match = F.col("key_id").eqNullSafe(F.col("want_id")) & F.col("key_text").eqNullSafe(F.col("want_text"))
    texts = docs.select(*row_keys(), "text").join(wanted, match).select("node", "text")
    return saved(texts.mapInPandas(read, "node long, shingles array<long>"), "shingle-sets")


def linked(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the saved, distinct ``pairs`` (``a, b``) whose sets overlap by ``percent``; saved."""
    shingles = shingles_of(docs, sets, pairs, width)
    left, right = (shingles.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    either = F.size("a_set") + F.size("b_set") - both
    return saved(pairs.join(left, "a").join(right, "b").where(100 * both >= percent * either).select("a", "b"), "links")


def still_open(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``lists`` whose list has sets of several components, with each set's ``root``; saved.

    ``asking`` is the number of sets that ask in the list.
    """
    roots = saved(connected_components(links), "roots")
    rooted = lists.drop("root", "asking").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count_if("asks").alias("asking")).where("low < high and asking > 0")
    return saved(rooted.join(several.select("key", "asking"), "key"), "open-lists")


def set_links(docs: DataFrame, rows: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between different sets, enough to join all that any links would join.

    In each of some rounds a few sets of every list stand for it, and each set is compared with those of them, in
    other components than its own, that it shares most with. This joins large groups by few comparisons. Then all
    pairs that are not joined yet and share enough lists are compared.
    """
    pair = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]
    lists = shared_lists(rows, sets).withColumn("root", F.col("node"))
    links = None
    for number in range(ROUNDS):
        order = F.struct(F.xxhash64("node", F.lit(number)), *["node", "size", "own", "exact", "root"])
        lot = F.pmod(F.xxhash64("node", F.lit(-number)), F.lit(STANDS))
        stands = lists.groupBy("key", lot).agg(F.min(order).alias("s")).select("key", "s.*")
        best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("shared"), "other")) <= TRIES
        most = candidates(lists, stands, percent).withColumn("best", best).where("best")
        found = linked(docs, sets, plausible(most.select(*pair), sets, percent), width, percent)
        links = found if links is None else links.union(found)
        lists = still_open(lists, links)
    rest = candidates(*in_lots(lists), percent, ("key", "lot"), once=True)
    return links.union(linked(docs, sets, plausible(rest.select(*pair), sets, percent), width, percent))


def overlap_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``key_id, key_text, size, component_id`` for every row of ``docs``.

    ``size`` counts the row's distinct shingles. ``component_id`` is the smallest ``doc_id`` that can be reached by
    links, the row's own included (null if none has one). Rows without words are linked with nothing.
    """
    rows = indexed_sets(docs, width, percent)
    groups = saved(rows.groupBy("digest").agg(F.min("row").alias("node"), F.min("key_id").alias("least"), F.count(F.lit(1)).alias("rows"),
                                              F.min(F.when(F.size("keys") > 0, F.col("row"))).alias("signed")), "distinct-sets")
    light = rows.select("row", "key_id", "key_text", "size", "profile", "capacity", "spare")
    sets = saved(light.join(groups.where("signed is not null").select(F.col("signed").alias("row")), "row"), "signed-sets")
    roots = saved(connected_components(set_links(docs, rows, sets, width, percent)), "set-roots")
    rooted = groups.join(roots, F.col("signed") == roots["node"], "left").select("digest", "rows", "least", F.coalesce("root", "signed", groups["node"]).alias("root"))
    rooted = saved(rooted, "rooted-sets")
    least = saved(rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("sets")), "components")
    groups = saved(attach(rooted, least, "root", "sets").select("digest", "rows", "component_id"), "set-groups")
    found = attach(rows.select("key_id", "key_text", "size", "digest"), groups, "digest", "rows")
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key_id"))
    return found.select("key_id", "key_text", "size", own.alias("component_id"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of distinct shingles and group: ``doc_id, n_shingles, component_id``."""
    groups = overlap_groups(documents(spark, folder, "doc_id", "text"))
    return groups.select(F.col("key_id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id")
