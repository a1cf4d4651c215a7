"""Merkle manifest of a documents table: one root digest that vouches for every row.

Each row is a leaf. The leaves of a language stand in the order of their ``doc_id``; runs of eight nodes are
hashed into one until a single node is left, and the languages' nodes are joined in the same way.

Nobody sorts the rows. Each language's ids are merged into a bitmap of 64-bit words, of which only those with an id
are stored, and each word counts the ids before it. A leaf's place is that count plus the set bits below its own.
Places then say in which block a node lies and in which slot of it, so blocks of 4096 slots are filled in any
order and four levels are hashed in one step.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.ordered import row_number_in_group, running_sum
from tabwright.session import saved

FAN = 8
STEP = 4
BLOCK = FAN**STEP
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_WORD = -(2**63)
NODE = "tree string, place long, levels int, digest string"
PATH = "tree string, place long, before array<string>, after array<string>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row: every field as its length in bytes, a colon and its value, or ``-`` for null.

    ``changed`` gives other values for some fields, such as those of a copy to be checked.
    """
    values = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree, doc_id, leaf, copy``) with ``place``, from 0 in each tree, and ``total``, the tree's leaves.

    Rows without an id come first. Rows that share an id, or have none, follow the order of their digests; only
    words of the bitmap that hold such rows are ranked by sorting.
    """
    bit = "cast(doc_id & 63 as int)"
    rows = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_WORD)))
    words = rows.groupBy("tree", "word").agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits"), F.count(F.lit(1)).alias("held"))
    words = running_sum(saved(words, "bitmap"), ["tree"], ["word"], "held", "upto")
    totals = words.groupBy("tree").agg(F.sum("held").alias("total"))
    directory = saved(words.join(totals, "tree").withColumn("clear", F.coalesce(F.bit_count("bits") == F.col("held"), F.lit(False))), "bitmap-ranks")
    ranked = rows.join(directory.where("clear"), ["tree", "word"]).withColumn("below", F.expr(f"bit_count(bits & ~shiftleft(-1L, {bit}))"))
    shared = rows.join(directory.where("not clear"), ["tree", "word"])
    shared = row_number_in_group(shared, ["tree", "word"], ["doc_id", "leaf", "copy"], "below").withColumn("below", F.col("below") - 1)
    keep = ["tree", "doc_id", "leaf", "copy", (F.col("upto") - F.col("held") + F.col("below")).alias("place"), "total"]
    return ranked.select(*keep).unionByName(shared.select(*keep))


def levels_above(total: Column) -> Column:
    """How often runs of eight must be hashed until one of ``total`` nodes is left."""
    powers = F.array(*[F.lit(FAN**i) for i in range(21)])
    return F.size(F.filter(powers, lambda p: p < total)).cast("int")


def slot_levels(block: pd.DataFrame) -> list[list[str]]:
    """The digests of a block by slot, and each level that is hashed from them."""
    slots = [""] * len(block)
    for place, digest in zip(block["place"].to_numpy() % BLOCK, block["digest"]):
        slots[place] = digest
    levels = [slots]
    for _ in range(min(STEP, block["levels"].iat[0])):
        last = levels[-1]
        levels.append([sha256("".join(last[i:i + FAN]).encode()).hexdigest() for i in range(0, len(last), FAN)])
    return levels


def siblings(levels: list[list[str]], slot: int) -> tuple[list[str], list[str]]:
    """What stands before and after the node of ``slot`` in its run, level by level."""
    before, after = [], []
    for level in levels[:-1]:
        first = slot - slot % FAN
        before.append("".join(level[first:slot]))
        after.append("".join(level[slot + 1:first + FAN]))
        slot //= FAN
    return before, after


def fold(digest: str, before: list[str], after: list[str]) -> str:
    """The root that follows from a leaf's digest and the siblings on its way."""
    for left, right in zip(before, after):
        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
    return digest


def block_of(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK).cast("long").alias("block")


def hash_blocks(nodes: DataFrame) -> DataFrame:
    """The nodes that four levels (or as many as are left) make of ``nodes``, saved."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        levels = slot_levels(block)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "levels": [max(0, block["levels"].iat[0] - STEP)], "digest": levels[-1]})

    return saved(nodes.groupBy("tree", block_of()).applyInPandas(top, NODE), "nodes")


def hash_trees(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and every table of nodes above them, the last with one node for each tree."""
    tables, most = [nodes], nodes.agg(F.max("levels")).first()[0] or 0
    for _ in range(max(1, -(-most // STEP))):
        tables.append(hash_blocks(tables[-1]))
    return tables


def paths(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The siblings on the way from every node of the first table to the root, given those of the last table's nodes."""

    def descend(block: pd.DataFrame, up: pd.DataFrame) -> pd.DataFrame:
        levels, rows = slot_levels(block), []
        for tree, place in zip(block["tree"], block["place"]):
            before, after = siblings(levels, place % BLOCK)
            rows.append((tree, place, before + list(up["before"].iat[0]), after + list(up["after"].iat[0])))
        return pd.DataFrame(rows, columns=["tree", "place", "before", "after"])

    for nodes in reversed(tables[:-1]):
        above = saved(nodes.groupBy("tree", block_of()).cogroup(above.groupBy("tree", "place")).applyInPandas(descend, PATH), "paths")
    return above


def proofs(docs: DataFrame, copy: Column | None = None) -> DataFrame:
    """Each row's place in the manifest and whether ``copy`` of it is genuine.

    Returns ``doc_id, leaf, subroot, root, proof, folded_root, verified``. ``proof`` holds the siblings' digests
    from the leaf's run up to the root. ``copy`` is the leaf digest of the row as it was received (the row's own if
    not given); it is folded with the proof, and the row is verified if that gives the root. All rows are leaves:
    a null differs from an empty text, repeated rows count each time, and an empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("1"), "lang"), F.lit("0")).alias("tree")  # null before all languages
    leaf = leaf_digest().alias("leaf")
    rows = docs.select(tree, F.col("doc_id").cast("long").alias("doc_id"), leaf, (leaf if copy is None else copy).alias("copy"))
    leaves = saved(placed_leaves(saved(rows, "leaf-digests")).withColumn("levels", levels_above(F.col("total"))), "leaves")
    nodes = leaves.select("tree", "place", "levels", F.col("leaf").alias("digest"))
    trees = hash_trees(nodes)
    named = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    named = saved(row_number_in_group(named, ["tree"], ["name"], "number"), "subroots")
    languages = named.select("tree", "name", (F.col("number") - 1).alias("place"), levels_above(F.lit(named.count())).alias("levels"), "digest")
    tops = hash_trees(languages.drop("name"))
    nothing = F.array().cast("array<string>")
    way = paths(tops, tops[-1].select("tree", "place", nothing.alias("before"), nothing.alias("after")))
    root = tops[-1].first()
    subroots = saved(languages.join(way, ["tree", "place"]).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"),
        F.lit(root and root["digest"]).cast("string").alias("root")), "subroot-paths")
    blocks = paths(trees[1:], subroots.drop("subroot", "root"))
    blocks = blocks.join(subroots.select("tree", "subroot", "root"), "tree")

    def prove(block: pd.DataFrame, up: pd.DataFrame) -> pd.DataFrame:
        levels, way = slot_levels(block), up.iloc[0]
        proof, folded = [], []
        for place, received in zip(block["place"], block["copy"]):
            before, after = siblings(levels, place % BLOCK)
            before += list(way["before"])
            after += list(way["after"])
            proof.append("".join([a + b for a, b in zip(before, after)]))
            folded.append(fold(received, before, after))
        out = block[["doc_id", "digest"]].assign(subroot=way["subroot"], root=way["root"], proof=proof, folded_root=folded)
        return out.rename(columns={"digest": "leaf"})

    found = leaves.withColumnRenamed("leaf", "digest").groupBy("tree", block_of()).cogroup(blocks.groupBy("tree", "place")).applyInPandas(
        prove, "doc_id long, leaf string, subroot string, root string, proof string, folded_root string")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
