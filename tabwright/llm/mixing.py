"""Mixing sources to target weights by weighted sampling without replacement.

Each document gets an exponential random key divided by its quality weight
(Efraimidis and Spirakis), so better documents tend to come first. A source
whose budget exceeds its own size is first taken whole as often as it fits;
the rest of the budget goes down the source's sorted keys until their running
total of words reaches it. Keys come from a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.rows import documents
from tabwright.operators.ordered import row_number_in_group, running_sum
from tabwright.session import saved

PATTERN = (5.0, 2.0, 1.0)
WORD_OR_GAP = r"^[\x20\x09-\x0D]+|([^\x20\x09-\x0D])[^\x20\x09-\x0D]*[\x20\x09-\x0D]*"
SYMBOLS = r"[0-9#*$%&|<>{}\[\]\\^~=+_@/]+"


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for null.

    The text is read once: only the first letter of each word is kept, and these are counted.
    """
    letters = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WORD_OR_GAP, "$1")
    return F.length(letters).cast("long")


def quality_weight(text: str = "text") -> Column:
    """From 0.1 to 1: the share of the text's characters that aren't digits or symbols."""
    c = F.coalesce(F.col(text), F.lit(""))
    return 0.1 + 0.9 * F.length(F.regexp_replace(c, SYMBOLS, "")) / F.greatest(F.length(c), F.lit(1))


def sampling_key(seed: int, doc_id: str = "doc_id", text: str = "text") -> Column:
    """-ln(u) / weight, with u in (0, 1) hashed from the seed, the id and the text."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12) + 0.5) / float(2**52)
    return -F.ln(u) / quality_weight(text)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, pattern: Sequence[float] = PATTERN) -> DataFrame:
    """Word budgets: ``source, source_size, target``.

    Sources in code-point order (null last) weigh ``pattern``, repeated. Together they get
    ``share`` times all words, none more than ``most`` times its own; what a source can't
    take is shared among the others by weight. The cut is found in one pass: sources fill
    up in order of cap over weight, so the final rate is the first at which the next source doesn't fill up.
    """
    named = sizes.withColumn("no_name", F.col("source").isNull())
    ranked = row_number_in_group(named, [], ["no_name", "source"], "rank")
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    ranked = ranked.withColumn("weight", F.get(weights, ((F.col("rank") - 1) % len(pattern)).cast("int")))
    ranked = ranked.withColumn("cap", most * F.col("source_size")).withColumn("fills_at", F.col("cap") / F.col("weight"))
    order = ["fills_at", "rank"]
    filled = running_sum(running_sum(ranked, [], order, "cap", "caps"), [], order, "weight", "weights")
    filled = saved(filled, "source-budgets")
    total = filled.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, all_weight = share * float(total[0] or 0), float(total[1] or 1)
    rate = (budget - F.col("caps") + F.col("cap")) / (all_weight - F.col("weights") + F.col("weight"))
    final = filled.where(F.col("fills_at") >= rate).agg(F.min_by(rate, F.struct(*order))).first()[0]
    target = F.col("cap") if final is None else F.least("cap", F.col("weight") * F.lit(float(final)))
    return filled.select("source", "source_size", target.alias("target"))


def source_cuts(rows: DataFrame, share: float = 1.5) -> DataFrame:
    """What the mix takes of each source: ``source, source_size, target, epochs, cut``.

    ``rows`` has ``source, size, sample_key``. A document is taken ``epochs`` times, and once more if its key
    is at most ``cut`` (null: none). A document enters while its middle word is within the budget,
    so a source ends within half a document of its target. Rows with equal keys (repeated rows) go together.
    """
    sizes = saved(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = saved(source_targets(sizes, share).withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")), "source-targets")
    summed = running_sum(rows, ["source"], ["sample_key"], "size", "so_far").withColumnRenamed("source", "from")
    within = F.col("so_far") - F.col("size") / 2.0 <= F.col("target") - F.col("epochs") * F.col("source_size")
    cuts = (summed.join(targets, F.col("from").eqNullSafe(F.col("source"))).where(within & (F.col("size") > 0))
            .groupBy("from").agg(F.max("sample_key").alias("cut")))
    return saved(targets.join(cuts, F.col("from").eqNullSafe(F.col("source")), "left").drop("from"), "source-cuts")


def _with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` (with ``source, sample_key``) and how often the mix takes each: ``copies``."""
    wanted = cuts.withColumnRenamed("source", "of")
    extra = F.coalesce((F.col("sample_key") <= F.col("cut")).cast("int"), F.lit(0))
    return rows.join(wanted, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", F.col("epochs") + extra)


def mix_sources(docs: DataFrame, share: float = 1.5, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it.

    Only small rows are sorted; the texts are filtered where they are read, by their source's cut.
    """
    sized = saved(docs.select("source", word_count().alias("size"), sampling_key(seed).alias("sample_key")), "mix-keys")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", sampling_key(seed).alias("sample_key"))
    taken = _with_copies(rows, source_cuts(sized, share)).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_words(spark: SparkSession, folder: str, share: float = 1.5, seed: int = 17) -> DataFrame:
    """Words that the mix takes of every document: ``doc_id, size, source_size, target, taken``."""
    docs = documents(spark, folder, "doc_id", "text", "source")
    sized = saved(docs.select("doc_id", "source", word_count().alias("size"), sampling_key(seed).alias("sample_key")), "mix-keys")
    return _with_copies(sized, source_cuts(sized.select("source", "size", "sample_key"), share)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
