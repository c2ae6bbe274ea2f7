"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, but never more than a few
times what it has. Its documents are first taken whole as often as all of them
fit into the share. For what is left of it, documents are ranked by random
odds divided by their inclusion odds (Pareto order sampling), and the first
ones that fill it are taken once more. The random odds come from the document
id, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelrank.llm.tables import running_total
from reelrank.session import written

# Parts of a word's share that are taken for rounding errors.
ROUNDING = 1e-9


def word_count(text: Column) -> Column:
    """Runs of characters other than spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], most_times: int) -> DataFrame:
    """``sources`` (``source, source_size``) with ``number``, their place by name, null last, and ``target``.

    ``weights`` repeat over the sources in that order. The targets add up to
    all sizes. None is above ``most_times`` its source's size; what that takes
    from a source goes to the others by weight.
    """
    placed = running_total(sources, F.lit(1), [F.col("source").isNull(), F.col("source")]).withColumnRenamed("before", "number")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    placed = written(placed.withColumns({"weight": weight, "most": F.col("source_size") * most_times}), "mix-sources")
    # Words for each unit of weight. It rises as sources fill up, until no more do.
    level = 0.0
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        total, held, free = placed.agg(F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        risen = ((total or 0) - (held or 0)) / free if free else level
        if risen <= level * (1 + ROUNDING):
            break
        level = risen
    return placed.select("source", "number", "source_size", F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: list[float], most_times: int = 3, preference: Column | None = None, seed: int = 1,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often each document enters the mix: ``doc_id, size, source_size, target, taken, copies``.

    ``size`` is the document's number of words, ``taken`` how many the mix takes
    of it in ``copies`` whole copies, ``target`` the words that its source
    shall give. ``preference`` multiplies a document's inclusion odds; it may
    use the column ``size``, and null counts as 1.

    The documents that fill a source's share leave a gap smaller than the next
    one. One more document, the one that fits best, goes there if it brings the
    source closer to its target, which is thus missed by half a document at most.

    Null and empty texts have no words; they come with size 0. Null sources are
    one source, the last. Every row counts by itself, also one that repeats an
    id or a whole row. No documents give no rows.
    """
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_times)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + ROUNDING)).otherwise(0)
    sources = sources.withColumn("whole", whole).withColumn("room", F.col("target") - F.col("whole") * F.col("source_size"))
    rows = sized.join(written(sources, "mix-targets").withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")

    chance = F.greatest(F.col("room") / F.greatest("source_size", F.lit(1)), F.lit(ROUNDING))
    liked = F.greatest(F.coalesce(F.lit(1.0) if preference is None else preference.cast("double"), F.lit(1.0)), F.lit(ROUNDING))
    luck = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id")), 12) + 0.5) / 2**52
    rows = rows.withColumn("place", luck / (1 - luck) / (chance / (1 - chance) * liked))
    rows = written(running_total(rows, F.col("size"), [F.col("place"), F.col("id"), F.col("size")], ("number",)), "mix-order")

    fits = F.col("before") + F.col("size") <= F.col("room")
    gaps = (rows.groupBy("number").agg(F.first("room").alias("all"), F.sum(F.when(fits, F.col("size"))).alias("filled"))
            .select("number", (F.col("all") - F.coalesce("filled", F.lit(0))).alias("gap")))
    late = rows.where(~fits & (F.col("size") > 0)).join(written(gaps, "mix-gaps"), "number").withColumn("off", F.abs(F.col("size") - F.col("gap")))
    # A row with words is known by its source and the words before it.
    last = (late.where("off < gap").groupBy("number").agg(F.min(F.struct("off", "before")).alias("best"))
            .select("number", F.col("best.before").alias("last")))
    copies = F.col("whole") + F.when((F.col("size") > 0) & (fits | (F.col("before") == F.col("last"))), 1).otherwise(0)
    return (rows.join(written(last, "mix-last"), "number", "left").withColumn("copies", copies)
            .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))
