"""Mixing sources to target weights by exact token budgets.

Every document gets a hash-random key.  Within a source, documents stand in key
order; running totals of their sizes show at which key the source's budget is
used up.  A budget beyond the source's own size takes whole epochs first.  The
running totals are built in two levels, equal key ranges and the documents of a
range, with about as many ranges as a range has documents, so no source, however
large, is summed up in one task.  The result of the search is one cut per source,
which is then applied to the documents where they are: texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import work_table

MOST_EPOCHS = 3
KEY_BITS = 40


def mixing_key(doc_id: Column, seed: int) -> Column:
    """A hash-random number below 2**40, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - KEY_BITS)


def source_targets(totals: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and share the
    total size by them.  A target stops at ``MOST_EPOCHS`` times its source's size; the
    excess goes to the others by weight.  With sources ordered by cap over weight,
    those that come before the common level are the capped ones.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_cap = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        totals.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
        .withColumn("_cap", MOST_EPOCHS * F.col("source_size").cast("double"))
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onward))
        .withColumn("_level", F.min(F.when(F.col("_ratio") >= F.col("_level"), F.struct("_ratio", "_level"))).over(everything)["_level"])
        .select("source", "source_size", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))).alias("target"))
    )


def source_cuts(sizes: DataFrame, weights: Sequence[float], seed: int) -> DataFrame:
    """One row per source: its target, whole epochs, and the key at which the last epoch ends.

    ``sizes`` has doc_id, source and size and is read several times, so it should be a
    stored table.  Documents that share a key (repeated ids) count as one entry.
    """
    totals = work_table(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs")), "mix-sources")
    budgets = work_table(
        source_targets(totals.select("source", "source_size"), weights)
        .withColumn("_budget", F.least(F.round("target").cast("long"), MOST_EPOCHS * F.col("source_size")))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("_budget") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("_rest", F.col("_budget") - F.col("epochs") * F.col("source_size"))
        .join(totals.select(F.col("source").alias("_s"), F.ceil(F.sqrt("_docs")).cast("long").alias("_ranges")), F.col("source").eqNullSafe(F.col("_s")))
        .drop("_s"),
        "mix-budgets",
    )
    entries = (
        sizes.withColumn("_key", mixing_key(F.col("doc_id"), seed))
        .join(budgets.select(F.col("source").alias("_s"), "_ranges"), F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("_range", F.shiftright(F.col("_key") * F.least("_ranges", F.lit(1 << 22)), KEY_BITS))
        .groupBy("source", "_range", "_key").agg(F.sum("size").alias("_size"))
    )
    ranges = entries.groupBy("source", "_range").agg(F.sum("_size").alias("_size"))
    ends = F.sum("_size").over(Window.partitionBy("source").orderBy("_range"))
    # The range in which the budget ends, then the entry within it.
    found = (
        ranges.withColumn("_end", ends)
        .join(budgets.select(F.col("source").alias("_s"), "_rest"), F.col("source").eqNullSafe(F.col("_s")))
        .where((F.col("_end") > F.col("_rest")) & (F.col("_end") - F.col("_size") <= F.col("_rest")) & (F.col("_size") > 0))
        .select("_s", "_range", (F.col("_rest") - F.col("_end") + F.col("_size")).alias("_left"))
    )
    cut = (
        entries.join(found.withColumnRenamed("_range", "_r"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
        .withColumn("_end", F.sum("_size").over(Window.partitionBy("source").orderBy("_key")))
        .where((F.col("_end") > F.col("_left")) & (F.col("_end") - F.col("_size") <= F.col("_left")) & (F.col("_size") > 0))
        .select("_s", F.col("_key").alias("cut_key"), ((F.col("_left") - F.col("_end") + F.col("_size")) / F.col("_size")).alias("cut_share"))
    )
    return budgets.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left").select("source", "source_size", "target", "epochs", "cut_key", "cut_share")


def mix_sources(docs: DataFrame, sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (of its source) and ``taken``, in units of ``size``.

    ``docs`` has doc_id, source and size; ``sizes`` is a stored table of the same three
    columns.  A document is taken whole once per epoch, and once more if its key comes
    before its source's cut; the one at the cut gives the share that fills the budget
    exactly.  Rows that repeat an id stand at the same key and share a cut by size.
    Null sources form one source; sources without any words have a target of 0.
    Existing columns named like the three new ones are replaced.
    """
    cuts = work_table(source_cuts(sizes, weights, seed), "mix-cuts")
    cuts = cuts.select(F.col("source").alias("_source"), F.struct(*(c for c in cuts.columns if c != "source")).alias("_cut"))
    key = mixing_key(F.col("doc_id"), seed)
    last = F.when(F.col("_cut.cut_key").isNull() | (key > F.col("_cut.cut_key")), 0).when(key < F.col("_cut.cut_key"), F.col("size")).otherwise(F.floor(F.col("size") * F.col("_cut.cut_share")))
    kept = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    return docs.select(*kept).join(cuts, F.col("source").eqNullSafe(F.col("_source"))).select(*kept, "_cut.source_size", "_cut.target", (F.col("_cut.epochs") * F.col("size") + last).cast("long").alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes: whole texts for full epochs, and for a document
    at its source's cut the leading words that its share covers.  Documents without
    words are kept once, since they use no budget."""
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    rest = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    lead = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)")), 1, F.greatest("_words", F.lit(1))), "")
    return mixed.withColumn("_words", F.explode(copies)).withColumn("text", F.when(F.col("_words") > 0, lead).otherwise(F.col("text"))).drop("_words")
