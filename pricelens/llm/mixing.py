"""Mixes sources to target weights by repeating or cutting each source at its exact budget."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table, shielded, stored
from pricelens.llm.text import WORD, count_words


def _weight(weights: Sequence[float] | Mapping[str, float]) -> Column:
    """Weight of a source: by name, or by its place among the sorted sources."""
    if isinstance(weights, Mapping):
        by_name = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        return F.coalesce(F.try_element_at(by_name, F.coalesce("source", F.lit(""))), F.lit(0.0)).cast("double")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))


def source_targets(sizes: DataFrame, weights: Sequence[float] | Mapping[str, float], max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sizes`` (one row per source, with ``source_size``).

    Sources share the total by weight; none gets more than ``max_epochs`` times
    its size, and what is cut off goes to the others by weight. In order of
    size per weight, the capped sources come first, so running sums find the
    level at which the rest is shared.
    """
    order = Window.orderBy(F.try_divide("_cap", "_weight").asc_nulls_last(), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (
        sizes.withColumn("_weight", _weight(weights))
        .withColumn("_cap", F.col("source_size") * float(max_epochs))
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_level", F.try_divide(F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)), F.sum("_weight").over(rest)))
        .withColumn("_free", F.col("_weight") * F.col("_level") < F.col("_cap"))
        .withColumn("_level", F.first(F.when(F.col("_free"), F.col("_level")), ignorenulls=True).over(everything))
    )
    target = F.least("_cap", F.col("_weight") * F.coalesce("_level", F.lit(math.inf)))
    return shared.select("source", "source_size", F.when(F.col("_weight") > 0, target).otherwise(0.0).alias("target"))


def _keyed(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), docs["doc_id"])


def plan_mix(sized: DataFrame, weights: Sequence[float] | Mapping[str, float], max_epochs: float) -> DataFrame:
    """One row per source that says how much of it the mix takes.

    ``sized`` holds ``source``, ``size`` and the random ``key`` of every document.
    The mix takes each source ``epochs`` times in full and once more up to the
    document with ``cut_key``, from which ``cut_left`` words are still taken.

    Keys are dealt into ranges; prefix sums over the ranges find the range that
    holds the cut, and prefix sums inside that range find the document. Either
    step sorts about the square root of a source's documents.
    """
    bits = max(4, math.ceil(math.log2(sized.count() + 1) / 2))
    sized = sized.withColumn("range", F.shiftright("key", 64 - bits))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    plan = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)).withColumn(
        "left", budget - F.col("epochs") * F.col("source_size")
    )

    def cut(sums: DataFrame, by: str) -> DataFrame:
        """The row of ``sums`` in which each source's running sum passes ``left``, and what is left there."""
        running = F.sum("size").over(Window.partitionBy("source").orderBy(by))
        return (
            sums.withColumn("_before", running - F.col("size"))
            .where((F.col("_before") <= F.col("left")) & (F.col("left") < F.col("_before") + F.col("size")))
            .withColumn("left", F.col("left") - F.col("_before"))
            .drop("_before")
        )

    def with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")

    ranges = cut(with_source(sized.groupBy("source", "range").agg(F.sum("size").alias("size")), plan.select("source", "left")), "range")
    inside = with_source(sized, ranges.select("source", F.col("range").alias("cut_range"), "left")).where(F.col("range") == F.col("cut_range"))
    cuts = cut(inside.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("left").alias("left")), "key")
    cuts = cuts.select("source", F.col("key").alias("cut_key"), F.col("left").alias("cut_left"), F.col("size").alias("cut_size"))
    return stored(with_source(plan.drop("left"), cuts, "left"), "mix-plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.select([F.col(c).alias(f"_{c}") for c in plan.columns])
    return rows.join(plan, rows["source"].eqNullSafe(plan["_source"]), "left")


def _cut_words(size: Column) -> Column:
    """Words taken from a document at the cut; repeated rows with one key share them by size."""
    return F.when(F.col("_cut_size") > 0, F.floor(F.col("_cut_left") * size / F.col("_cut_size"))).otherwise(0).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] | Mapping[str, float] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: documents of ``docs``, repeated, left out or cut so that sources meet their targets.

    ``weights`` names a weight per source, or gives weights that repeat over the
    sources in code-point order (null last). The mix is as large as ``docs``,
    measured in words. Documents come in the order of a hash of ``doc_id``, so
    reruns agree. A document at the cut is shortened after its last taken word.
    Columns are those of ``docs``; null and blank texts hold no words and are
    left out, as are sources whose target is 0.
    """
    docs, named = shielded(docs, ["doc_id", "text", "source"])
    key = _keyed(docs, seed)
    sized = stored(docs.select("source", count_words(F.col("text")).alias("size"), key.alias("key")), "mix-sizes")
    rows = _with_plan(docs.withColumn("_key", key), plan_mix(sized, weights, max_epochs))
    full = F.col("_epochs") + F.when(F.col("_key") < F.col("_cut_key"), 1).otherwise(0)
    words = F.when(F.col("_key") == F.col("_cut_key"), _cut_words(count_words(F.col("text")))).otherwise(0)
    # The piece after the last taken word is what split() leaves unsplit; leading blanks add one empty piece.
    leading = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    beyond = F.element_at(F.split("text", F.lit(r"[\x20\x09-\x0D]+"), (F.col("_words") + leading + 1).cast("int")), -1)
    shortened = F.rtrim(F.substring("text", F.lit(1), (F.char_length("text") - F.char_length(beyond)).cast("int")))
    texts = F.concat(
        F.array_repeat("text", F.col("_full").cast("int")),
        F.when(F.col("_words") >= count_words(F.col("text")), F.array("text")).when(F.col("_words") > 0, F.array(shortened)).otherwise(F.array().cast("array<string>")),
    )
    rows = rows.where(F.col("text").rlike(WORD)).withColumns({"_full": full, "_words": words})
    return named(rows.withColumn("_text", F.explode(texts)).select([F.col("_text").alias("text") if c == "text" else F.col(c) for c in docs.columns]))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a 5:2:1 mix of the sources takes, repeats counted."""
    docs = read_table(spark, root, "documents")
    sized = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), _keyed(docs, 0).alias("key")), "mix-sizes")
    rows = _with_plan(sized, plan_mix(sized.select("source", "size", "key"), (5, 2, 1), 3))
    once_more = F.when(F.col("key") < F.col("_cut_key"), F.col("size")).when(F.col("key") == F.col("_cut_key"), _cut_words(F.col("size"))).otherwise(0)
    return rows.select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), (F.col("_epochs") * F.col("size") + once_more).cast("long").alias("taken")
    )
