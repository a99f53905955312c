"""What the daily files delivered: how complete each is, and which of them repeat another's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.lines import LINE_KEY, REJECT_REASONS, dated_files, validate_quotes
from pricelens.operators.materialize import reusable


def file_load_report(quotes: DataFrame, drops: DataFrame) -> DataFrame:
    """One row per file that is listed in ``drops`` or has lines in ``quotes``.

    Missing lines are counted from the greatest line number, without listing them.
    The counts per reject reason and of valid lines add up to ``lines``.
    """
    reason = F.col("reject_reason")
    numbered = F.count_if(F.col("line_no") > 0)
    files = validate_quotes(quotes.select(*LINE_KEY, "product_id", "price", "sales_volume")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.greatest(F.max("line_no"), F.lit(0)) - numbered).alias("missing_lines"),
        *[F.count_if(reason == r).alias(r) for r in REJECT_REASONS],
        F.count_if(reason.isNull()).alias("valid"),
    )
    listing = drops.select(F.col("file_key").alias("source_file")).distinct().withColumn("listed", F.lit(True))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in files.columns if c != "source_file"]
    return files.join(listing, "source_file", "full").select("source_file", F.coalesce("listed", F.lit(False)).alias("listed"), *counts)


def repeated_files(quotes: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Pairs of files that share ``least_share`` or more of the contents of the smaller one.

    A line's content is all that it says, without its place and time of arrival; 128 bits
    of hash stand for it. Of n contents, a file can lack fewer than n minus the
    least number it must share, so looking up one more than that finds every partner.
    The rarest are looked up: most lines stand in one file only, and a file with
    enough of these is never compared with any other.
    """
    said = [c for c in quotes.columns if c not in (*LINE_KEY, "ingest_ts")]
    # A null leaves a hash as it was, so the places of the nulls are hashed as well.
    values = [F.concat(*[F.col(c).isNull().cast("string") for c in said]), *said]
    content = ["a", "b"]
    held = reusable(quotes.select("source_file", F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")).distinct())
    common = held.groupBy(*content).agg(F.count(F.lit(1)).alias("files")).where("files > 1")
    shared = reusable(held.join(common, content))
    sizes = held.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))

    by_files = shared.groupBy("source_file", "files").agg(F.count(F.lit(1)).alias("here"))
    in_order = Window.partitionBy("source_file").orderBy("files")
    steps = by_files.join(sizes, "source_file").select(
        "*", F.sum("here").over(in_order).alias("upto"), F.sum("here").over(Window.partitionBy("source_file")).alias("n_shared")
    )
    least = F.ceil(F.col("n") * least_share)
    # Contents to look up beyond those that no other file has.
    wanted = F.col("n_shared") - least + 1
    looked_up = steps.where((wanted > 0) & (F.col("upto") - F.col("here") < wanted)).select("source_file", "files")

    small = shared.join(looked_up, ["source_file", "files"]).join(sizes, "source_file").select(*content, F.col("source_file").alias("small"), "n")
    large = shared.join(sizes, "source_file").select(*content, F.col("source_file").alias("large"), F.col("n").alias("n_large"))
    smaller = F.struct("n", "small") < F.struct(F.col("n_large"), F.col("large"))
    pairs = small.join(large, content).where(smaller).select("small", "large", "n").distinct()
    counted = (
        pairs.join(shared.select(*content, F.col("source_file").alias("small")), "small")
        .join(shared.select(*content, F.col("source_file").alias("large")), ["large", *content])
        .groupBy("small", "large", "n")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= least)
    )

    arrivals = quotes.groupBy("source_file").agg(F.min("ingest_ts").alias("arrived"))
    files = reusable(dated_files(quotes).join(arrivals, "source_file").select(F.struct("arrived", "source_file").alias("file"), "file_ok"))
    for side in ("small", "large"):
        of_side = files.select(F.col("file.source_file").alias(side), F.col("file").alias(f"{side}_file"), F.col("file_ok").alias(f"{side}_ok"))
        counted = counted.join(of_side, side)
    return counted.select(
        F.least("small_file", "large_file")["source_file"].alias("first_file"),
        F.greatest("small_file", "large_file")["source_file"].alias("repeat_file"),
        "shared",
        (F.col("shared") / F.col("n")).alias("share"),
        (F.col("small_ok") & F.col("large_ok")).alias("both_loaded"),
    )
