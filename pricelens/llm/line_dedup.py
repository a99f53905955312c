"""Removes lines that many documents share: navigation, licence notes, boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table, shielded, stored
from pricelens.llm.text import BLANKS, ascii_lower


def _line_keys(text: Column, min_length: int) -> Column:
    """128-bit key of every line, in order; null for lines too short to count."""

    def key(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))

    lines = F.transform(F.split(text, "\n"), lambda x: F.btrim(ascii_lower(x), F.lit(BLANKS)))
    return F.transform(lines, lambda x: F.when(F.char_length(x) >= min_length, key(x)))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Drops every line whose normalised form stands in ``min_documents`` rows or more.

    Lines are compared without blanks at both ends and with A-Z in lower case.
    Returns the columns of ``docs`` with the remaining lines as ``text``, plus
    ``n_lines`` (before dropping) and ``n_dropped``; input columns of these two
    names are replaced. Each row counts as one document, also where rows repeat.
    Null and empty texts are one empty line; lines shorter than ``min_length``
    after trimming always stay; a text that loses all lines becomes empty.

    Only line keys are shuffled for counting. The positions to drop return to
    each document as one array, and the text is cut where it lies.
    """
    docs, named = shielded(docs.drop("n_lines", "n_dropped"), ["doc_id", "text"])
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    keyed = stored(
        docs.select("doc_id", F.xxhash64("text").alias("content"), _line_keys(F.col("text"), min_length).alias("keys")),
        "line-keys",
    )
    # Stored, so that the join below shuffles both sides anew and Spark can split the key of a very common line.
    common = stored(
        keyed.select(F.explode(F.array_distinct("keys")).alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("key"),
        "common-lines",
    )
    dropped = (
        keyed.select("doc_id", "content", F.posexplode("keys").alias("position", "key"))
        .join(common, "key")
        .groupBy("doc_id", "content")
        .agg(F.collect_list("position").alias("positions"))
        .select(F.col("doc_id").alias("_doc_id"), F.col("content").alias("_content"), F.col("positions").alias("_positions"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_content"))
    lines = docs.join(dropped, same, "left").withColumn("_lines", F.split("text", "\n"))
    all_positions = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.when(F.col("_positions").isNull(), all_positions).otherwise(F.array_except(all_positions, "_positions"))
    cut = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return named(lines.select(
        *[F.when(F.col("_positions").isNull(), F.col("text")).otherwise(cut).alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_positions").isNull(), 0).otherwise(F.size(F.array_distinct("_positions"))).cast("long").alias("n_dropped"),
    ))


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of the remaining text of every document, lines of 10 or more documents dropped."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
