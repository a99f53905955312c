"""Turns raw documents into a training corpus of token ids.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last one writes token files and describes their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontamination import find_contamination, is_contaminated
from pricelens.llm.language import UNKNOWN, identify_language, sample_languages
from pricelens.llm.membership import split_by_ids
from pricelens.llm.mixing import mix_sources
from pricelens.llm.near_duplicates import near_duplicates
from pricelens.llm.tables import read_table, stored
from pricelens.llm.tokens import token_digest

#: Text in a known language takes 2 to 5 bits a character to code with samples of it; other scripts and noise take far more.
MOST_BITS = 7.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters or unlike every labelled language, and fills in missing languages."""
    found = identify_language(docs, sample_languages(docs.select("text", "lang")))
    known = (F.col("language.lang") != UNKNOWN) & (F.col("language.bits") <= MOST_BITS)
    return found.where(known).withColumn("lang", F.coalesce("lang", "language.lang")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, one with the smallest id.

    Ids may repeat or be missing, so rows are numbered and compared by number. Only
    the rows to drop, and few others, are moved to find them.
    """
    numbered = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered.select(F.col("row_number").alias("doc_id"), "text"))
    groups = stored(groups.select(F.col("doc_id").alias("row_number"), "component_id"), "document-groups")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash"), "row_number").alias("place")
    first = groups.join(numbered.select("row_number", place), "row_number").groupBy("component_id").agg(F.min("place")["row_number"].alias("row_number"))
    dropped = stored(groups.select("row_number").join(first, "row_number", "left_anti"), "repeated-documents")
    some, others = split_by_ids(numbered, "row_number", dropped)
    return others.union(some.join(dropped, "row_number", "left_anti").select(numbered.columns)).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(~is_contaminated()).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats, drops or cuts documents so that the sources weigh 5, 2 and 1 in turn."""
    return mix_sources(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Stores the token ids of all documents and returns the place, length and checksum of each."""
    return token_digest(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table under ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
