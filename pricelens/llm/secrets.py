"""Finds credentials in text and keeps a ledger, so that no content is scanned twice for one rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table, shared_path, shielded


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if group ``group`` has ``min_length`` characters; raise ``version`` with each change."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + EXTRA_RULES
LEDGER = "blob binary, kind string, version int, matches array<struct<gap: int, length: int, valid: boolean>>"


def _matches(rule: Rule) -> Column:
    """For each match in ``text``: characters since the previous one, its length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    value = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else whole
    found = F.transform(
        F.arrays_zip(F.split("text", rule.pattern).alias("gap"), whole.alias("whole"), value.alias("value")),
        lambda m: F.struct(
            F.char_length(m["gap"]).alias("gap"), F.char_length(m["whole"]).alias("length"), (F.char_length(m["value"]) >= rule.min_length).alias("valid")
        ),
    )
    # The text after the last match is a gap without a match.
    found = F.filter(found, lambda m: m["length"].isNotNull())
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(F.array())


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Adds ``secrets`` to ``docs``: an array of (start, place, kind, end) in order of start, then of ``rules``.

    Offsets count characters; ``place`` is the rule's place in ``rules``. Every
    distinct text is a blob, addressed by its SHA-256. The Parquet table
    ``ledger`` records which blobs were scanned under which rule and version;
    only the missing pairs are scanned and then appended, and findings reach
    every row with the same text. Null counts as an empty text. A column
    ``secrets`` of the input is replaced.
    """
    spark = docs.sparkSession
    docs, named = shielded(docs.drop("secrets"), ["text"])
    docs = docs.withColumn("_blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    in_force = F.array_contains(current, F.struct("kind", "version"))
    seen = _read_ledger(spark, ledger).where(in_force).groupBy("blob").agg(F.collect_set("kind").alias("seen"))
    blobs = docs.select(F.col("_blob").alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    unseen = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    scans = F.array(
        *[
            F.when(~F.array_contains("seen", rule.kind), F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), _matches(rule).alias("matches")))
            for rule in rules
        ]
    )
    unseen.where(F.size("seen") < len(rules)).select("blob", F.explode(F.filter(scans, lambda s: s.isNotNull())).alias("scan")).select(
        "blob", "scan.*"
    ).write.mode("append").parquet(ledger)

    one_scan = Window.partitionBy("blob", "kind").orderBy("position")
    place = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind")).cast("int") - 1
    findings = (
        _read_ledger(spark, ledger)
        .where(in_force & (F.size("matches") > 0))
        # Runs that overlapped may both have added a scan.
        .groupBy("blob", "kind")
        .agg(F.first("matches").alias("matches"))
        .select("blob", "kind", F.posexplode("matches").alias("position", "match"))
        .withColumn("end", F.sum(F.col("match.gap") + F.col("match.length")).over(one_scan))
        .where("match.valid")
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct((F.col("end") - F.col("match.length")).alias("start"), place.alias("place"), "kind", "end"))).alias("secrets"))
        .withColumnRenamed("blob", "_found")
    )
    joined = docs.join(findings, F.col("_blob") == F.col("_found"), "left").drop("_blob", "_found")
    none = F.array().cast(findings.schema["secrets"].dataType)
    return named(joined.withColumn("secrets", F.coalesce("secrets", none)))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document, scanned against a new, empty ledger."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan_secrets(docs, shared_path(spark, "secret-ledger")).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
