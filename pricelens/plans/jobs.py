"""End-to-end jobs: full refresh, CSV export, T+1 daily increment, late-day restatement.

Each job writes under a lake folder (see :class:`pricelens.plans.lake.Lake`)
and returns the table it stored, read back, so every downstream step reads
stored data instead of recomputing a long lineage. The fact and index of the
increment jobs are split by day, so replacing one day never touches the rest
of its month.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.labels import INDEX_COLUMNS
from pricelens.operators import basket as bk
from pricelens.operators import index as ix
from pricelens.operators import lines as ln
from pricelens.plans import inputs
from pricelens.plans.indices import COMPUTE_PRICE_INDEX_SQL
from pricelens.plans.lake import FACT_SCHEMA, FACT_SORT, INDEX_SCHEMA, INDEX_SORT, Lake, job_lake
from pricelens.sources import read_quotes
from pricelens.sources.sinks import (
    export_index_csv as write_index_csv,
)
from pricelens.sources.sinks import (
    has_table,
    overwrite_table,
    read_partitioned,
    register_table,
    replace_day,
    report_count,
    write_partitioned,
)

log = logging.getLogger(__name__)

# Day indexed by the registered daily_increment run.
INCREMENT_DAY = _dt.date(2025, 6, 18)
# Arrival cutoff of the earlier state restated by late_day_recompute.
LATE_CUTOFF = _dt.datetime(2025, 12, 1, tzinfo=_dt.timezone.utc)
DEFAULT_DATABASE = "pricelens"


# ------------------------------------------------------------------ full refresh

def full_refresh_job(
    spark: SparkSession,
    raw_root: str,
    lake: Lake,
    database: str | None = DEFAULT_DATABASE,
    limit_files: int | None = None,
    skip_daily: bool = False,
) -> DataFrame:
    """Rebuild dimensions, quarantine, fact, index and CSV export from raw; safe to rerun.

    Every table is replaced whole, so a second run leaves identical tables.
    The index is computed from the stored fact and dimensions.
    ``limit_files`` loads only the first N valid daily files in key order (a
    smoke run; ``None`` loads all), and ``skip_daily`` keeps the stored fact
    and rebuilds everything else.
    """
    overwrite_table(inputs.categories(spark, raw_root), lake.categories)
    overwrite_table(inputs.products(spark, raw_root), lake.products)
    quotes = read_quotes(spark, raw_root)
    if limit_files is not None:
        first = (
            ln.dated_files(quotes).where(F.col("file_ok")).select("source_file")
            .orderBy("source_file").limit(limit_files)
        )
        quotes = quotes.join(first, "source_file", "left_semi")
    if not skip_daily:
        rejected = ln.validate_quotes(quotes).where(F.col("reject_reason").isNotNull())
        overwrite_table(rejected, lake.quarantine)
        write_partitioned(inputs.fact(spark, raw_root, quotes, reuse=False), lake.fact, FACT_SORT, ranged=True)

    categories = spark.read.parquet(lake.categories)
    products = spark.read.parquet(lake.products)
    fact = read_partitioned(spark, lake.fact, FACT_SCHEMA)
    write_partitioned(ix.compute_price_index(fact, products, categories), lake.index, INDEX_SORT)
    index = read_partitioned(spark, lake.index, INDEX_SCHEMA).select(*INDEX_COLUMNS)
    write_index_csv(index, lake.result)

    tables = {
        "dim_category": categories,
        "dim_product": products,
        "quarantine_quotes": spark.read.parquet(lake.quarantine),
        "fact_sku_daily_price": fact,
        "price_index_daily": index,
    }
    for name, df in tables.items():
        report_count(df, name)
    if database:
        for name, path, partitioned in [
            ("dim_category", lake.categories, False),
            ("dim_product", lake.products, False),
            ("fact_sku_daily_price", lake.fact, True),
            ("price_index_daily", lake.index, True),
        ]:
            register_table(spark, database, name, path, partitioned)
    return index


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild everything from the raw tables under ``root`` and return the index table."""
    database = spark.conf.get("pricelens.database", DEFAULT_DATABASE)
    return full_refresh_job(spark, root, job_lake(spark, "full_refresh", root), database)


FULL_REFRESH_SQL = COMPUTE_PRICE_INDEX_SQL


def export_index_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the index as one sorted CSV (UTF-8 with BOM) under ``result/``; return it as read back."""
    from pricelens.plans.indices import price_index

    lake = job_lake(spark, "export_index_csv", root)
    write_index_csv(price_index(spark, root), lake.result)
    return (
        spark.read.schema(INDEX_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .csv(lake.result)
        .orderBy("dt", "index_level", "category_name")
    )


EXPORT_INDEX_CSV_SQL = f"""
SELECT dt, index_level, category_name, index_type, round_even(index_value * 10000, 0) / 10000 AS index_value
FROM ({COMPUTE_PRICE_INDEX_SQL}) ORDER BY dt, index_level, category_name
"""


# ------------------------------------------------------------------ daily increment

def build_state(spark: SparkSession, lines: DataFrame, lake: Lake) -> None:
    """Store the day-split fact of ``lines``, its base basket and each SKU's last price."""
    fact = ln.daily_price_fact(lines)
    write_partitioned(fact, lake.fact, FACT_SORT, grain="day")
    stored = read_partitioned(spark, lake.fact, FACT_SCHEMA, grain="day")
    day = bk.base_day(stored)
    overwrite_table(
        bk.base_prices(stored, day).withColumn("base_date", day), lake.basket
    )
    overwrite_table(bk.sku_last_prices(stored, day), lake.last_prices)


def increment_day(spark: SparkSession, raw_root: str, day: _dt.date, lake: Lake) -> DataFrame:
    """T+1 run for ``day``: validate, quarantine, merge and index that day only.

    The base day and basket come from the stored state. Without one, it is
    built from all days up to ``day``. If ``day`` is the stored base day or lies
    before it, every index value may change: the state, the fact and the index
    are rebuilt for all stored days. Otherwise only ``day``'s partitions of the
    fact, quarantine and index are replaced. A rerun changes nothing.
    """
    quotes = read_quotes(spark, raw_root)
    # Lines of ``day`` sit under a dt=YYYYMMDD folder; this cheap superset
    # filter on the key spares the day's merge from touching other days.
    day_quotes = quotes.where(F.col("source_file").contains(f"dt={day:%Y%m%d}/"))
    last_day, rebuild = day, False
    if has_table(spark, lake.basket):
        rebuild = spark.read.parquet(lake.basket).agg(F.min("base_date")).first()[0] >= day
        last_day = max(day, read_partitioned(spark, lake.fact, FACT_SCHEMA, grain="day").agg(F.max("dt")).first()[0])
    if rebuild or not has_table(spark, lake.basket):
        build_state(spark, ln.kept_lines(quotes).where(F.col("dt") <= F.lit(last_day)), lake)
    state_base = spark.read.parquet(lake.basket)
    base_date = state_base.agg(F.min("base_date")).scalar()

    checked = ln.validate_quotes(day_quotes).where(F.col("dt") == F.lit(day))
    rejected = checked.where(F.col("reject_reason").isNotNull()).select("dt", "source_file", "line_no", "reject_reason")
    replace_day(rejected, lake.quarantine, day, ["source_file", "line_no"])
    day_fact = ln.daily_price_fact(ln.kept_lines(day_quotes).where(F.col("dt") == F.lit(day)))
    replace_day(day_fact, lake.fact, day, FACT_SORT)

    stored = read_partitioned(spark, lake.fact, FACT_SCHEMA, grain="day")
    stored_day = stored.where(F.col("dt") == F.lit(day))
    products = inputs.products(spark, raw_root)
    categories = inputs.categories(spark, raw_root)
    changed = stored if rebuild else stored_day
    new_index = ix.compute_price_index(changed, products, categories, base=state_base.select("product_id", "p0"))
    if rebuild:
        write_partitioned(new_index, lake.index, INDEX_SORT, grain="day", dynamic=True)
    else:
        replace_day(new_index, lake.index, day, INDEX_SORT)

    last = spark.read.parquet(lake.last_prices)
    today = stored_day.select("product_id", F.col("dt").alias("d"), F.col("price").alias("p"))
    merged = (
        last.join(today, "product_id", "full_outer")
        .select(
            "product_id",
            F.least("first_dt", "d").alias("first_dt"),
            F.greatest("last_dt", "d").alias("last_dt"),
            F.when(F.col("last_dt").isNull() | (F.col("d") >= F.col("last_dt")), F.coalesce("p", "last_price"))
            .otherwise(F.col("last_price"))
            .alias("last_price"),
            F.coalesce("in_basket", F.col("d") == base_date).alias("in_basket"),
        )
    )
    next_state = lake.path("state", "sku_last_prices_next")
    overwrite_table(merged, next_state)
    overwrite_table(spark.read.parquet(next_state), lake.last_prices)
    return read_partitioned(spark, lake.index, INDEX_SCHEMA, grain="day").where(F.col("dt") == F.lit(day)).select(
        *INDEX_COLUMNS
    )


def daily_increment(spark: SparkSession, root: str) -> DataFrame:
    """The T+1 run for the registered day, against stored state."""
    return increment_day(spark, root, INCREMENT_DAY, job_lake(spark, "daily_increment", root))


DAILY_INCREMENT_SQL = (
    f"SELECT * FROM ({COMPUTE_PRICE_INDEX_SQL}) WHERE dt = DATE '{INCREMENT_DAY.isoformat()}'"
)


# ------------------------------------------------------------------ late files

def restate_after_late_lines(
    spark: SparkSession, quotes: DataFrame, cutoff: _dt.datetime, products: DataFrame, categories: DataFrame,
    lake: Lake,
) -> DataFrame:
    """Restate a stored index once lines arriving at or after ``cutoff`` are added.

    The earlier state is the fact and index of lines that arrived before
    ``cutoff``. The days touched by newly arrived valid lines are found; their
    fact rows are rebuilt from all lines, and the index is recomputed from the
    earliest touched day on. If that day is at or before the base day, every
    day is recomputed.
    """
    early = quotes.where(F.col("ingest_ts") < F.lit(cutoff))
    build_state(spark, ln.kept_lines(early), lake)
    fact = read_partitioned(spark, lake.fact, FACT_SCHEMA, grain="day")
    write_partitioned(ix.compute_price_index(fact, products, categories), lake.index, INDEX_SORT, grain="day")

    late = ln.kept_lines(quotes.where(F.col("ingest_ts") >= F.lit(cutoff)))
    touched = late.select("dt").distinct()
    first_touched = touched.agg(F.min("dt")).first()[0]
    if first_touched is None:
        log.info("no late lines; index unchanged")
        return read_partitioned(spark, lake.index, INDEX_SCHEMA, grain="day").select(*INDEX_COLUMNS)
    base_date = spark.read.parquet(lake.basket).agg(F.min("base_date")).first()[0]
    all_lines = ln.kept_lines(quotes)
    if base_date is None or first_touched <= base_date:
        log.info("late lines reach the base day %s: full rebuild", first_touched)
        build_state(spark, all_lines, lake)
        fact = read_partitioned(spark, lake.fact, FACT_SCHEMA, grain="day")
        write_partitioned(ix.compute_price_index(fact, products, categories), lake.index, INDEX_SORT, grain="day")
    else:
        log.info("restating from %s", first_touched)
        refreshed = ln.daily_price_fact(all_lines.join(touched, "dt", "left_semi"))
        write_partitioned(refreshed, lake.fact, FACT_SORT, grain="day", dynamic=True)
        fact = read_partitioned(spark, lake.fact, FACT_SCHEMA, grain="day")
        base = spark.read.parquet(lake.basket).select("product_id", "p0")
        recent = fact.where(F.col("dt") >= F.lit(first_touched))
        write_partitioned(
            ix.compute_price_index(recent, products, categories, base=base),
            lake.index, INDEX_SORT, grain="day", dynamic=True,
        )
    return read_partitioned(spark, lake.index, INDEX_SCHEMA, grain="day").select(*INDEX_COLUMNS)


def late_day_recompute(spark: SparkSession, root: str) -> DataFrame:
    """Restate the index after files arriving from the registered cutoff on."""
    return restate_after_late_lines(
        spark, read_quotes(spark, root), LATE_CUTOFF,
        inputs.products(spark, root), inputs.categories(spark, root),
        job_lake(spark, "late_day_recompute", root),
    )


LATE_DAY_RECOMPUTE_SQL = COMPUTE_PRICE_INDEX_SQL
