"""Keep the daily price fact and index current as quote files stream in.

Quote files land in a folder; a file-source stream picks them up in arrival
order. Each micro-batch goes through ``foreachBatch``:

1. Its lines are written to a line store split by ``dt`` and by the batch's
   epoch id, replacing only that epoch's folders. A batch replayed after a
   failure has the same epoch id and files, so it overwrites itself and no
   line is stored twice.
2. The days the batch touches are rebuilt from every stored line of those
   days; copies of a line, in one batch or several, collapse in the merge.
   Only those day folders of the fact are replaced.
3. When the index is kept too, the touched days are re-indexed against the
   stored base basket. A line for a day at or before the base day changes the
   base, so the basket and every index day are rebuilt.

Progress lives in the stream's checkpoint, so a stopped stream restarts where
it left off. All work inside a batch is ordinary Spark jobs over partition-
pruned day folders; the driver only sees the list of touched days.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.labels import INDEX_COLUMNS
from pricelens.operators import basket as bk
from pricelens.operators import index as ix
from pricelens.operators import lines as ln
from pricelens.plans.lake import FACT_SCHEMA, FACT_SORT, INDEX_SCHEMA, INDEX_SORT, Lake
from pricelens.sources.sinks import has_table, overwrite_table, read_partitioned, write_partitioned
from pricelens.sources.tables import QUOTE_COLUMNS

log = logging.getLogger(__name__)

QUOTE_SCHEMA = ", ".join(f"{c} {t}" for c, t in QUOTE_COLUMNS.items())
LINE_STORE_SCHEMA = (
    "product_id BIGINT, category_id BIGINT, name STRING, price DOUBLE, sales_volume BIGINT, "
    "source_file STRING, line_no BIGINT, dt DATE, epoch BIGINT"
)


def quote_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw quote lines from Parquet files landing in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(QUOTE_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


class FactAndIndexUpdater:
    """``foreachBatch`` handler keeping the fact (and optionally the index) of ``lake`` current."""

    def __init__(self, lake: Lake, products: DataFrame | None = None, categories: DataFrame | None = None):
        self.lake = lake
        self.products = products
        self.categories = categories

    @property
    def line_store(self) -> str:
        return self.lake.path("line_store")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        kept = ln.kept_lines(batch).select(
            "product_id", "category_id", "name", "price", "sales_volume", "source_file", "line_no", "dt"
        )
        (
            kept.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", "epoch")
            .parquet(self.line_store)
        )
        touched = sorted(r["dt"] for r in kept.select("dt").distinct().collect())
        if not touched:
            return
        log.info("epoch %d touches %d days from %s", epoch_id, len(touched), touched[0])
        store = spark.read.schema(LINE_STORE_SCHEMA).parquet(self.line_store)
        day_lines = store.where(F.col("dt").isin(touched)).drop("epoch")
        write_partitioned(ln.daily_price_fact(day_lines, ranged=True), self.lake.fact, FACT_SORT, grain="day", dynamic=True, ranged=True)
        if self.products is not None:
            self._update_index(spark, touched)

    def _update_index(self, spark: SparkSession, touched: list) -> None:
        fact = read_partitioned(spark, self.lake.fact, FACT_SCHEMA, grain="day")
        base_date = None
        if has_table(spark, self.lake.basket):
            base_date = spark.read.parquet(self.lake.basket).agg(F.min("base_date")).first()[0]
        if base_date is None or touched[0] <= base_date:
            log.info("base day touched; rebuilding basket and every index day")
            day = bk.base_day(fact)
            overwrite_table(bk.base_prices(fact, day).withColumn("base_date", day), self.lake.basket)
            days = fact
            dynamic = False
        else:
            days = fact.where(F.col("dt").isin(touched))
            dynamic = True
        base = spark.read.parquet(self.lake.basket).select("product_id", "p0")
        index = ix.compute_price_index(days, self.products, self.categories, base=base)
        write_partitioned(index, self.lake.index, INDEX_SORT, grain="day", dynamic=dynamic)


def run_quote_stream(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    checkpoint: str,
    products: DataFrame | None = None,
    categories: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file now in ``source_dir`` in micro-batches, then stop.

    Uses an ``availableNow`` trigger, so a scheduler can run it repeatedly;
    each run resumes from ``checkpoint``. Keep that folder beside the lake: a run that
    started without it would number its batches anew and replace stored ones.
    """
    updater = FactAndIndexUpdater(lake, products, categories)
    query = (
        quote_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(updater)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_fact(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_partitioned(spark, lake.fact, FACT_SCHEMA, grain="day").select(
        "dt", "product_id", "category_id", "name", "price"
    )


def stored_index(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_partitioned(spark, lake.index, INDEX_SCHEMA, grain="day").select(*INDEX_COLUMNS)
