"""Shared inputs of the named queries: raw tables, loaded dimensions, the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.dimensions import load_category_dimension, load_product_dimension
from pricelens.operators.materialize import reusable
from pricelens.operators.lines import daily_price_fact, daily_price_volume, kept_lines, number_files
from pricelens.sources import read_categories, read_products, read_quotes


def products(spark: SparkSession, root: str) -> DataFrame:
    return load_product_dimension(read_products(spark, root))


def categories(spark: SparkSession, root: str) -> DataFrame:
    return load_category_dimension(read_categories(spark, root))


def lines(spark: SparkSession, root: str, dating: str = "directory") -> DataFrame:
    return kept_lines(read_quotes(spark, root), dating)


def fact(spark: SparkSession, root: str, quotes: DataFrame | None = None, reuse: bool = True) -> DataFrame:
    """The daily price fact built from the raw quotes (or from ``quotes`` if given).

    ``reuse=False`` skips materialising it and deals it out by ranges of days, for callers that only write it once.
    """
    q = read_quotes(spark, root) if quotes is None else quotes
    f = daily_price_fact(number_files(kept_lines(q), q), ranged=not reuse)
    return reusable(f) if reuse else f


def fact_with_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily geometric-mean price with the day's usable volume ``q``."""
    return reusable(daily_price_volume(number_files(lines(spark, root), read_quotes(spark, root))))


def arrived_before(quotes: DataFrame, instant) -> DataFrame:
    """Quote lines whose file arrived strictly before ``instant`` (an aware datetime)."""
    return quotes.where(F.col("ingest_ts") < F.lit(instant))
