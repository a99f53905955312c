"""Reports over the index table: quick checks, rankings and chart series.

The index table has one row per day and series, so it is bounded by the
calendar and the category tree; ordering it globally is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import round_half_even
from pricelens.labels import ALL_CATEGORIES, CATEGORY_LEVEL, OVERALL_LEVEL


def overall_series(index: DataFrame) -> DataFrame:
    """``(dt, index_value)`` of the whole-market series."""
    return index.where(
        (F.col("index_level") == OVERALL_LEVEL) & (F.col("category_name") == ALL_CATEGORIES)
    ).select("dt", "index_value")


def category_series(index: DataFrame) -> DataFrame:
    """``(category_name, dt, index_value)`` of the top-category series."""
    return index.where(F.col("index_level") == CATEGORY_LEVEL).select("category_name", "dt", "index_value")


def head_tail(index: DataFrame, n: int = 5) -> DataFrame:
    """First and last ``n`` days of the overall index, rounded to 2 places, each ascending."""
    overall = overall_series(index)
    head = overall.orderBy("dt").limit(n).withColumn("part", F.lit("head"))
    tail = overall.orderBy(F.desc("dt")).limit(n).withColumn("part", F.lit("tail"))
    return (
        head.unionByName(tail)
        .select("part", "dt", round_half_even("index_value", 2).alias("index_value"))
        .orderBy("part", "dt")
    )


def latest_category_ranking(index: DataFrame) -> DataFrame:
    """Top-level categories on the table's latest day, ranked by value, ties sharing a rank."""
    latest = index.agg(F.max("dt")).scalar()
    day = category_series(index).where(F.col("dt") == latest)
    w = Window.partitionBy("dt").orderBy(F.desc("index_value"))
    return (
        day.withColumn("rank", F.rank().over(w))
        .orderBy(F.desc("index_value"))
        .select(
            "category_name",
            round_half_even("index_value", 2).alias("index_value"),
            F.col("rank").cast("int").alias("rank"),
        )
    )
