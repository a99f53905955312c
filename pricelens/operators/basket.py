"""The fixed base basket and its upkeep.

The base day is the earliest day of the daily price fact; every SKU priced
that day enters the basket with its price ``p0``. SKUs first seen later wait in
a new-product pool until the basket is rebased.

Everything here is a single aggregation or a join to a small table; nothing
collects rows to the driver. The base day itself is a scalar subquery, so it is
computed inside the same plan that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import top_category_id
from pricelens.operators.dimensions import weight_terms


def base_day(fact: DataFrame) -> Column:
    """The earliest ``dt`` of a fact-like DataFrame, as a scalar subquery column."""
    return fact.agg(F.min("dt")).scalar()


def year_base_days(fact: DataFrame) -> DataFrame:
    """``(year, base_dt)``: the first observed day of each calendar year."""
    return fact.groupBy(F.year("dt").alias("year")).agg(F.min("dt").alias("base_dt"))


def base_prices(fact: DataFrame, day: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(product_id, p0, *extra)``: each SKU's fact price on the base day."""
    day = base_day(fact) if day is None else day
    return fact.where(F.col("dt") == day).select("product_id", F.col("price").alias("p0"), *extra)


def annual_base_prices(fact: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(year, product_id, p0, *extra)``: prices on each year's first observed day."""
    bases = year_base_days(fact).select(F.col("base_dt").alias("dt"))
    return fact.join(bases, "dt").select(
        F.year("dt").alias("year"), "product_id", F.col("price").alias("p0"), *extra
    )


def base_basket(
    fact: DataFrame, products: DataFrame, categories: DataFrame, day: Column | None = None
) -> DataFrame:
    """Every SKU priced on the base day with its base price, weight and top category.

    ``weight`` sums the SKU's weight terms (NULL when it has none);
    ``top_category_id`` comes from its usable product rows, the smallest when
    they disagree, NULL when it has none.
    """
    base = base_prices(fact, day).select("product_id", F.col("p0").alias("base_price"))
    weights = weight_terms(products, categories).groupBy("product_id").agg(F.sum("w").alias("weight"))
    tops = products.groupBy("product_id").agg(F.min(top_category_id("category_id")).alias("top_category_id"))
    return base.join(weights, "product_id", "left").join(tops, "product_id", "left").select(
        "product_id", "base_price", "weight", "top_category_id"
    )


def new_product_pool(fact: DataFrame, day: Column | None = None) -> DataFrame:
    """SKUs with fact rows but none on the base day: first day seen and days seen.

    One aggregation per SKU; the base-day test is a ``bool_or`` inside it, so
    no anti-join against the basket is needed.
    """
    day = base_day(fact) if day is None else day
    return (
        fact.groupBy("product_id")
        .agg(
            F.min("dt").alias("first_dt"),
            F.count(F.lit(1)).alias("days_seen"),
            F.bool_or(F.col("dt") == day).alias("in_basket"),
        )
        .where(~F.col("in_basket"))
        .drop("in_basket")
    )


def first_day_of_year(fact: DataFrame, year: int) -> Column:
    """Earliest fact day within a calendar year, as a scalar subquery column."""
    return fact.where(F.year("dt") == year).agg(F.min("dt")).scalar()


def basket_changes(fact: DataFrame, old_year: int, new_year: int) -> DataFrame:
    """Label SKUs ``kept``, ``added`` or ``retired`` between two yearly baskets.

    A basket is the set of SKUs priced on the first fact day of its year. Both
    memberships are found in one aggregation over the two base days' rows.
    """
    old_day = first_day_of_year(fact, old_year)
    new_day = first_day_of_year(fact, new_year)
    flags = (
        fact.where((F.col("dt") == old_day) | (F.col("dt") == new_day))
        .groupBy("product_id")
        .agg(
            F.bool_or(F.col("dt") == old_day).alias("in_old"),
            F.bool_or(F.col("dt") == new_day).alias("in_new"),
        )
    )
    status = (
        F.when(F.col("in_old") & F.col("in_new"), F.lit("kept"))
        .when(F.col("in_new"), F.lit("added"))
        .otherwise(F.lit("retired"))
    )
    return flags.select("product_id", status.alias("status"))


def sku_last_prices(fact: DataFrame, day: Column | None = None) -> DataFrame:
    """Per SKU: first and last fact day, the price on the last day, basket membership.

    This is the state a daily increment needs to carry prices forward.
    """
    day = base_day(fact) if day is None else day
    return fact.groupBy("product_id").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.max_by("price", "dt").alias("last_price"),
        F.coalesce(F.bool_or(F.col("dt") == day), F.lit(False)).alias("in_basket"),
    )
