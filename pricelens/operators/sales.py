"""What products sell, to judge and renew the index basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import top_category_id
from pricelens.operators.basket import base_day, first_day_of_year
from pricelens.operators.dimensions import top_level_names
from pricelens.operators.materialize import reusable


def index_exclusions(daily: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Whether the index counts each quoted SKU, and the first reason why not, with its days and sales.

    ``daily`` has the price and sales ``amount`` of every SKU and day; the others
    are the loaded dimensions. The reasons, in the order in which they are tried:
    ``no_product``, ``no_category``, ``no_weight``, ``not_in_basket``. An ``overall_only``
    SKU counts for the whole market but for no top-level category.
    """
    tree = categories.groupBy("category_id").agg(F.bool_or(F.col("weight").isNotNull()).alias("weighted"))
    tops = top_level_names(categories).select("top_category_id").distinct().withColumn("named", F.lit(True))
    placed = products.withColumn("top_category_id", top_category_id("category_id")).join(tree, "category_id", "left").join(tops, "top_category_id", "left")
    has_term = F.coalesce("weighted", F.lit(False)) & F.col("weight").isNotNull()
    known = placed.groupBy("product_id").agg(
        F.bool_or(F.col("weighted").isNotNull()).alias("in_tree"),
        F.bool_or(has_term).alias("has_term"),
        F.bool_or(has_term & F.col("named").isNotNull()).alias("in_category"),
    )
    quoted = daily.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("amount").alias("sales_amount"),
        F.bool_or((F.col("dt") == base_day(daily)) & (F.col("price") > 0)).alias("in_basket"),
    )
    status = (
        F.when(F.col("in_tree").isNull(), "no_product")
        .when(~F.col("in_tree"), "no_category")
        .when(~F.col("has_term"), "no_weight")
        .when(~F.col("in_basket"), "not_in_basket")
        .when(~F.col("in_category"), "overall_only")
        .otherwise("counted")
    )
    return quoted.join(known, "product_id", "left").select("product_id", status.alias("status"), "days", "sales_amount")


def renewed_basket(daily: DataFrame, catalog: DataFrame, categories: DataFrame, year: int) -> DataFrame:
    """The basket of ``year``: SKUs priced on its first day and sold the year before, weighted by those sales.

    A SKU belongs to the smallest of its catalogue categories that the tree has, or else to
    the one under which it was last quoted, so products missing from the catalogue can enter.
    ``weight`` is its share of its category's sales, ``category_weight`` the category's share of all.
    """
    first = first_day_of_year(daily, year)
    tree = categories.select("category_id").distinct()
    sales = daily.where(F.year("dt") == year - 1).groupBy("product_id").agg(F.sum("amount").alias("sales")).where("sales > 0")
    listed = catalog.join(tree, "category_id", "left_semi").groupBy("product_id").agg(F.min("category_id").alias("listed"))
    quoted = daily.where(F.col("dt") <= first).join(tree, "category_id", "left_semi").groupBy("product_id").agg(F.max_by("category_id", "dt").alias("quoted"))
    basket = reusable(
        daily.where((F.col("dt") == first) & (F.col("price") > 0))
        .join(sales, "product_id")
        .join(listed, "product_id", "left")
        .join(quoted, "product_id", "left")
        .select("product_id", F.coalesce("listed", "quoted").alias("category_id"), F.col("price").alias("base_price"), "sales")
        .where(F.col("category_id").isNotNull())
    )
    totals = basket.groupBy("category_id").agg(F.sum("sales").alias("category_sales"))
    return basket.join(totals, "category_id").select(
        "product_id",
        "category_id",
        "base_price",
        (F.col("sales") / F.col("category_sales")).alias("weight"),
        (F.col("category_sales") / basket.agg(F.sum("sales")).scalar()).alias("category_weight"),
    )


def basket_terms(basket: DataFrame) -> DataFrame:
    """Weight terms of a renewed basket, in the form that the index takes."""
    return basket.select("product_id", "category_id", top_category_id("category_id").alias("top_category_id"), (F.col("weight") * F.col("category_weight")).alias("w"))
