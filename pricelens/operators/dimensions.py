"""Product and category dimensions and the index weight terms built from them.

Dimensions are never deduplicated: a repeated product or category row yields a
repeated weight term, so the stored tables keep every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import top_category_id
from pricelens.labels import CATEGORY_COLUMNS, PRODUCT_COLUMNS


def load_category_dimension(raw: DataFrame) -> DataFrame:
    """Typed category table; every input row is kept as it is."""
    return raw.select(
        F.col("category_name").cast("string"),
        F.col("category_id").cast("bigint"),
        F.col("hierarchy").cast("smallint"),
        F.col("weight").cast("double"),
        F.col("price").cast("double"),
        F.col("parent").cast("bigint"),
    ).select(*CATEGORY_COLUMNS)


def load_product_dimension(raw: DataFrame) -> DataFrame:
    """Typed product table: drop rows without id, category or price.

    The listed price becomes ``base_price`` (it is never an index base) and a
    missing ``change_count`` becomes 0.
    """
    return raw.where(
        F.col("product_id").isNotNull() & F.col("category_id").isNotNull() & F.col("price").isNotNull()
    ).select(
        F.col("product_id").cast("bigint"),
        F.col("category_id").cast("bigint"),
        F.col("name").cast("string"),
        F.col("weight").cast("double"),
        F.col("price").cast("double").alias("base_price"),
        F.coalesce(F.col("change_count").cast("bigint"), F.lit(0).cast("bigint")).alias("change_count"),
    ).select(*PRODUCT_COLUMNS)


def weight_terms(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One weight term per matching (product row, category row) pair.

    ``w`` is the product weight times the weight of the product's own
    category; terms with a NULL ``w`` are dropped. Inputs are the loaded
    dimensions. The category side is a fixed-size tree, so the planner's size
    estimate broadcasts it and the product side is never shuffled for it.
    """
    p = products.select("product_id", "category_id", F.col("weight").alias("pw"))
    c = categories.select("category_id", F.col("weight").alias("cw"))
    return (
        p.join(c, "category_id")
        .select(
            "product_id",
            "category_id",
            top_category_id("category_id").alias("top_category_id"),
            (F.col("pw") * F.col("cw")).alias("w"),
        )
        .where(F.col("w").isNotNull())
    )


def top_level_names(categories: DataFrame) -> DataFrame:
    """Distinct ``(top_category_id, category_name)`` of top-level nodes.

    Names are compared exactly, so two ids sharing a name form one group.
    """
    return (
        categories.where(F.col("hierarchy") == 1)
        .select(F.col("category_id").alias("top_category_id"), "category_name")
        .distinct()
    )


def sku_top_names(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct ``(product_id, category_name)`` of each SKU's top-level category name."""
    return (
        products.select("product_id", top_category_id("category_id").alias("top_category_id"))
        .join(top_level_names(categories), "top_category_id")
        .select("product_id", "category_name")
        .distinct()
    )
