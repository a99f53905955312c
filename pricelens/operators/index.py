"""Index kernels: fixed-base Laspeyres over weights, and volume-based indices.

Both kernels are ratio-of-sums aggregations. The basket side (base prices
joined to weights, one row per SKU and series) is built first, so the large
daily fact is joined exactly once; the planner broadcasts that side when its
measured size allows and sort-merges otherwise. The aggregation by day and
series then runs with a map-side partial phase, so only a few rows per day and
series cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.labels import (
    ALL_CATEGORIES,
    CATEGORY_LEVEL,
    FISHER,
    INDEX_COLUMNS,
    LASPEYRES,
    OVERALL_LEVEL,
    PAASCHE,
    SKU_LEVEL,
)
from pricelens.operators.basket import base_day as _base_day
from pricelens.operators.basket import base_prices
from pricelens.operators.dimensions import top_level_names, weight_terms


def series_weights(terms: DataFrame, top_names: DataFrame) -> DataFrame:
    """``(product_id, index_level, category_name, w)`` for the overall and top-category series.

    A SKU's weight in a series sums its terms that fall in it, so the
    ``(product_id, series)`` pairs are unique and a count of matched rows is a
    count of distinct SKUs.
    """
    overall = terms.groupBy("product_id").agg(F.sum("w").alias("w")).select(
        "product_id",
        F.lit(OVERALL_LEVEL).alias("index_level"),
        F.lit(ALL_CATEGORIES).alias("category_name"),
        "w",
    )
    by_category = (
        terms.join(top_names, "top_category_id")
        .groupBy("product_id", "category_name")
        .agg(F.sum("w").alias("w"))
        .select("product_id", F.lit(CATEGORY_LEVEL).alias("index_level"), "category_name", "w")
    )
    return overall.unionByName(by_category)


def laspeyres_sums(
    fact: DataFrame,
    base: DataFrame,
    weights: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Per day and group: ``num = sum(w * pt / p0)``, ``den = sum(w)`` and the SKU count.

    ``fact`` has ``dt, price`` and ``keys``; ``base`` has ``keys`` and ``p0``;
    ``weights`` has ``product_id``, ``group_cols`` and ``w``, unique per SKU and
    group. Terms whose base price is not above 0 never count.
    """
    basket = base.where(F.col("p0") > 0).join(weights, "product_id")
    matched = fact.select("dt", "price", *keys).join(basket, list(keys))
    return matched.groupBy("dt", *group_cols).agg(
        F.sum(F.col("w") * F.col("price") / F.col("p0")).alias("num"),
        F.sum("w").alias("den"),
        F.count(F.lit(1)).alias("sample_count"),
    )


def ratio_index(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den``, NULL when ``den`` is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.lit(100.0) * F.try_divide(n, d)


def laspeyres(
    fact: DataFrame,
    base: DataFrame,
    weights: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Weighted mean of price relatives ``100 * sum(w * pt / p0) / sum(w)`` per day and group."""
    sums = laspeyres_sums(fact, base, weights, group_cols, keys)
    return sums.select("dt", *group_cols, ratio_index("num", "den").alias("index_value"))


def _label(df: DataFrame, index_type: str = LASPEYRES) -> DataFrame:
    return df.withColumn("index_type", F.lit(index_type))


def compute_price_index(
    fact: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    base: DataFrame | None = None,
    keys: Sequence[str] = ("product_id",),
    with_coverage: bool = False,
) -> DataFrame:
    """The daily index table: overall and per top-level category name.

    ``products`` and ``categories`` are the loaded dimensions. ``base``
    defaults to each SKU's price on the fact's earliest day; pass another
    base (for instance keyed by ``year``) to rebase. Overall and category rows
    come out of one join and one aggregation.
    """
    base = base_prices(fact) if base is None else base
    weights = series_weights(weight_terms(products, categories), top_level_names(categories))
    sums = laspeyres_sums(fact, base, weights, ["index_level", "category_name"], keys)
    cols = [*INDEX_COLUMNS]
    out = _label(sums.withColumn("index_value", ratio_index("num", "den")))
    if with_coverage:
        out = out.withColumnRenamed("den", "total_weight")
        cols += ["sample_count", "total_weight"]
    return out.select(*cols)


def sku_index(fact: DataFrame, day: Column | None = None) -> DataFrame:
    """Each SKU's price against its own base-day price, ``100 * pt / p0``."""
    day = _base_day(fact) if day is None else day
    base = base_prices(fact, day).where(F.col("p0") > 0)
    return fact.select("dt", "product_id", "price").join(base, "product_id").select(
        "dt",
        "product_id",
        F.lit(SKU_LEVEL).alias("index_level"),
        F.lit(LASPEYRES).alias("index_type"),
        (F.lit(100.0) * F.col("price") / F.col("p0")).alias("index_value"),
    )


def volume_sums(
    fact: DataFrame,
    base: DataFrame,
    groups: DataFrame | None = None,
    group_cols: Sequence[str] = (),
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Per day and group, the four sums behind Laspeyres and Paasche.

    ``fact`` has ``dt, price, q`` and ``keys``; ``base`` has ``keys, p0, q0``;
    ``groups`` maps ``product_id`` to ``group_cols``, one row per SKU and group.
    """
    matched = fact.select("dt", "price", "q", *keys).join(base, list(keys))
    if groups is not None:
        matched = matched.join(groups, "product_id")
    pt, qt, p0, q0 = (F.col(c) for c in ("price", "q", "p0", "q0"))
    return matched.groupBy("dt", *group_cols).agg(
        F.sum(pt * q0).alias("pt_q0"),
        F.sum(p0 * q0).alias("p0_q0"),
        F.sum(pt * qt).alias("pt_qt"),
        F.sum(p0 * qt).alias("p0_qt"),
    )


def volume_indices(sums: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Laspeyres, Paasche and Fisher rows, one per ``index_type``, from :func:`volume_sums`.

    Fisher is ``sqrt(L * P)``; a zero denominator gives NULL.
    """
    lasp = ratio_index("pt_q0", "p0_q0")
    paas = ratio_index("pt_qt", "p0_qt")
    wide = sums.select("dt", *group_cols, lasp.alias(LASPEYRES), paas.alias(PAASCHE))
    wide = wide.withColumn(FISHER, F.sqrt(F.col(LASPEYRES) * F.col(PAASCHE)))
    return wide.unpivot(
        ["dt", *group_cols], [LASPEYRES, PAASCHE, FISHER], "index_type", "index_value"
    )


def overall_volume_indices(fact: DataFrame, base: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Whole-market Laspeyres, Paasche and Fisher rows in the index-table layout."""
    out = volume_indices(volume_sums(fact, base, keys=keys))
    return out.select(
        "dt",
        F.lit(OVERALL_LEVEL).alias("index_level"),
        F.lit(ALL_CATEGORIES).alias("category_name"),
        "index_type",
        "index_value",
    )
