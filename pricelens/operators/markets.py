"""Monthly comparisons over everything sold: between marketplaces, and between months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.labels import ALL_CATEGORIES, CATEGORY_LEVEL, GEKS, OVERALL_LEVEL
from pricelens.operators.lines import LINE_KEY, lines_by_day
from pricelens.operators.materialize import reusable

SERIES = ["index_level", "category_name"]


def _month() -> Column:
    return F.trunc("dt", "month").alias("month")


def _in_series(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Every row once for the whole market and once per top-level category name of its SKU."""
    overall = rows.withColumns({"index_level": F.lit(OVERALL_LEVEL), "category_name": F.lit(ALL_CATEGORIES)})
    return overall.unionByName(rows.join(names, "product_id").withColumn("index_level", F.lit(CATEGORY_LEVEL)))


def platform_price_gaps(lines: DataFrame, names: DataFrame) -> DataFrame:
    """How much dearer each marketplace is than each other one, for SKUs that both price on the same day.

    ``lines`` are kept lines; ``names`` has a SKU's top-level category names. Spaces around a
    platform's code don't count, and lines without one are left out.
    """
    named = lines.select("dt", "product_id", F.trim("platform").alias("platform"), "price", *LINE_KEY).where("platform <> ''")
    prices = lines_by_day(named).groupBy("dt", "product_id", "platform").agg(F.avg(F.log("price")).alias("level"))
    # As many entries as there are marketplaces.
    side_by_side = prices.groupBy("dt", "product_id").agg(F.collect_list(F.struct("platform", "level")).alias("all")).where(F.size("all") > 1)
    pairs = (
        side_by_side.select("dt", "product_id", "all", F.explode("all").alias("x"))
        .select("dt", "product_id", "x", F.explode("all").alias("y"))
        .where(F.col("x.platform") < F.col("y.platform"))
    )
    per_sku = reusable(
        pairs.groupBy(_month(), "product_id", F.col("x.platform").alias("p"), F.col("y.platform").alias("q")).agg(
            F.sum(F.col("x.level") - F.col("y.level")).alias("gap"), F.count(F.lit(1)).alias("days")
        )
    )
    gaps = _in_series(per_sku, names).groupBy("month", *SERIES, "p", "q").agg(
        (F.sum("gap") / F.sum("days")).alias("gap"), F.sum("days").alias("sku_days"), F.count(F.lit(1)).alias("products")
    )
    both_ways = F.explode(F.array(
        F.struct(F.col("p").alias("platform"), F.col("q").alias("other_platform"), F.exp("gap").alias("ratio")),
        F.struct(F.col("q").alias("platform"), F.col("p").alias("other_platform"), F.exp(-F.col("gap")).alias("ratio")),
    ))
    return gaps.select("month", *SERIES, both_ways.alias("way"), "sku_days", "products").select("month", *SERIES, "way.*", "sku_days", "products")


def all_products_index(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Monthly index over every SKU sold, free of chain drift.

    Any two months are compared by a Fisher index over the SKUs sold in both. A month's value
    is the geometric mean of its comparisons with the first month by way of every month.
    Inputs are those of :func:`platform_price_gaps`. Work grows with the square of the number of months.
    """
    sold = lines_by_day(lines.where("sales_volume > 0").select("dt", "product_id", "price", "sales_volume", *LINE_KEY))
    monthly = sold.groupBy(_month(), "product_id").agg(F.sum("sales_volume").cast("double").alias("q"), F.sum(F.col("price") * F.col("sales_volume")).alias("amount"))
    monthly = reusable(monthly.select("month", "product_id", "q", (F.col("amount") / F.col("q")).alias("p")))
    a, b = (monthly.select("product_id", *[F.col(c).alias(f"{c}_{m}") for c in ("month", "p", "q")]) for m in "ab")
    both = _in_series(a.join(b, "product_id").where("month_a < month_b"), names)
    fisher = F.log(F.sum(F.expr("p_b * q_a")) / F.sum(F.expr("p_a * q_a"))) + F.log(F.sum(F.expr("p_b * q_b")) / F.sum(F.expr("p_a * q_b")))
    later = reusable(both.groupBy(*SERIES, "month_a", "month_b").agg((fisher / 2).alias("move")))
    months = reusable(_in_series(monthly.select("month", "product_id"), names).groupBy(*SERIES, "month").agg(F.count(F.lit(1)).alias("products")))
    earlier = later.select(*SERIES, F.col("month_b").alias("month_a"), F.col("month_a").alias("month_b"), (-F.col("move")).alias("move"))
    same = months.select(*SERIES, F.col("month").alias("month_a"), F.col("month").alias("month_b"), F.lit(0.0).alias("move"))
    moves = later.unionByName(earlier).unionByName(same)
    starts = months.groupBy(*SERIES).agg(F.min("month").alias("month_a"))
    from_start = moves.join(starts, [*SERIES, "month_a"]).select(*SERIES, F.col("month_b").alias("month_a"), F.col("move").alias("before"))
    values = moves.join(from_start, [*SERIES, "month_a"]).groupBy(*SERIES, F.col("month_b").alias("month")).agg(
        (100 * F.exp(F.avg(F.col("before") + F.col("move")))).alias("index_value")
    )
    return months.join(values, [*SERIES, "month"], "left").select("month", *SERIES, F.lit(GEKS).alias("index_type"), "index_value", "products")
