"""How far the prices of one SKU lie apart on a day, between shops and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import round_half_even, top_category_id
from pricelens.operators.lines import LINE_KEY, lines_by_day
from pricelens.operators.materialize import reusable
from pricelens.operators.quantiles import exact_medians


def shop_price_dispersion(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lowest and highest source of each SKU and day that has at least two.

    A source is a shop in a feed (the first folder of the file key); its price is the
    geometric mean of its lines. Equal prices are told apart by feed, then
    shop, in byte order. ``category_spread`` is the median spread of the SKU's top-level
    category that day, where SKUs without a category form one group of their own.
    ``lines`` are kept lines; ``products`` the loaded dimension.
    """
    shops = lines.where(F.col("shop_id").isNotNull()).select("dt", "product_id", "shop_id", "price", *LINE_KEY)
    feed = F.substring_index("source_file", "/", 1).alias("feed")
    prices = lines_by_day(shops).groupBy("dt", "product_id", feed, "shop_id").agg(round_half_even(F.exp(F.avg(F.log("price"))), 4).alias("price"))
    ends = prices.groupBy("dt", "product_id").agg(
        F.count(F.lit(1)).alias("sources"),
        F.min(F.struct("price", "feed", "shop_id")).alias("low"),
        F.min(F.struct((-F.col("price")).alias("below"), "feed", "shop_id")).alias("high"),
    )
    tops = products.groupBy("product_id").agg(F.min(top_category_id("category_id")).alias("top_category_id"))
    # The median joins groups by key, and null keys never meet.
    group = F.coalesce(F.col("top_category_id").cast("string"), F.lit("")).alias("group")
    spread = F.try_divide(-F.col("high.below"), F.col("low.price")).alias("spread")
    spreads = reusable(ends.where("sources > 1").join(tops, "product_id", "left").select("*", spread, group))
    medians = exact_medians(spreads, ["dt", "group"], "spread")
    return spreads.join(medians, ["dt", "group"], "left").select(
        "dt", "top_category_id", "product_id", "sources", F.col("low.price").alias("min_price"), (-F.col("high.below")).alias("max_price"), "spread",
        F.col("low.feed").alias("low_feed"), F.col("low.shop_id").alias("low_shop"), F.col("high.feed").alias("high_feed"), F.col("high.shop_id").alias("high_shop"),
        F.col("median").alias("category_spread"),
    )
