"""Reading an index over time: one series across yearly baskets, what moved it, and where it turned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import round_half_even
from pricelens.labels import INDEX_COLUMNS
from pricelens.operators.basket import annual_base_prices, base_prices, year_base_days
from pricelens.operators.dimensions import weight_terms
from pricelens.operators.index import compute_price_index
from pricelens.operators.materialize import reusable

SERIES = ["index_level", "category_name"]


def chain_linked_index(fact: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """The index with yearly renewed base day and basket, chained so that no year starts at 100 again.

    A year's link is the level that the basket of the latest earlier year reaches
    on the year's first observed day. Each value is the one within its year times the
    links / 100 of all years after the series' first, up to its own. A missing or null link
    makes the series null from then on. Links are a row per series and year, so
    only the two base days of a year meet the fact again.
    """
    fact = fact.withColumn("year", F.year("dt"))
    own = reusable(compute_price_index(fact, products, categories, base=annual_base_prices(fact), keys=("year", "product_id")))
    days = reusable(year_base_days(fact))
    following = days.select("year", F.lead("year").over(Window.orderBy("year")).alias("next"))
    old_basket = annual_base_prices(fact).join(following, "year").select(F.col("next").alias("year"), "product_id", "p0")
    first_days = fact.join(days.select(F.col("base_dt").alias("dt")), "dt", "left_semi")
    links = compute_price_index(first_days, products, categories, base=old_basket, keys=("year", "product_id"))
    links = links.select(F.year("dt").alias("year"), *SERIES, (F.col("index_value") / 100).alias("link"))

    years = days.agg(F.collect_set("year")).scalar()
    starts = own.groupBy(*SERIES).agg(F.min(F.year("dt")).alias("start"))
    steps = starts.select(*SERIES, "start", F.explode(years).alias("year")).where(F.col("year") >= F.col("start"))
    steps = steps.join(links, ["year", *SERIES], "left").withColumn("link", F.when(F.col("year") == F.col("start"), 1.0).otherwise(F.col("link")))
    so_far = Window.partitionBy(*SERIES).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    known = F.count("link").over(so_far) == F.count(F.lit(1)).over(so_far)
    factors = steps.select("year", *SERIES, F.when(known, F.product("link").over(so_far)).alias("factor"))
    chained = own.withColumn("year", F.year("dt")).join(factors, ["year", *SERIES])
    return chained.withColumn("index_value", F.col("index_value") * F.col("factor")).select(*INDEX_COLUMNS)


def move_drivers(fact: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Index points that each SKU adds to the overall index between a day and the day before it in the index.

    A SKU's part on a day is its weight times the distance of its own index from the
    overall index of the day before, over the weight of all SKUs of that day. Its
    contribution is its part on the day less that on the day before, so SKUs that
    come or go count as well, and a day's contributions add up to the move.
    """
    weights = weight_terms(products, categories).groupBy("product_id").agg(F.sum("w").alias("w"))
    basket = base_prices(fact).where(F.col("p0") > 0).join(weights, "product_id")
    counted = fact.select("dt", "product_id", "price").join(basket, "product_id").withColumn("level", 100 * F.col("price") / F.col("p0"))
    # One row a day, so ordering all days takes one small task.
    days = reusable(counted.groupBy("dt").agg(F.sum(F.col("w") * F.col("level")).alias("num"), F.sum("w").alias("den")))
    order = Window.orderBy("dt")
    days = days.withColumn("value", F.try_divide("num", "den")).select(
        "dt", "den", "value", F.lag("value").over(order).alias("prev_value"), F.lead("dt").over(order).alias("next_dt"),
        F.lead("value").over(order).alias("next_value"), (F.row_number().over(order) > 1).alias("later"),
    )

    def part(before: str):
        return F.try_divide(F.col("w") * (F.col("level") - F.col(before)), F.col("den"))

    # Every price serves its own day and the next one.
    sides = counted.join(days, "dt").select(
        "product_id",
        F.explode(
            F.array(
                F.struct(F.when(F.col("later"), F.col("dt")).alias("dt"), F.col("price"), F.lit(None).cast("double").alias("prev_price"),
                         part("prev_value").alias("part"), F.col("value").isNotNull() & F.col("prev_value").isNotNull()),
                F.struct(F.col("next_dt").alias("dt"), F.lit(None).cast("double").alias("price"), F.col("price").alias("prev_price"),
                         (-part("value")).alias("part"), F.col("value").isNotNull() & F.col("next_value").isNotNull()),
            ).cast("array<struct<dt: date, price: double, prev_price: double, part: double, known: boolean>>")
        ).alias("side"),
    ).select("product_id", "side.*").where(F.col("dt").isNotNull())
    moves = sides.groupBy("dt", "product_id").agg(
        F.max("price").alias("price"), F.max("prev_price").alias("prev_price"), F.when(F.bool_and("known"), F.sum("part")).alias("move")
    )
    return moves.select("dt", "product_id", "price", "prev_price", round_half_even("move", 6).alias("contribution"))


def turning_points(series: DataFrame, keys: Sequence[str], value: str = "index_value", span: int = 30) -> DataFrame:
    """Peaks and troughs of daily series: ``keys``, ``dt``, ``kind`` and the value, rounded to 4 places.

    A peak lies above all values of the ``span`` calendar days before it and not
    below any of the ``span`` days after it; a trough the other way round. So a level stretch
    counts on its first day only. Both spans must lie within the series and
    hold a value, so the newest ``span`` days are never judged. Null values are no days.
    """
    rounded = series.select(*keys, "dt", round_half_even(value, 4).alias(value)).where(F.col(value).isNotNull())
    day = F.unix_date("dt")
    whole = Window.partitionBy(*keys)
    before, after = whole.orderBy(day).rangeBetween(-span, -1), whole.orderBy(day).rangeBetween(1, span)
    v = F.col(value)
    kind = F.when((v > F.max(v).over(before)) & (v >= F.max(v).over(after)), "peak").when(
        (v < F.min(v).over(before)) & (v <= F.min(v).over(after)), "trough"
    )
    inside = (day - span >= F.min(day).over(whole)) & (day + span <= F.max(day).over(whole))
    return rounded.withColumn("kind", F.when(inside, kind)).where(F.col("kind").isNotNull()).select(*keys, "dt", "kind", value)


def monthly_inflation(index: DataFrame) -> DataFrame:
    """Mean of each index series per calendar month, with its change on the month and on the year before.

    ``mom`` and ``yoy`` are fractions and compare with that very month: if it has no value, or 0,
    they are NULL, so a missing month is never bridged. ``days`` counts the month's values.
    """
    month = F.trunc("dt", "month").alias("month")
    months = index.where(F.col("index_value").isNotNull()).groupBy(month, *SERIES).agg(F.avg("index_value").alias("index_value"), F.count(F.lit(1)).alias("days"))
    months = reusable(months)
    out = months
    for name, distance in (("mom", 1), ("yoy", 12)):
        earlier = months.select(F.add_months("month", distance).alias("month"), *SERIES, F.col("index_value").alias("earlier"))
        change = F.try_divide(F.col("index_value"), F.nullif("earlier", F.lit(0.0))) - 1
        out = out.join(earlier, ["month", *SERIES], "left").withColumn(name, round_half_even(change, 6)).drop("earlier")
    return out.select("month", *SERIES, "index_value", "days", "mom", "yoy")
