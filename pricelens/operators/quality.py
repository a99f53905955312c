"""Data-quality rules on the daily price fact and on the index series.

Per-SKU rules run over a window partitioned by ``product_id`` and ordered by
day. The fact already holds one row per SKU and day, so a window partition is
bounded by the calendar however many quotes a flagship SKU draws. Per-group
statistics (medians) are aggregated first and joined back; the statistics
table has one row per day and top-level category, so it is broadcast by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import top_category_id
from pricelens.operators.materialize import reusable
from pricelens.operators.quantiles import exact_medians



def _by_sku() -> Window:
    """Each SKU's fact rows in day order."""
    return Window.partitionBy("product_id").orderBy("dt")


# Jump threshold: a move of more than 300% against the previous observed day.
JUMP_RATIO = 3.0
# Outlier threshold in median absolute deviations.
MAD_LIMIT = 5.0
# Longest run of missing days that is filled; longer gaps suspend the SKU.
MAX_FILL_DAYS = 3
# Publication gate: largest allowed day-on-day move of the overall index.
GATE_LIMIT = 0.5
# Relative rank accuracy of the approximate median (rank error 1/accuracy of the group).
APPROX_ACCURACY = 1000


def _jump(price: Column, prev: Column, symmetric: bool) -> Column:
    rise = F.when(prev == 0, price > 0).otherwise(F.abs(F.try_divide(price, prev) - 1) > JUMP_RATIO)
    if symmetric:
        fall = F.when(price == 0, prev > 0).otherwise(F.try_divide(prev, price) > JUMP_RATIO + 1)
        rise = rise | fall
    return F.coalesce(rise, F.lit(False))


def price_jump_flags(fact: DataFrame, symmetric: bool = False) -> DataFrame:
    """Flag a SKU's price when it moves more than 300% against its previous fact day.

    ``prev_price`` is the previous observed price, flagged or not; the first
    row is never flagged. ``symmetric=True`` also flags a fall to under a
    quarter of the previous price.
    """
    prev = F.lag("price").over(_by_sku())
    return (
        fact.select("dt", "product_id", "price")
        .withColumn("prev_price", prev)
        .withColumn("is_jump", _jump(F.col("price"), F.col("prev_price"), symmetric))
    )


def _median_stats(grouped: DataFrame, approx: bool) -> DataFrame:
    """Per ``(dt, top_category_id)``: median price, then the median absolute deviation."""
    keys = ["dt", "top_category_id"]
    if approx:
        medians = grouped.groupBy(*keys).agg(
            F.percentile_approx("price", 0.5, APPROX_ACCURACY).cast("double").alias("median_price")
        )
    else:
        medians = exact_medians(grouped, keys, "price").withColumnRenamed("median", "median_price")
    deviations = grouped.join(medians, keys).withColumn("abs_dev", F.abs(F.col("price") - F.col("median_price")))
    if approx:
        mads = deviations.groupBy(*keys).agg(
            F.percentile_approx("abs_dev", 0.5, APPROX_ACCURACY).cast("double").alias("mad")
        )
    else:
        mads = exact_medians(deviations, keys, "abs_dev").withColumnRenamed("median", "mad")
    return medians.join(mads, keys)


def mad_outliers(fact: DataFrame, approx: bool = False) -> DataFrame:
    """Flag prices more than 5 MADs from their top-level category's median that day.

    Rows without a category form no group and are never flagged; a group whose
    MAD is 0 flags nothing. Exact medians come from
    :func:`pricelens.operators.quantiles.exact_medians`, which never gathers a
    group into one task; ``approx=True`` uses a single quantile-sketch pass
    (rank error 0.1% of the group) instead, cheaper when exactness can give.
    """
    rows = fact.select(
        "dt", "product_id", "price", top_category_id("category_id").alias("top_category_id")
    )
    return _with_outliers(rows, rows, approx).select(
        "dt", "product_id", "top_category_id", "price", "median_price", "mad", "is_outlier"
    )


def _with_outliers(rows: DataFrame, prices: DataFrame, approx: bool = False) -> DataFrame:
    """``rows`` with the statistics of their day and category in ``prices``, and ``is_outlier``."""
    stats = _median_stats(prices.where(F.col("top_category_id").isNotNull()), approx)
    dev = F.abs(F.col("price") - F.col("median_price"))
    flag = F.coalesce((F.col("mad") > 0) & (dev > F.lit(MAD_LIMIT) * F.col("mad")), F.lit(False))
    return rows.join(stats, ["dt", "top_category_id"], "left").withColumn("is_outlier", flag)


def abnormal_flags(fact: DataFrame) -> DataFrame:
    """Every fact row with its jump flag and outlier flag, both computed on the whole fact."""
    rows = fact.select("dt", "product_id", "price", top_category_id("category_id").alias("top_category_id"))
    jumps = rows.withColumn("is_jump", _jump(F.col("price"), F.lag("price").over(_by_sku()), symmetric=False))
    return _with_outliers(jumps, rows).select("dt", "product_id", "price", "is_jump", "is_outlier")


def quarantine_abnormal(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the fact into ``(flagged, kept)``: rows flagged as a jump or outlier, and the rest.

    Only the flagged rows, a small part of the fact, are stored and looked up.
    """
    flagged = reusable(abnormal_flags(fact).where(F.col("is_jump") | F.col("is_outlier")))
    return flagged, fact.join(flagged, ["dt", "product_id"], "left_anti")


def _gaps(fact: DataFrame, data_end: Column | None) -> DataFrame:
    """Each fact row with the length and last day of the run of missing days after it."""
    end = fact.agg(F.max("dt")).scalar() if data_end is None else data_end
    gap_end = F.coalesce(F.date_sub(F.lead("dt").over(_by_sku()), 1), end)
    return (
        fact.select("dt", "product_id", "price")
        .withColumn("gap_end", gap_end)
        .withColumn("gap_days", F.greatest(F.datediff("gap_end", "dt"), F.lit(0)))
    )


def fill_short_gaps(fact: DataFrame, data_end: Column | None = None, max_days: int = MAX_FILL_DAYS) -> DataFrame:
    """Carry a SKU's last price over the first ``max_days`` days of every gap.

    A gap is a run of missing days between two fact days of a SKU, or after its
    last fact day up to the data end (the fact's latest day). Observed rows
    keep ``is_filled = false``; each row expands to itself plus its filled
    days, so the output is at most ``max_days + 1`` times the fact.
    """
    gaps = _gaps(fact, data_end)
    offsets = F.sequence(F.lit(0), F.least(F.col("gap_days"), F.lit(max_days)))
    return gaps.select("dt", "product_id", "price", F.explode(offsets).alias("k")).select(
        F.date_add("dt", F.col("k")).alias("dt"),
        "product_id",
        "price",
        (F.col("k") > 0).alias("is_filled"),
    )


def suspended_skus(fact: DataFrame, data_end: Column | None = None, max_days: int = MAX_FILL_DAYS) -> DataFrame:
    """Spans in which a SKU has been missing for more than ``max_days`` days.

    A span runs from the gap's day ``max_days + 1`` to its last day; the SKU
    resumes on its next fact day.
    """
    gaps = _gaps(fact, data_end)
    return gaps.where(F.col("gap_days") > max_days).select(
        "product_id",
        F.date_add("dt", max_days + 1).alias("suspend_start"),
        F.col("gap_end").alias("suspend_end"),
    )


def series_change(index: DataFrame) -> DataFrame:
    """Each index row with the previous value of its series and the relative change."""
    series = Window.partitionBy("index_level", "category_name", "index_type").orderBy("dt")
    return index.withColumn("prev_value", F.lag("index_value").over(series)).withColumn(
        "change", F.try_divide(F.col("index_value"), F.col("prev_value")) - 1
    )


def publish_gate(overall: DataFrame, limit: float = GATE_LIMIT) -> DataFrame:
    """Per overall-index day: the change against the previous row and whether it is blocked.

    Blocked when ``abs(change) > limit``, or when the day's value is NULL; the
    first day passes. ``overall`` has ``dt`` and ``index_value``, one row per
    day, so the single ordered window spans the calendar only.
    """
    w = Window.partitionBy(F.lit(0)).orderBy("dt")
    prev = F.lag("index_value").over(w)
    change = F.try_divide(F.col("index_value"), prev) - 1
    blocked = (
        F.when(F.col("index_value").isNull(), F.lit(True))
        .when(F.row_number().over(w) == 1, F.lit(False))
        .otherwise(F.coalesce(F.abs(change) > limit, F.lit(False)))
    )
    return overall.select(
        "dt",
        "index_value",
        F.when(F.row_number().over(w) > 1, change).alias("change"),
        blocked.alias("blocked"),
    )
