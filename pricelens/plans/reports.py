"""Named report queries over the index table and basket upkeep lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import basket as bk
from pricelens.operators import report as rp
from pricelens.plans import inputs
from pricelens.plans.indices import COMPUTE_PRICE_INDEX_SQL, price_index
from pricelens.plans.lake import job_lake
from pricelens.plans.sql_common import FACT_CTE, KEPT_CTE, LINES_CTE, with_ctes
from pricelens.sources.sinks import overwrite_table

# Years compared by basket_changes: the first basket and the next yearly rebase.
OLD_BASKET_YEAR = 2024
NEW_BASKET_YEAR = 2025

_FACT = with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE)


def index_head_tail(spark: SparkSession, root: str) -> DataFrame:
    """First and last five days of the overall index, rounded to 2 places."""
    return rp.head_tail(price_index(spark, root))


INDEX_HEAD_TAIL_SQL = f"""
WITH o AS (SELECT dt, index_value FROM ({COMPUTE_PRICE_INDEX_SQL}) WHERE category_name = '__ALL__')
SELECT 'head' AS part, dt, round_even(index_value * 100, 0) / 100 AS index_value FROM (SELECT * FROM o ORDER BY dt LIMIT 5)
UNION ALL
SELECT 'tail', dt, round_even(index_value * 100, 0) / 100 FROM (SELECT * FROM o ORDER BY dt DESC LIMIT 5)
"""


def latest_category_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Top-level categories ranked by their index on the latest day."""
    return rp.latest_category_ranking(price_index(spark, root))


LATEST_CATEGORY_RANKING_SQL = f"""
WITH i AS ({COMPUTE_PRICE_INDEX_SQL})
SELECT category_name, round_even(index_value * 100, 0) / 100 AS index_value,
       CAST(rank() OVER (ORDER BY index_value DESC) AS INTEGER) AS rank
FROM i WHERE index_level = '类目指数' AND dt = (SELECT max(dt) FROM i)
ORDER BY index_value DESC
"""


def overall_trend(spark: SparkSession, root: str) -> DataFrame:
    """The overall index as one date-ordered series."""
    return rp.overall_series(price_index(spark, root)).orderBy("dt")


OVERALL_TREND_SQL = (
    f"SELECT dt, index_value FROM ({COMPUTE_PRICE_INDEX_SQL}) WHERE category_name = '__ALL__' ORDER BY dt"
)


def category_trend(spark: SparkSession, root: str) -> DataFrame:
    """One date-ordered series per top-level category."""
    return rp.category_series(price_index(spark, root)).orderBy("category_name", "dt")


CATEGORY_TREND_SQL = (
    f"SELECT category_name, dt, index_value FROM ({COMPUTE_PRICE_INDEX_SQL}) "
    "WHERE index_level = '类目指数' ORDER BY category_name, dt"
)


def new_product_pool(spark: SparkSession, root: str) -> DataFrame:
    """SKUs first seen after the base day, waiting for the next rebase."""
    return bk.new_product_pool(inputs.fact(spark, root))


NEW_PRODUCT_POOL_SQL = (
    _FACT
    + """
SELECT product_id, min(dt) AS first_dt, count(*) AS days_seen FROM fact GROUP BY product_id
HAVING NOT bool_or(dt = (SELECT min(dt) FROM fact))
"""
)


def basket_changes(spark: SparkSession, root: str) -> DataFrame:
    """SKUs kept, added or retired between the 2024 and 2025 baskets."""
    return bk.basket_changes(inputs.fact(spark, root), OLD_BASKET_YEAR, NEW_BASKET_YEAR)


BASKET_CHANGES_SQL = (
    _FACT
    + f"""
, o AS (SELECT product_id FROM fact WHERE dt = (SELECT min(dt) FROM fact WHERE year(dt) = {OLD_BASKET_YEAR})),
n AS (SELECT product_id FROM fact WHERE dt = (SELECT min(dt) FROM fact WHERE year(dt) = {NEW_BASKET_YEAR}))
SELECT coalesce(o.product_id, n.product_id) AS product_id,
       CASE WHEN o.product_id IS NOT NULL AND n.product_id IS NOT NULL THEN 'kept'
            WHEN n.product_id IS NOT NULL THEN 'added' ELSE 'retired' END AS status
FROM o FULL OUTER JOIN n USING (product_id)
"""
)


def sku_last_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU: first and last day, last price and basket membership; stored for the next daily run."""
    lake = job_lake(spark, "sku_last_prices", root)
    prices = bk.sku_last_prices(inputs.fact(spark, root))
    overwrite_table(prices.select("product_id", "first_dt", "last_dt", "last_price", "in_basket"), lake.last_prices)
    return spark.read.parquet(lake.last_prices)


SKU_LAST_PRICES_SQL = (
    _FACT
    + """
SELECT product_id, min(dt) AS first_dt, max(dt) AS last_dt, arg_max(price, dt) AS last_price,
       bool_or(dt = (SELECT min(dt) FROM fact)) AS in_basket
FROM fact GROUP BY product_id
"""
)
