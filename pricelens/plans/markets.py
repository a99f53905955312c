"""Named queries on deliveries, sales and marketplaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import deliveries, markets, sales
from pricelens.operators.dimensions import sku_top_names
from pricelens.operators.lines import daily_sales
from pricelens.operators.materialize import reusable
from pricelens.plans import inputs
from pricelens.plans.ingest import VALIDATE_QUOTES_SQL
from pricelens.plans.lake import job_lake
from pricelens.plans.sql_common import FACT_CTE, KEPT_CTE, LINES_CTE, TERMS_CTE, with_ctes
from pricelens.sources import read_file_drops, read_products, read_quotes
from pricelens.sources.sinks import overwrite_table

BASKET_YEAR = 2025


def _top_names(spark: SparkSession, root: str) -> DataFrame:
    """Top-level category names of every catalogued SKU, with or without a listed price."""
    catalog = read_products(spark, root).where("product_id IS NOT NULL AND category_id IS NOT NULL")
    return sku_top_names(catalog, inputs.categories(spark, root))


_NAMES_CTE = """
names AS (
  SELECT DISTINCT p.product_id, c.category_name FROM product_catalog p
  JOIN category_tree c ON c.hierarchy = 1 AND c.category_id = p.category_id // 1000000 * 1000000
)"""


def file_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per daily file: was it listed, did its lines arrive, and how many were rejected for which reason."""
    return deliveries.file_load_report(read_quotes(spark, root), read_file_drops(spark, root))


FILE_LOAD_REPORT_SQL = f"""
WITH f AS (
  SELECT source_file, count(*) AS lines, greatest(max(line_no), 0) - count(*) FILTER (WHERE line_no > 0) AS missing_lines,
         count(*) FILTER (WHERE reject_reason = 'bad_file') AS bad_file,
         count(*) FILTER (WHERE reject_reason = 'null_product_id') AS null_product_id,
         count(*) FILTER (WHERE reject_reason = 'bad_price') AS bad_price,
         count(*) FILTER (WHERE reject_reason = 'negative_volume') AS negative_volume,
         count(*) FILTER (WHERE reject_reason IS NULL) AS valid
  FROM ({VALIDATE_QUOTES_SQL}) GROUP BY source_file
)
SELECT coalesce(source_file, file_key), file_key IS NOT NULL, coalesce(lines, 0), coalesce(missing_lines, 0), coalesce(bad_file, 0),
       coalesce(null_product_id, 0), coalesce(bad_price, 0), coalesce(negative_volume, 0), coalesce(valid, 0)
FROM f FULL JOIN (SELECT DISTINCT file_key FROM file_drops) ON source_file = file_key
"""


def repeated_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of daily files of which one was, by half or more, already delivered in the other."""
    return deliveries.repeated_files(read_quotes(spark, root))


REPEATED_FILES_SQL = (
    with_ctes(LINES_CTE)
    + """, said AS (
  SELECT DISTINCT source_file, {'a': product_id, 'b': category_id, 'c': name, 'd': price, 'e': change_date, 'f': platform, 'g': shop_id, 'h': sales_volume} AS c
  FROM price_quotes
),
files AS (
  SELECT source_file, min(ingest_ts) AS arrived, bool_and(name_ok AND dt IS NOT NULL) AS ok,
         (SELECT count(*) FROM said WHERE said.source_file = lines.source_file) AS n
  FROM lines GROUP BY source_file
),
pairs AS (SELECT x.source_file AS x, y.source_file AS y, count(*) AS shared FROM said x JOIN said y ON x.c = y.c GROUP BY ALL)
SELECT x, y, shared, shared / least(a.n, b.n) AS share, a.ok AND b.ok AS both_loaded
FROM pairs JOIN files a ON a.source_file = x JOIN files b ON b.source_file = y
WHERE (a.arrived, x) < (b.arrived, y) AND 2 * shared >= least(a.n, b.n)
"""
)


def index_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """For every quoted SKU, whether the index counts it and, if not, why and what it sells."""
    daily = reusable(daily_sales(inputs.lines(spark, root)))
    return sales.index_exclusions(daily, inputs.products(spark, root), inputs.categories(spark, root))


INDEX_EXCLUSIONS_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + """, amounts AS (SELECT product_id, coalesce(sum(price * sales_volume) FILTER (WHERE sales_volume >= 0), 0) AS amount FROM kept GROUP BY product_id)
SELECT product_id,
  CASE WHEN product_id NOT IN (SELECT product_id FROM prod) THEN 'no_product'
       WHEN product_id NOT IN (SELECT product_id FROM prod WHERE category_id IN (SELECT category_id FROM category_tree)) THEN 'no_category'
       WHEN product_id NOT IN (SELECT product_id FROM terms) THEN 'no_weight'
       WHEN product_id NOT IN (SELECT product_id FROM fact WHERE price > 0 AND dt = (SELECT min(dt) FROM fact)) THEN 'not_in_basket'
       WHEN product_id NOT IN (SELECT product_id FROM terms JOIN tops USING (top_id)) THEN 'overall_only'
       ELSE 'counted' END AS status,
  count(*) AS days, any_value(amount) AS sales_amount
FROM fact JOIN amounts USING (product_id) GROUP BY product_id
"""
)


def renew_basket(spark: SparkSession, root: str, year: int = BASKET_YEAR) -> DataFrame:
    """Store the basket of ``year``, weighted by the sales of the year before, beside those of other years."""
    daily = reusable(daily_sales(inputs.lines(spark, root)))
    basket = sales.renewed_basket(daily, read_products(spark, root), inputs.categories(spark, root), year)
    path = f"{job_lake(spark, 'renew_basket', root).yearly_baskets}/year={year}"
    overwrite_table(basket, path)
    return spark.read.schema(basket.schema).parquet(path)


RENEW_BASKET_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE)
    + """, start AS (SELECT min(dt) AS b FROM fact WHERE year(dt) = 2025),
sold AS (SELECT product_id, sum(price * sales_volume) AS s FROM kept WHERE year(dt) = 2024 AND sales_volume >= 0 GROUP BY product_id),
tree AS (SELECT DISTINCT category_id FROM category_tree),
basket AS (
  SELECT f.product_id, f.price, s,
         coalesce((SELECT min(p.category_id) FROM product_catalog p JOIN tree USING (category_id) WHERE p.product_id = f.product_id),
                  (SELECT arg_max(g.category_id, g.dt) FROM fact g JOIN tree USING (category_id) WHERE g.product_id = f.product_id AND g.dt <= (SELECT b FROM start))) AS c
  FROM fact f JOIN sold USING (product_id) WHERE f.dt = (SELECT b FROM start) AND f.price > 0 AND s > 0
)
SELECT product_id, c AS category_id, price AS base_price, s / sum(s) OVER (PARTITION BY c) AS weight,
       sum(s) OVER (PARTITION BY c) / sum(s) OVER () AS category_weight
FROM basket WHERE c IS NOT NULL
"""
)


def platform_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price ratio of every two marketplaces for the same products, overall and per top-level category."""
    return markets.platform_price_gaps(inputs.lines(spark, root), _top_names(spark, root))


PLATFORM_PRICE_GAPS_SQL = (
    with_ctes(LINES_CTE.replace("sales_volume,", "sales_volume, platform,"), KEPT_CTE, _NAMES_CTE)
    + """, p AS (
  SELECT dt, product_id, trim(platform) AS platform, avg(ln(price)) AS v FROM kept WHERE trim(platform) <> '' GROUP BY ALL
),
d AS (
  SELECT date_trunc('month', x.dt)::DATE AS month, x.product_id, x.platform AS x, y.platform AS y, x.v - y.v AS gap
  FROM p x JOIN p y ON x.dt = y.dt AND x.product_id = y.product_id AND x.platform <> y.platform
)
SELECT month, '总指数' AS index_level, '__ALL__' AS category_name, x, y, exp(avg(gap)), count(*), count(DISTINCT product_id) FROM d GROUP BY month, x, y
UNION ALL
SELECT month, '类目指数', category_name, x, y, exp(avg(gap)), count(*), count(DISTINCT product_id)
FROM d JOIN names USING (product_id) GROUP BY month, category_name, x, y
"""
)


def all_products_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index over everything sold, which has no fixed basket and does not drift."""
    return markets.all_products_index(inputs.lines(spark, root), _top_names(spark, root))


ALL_PRODUCTS_INDEX_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, _NAMES_CTE)
    + """, s AS (
  SELECT date_trunc('month', dt)::DATE AS m, product_id, sum(sales_volume)::DOUBLE AS q, sum(price * sales_volume) / sum(sales_volume) AS p
  FROM kept WHERE sales_volume > 0 GROUP BY ALL
),
r AS (SELECT *, '总指数' AS l, '__ALL__' AS c FROM s UNION ALL SELECT s.*, '类目指数', category_name FROM s JOIN names USING (product_id)),
j AS (
  SELECT l, c, a.m AS a, b.m AS b, sqrt(sum(b.p * a.q) / sum(a.p * a.q) * sum(b.p * b.q) / sum(a.p * b.q)) AS j
  FROM r a JOIN r b USING (l, c, product_id) GROUP BY ALL
),
months AS (SELECT l, c, m, count(*) AS n, min(m) OVER (PARTITION BY l, c) AS s FROM r GROUP BY l, c, m)
SELECT m, l, c, 'geks',
       (SELECT 100 * exp(avg(ln(x.j * y.j))) FROM j x JOIN j y ON x.l = y.l AND x.c = y.c AND x.b = y.a
        WHERE x.l = months.l AND x.c = months.c AND x.a = s AND y.b = m) AS index_value, n
FROM months
"""
)
