"""Named queries that explain the index: across years, by SKU, by turning point, and shop by shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import basket as bk
from pricelens.operators import hierarchy as hy
from pricelens.operators import trends
from pricelens.operators.dimensions import weight_terms
from pricelens.operators.dispersion import shop_price_dispersion as dispersion
from pricelens.operators.materialize import reusable
from pricelens.plans import inputs
from pricelens.plans.indices import COMPUTE_PRICE_INDEX_SQL, price_index
from pricelens.plans.quality import cleaned_index
from pricelens.plans.sql_common import FACT_CTE, KEPT_CTE, LINES_CTE, TERMS_CTE, with_ctes


def index_chain_linked(spark: SparkSession, root: str) -> DataFrame:
    """One continuous index over all years, though base day and basket are renewed every year."""
    return trends.chain_linked_index(inputs.fact(spark, root), inputs.products(spark, root), inputs.categories(spark, root))


INDEX_CHAIN_LINKED_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + """, facty AS (SELECT *, year(dt) AS yr FROM fact),
bases AS (SELECT yr, min(dt) AS b, lag(yr) OVER (ORDER BY yr) AS old FROM facty GROUP BY yr),
mm AS (
  SELECT f.dt, f.yr, f.price / p.price AS r, t.w, t.top_id, 'own' AS kind
  FROM facty f JOIN bases y ON f.yr = y.yr JOIN fact p ON p.dt = y.b AND p.product_id = f.product_id
  JOIN terms t ON t.product_id = f.product_id WHERE p.price > 0
  UNION ALL
  SELECT f.dt, f.yr, f.price / p.price, t.w, t.top_id, 'link'
  FROM bases y JOIN bases o ON y.old = o.yr JOIN fact p ON p.dt = o.b
  JOIN facty f ON f.dt = y.b AND f.product_id = p.product_id
  JOIN terms t ON t.product_id = f.product_id WHERE p.price > 0
),
vals AS (
  SELECT kind, dt, yr, '总指数' AS index_level, '__ALL__' AS category_name, 100 * sum(w * r) / nullif(sum(w), 0) AS v
  FROM mm GROUP BY kind, dt, yr
  UNION ALL
  SELECT kind, dt, yr, '类目指数', category_name, 100 * sum(w * r) / nullif(sum(w), 0)
  FROM mm JOIN tops USING (top_id) GROUP BY kind, dt, yr, category_name
),
starts AS (SELECT index_level, category_name, min(yr) AS start FROM vals WHERE kind = 'own' GROUP BY ALL),
steps AS (
  SELECT s.index_level, s.category_name, b.yr, CASE WHEN b.yr = s.start THEN 1 ELSE l.v / 100 END AS link
  FROM starts s JOIN bases b ON b.yr >= s.start
  LEFT JOIN vals l ON l.kind = 'link' AND l.yr = b.yr AND l.index_level = s.index_level AND l.category_name = s.category_name
)
SELECT v.dt, v.index_level, v.category_name, 'laspeyres' AS index_type,
       v.v * (SELECT CASE WHEN count(s.link) = count(*) THEN product(s.link) END FROM steps s
              WHERE s.index_level = v.index_level AND s.category_name = v.category_name AND s.yr <= v.yr) AS index_value
FROM vals v WHERE v.kind = 'own'
"""
)


def index_move_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The SKUs behind each day's move of the overall index, so that a surprising day can be explained."""
    return trends.move_drivers(inputs.fact(spark, root), inputs.products(spark, root), inputs.categories(spark, root))


INDEX_MOVE_DRIVERS_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + """, m AS (
  SELECT f.dt, f.product_id, any_value(f.price) AS price, sum(t.w) AS w, sum(t.w * 100 * f.price / b.price) AS x
  FROM fact f JOIN fact b ON b.product_id = f.product_id AND b.dt = (SELECT min(dt) FROM fact) AND b.price > 0
  JOIN terms t ON t.product_id = f.product_id GROUP BY f.dt, f.product_id
),
days AS (SELECT dt, sum(x) / nullif(sum(w), 0) AS i, sum(w) AS den, lag(dt) OVER (ORDER BY dt) AS s FROM m GROUP BY dt),
pairs AS (
  SELECT t.dt AS dt, m.product_id FROM days t JOIN m ON m.dt = t.dt WHERE t.s IS NOT NULL
  UNION
  SELECT t.dt, m.product_id FROM days t JOIN m ON m.dt = t.s
)
SELECT p.dt, p.product_id, a.price, b.price AS prev_price,
       round_even((CASE WHEN t.i IS NOT NULL AND s.i IS NOT NULL THEN
         coalesce((a.x - a.w * s.i) / t.den, 0) - coalesce((b.x - b.w * s.i) / s.den, 0) END) * 1000000, 0) / 1000000 AS contribution
FROM pairs p JOIN days t ON t.dt = p.dt JOIN days s ON s.dt = t.s
LEFT JOIN m a ON a.dt = t.dt AND a.product_id = p.product_id
LEFT JOIN m b ON b.dt = s.dt AND b.product_id = p.product_id
"""
)


def monthly_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean, month-on-month and year-on-year change of every index series, to set beside official inflation."""
    return trends.monthly_inflation(price_index(spark, root))


MONTHLY_INFLATION_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', dt) AS DATE) AS month, index_level, category_name, avg(index_value) AS v, count(*) AS days
  FROM ({COMPUTE_PRICE_INDEX_SQL}) WHERE index_value IS NOT NULL GROUP BY ALL
)
SELECT m.month, m.index_level, m.category_name, m.v AS index_value, m.days,
       round_even((m.v / nullif(a.v, 0) - 1) * 1000000, 0) / 1000000 AS mom,
       round_even((m.v / nullif(y.v, 0) - 1) * 1000000, 0) / 1000000 AS yoy
FROM m
LEFT JOIN m a ON a.month = m.month - INTERVAL 1 MONTH AND a.index_level = m.index_level AND a.category_name = m.category_name
LEFT JOIN m y ON y.month = m.month - INTERVAL 1 YEAR AND y.index_level = m.index_level AND y.category_name = m.category_name
"""


def category_turning_points(spark: SparkSession, root: str, span: int = 30) -> DataFrame:
    """Days on which the cleaned index of a category, at any depth, peaked or bottomed out."""
    products, categories = inputs.products(spark, root), inputs.categories(spark, root)
    cleaned = reusable(cleaned_index(inputs.fact(spark, root), products, categories)[2])
    index = hy.index_by_category_level(cleaned, bk.base_prices(cleaned), weight_terms(products, categories), categories)
    return trends.turning_points(index, ["category_id"], span=span)


def shop_price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """How far apart shops price the same SKU on a day, and which feed and shop lie lowest and highest."""
    return dispersion(inputs.lines(spark, root), inputs.products(spark, root))


SHOP_PRICE_DISPERSION_SQL = (
    with_ctes(LINES_CTE.replace("sales_volume,", "sales_volume, shop_id,"), KEPT_CTE, TERMS_CTE)
    + """, p AS (
  SELECT dt, product_id, split_part(source_file, '/', 1) AS feed, shop_id, round_even(exp(avg(ln(price))) * 10000, 0) / 10000 AS price
  FROM kept WHERE shop_id IS NOT NULL GROUP BY ALL
),
e AS (
  SELECT dt, product_id, count(*) AS sources, min(price) AS lo, max(price) AS hi,
         first({'f': feed, 's': shop_id} ORDER BY price, feed, shop_id) AS l,
         first({'f': feed, 's': shop_id} ORDER BY price DESC, feed, shop_id) AS h
  FROM p GROUP BY dt, product_id HAVING count(*) > 1
),
s AS (
  SELECT e.*, hi / nullif(lo, 0) AS spread,
         (SELECT min(category_id // 1000000 * 1000000) FROM prod WHERE prod.product_id = e.product_id) AS top
  FROM e
)
SELECT dt, top AS top_category_id, product_id, sources, lo AS min_price, hi AS max_price, spread,
       l.f AS low_feed, l.s AS low_shop, h.f AS high_feed, h.s AS high_shop,
       median(spread) OVER (PARTITION BY dt, top) AS category_spread
FROM s
"""
)
