"""Building blocks of the DuckDB check SQL used to test the Spark queries.

Each query module composes these common table expressions into a top-level
``*_SQL`` constant that states, in plain SQL over the raw tables, what the
query must return. The Spark code never runs this SQL.
"""

# Raw lines, one per (source_file, line_no), with the day of their dt= folder.
LINES_CTE = r"""
lines AS (
  SELECT DISTINCT source_file, line_no, product_id, category_id, name, price, sales_volume, ingest_ts,
         CAST(try_strptime(regexp_extract(source_file, '(?:^|/)dt=([0-9]{8})/[^/]*$', 1), '%Y%m%d') AS DATE) AS dt,
         regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^daily_prices_[0-9]{8}\.csv$') AS name_ok
  FROM price_quotes
)"""

# Lines kept for pricing: good file, product id, finite positive price.
KEPT_CTE = r"""
kept AS (
  SELECT * FROM lines
  WHERE name_ok AND dt IS NOT NULL AND product_id IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND isfinite(price) AND price > 0
)"""

# The daily price fact.
FACT_CTE = r"""
fact AS (
  SELECT dt, product_id,
         arg_min(category_id, (source_file, line_no)) FILTER (WHERE category_id IS NOT NULL) AS category_id,
         arg_min(name, (source_file, line_no)) FILTER (WHERE name IS NOT NULL) AS name,
         round_even(exp(avg(ln(price))) * 10000, 0) / 10000 AS price
  FROM kept GROUP BY dt, product_id
)"""

# Daily price plus usable volume q.
FACT_Q_CTE = r"""
factq AS (
  SELECT dt, product_id,
         round_even(exp(avg(ln(price))) * 10000, 0) / 10000 AS price,
         CAST(coalesce(sum(CASE WHEN sales_volume >= 0 THEN sales_volume END), 0) AS BIGINT) AS q
  FROM kept GROUP BY dt, product_id
)"""

# Weight terms from both dimensions and top-level names.
TERMS_CTE = r"""
prod AS (
  SELECT * FROM product_catalog
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL
),
terms AS (
  SELECT p.product_id, p.category_id, p.category_id // 1000000 * 1000000 AS top_id, p.weight * c.weight AS w
  FROM prod p JOIN category_tree c ON p.category_id = c.category_id
  WHERE p.weight * c.weight IS NOT NULL
),
tops AS (SELECT DISTINCT category_id AS top_id, category_name FROM category_tree WHERE hierarchy = 1)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def laspeyres_select(fact: str, base: str, join_keys: str = "product_id") -> str:
    """Overall and top-category rows of the coded Laspeyres rule over ``fact`` and ``base``."""
    return f"""
, m AS (
  SELECT f.dt, f.product_id, f.price AS pt, b.p0, t.w, t.top_id
  FROM {fact} f JOIN {base} b USING ({join_keys}) JOIN terms t USING (product_id)
  WHERE b.p0 > 0
)
SELECT dt, '总指数' AS index_level, '__ALL__' AS category_name, 'laspeyres' AS index_type,
       100 * sum(w * pt / p0) / nullif(sum(w), 0) AS index_value
FROM m GROUP BY dt
UNION ALL
SELECT m.dt, '类目指数', tops.category_name, 'laspeyres',
       100 * sum(w * pt / p0) / nullif(sum(w), 0)
FROM m JOIN tops USING (top_id) GROUP BY m.dt, tops.category_name
"""
