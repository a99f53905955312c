"""Named index queries over a raw folder: Laspeyres, rebasing, coverage, volume indices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.labels import ALL_CATEGORIES, CATEGORY_LEVEL, FISHER, INDEX_COLUMNS, LASPEYRES, OVERALL_LEVEL
from pricelens.operators import basket as bk
from pricelens.operators import index as ix
from pricelens.operators.dimensions import sku_top_names, top_level_names, weight_terms
from pricelens.operators.materialize import reusable
from pricelens.plans import inputs
from pricelens.plans.lake import INDEX_SCHEMA, INDEX_SORT, job_lake
from pricelens.sources import read_products
from pricelens.sources.sinks import overwrite_table, read_partitioned, report_count, write_partitioned
from pricelens.plans.sql_common import (
    FACT_CTE,
    FACT_Q_CTE,
    KEPT_CTE,
    LINES_CTE,
    TERMS_CTE,
    laspeyres_select,
    with_ctes,
)

# Day used as 100 by index_at_base_date.
CHOSEN_BASE_DAY = _dt.date(2025, 1, 1)


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily fixed-base Laspeyres index, overall and per top-level category name."""
    fact = inputs.fact(spark, root)
    return ix.compute_price_index(fact, inputs.products(spark, root), inputs.categories(spark, root))


def compute_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored index table (split by month, sorted by key), report its size and return it as stored."""
    lake = job_lake(spark, "compute_price_index", root)
    write_partitioned(price_index(spark, root), lake.index, INDEX_SORT)
    stored = read_partitioned(spark, lake.index, INDEX_SCHEMA).select(*INDEX_COLUMNS)
    report_count(stored, "price_index_daily")
    return stored


COMPUTE_PRICE_INDEX_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + """, base AS (SELECT product_id, price AS p0 FROM fact WHERE dt = (SELECT min(dt) FROM fact))"""
    + laspeyres_select("fact", "base")
)


def laspeyres_overall(spark: SparkSession, root: str) -> DataFrame:
    """The flagship whole-market Laspeyres series, one row per day."""
    return (
        price_index(spark, root)
        .where(F.col("category_name") == ALL_CATEGORIES)
        .where(F.col("index_level") == OVERALL_LEVEL)
        .select("dt", "index_value")
    )


LASPEYRES_OVERALL_SQL = (
    f"SELECT dt, index_value FROM ({COMPUTE_PRICE_INDEX_SQL}) WHERE category_name = '__ALL__' AND index_level = '总指数'"
)


def laspeyres_by_top_category(spark: SparkSession, root: str) -> DataFrame:
    """Daily Laspeyres index per top-level category name."""
    return (
        price_index(spark, root)
        .where(F.col("index_level") == CATEGORY_LEVEL)
        .select("dt", "category_name", "index_value")
    )


LASPEYRES_BY_TOP_CATEGORY_SQL = (
    f"SELECT dt, category_name, index_value FROM ({COMPUTE_PRICE_INDEX_SQL}) WHERE index_level = '类目指数'"
)


def index_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Index rows with base date, number of SKUs and total weight behind each value."""
    fact = inputs.fact(spark, root)
    out = ix.compute_price_index(
        fact, inputs.products(spark, root), inputs.categories(spark, root), with_coverage=True
    )
    return out.withColumn("base_date", bk.base_day(fact)).select(
        "dt", "index_level", "category_name", "index_type", "index_value",
        "base_date", "sample_count", "total_weight",
    )


INDEX_COVERAGE_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + """, base AS (SELECT product_id, price AS p0 FROM fact WHERE dt = (SELECT min(dt) FROM fact)),
m AS (
  SELECT f.dt, f.product_id, f.price AS pt, b.p0, t.w, t.top_id
  FROM fact f JOIN base b USING (product_id) JOIN terms t USING (product_id) WHERE b.p0 > 0
)
SELECT dt, '总指数' AS index_level, '__ALL__' AS category_name, 'laspeyres' AS index_type,
       100 * sum(w * pt / p0) / nullif(sum(w), 0) AS index_value,
       (SELECT min(dt) FROM fact) AS base_date, count(DISTINCT product_id) AS sample_count, sum(w) AS total_weight
FROM m GROUP BY dt
UNION ALL
SELECT m.dt, '类目指数', tops.category_name, 'laspeyres', 100 * sum(w * pt / p0) / nullif(sum(w), 0),
       (SELECT min(dt) FROM fact), count(DISTINCT product_id), sum(w)
FROM m JOIN tops USING (top_id) GROUP BY m.dt, tops.category_name
"""
)


def base_basket(spark: SparkSession, root: str) -> DataFrame:
    """The fixed base basket: SKUs priced on the base day, base price, weight, top category.

    It is stored for later daily runs and returned as stored.
    """
    basket = bk.base_basket(inputs.fact(spark, root), inputs.products(spark, root), inputs.categories(spark, root))
    lake = job_lake(spark, "base_basket", root)
    overwrite_table(basket, lake.basket)
    return spark.read.parquet(lake.basket)


BASE_BASKET_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + """
SELECT f.product_id, f.price AS base_price,
       (SELECT sum(w) FROM terms t WHERE t.product_id = f.product_id) AS weight,
       (SELECT min(category_id // 1000000 * 1000000) FROM prod p WHERE p.product_id = f.product_id) AS top_category_id
FROM fact f WHERE f.dt = (SELECT min(dt) FROM fact)
"""
)


def sku_index(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's price index against its own base-day price."""
    return ix.sku_index(inputs.fact(spark, root))


SKU_INDEX_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE)
    + """, base AS (SELECT product_id, price AS p0 FROM fact WHERE dt = (SELECT min(dt) FROM fact) AND price > 0)
SELECT f.dt, f.product_id, 'SKU' AS index_level, 'laspeyres' AS index_type, 100 * f.price / b.p0 AS index_value
FROM fact f JOIN base b USING (product_id)
"""
)


def index_at_base_date(spark: SparkSession, root: str, day: _dt.date = CHOSEN_BASE_DAY) -> DataFrame:
    """Overall and category Laspeyres index with ``day`` as 100 instead of the first day."""
    fact = inputs.fact(spark, root)
    base = bk.base_prices(fact, F.lit(day))
    return ix.compute_price_index(
        fact, inputs.products(spark, root), inputs.categories(spark, root), base=base
    )


INDEX_AT_BASE_DATE_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + f""", base AS (SELECT product_id, price AS p0 FROM fact WHERE dt = DATE '{CHOSEN_BASE_DAY.isoformat()}')"""
    + laspeyres_select("fact", "base")
)


def annual_rebase(spark: SparkSession, root: str) -> DataFrame:
    """Laspeyres index whose base day and basket reset every calendar year."""
    fact = inputs.fact(spark, root).withColumn("year", F.year("dt"))
    base = bk.annual_base_prices(fact)
    return ix.compute_price_index(
        fact, inputs.products(spark, root), inputs.categories(spark, root),
        base=base, keys=("year", "product_id"),
    )


ANNUAL_REBASE_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + """, facty AS (SELECT *, year(dt) AS yr FROM fact),
base AS (
  SELECT f.yr, f.product_id, f.price AS p0 FROM facty f
  JOIN (SELECT yr, min(dt) AS b FROM facty GROUP BY yr) y ON f.yr = y.yr AND f.dt = y.b
)"""
    + laspeyres_select("facty", "base", "yr, product_id")
)


# ---------------------------------------------------------------- volume-based indices

def consumption_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights from base-day volume and base-day sales amount, as shares of their totals."""
    fq = inputs.fact_with_volume(spark, root)
    base = bk.base_prices(fq, extra=("q",)).withColumnRenamed("q", "q0")
    amount = F.col("p0") * F.col("q0")
    # Both totals are scalar subqueries over the basket, evaluated once in the same plan.
    total_q = base.agg(F.sum("q0")).scalar()
    total_amount = base.agg(F.sum(amount)).scalar()
    return base.select(
        "product_id",
        "q0",
        "p0",
        F.try_divide(F.col("q0"), F.nullif(total_q, F.lit(0))).alias("volume_share"),
        F.try_divide(amount, F.nullif(total_amount, F.lit(0.0))).alias("amount_share"),
    )


CONSUMPTION_WEIGHTS_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_Q_CTE)
    + """, base AS (SELECT product_id, q AS q0, price AS p0 FROM factq WHERE dt = (SELECT min(dt) FROM factq))
SELECT product_id, q0, p0,
       q0 / nullif((SELECT sum(q0) FROM base), 0) AS volume_share,
       p0 * q0 / nullif((SELECT sum(p0 * q0) FROM base), 0) AS amount_share
FROM base
"""
)


def _volume_base(fq: DataFrame) -> DataFrame:
    return bk.base_prices(fq, extra=("q",)).withColumnRenamed("q", "q0")


def fisher_index(spark: SparkSession, root: str) -> DataFrame:
    """Volume-based Laspeyres, Paasche and Fisher rows per day, stored by index type."""
    fq = inputs.fact_with_volume(spark, root)
    return ix.overall_volume_indices(fq, _volume_base(fq))


_VOLUME_SUMS = """
, vb AS (SELECT product_id, price AS p0, q AS q0 FROM factq WHERE dt = (SELECT min(dt) FROM factq)),
vs AS (
  SELECT f.dt, sum(f.price * b.q0) AS a, sum(b.p0 * b.q0) AS b, sum(f.price * f.q) AS c, sum(b.p0 * f.q) AS d
  FROM factq f JOIN vb b USING (product_id) GROUP BY f.dt
),
vi AS (SELECT dt, 100 * a / nullif(b, 0) AS l, 100 * c / nullif(d, 0) AS p FROM vs)
"""

FISHER_INDEX_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_Q_CTE)
    + _VOLUME_SUMS
    + """
SELECT dt, '总指数' AS index_level, '__ALL__' AS category_name, 'laspeyres' AS index_type, l AS index_value FROM vi
UNION ALL SELECT dt, '总指数', '__ALL__', 'paasche', p FROM vi
UNION ALL SELECT dt, '总指数', '__ALL__', 'fisher', sqrt(l * p) FROM vi
"""
)


def laspeyres_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """Textbook Laspeyres ``sum(pt*q0) / sum(p0*q0)`` per day."""
    fq = inputs.fact_with_volume(spark, root)
    sums = ix.volume_sums(fq, _volume_base(fq))
    return sums.select("dt", ix.ratio_index("pt_q0", "p0_q0").alias("index_value"))


LASPEYRES_BY_VOLUME_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_Q_CTE) + _VOLUME_SUMS + "SELECT dt, l AS index_value FROM vi"
)


def paasche_index(spark: SparkSession, root: str) -> DataFrame:
    """Paasche ``sum(pt*qt) / sum(p0*qt)`` per day."""
    fq = inputs.fact_with_volume(spark, root)
    sums = ix.volume_sums(fq, _volume_base(fq))
    return sums.select("dt", ix.ratio_index("pt_qt", "p0_qt").alias("index_value"))


PAASCHE_INDEX_SQL = with_ctes(LINES_CTE, KEPT_CTE, FACT_Q_CTE) + _VOLUME_SUMS + "SELECT dt, p AS index_value FROM vi"


def fisher_by_top_category(spark: SparkSession, root: str) -> DataFrame:
    """Volume-based Laspeyres, Paasche and Fisher per day and top-level category name."""
    fq = inputs.fact_with_volume(spark, root)
    raw_products = read_products(spark, root).where(
        F.col("product_id").isNotNull() & F.col("category_id").isNotNull()
    )
    groups = sku_top_names(raw_products, inputs.categories(spark, root))
    sums = ix.volume_sums(fq, _volume_base(fq), groups, ["category_name"])
    return ix.volume_indices(sums, ["category_name"]).select(
        "dt", F.lit(CATEGORY_LEVEL).alias("index_level"), "category_name", "index_type", "index_value"
    )


FISHER_BY_TOP_CATEGORY_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_Q_CTE)
    + """
, vb AS (SELECT product_id, price AS p0, q AS q0 FROM factq WHERE dt = (SELECT min(dt) FROM factq)),
grp AS (
  SELECT DISTINCT p.product_id, c.category_name
  FROM product_catalog p JOIN category_tree c
    ON c.hierarchy = 1 AND c.category_id = p.category_id // 1000000 * 1000000
  WHERE p.product_id IS NOT NULL AND p.category_id IS NOT NULL
),
vs AS (
  SELECT f.dt, g.category_name,
         sum(f.price * b.q0) AS a, sum(b.p0 * b.q0) AS b, sum(f.price * f.q) AS c, sum(b.p0 * f.q) AS d
  FROM factq f JOIN vb b USING (product_id) JOIN grp g USING (product_id) GROUP BY f.dt, g.category_name
),
vi AS (SELECT dt, category_name, 100 * a / nullif(b, 0) AS l, 100 * c / nullif(d, 0) AS p FROM vs)
SELECT dt, '类目指数' AS index_level, category_name, 'laspeyres' AS index_type, l AS index_value FROM vi
UNION ALL SELECT dt, '类目指数', category_name, 'paasche', p FROM vi
UNION ALL SELECT dt, '类目指数', category_name, 'fisher', sqrt(l * p) FROM vi
"""
)


def annual_rebase_fisher(spark: SparkSession, root: str) -> DataFrame:
    """Volume-based Laspeyres, Paasche and Fisher with the base reset every calendar year."""
    fq = inputs.fact_with_volume(spark, root).withColumn("year", F.year("dt"))
    base = bk.annual_base_prices(fq, extra=("q",)).withColumnRenamed("q", "q0")
    return ix.overall_volume_indices(fq, base, keys=("year", "product_id"))


ANNUAL_REBASE_FISHER_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_Q_CTE)
    + """
, fy AS (SELECT *, year(dt) AS yr FROM factq),
vb AS (
  SELECT f.yr, f.product_id, f.price AS p0, f.q AS q0 FROM fy f
  JOIN (SELECT yr, min(dt) AS b FROM fy GROUP BY yr) y ON f.yr = y.yr AND f.dt = y.b
),
vs AS (
  SELECT f.dt, sum(f.price * b.q0) AS a, sum(b.p0 * b.q0) AS b, sum(f.price * f.q) AS c, sum(b.p0 * f.q) AS d
  FROM fy f JOIN vb b USING (yr, product_id) GROUP BY f.dt
),
vi AS (SELECT dt, 100 * a / nullif(b, 0) AS l, 100 * c / nullif(d, 0) AS p FROM vs)
SELECT dt, '总指数' AS index_level, '__ALL__' AS category_name, 'laspeyres' AS index_type, l AS index_value FROM vi
UNION ALL SELECT dt, '总指数', '__ALL__', 'paasche', p FROM vi
UNION ALL SELECT dt, '总指数', '__ALL__', 'fisher', sqrt(l * p) FROM vi
"""
)


def trend_by_type(spark: SparkSession, root: str, types: tuple[str, ...] = (LASPEYRES, FISHER)) -> DataFrame:
    """One whole-market series under several index formulas, chosen by an IN list."""
    return (
        fisher_index(spark, root)
        .where(F.col("index_type").isin(*types))
        .select("dt", "index_type", "index_value")
        .orderBy("dt", "index_type")
    )


TREND_BY_TYPE_SQL = (
    f"SELECT dt, index_type, index_value FROM ({FISHER_INDEX_SQL}) "
    "WHERE index_type IN ('laspeyres', 'fisher') ORDER BY dt, index_type"
)


# ---------------------------------------------------------------- analysis

def index_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Each top-level category's contribution to the overall index, per day.

    ``weight_share`` is the category's share of the day's counted weight and
    ``contribution = 100 * sum(w * pt / p0 over the category) / sum(w over all)``,
    so a day's contributions add up to the overall index. SKUs whose top-level
    node has no name share a row without ``category_name``; a node with several
    names is divided evenly among them.
    """
    fact = inputs.fact(spark, root)
    categories = inputs.categories(spark, root)
    names = top_level_names(categories).groupBy("top_category_id").agg(F.collect_list(F.struct("category_name")).alias("names"))
    weights = (
        weight_terms(inputs.products(spark, root), categories)
        .join(names, "top_category_id", "left")
        .select("product_id", (F.col("w") / F.greatest(F.size("names"), F.lit(1))).alias("w"), F.explode_outer("names").alias("name"))
        .groupBy("product_id", F.col("name.category_name").alias("category_name"))
        .agg(F.sum("w").alias("w"))
    )
    sums = reusable(ix.laspeyres_sums(fact, bk.base_prices(fact), weights, ["category_name"]))
    overall = sums.groupBy("dt").agg(F.sum("den").alias("total_weight"))
    return (
        sums.join(overall, "dt")
        .select(
            "dt",
            "category_name",
            F.try_divide(F.col("den"), F.col("total_weight")).alias("weight_share"),
            ix.ratio_index("num", "total_weight").alias("contribution"),
        )
    )


INDEX_CONTRIBUTIONS_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + """, base AS (SELECT product_id, price AS p0 FROM fact WHERE dt = (SELECT min(dt) FROM fact)),
m AS (
  SELECT f.dt, f.product_id, f.price AS pt, b.p0, t.w, t.top_id
  FROM fact f JOIN base b USING (product_id) JOIN terms t USING (product_id) WHERE b.p0 > 0
),
tot AS (SELECT dt, sum(w) AS tw FROM m GROUP BY dt),
named AS (SELECT *, count(*) OVER (PARTITION BY top_id) AS n FROM tops)
SELECT m.dt, named.category_name, sum(w / coalesce(n, 1)) / nullif(tot.tw, 0) AS weight_share,
       100 * sum(w / coalesce(n, 1) * pt / p0) / nullif(tot.tw, 0) AS contribution
FROM m LEFT JOIN named USING (top_id) JOIN tot USING (dt) GROUP BY m.dt, named.category_name, tot.tw
"""
)


def weight_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Check the weights the index assumes are normalised.

    One row per category node: its own weight, the sum of its level's
    weights, and the number and summed weight of its usable products. A level
    sum far from 1, or a product weight sum far from 1 inside a category,
    shows weights that the index silently renormalises.
    """
    categories = inputs.categories(spark, root)
    products = inputs.products(spark, root)
    per_level = categories.groupBy("hierarchy").agg(F.sum("weight").alias("level_weight_sum"))
    per_category = products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"), F.sum("weight").alias("product_weight_sum")
    )
    nodes = categories.groupBy("category_id", "hierarchy").agg(F.sum("weight").alias("category_weight"))
    return (
        nodes.join(per_level, "hierarchy")
        .join(per_category, "category_id", "left")
        .select(
            "category_id",
            "hierarchy",
            "category_weight",
            "level_weight_sum",
            F.coalesce("products", F.lit(0)).alias("products"),
            "product_weight_sum",
        )
    )


WEIGHT_NORMALISATION_SQL = """
WITH nodes AS (SELECT category_id, hierarchy, sum(weight) AS category_weight FROM category_tree GROUP BY ALL),
lv AS (SELECT hierarchy, sum(weight) AS level_weight_sum FROM category_tree GROUP BY hierarchy),
pc AS (
  SELECT category_id, count(*) AS products, sum(weight) AS product_weight_sum FROM product_catalog
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price IS NOT NULL GROUP BY category_id
)
SELECT n.category_id, n.hierarchy, n.category_weight, lv.level_weight_sum,
       coalesce(pc.products, 0) AS products, pc.product_weight_sum
FROM nodes n JOIN lv USING (hierarchy) LEFT JOIN pc USING (category_id)
"""
