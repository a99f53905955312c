"""Named queries over the category tree: ancestors, per-node and bottom-up indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import basket as bk
from pricelens.operators import hierarchy as hy
from pricelens.operators import index as ix
from pricelens.operators.dimensions import weight_terms
from pricelens.plans import inputs
from pricelens.plans.sql_common import FACT_CTE, FACT_Q_CTE, KEPT_CTE, LINES_CTE, TERMS_CTE, with_ctes
from pricelens.sources import read_products


def category_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every category's chain of ancestors, itself included, with level and distance."""
    return hy.category_ancestors(inputs.categories(spark, root))


_ANCESTORS_CTES = """
nodes AS (SELECT category_id, min(hierarchy) AS hierarchy FROM category_tree GROUP BY category_id),
edges AS (SELECT DISTINCT c.category_id, c.parent FROM category_tree c JOIN nodes n ON c.parent = n.category_id),
chain (category_id, ancestor_id, distance, path) AS (
  SELECT category_id, category_id, 0, [category_id] FROM nodes
  UNION ALL
  SELECT ch.category_id, e.parent, ch.distance + 1, list_append(ch.path, e.parent)
  FROM chain ch JOIN edges e ON ch.ancestor_id = e.category_id
  WHERE NOT list_contains(ch.path, e.parent)
),
anc AS (
  SELECT ch.category_id, ch.ancestor_id, CAST(n.hierarchy AS SMALLINT) AS ancestor_level,
         CAST(min(ch.distance) AS INTEGER) AS distance
  FROM chain ch JOIN nodes n ON ch.ancestor_id = n.category_id
  GROUP BY ch.category_id, ch.ancestor_id, n.hierarchy
)"""

CATEGORY_ANCESTORS_SQL = "WITH RECURSIVE " + _ANCESTORS_CTES + "\nSELECT * FROM anc"


def index_by_category_level(spark: SparkSession, root: str) -> DataFrame:
    """Coded Laspeyres index for every category node at every depth of the tree."""
    fact = inputs.fact(spark, root)
    cats = inputs.categories(spark, root)
    terms = weight_terms(inputs.products(spark, root), cats)
    return hy.index_by_category_level(fact, bk.base_prices(fact), terms, cats)


INDEX_BY_CATEGORY_LEVEL_SQL = (
    "WITH RECURSIVE "
    + _ANCESTORS_CTES
    + ","
    + ",".join([LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE])
    + """
, base AS (SELECT product_id, price AS p0 FROM fact WHERE dt = (SELECT min(dt) FROM fact) AND price > 0),
nw AS (SELECT t.product_id, a.ancestor_id AS node, sum(t.w) AS w FROM terms t JOIN anc a USING (category_id) GROUP BY ALL)
SELECT f.dt, nw.node AS category_id, CAST(n.hierarchy AS SMALLINT) AS hierarchy,
       100 * sum(nw.w * f.price / b.p0) / nullif(sum(nw.w), 0) AS index_value
FROM fact f JOIN base b USING (product_id) JOIN nw USING (product_id) JOIN nodes n ON n.category_id = nw.node
GROUP BY f.dt, nw.node, n.hierarchy
"""
)


def index_bottom_up(spark: SparkSession, root: str) -> DataFrame:
    """Leaf-category indices rolled up the tree by category weight, then to one overall row."""
    fact = inputs.fact(spark, root)
    cats = inputs.categories(spark, root)
    terms = weight_terms(inputs.products(spark, root), cats)
    return hy.index_bottom_up(fact, bk.base_prices(fact), terms, cats)


INDEX_BOTTOM_UP_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + """
, base AS (SELECT product_id, price AS p0 FROM fact WHERE dt = (SELECT min(dt) FROM fact) AND price > 0),
nodes AS (SELECT category_id, min(hierarchy) AS hierarchy FROM category_tree GROUP BY category_id),
rowsd AS (SELECT DISTINCT * FROM category_tree),
l3 AS (
  SELECT f.dt, t.category_id, 100 * sum(t.w * f.price / b.p0) / nullif(sum(t.w), 0) AS v
  FROM fact f JOIN base b USING (product_id) JOIN terms t USING (product_id)
  WHERE t.category_id IN (SELECT category_id FROM nodes WHERE hierarchy = 3)
  GROUP BY f.dt, t.category_id
),
l2 AS (
  SELECT c.dt, r.parent AS category_id, sum(r.weight * c.v) / nullif(sum(r.weight), 0) AS v
  FROM l3 c JOIN rowsd r ON r.category_id = c.category_id
  WHERE c.v IS NOT NULL AND r.parent IN (SELECT category_id FROM nodes WHERE hierarchy = 2)
  GROUP BY c.dt, r.parent
),
l1 AS (
  SELECT c.dt, r.parent AS category_id, sum(r.weight * c.v) / nullif(sum(r.weight), 0) AS v
  FROM l2 c JOIN rowsd r ON r.category_id = c.category_id
  WHERE c.v IS NOT NULL AND r.parent IN (SELECT category_id FROM nodes WHERE hierarchy = 1)
  GROUP BY c.dt, r.parent
),
l0 AS (
  SELECT c.dt, CAST(NULL AS BIGINT) AS category_id, sum(r.weight * c.v) / nullif(sum(r.weight), 0) AS v
  FROM l1 c JOIN rowsd r ON r.category_id = c.category_id
  WHERE c.v IS NOT NULL AND r.hierarchy = 1
  GROUP BY c.dt
)
SELECT dt, category_id, CAST(3 AS SMALLINT) AS hierarchy, v AS index_value FROM l3
UNION ALL SELECT dt, category_id, CAST(2 AS SMALLINT), v FROM l2
UNION ALL SELECT dt, category_id, CAST(1 AS SMALLINT), v FROM l1
UNION ALL SELECT dt, category_id, CAST(0 AS SMALLINT), v FROM l0
"""
)


def category_level_fisher(spark: SparkSession, root: str) -> DataFrame:
    """Volume-based Laspeyres, Paasche and Fisher for every category node at every depth."""
    fq = inputs.fact_with_volume(spark, root)
    base = bk.base_prices(fq, extra=("q",)).withColumnRenamed("q", "q0")
    catalogue = read_products(spark, root).where(
        F.col("product_id").isNotNull() & F.col("category_id").isNotNull()
    )
    members = hy.node_members(catalogue, hy.category_ancestors(inputs.categories(spark, root)))
    sums = ix.volume_sums(fq, base, members.withColumnRenamed("node", "category_id"), ["category_id"])
    return ix.volume_indices(sums, ["category_id"]).select("dt", "category_id", "index_type", "index_value")


CATEGORY_LEVEL_FISHER_SQL = (
    "WITH RECURSIVE "
    + _ANCESTORS_CTES
    + ","
    + ",".join([LINES_CTE, KEPT_CTE, FACT_Q_CTE])
    + """
, vb AS (SELECT product_id, price AS p0, q AS q0 FROM factq WHERE dt = (SELECT min(dt) FROM factq)),
mem AS (
  SELECT DISTINCT p.product_id, a.ancestor_id AS category_id
  FROM product_catalog p JOIN anc a ON a.category_id = p.category_id
  WHERE p.product_id IS NOT NULL
),
vs AS (
  SELECT f.dt, m.category_id,
         sum(f.price * b.q0) AS a, sum(b.p0 * b.q0) AS b, sum(f.price * f.q) AS c, sum(b.p0 * f.q) AS d
  FROM factq f JOIN vb b USING (product_id) JOIN mem m USING (product_id) GROUP BY f.dt, m.category_id
),
vi AS (SELECT dt, category_id, 100 * a / nullif(b, 0) AS l, 100 * c / nullif(d, 0) AS p FROM vs)
SELECT dt, category_id, 'laspeyres' AS index_type, l AS index_value FROM vi
UNION ALL SELECT dt, category_id, 'paasche', p FROM vi
UNION ALL SELECT dt, category_id, 'fisher', sqrt(l * p) FROM vi
"""
)
