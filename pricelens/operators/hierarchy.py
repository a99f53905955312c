"""Category tree: ancestor chains, per-node indices and bottom-up roll-ups.

The tree is a small fixed-size dimension, so expanding it is cheap; what
matters at scale is that the expanded mapping joins the weight terms (sized by
the product catalogue), never the daily fact, and that each node's sums come
out of one aggregation over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.index import laspeyres
from pricelens.operators.materialize import reusable


def category_ancestors(categories: DataFrame) -> DataFrame:
    """``(category_id, ancestor_id, ancestor_level, distance)``, each node with itself at distance 0.

    Parent links are followed until a NULL parent or a parent id that is not a
    node. Joining the links found so far to themselves doubles their reach each
    time, so a tree of any depth takes few joins; it ends when no pair of nodes is
    new, which it also does if the tree has a cycle. Repeated category rows do not
    repeat output rows.
    """
    levels = node_levels(categories).withColumnRenamed("category_id", "ancestor_id")
    parents = categories.select("category_id", F.col("parent").alias("ancestor_id")).distinct()
    itself = categories.select("category_id", F.col("category_id").alias("ancestor_id"), F.lit(0).alias("distance")).distinct()
    chains = itself.union(parents.join(levels.select("ancestor_id"), "ancestor_id").select("category_id", "ancestor_id", F.lit(1)))
    chains, known = reusable(_shortest(chains)), 0
    while (found := chains.count()) > known:
        known = found
        further = chains.select(F.col("category_id").alias("ancestor_id"), F.col("ancestor_id").alias("further"), F.col("distance").alias("more"))
        longer = chains.join(further, "ancestor_id").select("category_id", F.col("further").alias("ancestor_id"), (F.col("distance") + F.col("more")).alias("distance"))
        chains = reusable(_shortest(longer))
    return chains.join(levels, "ancestor_id").select("category_id", "ancestor_id", F.col("hierarchy").alias("ancestor_level"), "distance")


def _shortest(chains: DataFrame) -> DataFrame:
    return chains.groupBy("category_id", "ancestor_id").agg(F.min("distance").alias("distance"))


def node_levels(categories: DataFrame) -> DataFrame:
    """``(category_id, hierarchy)`` per distinct node."""
    return categories.groupBy("category_id").agg(F.min("hierarchy").cast("smallint").alias("hierarchy"))


def node_weights(terms: DataFrame, ancestors: DataFrame) -> DataFrame:
    """``(product_id, node, w)``: each SKU's summed weight under every ancestor node of its terms."""
    return (
        terms.join(ancestors.select("category_id", F.col("ancestor_id").alias("node")), "category_id")
        .groupBy("product_id", "node")
        .agg(F.sum("w").alias("w"))
    )


def node_members(products: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Distinct ``(product_id, node)`` for every node at or above a SKU's categories."""
    return (
        products.select("product_id", "category_id")
        .join(ancestors.select("category_id", F.col("ancestor_id").alias("node")), "category_id")
        .select("product_id", "node")
        .distinct()
    )


def index_by_category_level(
    fact: DataFrame, base: DataFrame, terms: DataFrame, categories: DataFrame
) -> DataFrame:
    """Coded Laspeyres index for every node at every depth, from its descendants' terms."""
    weights = node_weights(terms, category_ancestors(categories))
    values = laspeyres(fact, base, weights, ["node"])
    return values.join(node_levels(categories), F.col("node") == F.col("category_id")).select(
        "dt", "category_id", "hierarchy", "index_value"
    )


def _roll_up(child_values: DataFrame, links: DataFrame) -> DataFrame:
    """Weighted mean of valued children per parent and day, renormalised over those present."""
    valued = child_values.where(F.col("index_value").isNotNull()).select(
        "dt", F.col("category_id").alias("child"), "index_value"
    )
    return (
        valued.join(links, "child")
        .groupBy("dt", "parent")
        .agg(
            F.sum(F.col("cw") * F.col("index_value")).alias("num"),
            F.sum("cw").alias("den"),
        )
        .select("dt", F.col("parent").alias("category_id"), F.try_divide("num", "den").alias("index_value"))
    )


def index_bottom_up(fact: DataFrame, base: DataFrame, terms: DataFrame, categories: DataFrame) -> DataFrame:
    """Leaf indices rolled up level by level by category weight, then to one overall row.

    Leaves (hierarchy 3) use the coded rule over the terms of SKUs sitting
    directly on them; SKUs on inner nodes are left out. Each parent is the
    weight-renormalised mean of its children valued that day, where children
    are the distinct category rows naming it as parent. The overall row has a
    NULL ``category_id`` and hierarchy 0.
    """
    levels = node_levels(categories)
    rows = categories.distinct()
    leaves = levels.where(F.col("hierarchy") == 3).select("category_id")
    leaf_weights = (
        terms.join(leaves, "category_id", "left_semi")
        .groupBy("product_id", "category_id")
        .agg(F.sum("w").alias("w"))
    )
    leaf = laspeyres(fact, base, leaf_weights, ["category_id"])

    def links_to(level: int) -> DataFrame:
        parents = levels.where(F.col("hierarchy") == level).select(F.col("category_id").alias("parent"))
        return rows.select(F.col("category_id").alias("child"), "parent", F.col("weight").alias("cw")).join(
            parents, "parent", "left_semi"
        )

    level2 = _roll_up(leaf, links_to(2))
    level1 = _roll_up(level2, links_to(1))
    top_links = rows.where(F.col("hierarchy") == 1).select(
        F.col("category_id").alias("child"), F.lit(None).cast("bigint").alias("parent"), F.col("weight").alias("cw")
    )
    overall = _roll_up(level1, top_links)
    return (
        leaf.select("dt", "category_id", F.lit(3).alias("hierarchy"), "index_value")
        .unionByName(level2.select("dt", "category_id", F.lit(2).alias("hierarchy"), "index_value"))
        .unionByName(level1.select("dt", "category_id", F.lit(1).alias("hierarchy"), "index_value"))
        .unionByName(overall.select("dt", "category_id", F.lit(0).alias("hierarchy"), "index_value"))
        .withColumn("hierarchy", F.col("hierarchy").cast("smallint"))
    )
