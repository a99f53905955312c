"""Properties of the operators: brute-force checks, invariances and plan shape."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import basket as bk
from pricelens.operators import index as ix
from pricelens.operators import lines as ln
from pricelens.operators import quality as qa
from pricelens.operators.quantiles import exact_medians
from pricelens.plans import indices, inputs, jobs
from pricelens.sources import read_quotes


def test_exact_medians_match_numpy_on_skewed_groups(spark):
    rng = random.Random(7)
    rows = []
    # Group 0 holds a third of the rows; group 3 is all one value; group 4 has one row.
    for i in range(3000):
        rows.append((0, float(rng.randint(1, 500))))
    for g in (1, 2):
        for _ in range(rng.randint(200, 3000)):
            rows.append((g, round(rng.lognormvariate(3, 1), 2)))
    rows += [(3, 5.0)] * 40 + [(4, 9.5)] + [(5, None), (1, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r["median"] for r in exact_medians(df, ["g"], "x", buckets=16).collect()}
    assert got == {r["g"]: r["median"] for r in exact_medians(df, ["g"], "x").collect()}
    for g in {r[0] for r in rows}:
        vals = [x for k, x in rows if k == g and x is not None]
        if vals:
            assert got[g] == pytest.approx(float(np.median(vals)), abs=1e-12), g
        else:
            assert g not in got


def _admissible(values: np.ndarray) -> list[float]:
    """Values whose 1-based rank is within max(1, 1% of n) of the middle rank."""
    v = np.sort(values)
    n = len(v)
    tol = max(1.0, 0.01 * n)
    mid = (n + 1) / 2
    return sorted({float(v[r - 1]) for r in range(1, n + 1) if abs(r - mid) <= tol})


def test_approx_outliers_respect_the_rank_error_bound(spark, small_root):
    fact = inputs.fact(spark, small_root)
    got = qa.mad_outliers(fact, approx=True).toPandas()
    checked = 0
    for _, grp in got.dropna(subset=["top_category_id"]).groupby(["dt", "top_category_id"]):
        prices = grp["price"].to_numpy()
        choices = []
        for m in _admissible(prices):
            for mad in _admissible(np.abs(prices - m)):
                choices.append((m, mad))
        for price, flag in zip(prices, grp["is_outlier"]):
            outcomes = {bool(mad > 0 and abs(price - m) > 5 * mad) for m, mad in choices}
            if len(outcomes) == 1:
                assert flag == outcomes.pop()
                checked += 1
    assert checked > 0
    assert not got[got["top_category_id"].isna()]["is_outlier"].any()


def test_index_unchanged_by_repartitioning(spark, small_root):
    prods, cats = inputs.products(spark, small_root), inputs.categories(spark, small_root)
    quotes = read_quotes(spark, small_root)
    a = ix.compute_price_index(ln.daily_price_fact(ln.kept_lines(quotes)), prods, cats)
    b = ix.compute_price_index(ln.daily_price_fact(ln.kept_lines(quotes.repartition(7, "line_no"))), prods, cats)
    key = ["dt", "index_level", "category_name"]
    diff = a.alias("a").join(b.alias("b"), key, "full_outer").where(
        F.abs(F.col("a.index_value") - F.col("b.index_value")) > 1e-9
    )
    assert diff.count() == 0 and a.count() == b.count()


def test_fisher_lies_between_laspeyres_and_paasche(spark, small_root):
    wide = (
        indices.fisher_index(spark, small_root)
        .groupBy("dt")
        .pivot("index_type", ["laspeyres", "paasche", "fisher"])
        .agg(F.first("index_value"))
        .where(F.col("fisher").isNotNull())
    )
    lo = F.least("laspeyres", "paasche") * (1 - 1e-12)
    hi = F.greatest("laspeyres", "paasche") * (1 + 1e-12)
    assert wide.where((F.col("fisher") < lo) | (F.col("fisher") > hi)).count() == 0
    assert wide.count() > 0


def test_base_day_is_one_hundred(spark, small_root):
    fact = inputs.fact(spark, small_root)
    out = indices.laspeyres_overall(spark, small_root).orderBy("dt").first()
    assert out["dt"] == fact.agg(F.min("dt")).first()[0]
    assert out["index_value"] == pytest.approx(100.0)


def test_scaling_one_days_prices_scales_its_index(spark, small_root):
    fact = inputs.fact(spark, small_root)
    prods, cats = inputs.products(spark, small_root), inputs.categories(spark, small_root)
    last = fact.agg(F.max("dt")).first()[0]
    base = bk.base_prices(fact)
    scaled = fact.withColumn("price", F.when(F.col("dt") == F.lit(last), F.col("price") * 3).otherwise(F.col("price")))
    a = {r["category_name"]: r["index_value"] for r in ix.compute_price_index(fact, prods, cats, base=base).where(F.col("dt") == F.lit(last)).collect()}
    b = {r["category_name"]: r["index_value"] for r in ix.compute_price_index(scaled, prods, cats, base=base).where(F.col("dt") == F.lit(last)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k] == pytest.approx(3 * a[k], rel=1e-9)


def test_full_refresh_is_idempotent(spark, small_root):
    first = sorted(tuple(r) for r in jobs.full_refresh(spark, small_root).collect())
    second = sorted(tuple(r) for r in jobs.full_refresh(spark, small_root).collect())
    assert first == second
    keys = [(r[0], r[1], r[2], r[3]) for r in second]
    assert len(keys) == len(set(keys))
    assert spark.sql("SELECT count(*) FROM pricelens.price_index_daily").first()[0] == len(second)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, small_root):
    for fn in (indices.compute_price_index, indices.fisher_index):
        plan = _plan(fn(spark, small_root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    fact_plan = _plan(ln.daily_price_fact(ln.kept_lines(read_quotes(spark, small_root))))
    assert "GreaterThan(price,0.0)" in fact_plan
    assert "SinglePartition" not in fact_plan and "SortAggregate" not in _plan(ln.unique_lines(read_quotes(spark, small_root)))
    assert "CartesianProduct" not in fact_plan and "BroadcastNestedLoopJoin" not in fact_plan


def test_contributions_add_up_to_the_overall_index(spark, small_root):
    from pricelens.labels import ALL_CATEGORIES

    contrib = indices.index_contributions(spark, small_root).groupBy("dt").agg(F.sum("contribution").alias("c"))
    overall = indices.compute_price_index(spark, small_root).where(F.col("category_name") == ALL_CATEGORIES)
    joined = overall.join(contrib, "dt").collect()
    assert joined and all(r["c"] == pytest.approx(r["index_value"], rel=1e-9) for r in joined)
    shares = indices.index_contributions(spark, small_root).groupBy("dt").agg(F.sum("weight_share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_results_hold_without_broadcast_joins(spark, small_root):
    """At large scale the planner sort-merges instead of broadcasting; results must not change."""
    key = ["dt", "index_level", "category_name"]
    with_broadcast = indices.compute_price_index(spark, small_root).collect()
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = indices.price_index(spark, small_root)
        plan = _plan(df)
        without = df.collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    a = {tuple(r[k] for k in key): r["index_value"] for r in with_broadcast}
    b = {tuple(r[k] for k in key): r["index_value"] for r in without}
    assert a.keys() == b.keys()
    for k in a:
        if a[k] is None:
            assert b[k] is None
        else:
            assert b[k] == pytest.approx(a[k], rel=1e-12)
