"""Hand-worked cases: the coded pipeline, volume indices and the quality rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricelens.labels import ALL_CATEGORIES
from pricelens.operators import basket as bk
from pricelens.operators import index as ix
from pricelens.operators import lines as ln
from pricelens.operators import quality as qa
from pricelens.operators.dimensions import load_category_dimension, load_product_dimension
from pricelens.operators.hierarchy import category_ancestors, index_bottom_up
from pricelens.operators.dimensions import weight_terms
from tests import builders as b

FOOD, ELEC = "食品", "电子"


@pytest.fixture(scope="module")
def g1(spark):
    """A small market: 2 top categories, 5 priced SKUs, 4 days of quotes (all rows invented)."""
    cats = b.categories(spark, [
        (1000000, FOOD, 1, 0.6, None, None),
        (1010000, "粮食", 2, 0.4, None, 1000000),
        (1020000, "水果", 2, 0.2, None, 1000000),
        (2000000, ELEC, 1, 0.4, None, None),
        (2010000, "手机", 2, 0.4, None, 2000000),
    ])
    prods = b.products(spark, [
        (1, 1010000, "大米", 0.75, 11.0, 2),
        (2, 1010000, "面粉", 0.25, 5.0, None),
        (3, 1020000, "苹果", 1.0, 8.0, 1),
        (4, 2010000, "手机甲", 0.5, 1000.0, 0),
        (5, 2010000, "手机乙", 0.5, 2000.0, 0),
        (6, 1010000, "无价", 0.1, None, 0),
    ])
    quotes = b.quotes(spark, {
        "20250517": [(1, 4.0), (1, 25.0), (2, 5.0), (3, 8.0), (4, 1000.0), (9, 7.0)],
        "20250518": [(1, 11.0), (2, 5.0), (2, 0.0), (2, -1.0), (3, 4.0), (3, 25.0), (4, 900.0), (5, 2000.0), (None, 3.0)],
        "20250519": [(1, 12.0), (2, None), (3, 8.0), (9, 14.0)],
        "20250520": [(5, 2100.0)],
    })
    return load_product_dimension(prods), load_category_dimension(cats), quotes


def _rows(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_fact_merges_quotes_by_geometric_mean(g1):
    _, _, quotes = g1
    fact = ln.daily_price_fact(ln.kept_lines(quotes))
    got = _rows(fact, "dt", "product_id", "price")
    assert len(got) == 14
    assert got[(dt.date(2025, 5, 17), 1)] == 10.0
    assert got[(dt.date(2025, 5, 18), 3)] == 10.0
    assert (dt.date(2025, 5, 19), 2) not in got


def test_dimensions_drop_unpriced_and_default_change_count(g1):
    prods, _, _ = g1
    got = {r["product_id"]: r for r in prods.collect()}
    assert 6 not in got
    assert got[2]["change_count"] == 0
    assert got[1]["base_price"] == 11.0


def test_coded_index_values(g1):
    prods, cats, quotes = g1
    fact = ln.daily_price_fact(ln.kept_lines(quotes))
    got = _rows(ix.compute_price_index(fact, prods, cats), "dt", "category_name", "index_value")
    d = dt.date
    expected = {
        (d(2025, 5, 17), ALL_CATEGORIES): 100.0,
        (d(2025, 5, 17), FOOD): 100.0,
        (d(2025, 5, 17), ELEC): 100.0,
        (d(2025, 5, 18), ALL_CATEGORIES): 107.5,
        (d(2025, 5, 18), FOOD): 113.33333333,
        (d(2025, 5, 18), ELEC): 90.0,
        (d(2025, 5, 19), ALL_CATEGORIES): 112.0,
        (d(2025, 5, 19), FOOD): 112.0,
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-8)


def test_index_ignores_weight_scale(g1):
    prods, cats, quotes = g1
    fact = ln.daily_price_fact(ln.kept_lines(quotes))
    scaled = prods.withColumn("weight", F.col("weight") * 7.5)
    a = _rows(ix.compute_price_index(fact, prods, cats), "dt", "category_name", "index_value")
    c = _rows(ix.compute_price_index(fact, scaled, cats), "dt", "category_name", "index_value")
    assert a.keys() == c.keys()
    for k in a:
        assert c[k] == pytest.approx(a[k], rel=1e-12)


def test_bottom_up_and_new_product_pool(g1):
    prods, cats, quotes = g1
    # Add leaves so the three-level roll-up has hierarchy-3 nodes to start from.
    fact = ln.daily_price_fact(ln.kept_lines(quotes))
    pool = {r["product_id"] for r in bk.new_product_pool(fact).collect()}
    assert pool == {5}
    anc = {(r["category_id"], r["ancestor_id"]): r["distance"] for r in category_ancestors(cats).collect()}
    assert anc[(1010000, 1000000)] == 1 and anc[(1010000, 1010000)] == 0


def test_bottom_up_renormalises_over_present_children(spark):
    cats = load_category_dimension(b.categories(spark, [
        (1000000, "a", 1, 0.5, None, None),
        (1010000, "a1", 2, 1.0, None, 1000000),
        (1010100, "a11", 3, 0.25, None, 1010000),
        (1010200, "a12", 3, 0.75, None, 1010000),
        (2000000, "b", 1, 0.5, None, None),
        (2010000, "b1", 2, 1.0, None, 2000000),
        (2010100, "b11", 3, 1.0, None, 2010000),
    ]))
    prods = load_product_dimension(b.products(spark, [
        (1, 1010100, "x", 1.0, 1.0, 0),
        (2, 1010200, "y", 1.0, 1.0, 0),
        (3, 2010100, "z", 1.0, 1.0, 0),
    ]))
    quotes = b.quotes(spark, {
        "20250101": [(1, 10.0), (2, 10.0), (3, 10.0)],
        "20250102": [(1, 20.0), (3, 15.0)],
    })
    fact = ln.daily_price_fact(ln.kept_lines(quotes))
    out = index_bottom_up(fact, bk.base_prices(fact), weight_terms(prods, cats), cats)
    got = {(r["dt"].day, r["category_id"]): r["index_value"] for r in out.collect()}
    assert got[(2, 1010000)] == pytest.approx(200.0)
    assert got[(2, None)] == pytest.approx(0.5 * 200.0 + 0.5 * 150.0)
    assert (2, 1010200) not in got


def test_volume_indices_three_products(spark):
    """One volume falls to 0 and one price rises tenfold."""
    quotes = b.quotes(spark, {
        "20250101": [(1, 10.0, 10), (2, 20.0, 5), (3, 5.0, 40)],
        "20250102": [(1, 10.0, 12), (2, 22.0, 0), (3, 50.0, 4)],
    })
    fq = ln.daily_price_volume(ln.kept_lines(quotes))
    base = bk.base_prices(fq, extra=("q",)).withColumnRenamed("q", "q0")
    got = {(r["dt"].day, r["index_type"]): r["index_value"] for r in ix.overall_volume_indices(fq, base).collect()}
    assert got[(2, "laspeyres")] == pytest.approx(552.5)
    assert got[(2, "paasche")] == pytest.approx(320 / 140 * 100)
    assert got[(2, "fisher")] == pytest.approx(math.sqrt(552.5 * 320 / 140 * 100))
    assert got[(1, "fisher")] == pytest.approx(100.0)


def test_paasche_null_when_current_volumes_are_zero(spark):
    quotes = b.quotes(spark, {
        "20250101": [(1, 10.0, 3)],
        "20250102": [(1, 12.0, 0)],
    })
    fq = ln.daily_price_volume(ln.kept_lines(quotes))
    base = bk.base_prices(fq, extra=("q",)).withColumnRenamed("q", "q0")
    got = {(r["dt"].day, r["index_type"]): r["index_value"] for r in ix.overall_volume_indices(fq, base).collect()}
    assert got[(2, "paasche")] is None and got[(2, "fisher")] is None
    assert got[(2, "laspeyres")] == pytest.approx(120.0)


def _series(spark, prices, category=1010100):
    days = {f"202501{i + 1:02d}": [(7, p, 1, category)] for i, p in enumerate(prices)}
    return ln.daily_price_fact(ln.kept_lines(b.quotes(spark, days)))


def test_jump_flags(spark):
    fact = _series(spark, [10.0, 40.0, 161.0, 10.0])
    plain = [r["is_jump"] for r in qa.price_jump_flags(fact).orderBy("dt").collect()]
    sym = [r["is_jump"] for r in qa.price_jump_flags(fact, symmetric=True).orderBy("dt").collect()]
    assert plain == [False, False, True, False]
    assert sym == [False, False, True, True]


def test_mad_outliers(spark):
    rows = {"20250101": [(i, p, 1, 1010100) for i, p in enumerate([9.0, 10.0, 11.0, 12.0, 100.0], start=1)]}
    fact = ln.daily_price_fact(ln.kept_lines(b.quotes(spark, rows)))
    got = {r["price"]: r for r in qa.mad_outliers(fact).collect()}
    assert got[100.0]["is_outlier"] and not got[12.0]["is_outlier"]
    assert got[9.0]["median_price"] == 11.0 and got[9.0]["mad"] == 1.0
    flat = {"20250101": [(i, p, 1, 1010100) for i, p in enumerate([5.0, 5.0, 5.0, 9.0], start=1)]}
    fact = ln.daily_price_fact(ln.kept_lines(b.quotes(spark, flat)))
    assert not any(r["is_outlier"] for r in qa.mad_outliers(fact).collect())


def test_gap_fill_and_suspension(spark):
    quotes = b.quotes(spark, {
        "20250101": [(1, 5.0)],
        "20250103": [(1, 6.0)],
        "20250109": [(1, 7.0)],
        "20250110": [(2, 1.0)],
    })
    fact = ln.daily_price_fact(ln.kept_lines(quotes))
    filled = qa.fill_short_gaps(fact).where("product_id = 1 AND is_filled")
    assert sorted(r["dt"].day for r in filled.collect()) == [2, 4, 5, 6, 10]
    spans = [(r["suspend_start"].day, r["suspend_end"].day) for r in qa.suspended_skus(fact).where("product_id = 1").collect()]
    assert spans == [(7, 8)]


def test_publish_gate(spark):
    overall = spark.createDataFrame(
        [(dt.date(2025, 1, d), v) for d, v in [(1, 100.0), (2, 150.0), (3, 226.0), (4, 100.0)]],
        "dt date, index_value double",
    )
    got = [r["blocked"] for r in qa.publish_gate(overall).orderBy("dt").collect()]
    assert got == [False, False, True, True]


def test_means_of_extreme_prices_and_volumes(spark):
    quotes = b.quotes(spark, {
        "20250101": [(1, 1e17, 1), (1, 3e17, 1), (2, 2.5, 10**13), (2, 5.5, 2 * 10**13), (3, 0.12345, 1), (3, 0.12355, 1), (4, 1.0, None)],
    })
    lines = ln.kept_lines(quotes)
    mean = {r["product_id"]: (r["price"], r["n_quotes"]) for r in ln.daily_arithmetic_price(lines).collect()}
    assert mean == {1: (2e17, 2), 2: (4.0, 2), 3: (0.1235, 2), 4: (1.0, 1)}
    weighted = {r["product_id"]: (r["price"], r["volume"]) for r in ln.daily_volume_weighted_price(lines).collect()}
    assert weighted == {1: (2e17, 2), 2: (4.5, 3 * 10**13), 3: (0.1235, 2), 4: (None, 0)}


def test_ancestors_of_a_deep_tree_and_of_a_cycle(spark):
    deep = [(i, f"n{i}", i, 1.0, None, i - 1 if i > 1 else None) for i in range(1, 131)]
    ring = [(1000, "x", 1, 1.0, None, 1002), (1001, "y", 2, 1.0, None, 1000), (1002, "z", 3, 1.0, None, 1001), (2000, "side branch", 2, 1.0, None, 9)]
    found = category_ancestors(load_category_dimension(b.categories(spark, deep + ring + ring[:1]))).collect()
    got = {(r["category_id"], r["ancestor_id"]): (r["ancestor_level"], r["distance"]) for r in found}
    want = {(i, j): (j, i - j) for i in range(1, 131) for j in range(1, i + 1)} | {(2000, 2000): (2, 0)}
    want |= {(2000, j): (j, 10 - j) for j in range(1, 10)}
    want |= {(1000 + i, 1000 + j): (j + 1, (i - j) % 3) for i in range(3) for j in range(3)}
    assert got == want and len(found) == len(got)
