"""Hand-worked cases of the queries that read an index over time (all rows invented)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pricelens.labels import ALL_CATEGORIES
from pricelens.operators import trends
from pricelens.operators.dimensions import load_category_dimension, load_product_dimension
from pricelens.operators.dispersion import shop_price_dispersion
from pricelens.operators.lines import kept_lines
from pricelens.sources.tables import QUOTE_COLUMNS
from tests import builders as b

FACT = "dt date, product_id long, price double"


@pytest.fixture(scope="module")
def dims(spark):
    cats = b.categories(spark, [(1000000, "食品", 1, 1.0, None, None), (2000000, "电子", 1, 1.0, None, None)])
    prods = b.products(spark, [(1, 1000000, "a", 1.0, 1.0, 0), (2, 1000000, "b", 1.0, 1.0, 0), (3, 2000000, "c", 2.0, 1.0, 0)])
    return load_product_dimension(prods), load_category_dimension(cats)


def fact_of(spark, prices: dict[str, dict[int, float]]):
    return spark.createDataFrame([(dt.date.fromisoformat(d), p, v) for d, own in prices.items() for p, v in own.items()], FACT)


def test_years_are_chained_by_the_old_basket(spark, dims):
    """2024 ends at 120 for the food SKU 1; on 2 January 2025 it stands at 150, and SKU 2 enters with the new basket."""
    fact = fact_of(spark, {
        "2024-01-01": {1: 10.0}, "2024-12-31": {1: 12.0, 2: 5.0},
        "2025-01-02": {1: 15.0, 2: 5.0}, "2025-01-03": {1: 15.0, 2: 10.0},
        "2026-01-05": {2: 20.0, 3: 7.0},
    })
    got = {(r["dt"].isoformat(), r["category_name"]): r["index_value"] for r in trends.chain_linked_index(fact, *dims).collect()}
    market = {d: v for (d, name), v in got.items() if name == ALL_CATEGORIES}
    assert market == pytest.approx({
        "2024-01-01": 100.0, "2024-12-31": 120.0,
        "2025-01-02": 150.0, "2025-01-03": 150.0 * 1.5,  # the year's own move: (100 + 200) / 2
        "2026-01-05": 150.0 * 4.0,  # of 2025's basket only SKU 2 is left, at four times its price
    })
    # Electronics first appear in 2026 and start there.
    assert got["2026-01-05", "电子"] == 100.0 and len(got) == 5 + 4 + 1 + 1


def test_a_missing_link_ends_the_series(spark, dims):
    """SKU 1 is gone on the first day of 2025, so nothing tells how high 2025 starts."""
    fact = fact_of(spark, {"2024-01-01": {1: 10.0}, "2025-01-01": {2: 5.0}, "2025-01-02": {2: 6.0}, "2026-01-01": {2: 6.0}})
    rows = trends.chain_linked_index(fact, *dims).where(F.col("category_name") == ALL_CATEGORIES).orderBy("dt").collect()
    assert [r["index_value"] for r in rows] == [100.0, None, None, None]


def test_contributions_add_up_and_name_the_mover(spark, dims):
    """Weights 1, 1, 2. Day two: SKU 1 doubles. Day three: SKU 3 is missing. Day four: it is back."""
    fact = fact_of(spark, {
        "2024-01-01": {1: 10.0, 2: 10.0, 3: 10.0}, "2024-01-02": {1: 20.0, 2: 10.0, 3: 10.0},
        "2024-01-03": {1: 20.0, 2: 10.0}, "2024-01-05": {1: 20.0, 2: 10.0, 3: 10.0, 9: 1.0},
    })
    rows = {(r["dt"].day, r["product_id"]): r for r in trends.move_drivers(fact, *dims).collect()}
    assert {k: r["contribution"] for k, r in rows.items()} == {
        (2, 1): 25.0, (2, 2): 0.0, (2, 3): 0.0,  # 100 -> 125
        # 125 -> 150: seen from 125, parts were 18.75, -6.25, -12.5 and become 37.5, -12.5, none.
        (3, 1): 18.75, (3, 2): -6.25, (3, 3): 12.5,
        # 150 -> 125: seen from 150, parts were 25, -25, none and become 12.5, -12.5, -25.
        (5, 1): -12.5, (5, 2): 12.5, (5, 3): -25.0,
    }
    assert (rows[3, 3]["price"], rows[3, 3]["prev_price"]) == (None, 10.0)
    assert (rows[5, 3]["price"], rows[5, 3]["prev_price"]) == (10.0, None)


def test_steady_prices_move_nothing(spark, dims):
    fact = fact_of(spark, {f"2024-01-0{d}": {1: 3.0, 2: 7.0} for d in range(1, 5)})
    rows = trends.move_drivers(fact, *dims).collect()
    assert len(rows) == 6 and {r["contribution"] for r in rows} == {0.0}


def judged(values: dict[int, float], span: int) -> set[tuple[int, str]]:
    """Turning points by definition, day by day."""
    out = set()
    for day, v in values.items():
        before, after = ([w for d, w in values.items() if 0 < s * (d - day) <= span] for s in (-1, 1))
        if day - span < min(values) or day + span > max(values) or not before or not after:
            continue
        if v > max(before) and v >= max(after):
            out.add((day, "peak"))
        if v < min(before) and v <= min(after):
            out.add((day, "trough"))
    return out


def test_turning_points_of_plateaus_gaps_and_edges(spark):
    rng, start = random.Random(4), dt.date(2024, 1, 1)
    series = {
        1: {d: 100.0 + min(d, 8) - max(0, d - 12) for d in range(30)},  # rises, stays level from day 8 to 12, falls
        2: dict.fromkeys(range(30), 5.0),
        3: {d: float(rng.randrange(6)) for d in range(90) if rng.random() < 0.6},
        4: {0: 1.0, 20: 9.0, 40: 1.0},  # no value within the spans
    }
    rows = [(k, start + dt.timedelta(days=d), v) for k, own in series.items() for d, v in own.items()] + [(1, start + dt.timedelta(days=31), None)]
    found = trends.turning_points(spark.createDataFrame(rows, "k long, dt date, index_value double"), ["k"], span=5).collect()
    got = {k: {((r["dt"] - start).days, r["kind"]) for r in found if r["k"] == k} for k in series}
    assert got == {k: judged(own, 5) for k, own in series.items()}
    assert got[1] == {(8, "peak")} and got[2] == set() and got[3] and got[4] == set()


def test_lowest_and_highest_shop(spark, dims):
    key = "{}/raw/daily_price/dt=20240101/daily_prices_20240101.csv"
    lines = [
        ("north", "s1", 1, 10.0), ("north", "s1", 1, 40.0),  # one source, at 20
        ("north", "s2", 1, 20.0), ("east", "s9", 1, 20.0), ("east", "s2", 1, 30.0),
        ("north", "s1", 2, 5.0), ("north", None, 2, 1.0),  # a single shop is no comparison
        ("north", "s1", 3, 4.0), ("north", "s2", 3, 8.0),
        ("north", "s1", 7, 1.0), ("north", "s2", 7, 3.0), ("north", "s1", 8, 1.0), ("north", "s2", 8, 5.0),  # not in the catalogue
    ]
    rows = [(p, None, None, price, None, "x", shop, 1, key.format(feed), i, dt.datetime(2024, 1, 2)) for i, (feed, shop, p, price) in enumerate(lines)]
    quotes = spark.createDataFrame(rows + rows[:1], ", ".join(f"{c} {t}" for c, t in QUOTE_COLUMNS.items()))
    got = {r["product_id"]: r for r in shop_price_dispersion(kept_lines(quotes), dims[0]).collect()}
    assert sorted(got) == [1, 3, 7, 8]
    one = got[1]
    assert (one["sources"], one["min_price"], one["max_price"], one["spread"]) == (4, 20.0, 30.0, 1.5)
    assert (one["low_feed"], one["low_shop"], one["high_feed"], one["high_shop"]) == ("east", "s9", "east", "s2")
    assert {p: got[p]["category_spread"] for p in got} == {1: 1.5, 3: 2.0, 7: 4.0, 8: 4.0}


def test_inflation_never_bridges_a_missing_month(spark):
    values = {"2024-01-10": 100.0, "2024-01-20": 110.0, "2024-02-29": 126.0, "2024-04-01": 0.0, "2024-05-01": 5.0, "2024-05-02": None, "2025-01-31": 210.0}
    rows = [(dt.date.fromisoformat(d), "总指数", ALL_CATEGORIES, v) for d, v in values.items()]
    index = spark.createDataFrame(rows, "dt date, index_level string, category_name string, index_value double")
    got = {(r["month"].year, r["month"].month): (r["index_value"], r["days"], r["mom"], r["yoy"]) for r in trends.monthly_inflation(index).collect()}
    assert got == {
        (2024, 1): (105.0, 2, None, None), (2024, 2): (126.0, 1, 0.2, None), (2024, 4): (0.0, 1, None, None),
        (2024, 5): (5.0, 1, None, None), (2025, 1): (210.0, 1, None, 1.0),
    }
