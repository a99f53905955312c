"""Hand-worked cases of the queries on deliveries, sales and marketplaces (all rows invented)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricelens.labels import ALL_CATEGORIES
from pricelens.operators import deliveries, index, markets, sales
from pricelens.operators.basket import base_prices
from pricelens.operators.dimensions import load_category_dimension, load_product_dimension
from pricelens.operators.lines import kept_lines
from pricelens.sources.tables import QUOTE_COLUMNS
from tests import builders as b

SCHEMA = ", ".join(f"{c} {t}" for c, t in QUOTE_COLUMNS.items())
DAILY = "dt date, product_id long, category_id long, price double, amount double"


def key(day: str, feed: str = "f", name: str | None = None) -> str:
    return f"{feed}/raw/daily_price/dt={day}/{name or f'daily_prices_{day}.csv'}"


def line(file: str, no: int, product=1, price=1.0, volume=1, platform="x", hour=0, name=None, category=None):
    return (product, category, name, price, None, platform, "s", volume, file, no, dt.datetime(2024, 1, 2, hour))


def test_load_report_counts_gaps_rejects_and_unlisted_files(spark):
    good, bad, absent = key("20240101"), key("20250231"), key("20240103")
    rows = [
        line(good, 2), line(good, 2), line(good, 5, product=None, price=None), line(good, 6, price=math.nan), line(good, 9, volume=-1), line(good, 0),
        line(bad, 1, product=None), line(key("20240104"), 0),
    ]
    drops = spark.createDataFrame([(good,), (absent,), (absent,)], "file_key string")
    got = {r["source_file"]: tuple(r)[1:] for r in deliveries.file_load_report(spark.createDataFrame(rows, SCHEMA), drops).collect()}
    assert got == {
        good: (True, 5, 5, 0, 1, 1, 1, 2),  # of 1 to 9, lines 1, 3, 4, 7 and 8 are missing
        bad: (False, 1, 0, 1, 0, 0, 0, 0),
        absent: (True, 0, 0, 0, 0, 0, 0, 0),
        key("20240104"): (False, 1, 0, 0, 0, 0, 0, 1),
    }


def test_repeated_files_agree_with_comparing_all_pairs(spark):
    """Contents are numbers here; some stand in every file, some in a few, most in one."""
    held = {
        "a": [*range(10)], "b": [*range(5), *range(100, 130)], "c": [*range(4), *range(200, 206)], "d": [*range(10)] * 2,
        "e": [0], "f": [0, 300], "g": [0, 300, 301, 302], "h": [*range(100, 117), *range(400, 417)],
    }
    rows = [line(key("20240101", f), i, product=n, hour=ord("h") - ord(f)) for f, own in held.items() for i, n in enumerate(own)]
    got = {(r["first_file"][0], r["repeat_file"][0]): (r["shared"], r["share"]) for r in deliveries.repeated_files(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {}
    for x in held:
        for y in held:
            shared, least = len({*held[x]} & {*held[y]}), min(len({*held[x]}), len({*held[y]}))
            if x > y and 2 * shared >= least:
                want[x, y] = (shared, shared / least)
    assert got == want and ("d", "a") in want and ("h", "b") in want and ("c", "a") not in want


def test_contents_are_compared_by_value(spark):
    one, two, three = key("20240101"), key("20240102"), key("20240103", name="daily_prices_backup.csv")
    rows = [
        line(one, 1, price=math.nan), line(two, 7, price=math.nan), line(one, 2, price=0.0), line(two, 8, price=-0.0),
        line(three, 1, name="1", platform=None), line(key("20240104"), 1, name=None, platform="1"), line(key("20240105"), 1, name="1", platform=None),
    ]
    got = {tuple(r) for r in deliveries.repeated_files(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(one, two, 2, 1.0, True), (three, key("20240105"), 1, 1.0, False)}


@pytest.fixture(scope="module")
def dims(spark):
    cats = b.categories(spark, [
        (1000000, "食品", 1, 1.0, None, None), (1010100, "米", 3, 1.0, None, None), (1010200, "面", 3, None, None, None), (3010100, "无", 3, 1.0, None, None),
    ])
    prods = b.products(spark, [
        (1, 1010100, "a", 1.0, 1.0, 0), (2, 1010100, "b", 0.0, 1.0, 0), (3, 3010100, "c", 1.0, 1.0, 0), (4, 1010200, "d", 1.0, 1.0, 0),
        (5, 9999999, "e", 1.0, 1.0, 0), (6, 1010100, "f", 1.0, None, 0), (8, 9999999, "h", 1.0, 1.0, 0), (8, 1010100, "h", 1.0, 1.0, 0),
    ])
    return prods, load_product_dimension(prods), load_category_dimension(cats)


def test_first_reason_of_exclusion(spark, dims):
    day, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    daily = [(day, p, None, 1.0, 2.0) for p in (1, 2, 3, 4, 5, 6, 7)] + [(later, p, None, 1.0, 3.0) for p in (1, 8)]
    got = {r["product_id"]: tuple(r)[1:] for r in sales.index_exclusions(spark.createDataFrame(daily, DAILY), *dims[1:]).collect()}
    assert got == {
        1: ("counted", 2, 5.0), 2: ("counted", 1, 2.0), 3: ("overall_only", 1, 2.0), 4: ("no_weight", 1, 2.0), 5: ("no_category", 1, 2.0),
        6: ("no_product", 1, 2.0), 7: ("no_product", 1, 2.0), 8: ("not_in_basket", 1, 3.0),
    }


def test_renewed_basket_weighs_by_last_years_sales(spark, dims):
    old, new = dt.date(2024, 5, 1), dt.date(2025, 1, 2)
    daily = spark.createDataFrame([
        (old, 1, None, 1.0, 30.0), (old, 3, None, 1.0, 40.0), (old, 7, 1010100, 1.0, 10.0), (old, 2, None, 1.0, 0.0), (old, 4, None, 1.0, 9.0), (old, 5, 5, 1.0, 9.0),
        # 2 sold nothing, 4 is no longer priced, 5 has no known category, 6 is new; 7 is not in the catalogue.
        (new, 1, None, 2.0, 5.0), (new, 2, None, 2.0, 5.0), (new, 3, None, 4.0, 5.0), (new, 5, 5, 2.0, 5.0), (new, 6, None, 2.0, 5.0), (new, 7, 77, 8.0, 5.0),
        (dt.date(2025, 1, 3), 1, None, 4.0, 1.0),
    ], DAILY)
    basket = sales.renewed_basket(daily, dims[0], dims[2], 2025)
    assert {r["product_id"]: tuple(r)[1:] for r in basket.collect()} == {
        1: (1010100, 2.0, 0.75, 0.5), 7: (1010100, 8.0, 0.25, 0.5), 3: (3010100, 4.0, 1.0, 0.5),
    }
    weights = index.series_weights(sales.basket_terms(basket), spark.createDataFrame([], "top_category_id long, category_name string"))
    year = daily.where(F.year("dt") == 2025)
    values = {r["dt"].day: r["index_value"] for r in index.laspeyres(year, base_prices(year), weights, ["category_name"]).collect()}
    assert values == {2: 100.0, 3: 200.0}


def names(spark):
    return spark.createDataFrame([(1, "食品"), (2, "食品"), (2, "电子")], "product_id long, category_name string")


def test_platforms_are_compared_day_by_day(spark):
    one, two = key("20240130"), key("20240201")
    rows = [
        line(one, 1, price=8.0), line(one, 2, price=2.0, platform="x "), line(one, 3, price=2.0, platform="y"),  # 4 against 2
        line(one, 4, product=2, price=2.0), line(one, 5, product=2, price=4.0, platform="y"),  # 2 against 4
        line(one, 6, product=3, price=9.0), line(one, 7, platform=None), line(one, 8, platform=" "), line(one, 1, price=8.0),
        line(two, 1, price=3.0, platform="y"), line(two, 2, product=2, price=3.0),  # no product in common
    ]
    got = {tuple(r)[2:5]: tuple(r)[5:] for r in markets.platform_price_gaps(kept_lines(spark.createDataFrame(rows, SCHEMA)), names(spark)).collect()}
    assert got == {
        (c, *pair): (pytest.approx(ratio if pair == ("x", "y") else 1 / ratio), n, n)
        for c, ratio, n in ((ALL_CATEGORIES, 1.0, 2), ("食品", 1.0, 2), ("电子", 0.5, 1)) for pair in (("x", "y"), ("y", "x"))
    }


def test_index_of_all_products_returns_with_its_prices(spark):
    """January and March have the same prices and volumes; SKU 9 is only sold in February."""
    rows = []
    for month, (p1, p2, v1, v2) in {"01": (1.0, 4.0, 5, 5), "02": (2.0, 2.0, 50, 1), "03": (1.0, 4.0, 5, 5)}.items():
        file = key(f"2024{month}15")
        rows += [line(file, 1, 1, p1, v1), line(file, 2, 2, p2, v2), line(file, 3, 1, 99.0, 0), line(file, 4, 1, 99.0, None)]
    rows += [line(key("20240215"), 9, 9, 7.0, 3), line(key("20240415"), 1, 8, 7.0, 3)]
    got = {(r["category_name"], r["month"].month): (r["index_value"], r["products"]) for r in markets.all_products_index(kept_lines(spark.createDataFrame(rows, SCHEMA)), names(spark)).collect()}
    february = 100 * math.sqrt((2 * 5 + 2 * 5) / (1 * 5 + 4 * 5) * (2 * 50 + 2 * 1) / (1 * 50 + 4 * 1))
    assert got[ALL_CATEGORIES, 1] == (pytest.approx(100.0), 2) and got[ALL_CATEGORIES, 3] == (pytest.approx(100.0), 2)
    assert got[ALL_CATEGORIES, 2] == (pytest.approx(february), 3)
    assert got[ALL_CATEGORIES, 4] == (None, 1)  # nothing sold in April was sold before
    assert got["电子", 2] == (pytest.approx(50.0), 1) and len(got) == 4 + 3 + 3
