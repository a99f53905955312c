"""Small hand-built raw tables for golden cases (rows invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.tables import CATEGORY_COLUMNS, PRODUCT_COLUMNS, QUOTE_COLUMNS

UTC = dt.timezone.utc


def _schema(cols: dict[str, str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in cols.items())


def categories(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (category_id, category_name, hierarchy, weight, price, parent)."""
    return spark.createDataFrame(rows, _schema(CATEGORY_COLUMNS))


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (product_id, category_id, name, weight, price, change_count)."""
    return spark.createDataFrame(rows, _schema(PRODUCT_COLUMNS))


def quotes(spark: SparkSession, days: dict[str, list[tuple]], feed: str = "feed000") -> DataFrame:
    """Quote lines from ``{YYYYMMDD: [(product_id, price, *optional sales_volume, category_id, name)]}``.

    Each day is one regular file; line numbers follow list order. The file
    arrives at 01:00 UTC the next day.
    """
    rows = []
    for day, lines in days.items():
        try:
            d = dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=UTC)
        except ValueError:
            # An impossible day in a key still needs an arrival time.
            d = dt.datetime(2025, 3, 1, tzinfo=UTC)
        key = f"{feed}/raw/daily_price/dt={day}/daily_prices_{day}.csv"
        for i, line in enumerate(lines, start=1):
            pid, price, *rest = line
            volume = rest[0] if len(rest) > 0 else None
            cat = rest[1] if len(rest) > 1 else None
            name = rest[2] if len(rest) > 2 else None
            rows.append(
                (pid, cat, name, price, None, "xmall", "S0", volume, key, i, d + dt.timedelta(days=1, hours=1))
            )
    return spark.createDataFrame(rows, _schema(QUOTE_COLUMNS))
