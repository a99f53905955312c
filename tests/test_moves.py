"""Large tables are moved once, and only where their rows have to meet."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens.operators import lines as ln
from pricelens.operators import quality as qa
from tests import builders as b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _quotes(spark):
    # Made-up lines, each delivered twice.
    quotes = b.quotes(spark, {"20250101": [(1, 2.0, 1, 7, "a"), (1, 8.0, 1, 8, "b")], "20250102": [(1, 3.0, 1, 9, "b")]})
    return quotes.union(quotes)


def test_daily_merge_moves_lines_once(spark):
    lines = ln.kept_lines(_quotes(spark))
    for merged in (ln.daily_price_fact(lines), ln.daily_price_fact(lines, ranged=True), ln.daily_price_volume(lines), ln.daily_sales(lines)):
        plan = _plan(merged)
        assert plan.count("hashpartitioning(dt") + plan.count("rangepartitioning(dt") == 1 and ", line_no" not in plan.split("partitioning(dt")[1].split("]")[0]
        assert sorted(r["price"] for r in merged.collect()) == [3.0, 4.0]


def test_abnormal_rows_are_found_without_joining_the_fact_to_itself(spark):
    rows = [(f"2025-01-0{d}", p, 1000000, 10.0 + p + (500.0 if (d, p) == (3, 4) else 0.0)) for d in range(1, 5) for p in range(1, 8)]
    fact = spark.createDataFrame(rows, "dt string, product_id long, category_id long, price double").withColumn("dt", F.to_date("dt"))
    flags = qa.abnormal_flags(fact)
    assert "Join [dt#" not in "".join(x for x in _plan(flags).split("\n") if "product_id" in x.split("], [")[0])
    flagged, kept = qa.quarantine_abnormal(fact)
    assert [(r["dt"].day, r["product_id"], r["is_jump"], r["is_outlier"]) for r in flagged.collect()] == [(3, 4, True, True)]
    assert set(kept.columns) == set(fact.columns)
    assert kept.count() == len(rows) - 1
