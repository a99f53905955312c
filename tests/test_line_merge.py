from __future__ import annotations

from pricelens.operators import lines as ln
from pricelens.operators.materialize import reusable
from tests import builders as b


def _quotes(spark):
    # Made-up lines: two feeds quote the same day, the first without a name.
    first = b.quotes(spark, {"20250101": [(1, 2.0, 1, None, None), (2, 5.0, 1, 7, "x")]}, feed="feed001")
    second = b.quotes(spark, {"20250101": [(1, 8.0, 1, 9, "b"), (1, 8.0, 1, 8, "c")], "20250102": [(None, 1.0), (1, 3.0, -1, 9, "b")]}, feed="feed002")
    return second.union(first).union(second)


def test_lines_are_not_shuffled_to_meet_their_files(spark):
    plan = ln.dated_lines(_quotes(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_numbered_files_merge_like_named_ones(spark):
    quotes = _quotes(spark)
    lines = ln.kept_lines(quotes)
    want = sorted(map(tuple, ln.daily_price_fact(lines).collect()))
    assert [r[1:4] for r in want] == [(1, 9, "b"), (2, 7, "x"), (1, 9, "b")]
    assert sorted(map(tuple, ln.daily_price_fact(ln.number_files(lines, quotes)).collect())) == want


def test_reused_rows_are_kept_as_columns(spark):
    kept = reusable(spark.range(5))
    assert kept.count() == 5 and kept.inputFiles()[0].endswith(".parquet")
