"""Exact medians per group without gathering a group into one task.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer, so a group as large as a third of the data lands on one
task. Here a group is first cut into three buckets, just below and above its
approximate median (from a bounded-size sketch). Bucket sizes are counted, and the bucket
holding each middle rank is found from cumulative counts; only the rows of those one or two
buckets are ranked exactly. That is nearly always the narrow bucket in the middle; the
result is exact for any cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.materialize import reusable

# A group is cut one part of this many below and above its middle; the quantile sketch's accuracy (rank error 1/accuracy).
BUCKETS = 100
SKETCH_ACCURACY = 1000


def _between(lo: Column, k: Column, hi: Column) -> Column:
    return (lo <= k) & (k <= hi)


def exact_medians(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    buckets: int = BUCKETS,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """``(*group_cols, median)``: the exact median of ``value_col`` per group.

    For an even count the median is the mean of the two middle values. NULL
    values are ignored; a group of only NULLs has no row.
    """
    g = list(group_cols)
    rows = values.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).cast("double").alias("v"))
    # One row per group: reused by every later step, so materialised once.
    sketch = reusable(
        rows.groupBy(*g).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", [0.5 - 1 / buckets, 0.5 + 1 / buckets], accuracy).alias("cuts"),
        ),
        small=True,
    )
    # Bucket = number of cuts (0 to 2) strictly below the value: monotone in the value,
    # and equal values share a bucket.
    bucketed = rows.join(sketch.select(*g, "cuts"), g).select(
        *g, "v", ((F.col("cuts")[0] < F.col("v")).cast("int") + (F.col("cuts")[1] < F.col("v")).cast("int")).alias("bucket")
    )

    k1 = F.floor((F.col("n") + 1) / 2)
    k2 = F.floor(F.col("n") / 2) + 1
    sizes = bucketed.groupBy(*g, "bucket").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    located = (
        sizes.withColumn("upto", F.sum("c").over(running))
        .withColumn("before", F.col("upto") - F.col("c"))
        .join(sketch.select(*g, "n"), g)
        .withColumn("k1", k1)
        .withColumn("k2", k2)
        .where(
            _between(F.col("before") + 1, F.col("k1"), F.col("upto"))
            | _between(F.col("before") + 1, F.col("k2"), F.col("upto"))
        )
        .select(*g, "bucket", "before", "k1", "k2")
    )

    distinct_values = (
        bucketed.join(located.select(*g, "bucket"), [*g, "bucket"], "left_semi")
        .groupBy(*g, "bucket", "v")
        .agg(F.count(F.lit(1)).alias("m"))
        .join(located, [*g, "bucket"])
    )
    in_bucket = Window.partitionBy(*g, "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct_values.withColumn("hi", F.col("before") + F.sum("m").over(in_bucket)).withColumn(
        "lo", F.col("hi") - F.col("m") + 1
    )
    picked = ranked.groupBy(*g).agg(
        F.max(F.when(_between(F.col("lo"), F.col("k1"), F.col("hi")), F.col("v"))).alias("v1"),
        F.max(F.when(_between(F.col("lo"), F.col("k2"), F.col("hi")), F.col("v"))).alias("v2"),
    )
    # Same interpolation as Spark's and DuckDB's continuous median.
    return reusable(picked.select(*g, (F.col("v1") + (F.col("v2") - F.col("v1")) * 0.5).alias("median")), small=True)
