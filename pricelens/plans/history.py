"""The index as it stood in the past: as-of snapshots and first-published revisions.

``index_revisions`` needs, for every day ``d``, the index computed from the
lines that had arrived by ``d + 1 day 06:00 UTC``. Recomputing a snapshot per
day would cost one full job per day. Instead each line gets a *visibility
day*: the first day whose publication cutoff it beats. Day ``d``'s first
value then uses exactly the lines with visibility day ``<= d``:

* the day's own prices come from its lines visible by ``d``, one pass;
* the base day of that snapshot is the running minimum of line dates over
  visibility days, a calendar-sized table;
* base prices change only when another line of a base day becomes visible,
  so they are kept as versions per SKU (a running geometric mean over
  visibility days) and each day joins the version valid on it.

Everything is one lazy plan of joins, aggregations and windows partitioned by
SKU or over the calendar; nothing loops over days on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import round_half_even
from pricelens.labels import INDEX_KEY, LASPEYRES
from pricelens.operators import index as ix
from pricelens.operators import lines as ln
from pricelens.operators.dimensions import top_level_names, weight_terms
from pricelens.operators.materialize import reusable
from pricelens.plans import inputs
from pricelens.plans.indices import COMPUTE_PRICE_INDEX_SQL
from pricelens.plans.sql_common import FACT_CTE, KEPT_CTE, TERMS_CTE, laspeyres_select
from pricelens.sources import read_quotes

# Moment reproduced by index_as_of.
AS_OF = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)
# A day's first value uses lines that arrived by the next day at this time (UTC).
PUBLICATION_DELAY = _dt.timedelta(days=1, hours=6)
_MICROS_PER_DAY = 86_400_000_000


def index_as_of(spark: SparkSession, root: str, instant: _dt.datetime = AS_OF) -> DataFrame:
    """The index rebuilt from quote lines that arrived strictly before ``instant``."""
    quotes = inputs.arrived_before(read_quotes(spark, root), instant)
    fact = inputs.fact(spark, root, quotes)
    return ix.compute_price_index(fact, inputs.products(spark, root), inputs.categories(spark, root))


INDEX_AS_OF_SQL = (
    r"""
WITH lines AS (
  SELECT DISTINCT source_file, line_no, product_id, category_id, name, price, sales_volume, ingest_ts,
         CAST(try_strptime(regexp_extract(source_file, '(?:^|/)dt=([0-9]{8})/[^/]*$', 1), '%Y%m%d') AS DATE) AS dt,
         regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^daily_prices_[0-9]{8}\.csv$') AS name_ok
  FROM price_quotes WHERE ingest_ts < TIMESTAMPTZ '"""
    + AS_OF.isoformat()
    + "')," + KEPT_CTE + "," + FACT_CTE + "," + TERMS_CTE
    + ", base AS (SELECT product_id, price AS p0 FROM fact WHERE dt = (SELECT min(dt) FROM fact))"
    + laspeyres_select("fact", "base")
)


def _visibility_day(delay: _dt.timedelta) -> F.Column:
    """First day ``d`` with ``ingest_ts <= d + delay``: ceil((ingest_ts - delay) / 1 day)."""
    shifted = F.unix_micros("ingest_ts") - F.lit(int(delay.total_seconds() * 1_000_000))
    return F.date_from_unix_date(F.ceil(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def first_published_index(
    quotes: DataFrame, products: DataFrame, categories: DataFrame, delay: _dt.timedelta = PUBLICATION_DELAY
) -> DataFrame:
    """Each day's index rows as first published, from lines arrived by ``dt + delay``."""
    # Four branches below read these lines; materialise them once.
    lines = reusable(
        ln.unique_lines(
            ln.kept_lines(quotes)
            .withColumn("vis", _visibility_day(delay))
            .select("dt", "product_id", "price", "source_file", "line_no", "vis")
        )
    )

    # Base day of each day's snapshot: running minimum of line dates over visibility days.
    first_dt_by_vis = lines.groupBy("vis").agg(F.min("dt").alias("min_dt"))
    calendar = lines.select("dt").distinct()
    running = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        calendar.select(F.col("dt").alias("day"), F.lit(None).cast("date").alias("min_dt"))
        .unionByName(first_dt_by_vis.select(F.col("vis").alias("day"), "min_dt"))
        .groupBy("day")
        .agg(F.min("min_dt").alias("min_dt"))
        .withColumn("base_dt", F.min("min_dt").over(running))
        .join(calendar.select(F.col("dt").alias("day")), "day", "left_semi")
        .select(F.col("day").alias("dt"), "base_dt")
    )

    # Versions of base prices: running geometric mean over visibility days per (base day, SKU).
    base_days = days.select(F.col("base_dt").alias("dt")).where(F.col("dt").isNotNull()).distinct()
    by_version = (
        lines.join(base_days, "dt", "left_semi")
        .groupBy(F.col("dt").alias("base_dt"), "product_id", "vis")
        .agg(F.sum(F.log("price")).alias("log_sum"), F.count(F.lit(1)).alias("n"))
    )
    versions = Window.partitionBy("base_dt", "product_id").orderBy("vis")
    cumulative = versions.rowsBetween(Window.unboundedPreceding, 0)
    base_versions = by_version.select(
        F.col("base_dt").alias("version_base_dt"),
        F.col("product_id").alias("version_product_id"),
        F.col("vis").alias("valid_from"),
        F.lead("vis").over(versions).alias("valid_to"),
        round_half_even(F.exp(F.sum("log_sum").over(cumulative) / F.sum("n").over(cumulative)), 4).alias("p0"),
    )

    # Each day's prices from its lines visible by that day.
    day_prices = ln.daily_price_fact(
        lines.where(F.col("vis") <= F.col("dt"))
        .drop("vis")
        .withColumn("category_id", F.lit(None).cast("bigint"))
        .withColumn("name", F.lit(None).cast("string"))
    ).select("dt", "product_id", "price")

    priced = (
        day_prices.join(days, "dt")
        .join(
            base_versions,
            (F.col("product_id") == F.col("version_product_id"))
            & (F.col("base_dt") == F.col("version_base_dt"))
            & (F.col("valid_from") <= F.col("dt"))
            & (F.col("valid_to").isNull() | (F.col("dt") < F.col("valid_to"))),
        )
        .select("dt", "product_id", "price", "p0")
    )

    weights = ix.series_weights(weight_terms(products, categories), top_level_names(categories))
    matched = priced.where(F.col("p0") > 0).join(weights, "product_id")
    return matched.groupBy("dt", "index_level", "category_name").agg(
        ix.ratio_index(F.sum(F.col("w") * F.col("price") / F.col("p0")), F.sum("w")).alias("first_value")
    )


def index_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each final index value beside its first-published value, and whether it was revised."""
    from pricelens.plans.indices import price_index

    quotes = read_quotes(spark, root)
    products = inputs.products(spark, root)
    categories = inputs.categories(spark, root)
    final = price_index(spark, root).where(F.col("index_type") == LASPEYRES)
    first = first_published_index(quotes, products, categories)
    keys = [k for k in INDEX_KEY if k != "index_type"]
    same = round_half_even("first_value", 4).eqNullSafe(round_half_even("final_value", 4))
    return (
        final.select(*keys, F.col("index_value").alias("final_value"))
        .join(first, keys, "left")
        .select(*keys, "first_value", "final_value", (F.col("first_value").isNull() | ~same).alias("revised"))
    )


def _snapshot_sql() -> str:
    """DuckDB: for every day, the index from the lines arrived by its cutoff (brute force)."""
    return (
        r"""
WITH lines0 AS (
  SELECT DISTINCT source_file, line_no, product_id, price, ingest_ts,
         CAST(try_strptime(regexp_extract(source_file, '(?:^|/)dt=([0-9]{8})/[^/]*$', 1), '%Y%m%d') AS DATE) AS dt,
         regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^daily_prices_[0-9]{8}\.csv$') AS name_ok
  FROM price_quotes
),
kept AS (
  SELECT * FROM lines0 WHERE name_ok AND dt IS NOT NULL AND product_id IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND isfinite(price) AND price > 0
),
days AS (SELECT DISTINCT dt AS d FROM kept),
vis AS (SELECT k.*, d.d FROM kept k JOIN days d ON timezone('UTC', k.ingest_ts) <= CAST(d.d AS TIMESTAMP) + INTERVAL 30 HOUR),
snap AS (
  SELECT d, dt, product_id, round_even(exp(avg(ln(price))) * 10000, 0) / 10000 AS price FROM vis GROUP BY d, dt, product_id
),
sb AS (SELECT d, min(dt) AS b FROM snap GROUP BY d),
"""
        + TERMS_CTE
        + """,
m AS (
  SELECT s.d AS dt, t.w, s.price AS pt, b.price AS p0, t.top_id
  FROM snap s JOIN sb ON sb.d = s.d
  JOIN snap b ON b.d = s.d AND b.dt = sb.b AND b.product_id = s.product_id
  JOIN terms t ON t.product_id = s.product_id
  WHERE s.dt = s.d AND b.price > 0
),
firsts AS (
  SELECT dt, '总指数' AS index_level, '__ALL__' AS category_name, 100 * sum(w * pt / p0) / nullif(sum(w), 0) AS v
  FROM m GROUP BY dt
  UNION ALL
  SELECT m.dt, '类目指数', tops.category_name, 100 * sum(w * pt / p0) / nullif(sum(w), 0)
  FROM m JOIN tops USING (top_id) GROUP BY m.dt, tops.category_name
)
"""
    )


INDEX_REVISIONS_SQL = (
    _snapshot_sql()
    + f""", final AS ({COMPUTE_PRICE_INDEX_SQL})
SELECT f.dt, f.index_level, f.category_name, s.v AS first_value, f.index_value AS final_value,
       s.v IS NULL OR (round_even(s.v * 10000, 0) / 10000) IS DISTINCT FROM (round_even(f.index_value * 10000, 0) / 10000) AS revised
FROM final f LEFT JOIN firsts s USING (dt, index_level, category_name)
"""
)
