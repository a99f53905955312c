"""Named data-quality queries: jumps, outliers, quarantine, gap filling, gates, metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.labels import INDEX_COLUMNS
from pricelens.operators import basket as bk
from pricelens.operators import index as ix
from pricelens.operators import lines as ln
from pricelens.operators import quality as qa
from pricelens.operators.materialize import reusable
from pricelens.operators.report import overall_series
from pricelens.plans import inputs
from pricelens.plans.indices import COMPUTE_PRICE_INDEX_SQL
from pricelens.plans.lake import INDEX_SCHEMA, INDEX_SORT, Lake, job_lake
from pricelens.plans.sql_common import FACT_CTE, KEPT_CTE, LINES_CTE, TERMS_CTE, laspeyres_select, with_ctes
from pricelens.sources import read_quotes
from pricelens.sources.sinks import export_index_csv, overwrite_table, read_partitioned, write_partitioned

log = logging.getLogger(__name__)

_FACT = with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE)

# Jump and outlier flags of every fact row (DuckDB).
_FLAG_CTES = """
, jumps AS (
  SELECT dt, product_id, price, prev_price,
         coalesce(CASE WHEN prev_price = 0 THEN price > 0 ELSE abs(price / prev_price - 1) > 3 END, false) AS is_jump,
         coalesce(CASE WHEN prev_price = 0 THEN price > 0 ELSE abs(price / prev_price - 1) > 3 END
                  OR CASE WHEN price = 0 THEN prev_price > 0 ELSE prev_price / price > 4 END, false) AS is_jump_sym
  FROM (SELECT dt, product_id, price, lag(price) OVER (PARTITION BY product_id ORDER BY dt) AS prev_price FROM fact)
),
g AS (SELECT dt, product_id, price, category_id // 1000000 * 1000000 AS top FROM fact),
med AS (SELECT dt, top, median(price) AS m FROM g WHERE top IS NOT NULL GROUP BY dt, top),
mads AS (SELECT g.dt, g.top, median(abs(g.price - med.m)) AS mad FROM g JOIN med USING (dt, top) GROUP BY g.dt, g.top),
mad AS (
  SELECT g.dt, g.product_id, g.top AS top_category_id, g.price, med.m AS median_price, mads.mad,
         coalesce(mads.mad > 0 AND abs(g.price - med.m) > 5 * mads.mad, false) AS is_outlier
  FROM g LEFT JOIN med USING (dt, top) LEFT JOIN mads USING (dt, top)
),
flags AS (
  SELECT j.dt, j.product_id, j.price, j.is_jump, m.is_outlier
  FROM jumps j JOIN mad m USING (dt, product_id)
)"""


def _fill_ctes(src: str, name: str) -> str:
    """DuckDB: the gap-filling rule over table ``src`` as CTE ``name``."""
    return f"""
, {name}_g AS (
  SELECT dt, product_id, price,
         coalesce(CAST(lead(dt) OVER (PARTITION BY product_id ORDER BY dt) - 1 AS DATE),
                  (SELECT max(dt) FROM {src})) AS gap_end
  FROM {src}
),
{name}_n AS (SELECT *, greatest(date_diff('day', dt, gap_end), 0) AS gap_days FROM {name}_g),
{name} AS (
  SELECT CAST(dt + CAST(k AS INTEGER) AS DATE) AS dt, product_id, price, k > 0 AS is_filled
  FROM (SELECT *, unnest(generate_series(0, least(gap_days, 3))) AS k FROM {name}_n)
)"""


def price_jump_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag daily SKU prices rising more than 300% against the previous observed day."""
    return qa.price_jump_flags(inputs.fact(spark, root))


PRICE_JUMP_FLAGS_SQL = _FACT + _FLAG_CTES + "SELECT dt, product_id, price, prev_price, is_jump FROM jumps"


def price_jump_flags_symmetric(spark: SparkSession, root: str) -> DataFrame:
    """Flag daily SKU price jumps both ways: above +300% or below a quarter."""
    return qa.price_jump_flags(inputs.fact(spark, root), symmetric=True)


PRICE_JUMP_FLAGS_SYMMETRIC_SQL = (
    _FACT + _FLAG_CTES + "SELECT dt, product_id, price, prev_price, is_jump_sym AS is_jump FROM jumps"
)


def mad_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Flag prices more than 5 MADs from their top-level category's daily median."""
    return qa.mad_outliers(inputs.fact(spark, root))


MAD_OUTLIERS_SQL = _FACT + _FLAG_CTES + "SELECT * FROM mad"


def mad_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    """MAD flags from bounded-memory approximate medians, for very large groups."""
    return qa.mad_outliers(inputs.fact(spark, root), approx=True).select(
        "dt", "product_id", "top_category_id", "price", "is_outlier"
    )


def quarantine_abnormal(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows flagged as a jump or an outlier, written to the review table.

    The index is computed from the other rows and stored as well.
    """
    flagged, kept = qa.quarantine_abnormal(inputs.fact(spark, root))
    lake = job_lake(spark, "quarantine_abnormal", root)
    overwrite_table(flagged, lake.review)
    index = ix.compute_price_index(kept, inputs.products(spark, root), inputs.categories(spark, root))
    write_partitioned(index, lake.index, INDEX_SORT)
    return spark.read.parquet(lake.review)


QUARANTINE_ABNORMAL_SQL = _FACT + _FLAG_CTES + "SELECT * FROM flags WHERE is_jump OR is_outlier"


def fill_short_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows plus filled rows carrying the last price over 1 to 3 missing days."""
    return qa.fill_short_gaps(inputs.fact(spark, root))


FILL_SHORT_GAPS_SQL = _FACT + _fill_ctes("fact", "filled") + "SELECT * FROM filled"


def suspended_skus(spark: SparkSession, root: str) -> DataFrame:
    """Spans in which a SKU is missing for more than 3 days and leaves the index."""
    return qa.suspended_skus(inputs.fact(spark, root))


SUSPENDED_SKUS_SQL = (
    _FACT
    + _fill_ctes("fact", "filled")
    + "SELECT product_id, CAST(dt + 4 AS DATE) AS suspend_start, gap_end AS suspend_end FROM filled_n WHERE gap_days > 3"
)


def filled_laspeyres_index(spark: SparkSession, root: str) -> DataFrame:
    """The coded Laspeyres index over observed and gap-filled prices."""
    fact = inputs.fact(spark, root)
    filled = qa.fill_short_gaps(fact)
    return ix.compute_price_index(
        filled, inputs.products(spark, root), inputs.categories(spark, root), base=bk.base_prices(fact)
    )


FILLED_LASPEYRES_INDEX_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + _fill_ctes("fact", "filled")
    + ", base AS (SELECT product_id, price AS p0 FROM fact WHERE dt = (SELECT min(dt) FROM fact))"
    + laspeyres_select("filled", "base")
)


def cleaned_index(
    fact: DataFrame, products: DataFrame, categories: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Full cleaning chain: quarantine jumps and outliers, fill short gaps, index.

    Returns ``(index, flagged, filled)``: the index, the quarantined rows and
    the cleaned fact with its ``is_filled`` marks. The base day is the
    earliest day left after quarantine.
    """
    flagged, kept = qa.quarantine_abnormal(fact)
    filled = qa.fill_short_gaps(kept)
    index = ix.compute_price_index(filled, products, categories)
    return index, flagged, filled


def cleaned_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Index after validation, merge, jump and outlier quarantine and gap filling.

    Flagged rows go to the review table, the cleaned fact is stored with its
    ``is_filled`` marks, and the index is stored, all under the job's lake
    folder; the stored index is returned.
    """
    products, categories = inputs.products(spark, root), inputs.categories(spark, root)
    _, flagged, filled = cleaned_index(inputs.fact(spark, root), products, categories)
    lake = job_lake(spark, "cleaned_price_index", root)
    overwrite_table(flagged, lake.review)
    cleaned_fact = lake.path("cleaned_fact")
    write_partitioned(filled, cleaned_fact, ["dt", "product_id"])
    stored = read_partitioned(spark, cleaned_fact, "dt DATE, product_id BIGINT, price DOUBLE, is_filled BOOLEAN")
    write_partitioned(ix.compute_price_index(stored, products, categories), lake.index, INDEX_SORT)
    return read_partitioned(spark, lake.index, INDEX_SCHEMA).select(*INDEX_COLUMNS)


CLEANED_PRICE_INDEX_SQL = (
    with_ctes(LINES_CTE, KEPT_CTE, FACT_CTE, TERMS_CTE)
    + _FLAG_CTES
    + """
, remaining AS (
  SELECT f.* FROM fact f JOIN flags USING (dt, product_id) WHERE NOT flags.is_jump AND NOT flags.is_outlier
)"""
    + _fill_ctes("remaining", "filled")
    + ", base AS (SELECT product_id, price AS p0 FROM filled WHERE dt = (SELECT min(dt) FROM filled))"
    + laspeyres_select("filled", "base")
)


def index_daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Every index row with its series' previous value and the relative change."""
    from pricelens.plans.indices import price_index

    return qa.series_change(price_index(spark, root))


INDEX_DAILY_CHANGE_SQL = f"""
SELECT *, index_value / prev_value - 1 AS change FROM (
  SELECT *, lag(index_value) OVER (PARTITION BY index_level, category_name, index_type ORDER BY dt) AS prev_value
  FROM ({COMPUTE_PRICE_INDEX_SQL})
)"""


def publish(index: DataFrame, lake: Lake) -> DataFrame:
    """Store the index of the days that pass the movement gate and return the gate.

    An alert is raised for each blocked day before anything is written.
    """
    passing, gate = gated_index(reusable(index))
    alert_blocked(gate)
    write_partitioned(passing, lake.index, INDEX_SORT)
    return gate


def publish_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per day, whether the overall index may be published; blocked days raise alerts and are not stored."""
    from pricelens.plans.indices import price_index

    return publish(price_index(spark, root), job_lake(spark, "publish_gate", root))


PUBLISH_GATE_SQL = f"""
WITH o AS (SELECT dt, index_value FROM ({COMPUTE_PRICE_INDEX_SQL}) WHERE category_name = '__ALL__'),
c AS (SELECT dt, index_value, index_value / lag(index_value) OVER (ORDER BY dt) - 1 AS change,
             row_number() OVER (ORDER BY dt) AS rn FROM o)
SELECT dt, index_value, change,
       CASE WHEN index_value IS NULL THEN true WHEN rn = 1 THEN false
            ELSE coalesce(abs(change) > 0.5, false) END AS blocked
FROM c
"""


def gated_index(index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``index`` into ``(publishable rows, gate)`` by the overall 50% movement gate."""
    gate = qa.publish_gate(overall_series(index))
    passing = gate.where(~F.col("blocked")).select("dt")
    return index.join(passing, "dt", "left_semi"), gate


def alert_blocked(gate: DataFrame) -> list:
    """Log an alert per blocked day and return those days; bounded by the calendar."""
    blocked = [r["dt"] for r in gate.where(F.col("blocked")).select("dt").orderBy("dt").collect()]
    for day in blocked:
        log.warning("index blocked for %s: overall move above the publication limit", day)
    return blocked


def publish_gated_index(spark: SparkSession, root: str) -> DataFrame:
    """Publish only index rows of days that pass the movement gate.

    The gate is evaluated and alerts raised before anything is written; the
    unblocked rows are then stored and exported, and returned as stored.
    """
    from pricelens.plans.indices import price_index

    lake = job_lake(spark, "publish_gated_index", root)
    publish(price_index(spark, root), lake)
    published = read_partitioned(spark, lake.index, INDEX_SCHEMA).select(*INDEX_COLUMNS)
    export_index_csv(published, lake.result)
    return published


PUBLISH_GATED_INDEX_SQL = f"""
WITH i AS ({COMPUTE_PRICE_INDEX_SQL}),
g AS ({PUBLISH_GATE_SQL})
SELECT i.* FROM i JOIN g USING (dt) WHERE NOT g.blocked
"""


def daily_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per day: files, input lines, valid lines, abnormal and filled prices, index change."""
    quotes = read_quotes(spark, root).select(*ln.LINE_KEY, "product_id", "price", "sales_volume")
    checked = ln.validate_quotes(quotes).where(
        F.col("reject_reason").isNull() | (F.col("reject_reason") != "bad_file")
    )
    per_day = checked.groupBy("dt").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid_rows"),
    )
    fact = inputs.fact(spark, root)
    flagged, _ = qa.quarantine_abnormal(fact)
    abnormal = flagged.groupBy("dt").agg(F.count(F.lit(1)).alias("abnormal_rows"))
    filled = qa.fill_short_gaps(fact).where("is_filled").groupBy("dt").agg(F.count(F.lit(1)).alias("filled_rows"))
    index = ix.compute_price_index(fact, inputs.products(spark, root), inputs.categories(spark, root))
    change = qa.publish_gate(overall_series(index)).select("dt", F.col("change").alias("index_change"))
    return (
        per_day.join(abnormal, "dt", "left")
        .join(filled, "dt", "left")
        .join(change, "dt", "left")
        .select(
            "dt",
            "files",
            "input_rows",
            "valid_rows",
            F.coalesce("abnormal_rows", F.lit(0)).alias("abnormal_rows"),
            F.coalesce("filled_rows", F.lit(0)).alias("filled_rows"),
            "index_change",
        )
    )


DAILY_QUALITY_METRICS_SQL = (
    _FACT
    + _FLAG_CTES
    + _fill_ctes("fact", "filled")
    + f"""
, v AS (
  SELECT dt, count(DISTINCT source_file) AS files, count(*) AS input_rows,
         count(*) FILTER (WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
                           AND isfinite(price) AND price > 0 AND (sales_volume IS NULL OR sales_volume >= 0)) AS valid_rows
  FROM lines WHERE name_ok AND dt IS NOT NULL GROUP BY dt
),
ab AS (SELECT dt, count(*) AS n FROM flags WHERE is_jump OR is_outlier GROUP BY dt),
fi AS (SELECT dt, count(*) AS n FROM filled WHERE is_filled GROUP BY dt),
o AS (SELECT dt, index_value FROM ({COMPUTE_PRICE_INDEX_SQL}) WHERE category_name = '__ALL__'),
ch AS (SELECT dt, index_value / lag(index_value) OVER (ORDER BY dt) - 1 AS index_change FROM o)
SELECT v.dt, v.files, v.input_rows, v.valid_rows, coalesce(ab.n, 0) AS abnormal_rows,
       coalesce(fi.n, 0) AS filled_rows, ch.index_change
FROM v LEFT JOIN ab USING (dt) LEFT JOIN fi USING (dt) LEFT JOIN ch USING (dt)
"""
)
