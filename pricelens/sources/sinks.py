"""Writers for the stored tables: partitioned fact and index, CSV export, clean layer.

Writes are overwrites, so reruns never duplicate rows. Partitioned tables are
range-partitioned on their partition column and sort key before writing: each
task then writes one contiguous key range into one or two partition folders,
which keeps files few and large, and sorted files give Parquet row-group
statistics that later date filters can skip on. Hash-partitioning on the month
alone would send a whole month to one task.
"""

from __future__ import annotations

import datetime as _dt
import logging
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import month_key, round_half_even
from pricelens.operators.materialize import reusable

log = logging.getLogger(__name__)

MONTH = "month"
# Byte-order mark put before the first header name so the CSV opens as UTF-8.
BOM = "\ufeff"


def lake_root(spark: SparkSession) -> str:
    """Folder the jobs write their tables under.

    Taken from the session setting ``pricelens.lake.root``; when unset, a
    ``pricelens`` folder under the session's warehouse directory, which on a
    cluster is shared storage.
    """
    root = spark.conf.get("pricelens.lake.root", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pricelens"
    return root.rstrip("/")


def write_partitioned(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    grain: str = "month",
    dynamic: bool = False,
    ranged: bool = False,
) -> None:
    """Write ``df`` split by month (``grain='month'``) or by ``dt`` (``grain='day'``), sorted by key.

    ``dynamic=True`` replaces only the partitions present in ``df``; otherwise
    the whole table is replaced. Range partitioning samples its input in a
    job of its own, so ``df`` is materialised first and computed only once.
    ``ranged=True`` says that each task of ``df`` already holds a range of days; it is then
    sorted and written where it is.
    """
    if not ranged:
        df = reusable(df)
    if grain == "month":
        df = df.withColumn(MONTH, month_key("dt"))
        part = MONTH
    elif grain == "day":
        part = "dt"
    else:
        raise ValueError(f"unknown grain {grain!r}")
    keys = [part] + [c for c in sort_cols if c != part]
    writer = (
        (df if ranged else df.repartitionByRange(*keys))
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy(part)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def replace_day(df: DataFrame, path: str, day: _dt.date, sort_cols: Sequence[str]) -> None:
    """Replace one day of a table split by day with the rows of ``df``, also if there are none.

    A dynamic overwrite only replaces days that have rows, so what a corrected day
    no longer has would stay.
    """
    keys = [c for c in sort_cols if c != "dt"]
    reusable(df.drop("dt")).repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{path}/dt={day:%Y-%m-%d}")


def read_partitioned(spark: SparkSession, path: str, schema: str, grain: str = "month") -> DataFrame:
    """Read a table written by :func:`write_partitioned` under a fixed schema."""
    if grain == "month":
        df = spark.read.schema(f"{schema}, {MONTH} INT").parquet(path)
        return df.drop(MONTH)
    return spark.read.schema(schema).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored under ``path``; a storage error is not an answer and rises."""
    try:
        return not spark.read.parquet(path).isEmpty()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _plain_path(path: str) -> str:
    """``path`` without the spellings in which a local folder can be given."""
    return re.sub(r"^file:/+", "/", path).rstrip("/")


def register_table(spark: SparkSession, database: str, name: str, path: str, partitioned: bool = False) -> None:
    """Make ``database.name`` a table over ``path``, and refresh its file listing.

    A table that a former run registered over another folder is registered anew;
    its files stay. A table whose files the catalog owns is an error.
    A partitioned table also has its partition folders recovered into the
    catalog, so new months written by this run are visible to SQL.
    """
    table = f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    create = f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'"
    spark.sql(create)
    known = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if _plain_path(known["Location"]) != _plain_path(path):
        if known["Type"] != "EXTERNAL":
            raise ValueError(f"{table} exists and its files belong to the catalog")
        spark.sql(f"DROP TABLE {table}")
        spark.sql(create)
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    spark.sql(f"REFRESH TABLE {table}")


def report_count(df: DataFrame, label: str) -> int:
    """Count a stored table's rows and log the figure."""
    n = df.count()
    log.info("%s: %d rows", label, n)
    return n


def export_index_csv(index: DataFrame, path: str) -> None:
    """Write the index as one headed CSV file, UTF-8 with a byte-order mark.

    Values are rounded to 4 places (ties to even) and rows sorted by ``dt``,
    ``index_level`` and ``category_name``. The index table has one row per day
    and series, so it is bounded by the calendar and the category tree and a
    single writing task is safe.
    """
    rounded = index.select(
        F.date_format("dt", "yyyy-MM-dd").alias(BOM + "dt"),
        "index_level",
        "category_name",
        "index_type",
        round_half_even("index_value", 4).alias("index_value"),
        "dt",
    )
    (
        rounded.orderBy("dt", "index_level", "category_name")
        .drop("dt")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
