"""Readers for the raw input tables kept as Parquet under one folder.

Each reader selects only the columns the jobs use, under fixed types, so the
Parquet scan prunes every other column and filters on them push down.
``root`` is any Hadoop-compatible folder URI holding ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUOTE_COLUMNS = {
    "product_id": "bigint",
    "category_id": "bigint",
    "name": "string",
    "price": "double",
    "change_date": "string",
    "platform": "string",
    "shop_id": "string",
    "sales_volume": "bigint",
    "source_file": "string",
    "line_no": "bigint",
    "ingest_ts": "timestamp",
}
PRODUCT_COLUMNS = {
    "product_id": "bigint",
    "category_id": "bigint",
    "name": "string",
    "weight": "double",
    "price": "double",
    "change_count": "bigint",
}
CATEGORY_COLUMNS = {
    "category_id": "bigint",
    "category_name": "string",
    "hierarchy": "smallint",
    "weight": "double",
    "price": "double",
    "parent": "bigint",
}
FILE_DROP_COLUMNS = {"file_key": "string", "size_bytes": "bigint", "modified_ts": "timestamp"}
LANDED_FILE_COLUMNS = {"file_key": "string", "size_bytes": "bigint", "landed_ts": "timestamp"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, columns: dict[str, str]) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in columns.items()])



def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Raw quote lines, one row per data line of a daily CSV file."""
    return _read(spark, root, "price_quotes", QUOTE_COLUMNS)


def read_products(spark: SparkSession, root: str) -> DataFrame:
    """Raw product (SKU) catalogue."""
    return _read(spark, root, "product_catalog", PRODUCT_COLUMNS)


def read_categories(spark: SparkSession, root: str) -> DataFrame:
    """Raw category tree."""
    return _read(spark, root, "category_tree", CATEGORY_COLUMNS)


def read_file_drops(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the source folder of daily files."""
    return _read(spark, root, "file_drops", FILE_DROP_COLUMNS)


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of files already copied into the lake."""
    return _read(spark, root, "landed_files", LANDED_FILE_COLUMNS)
