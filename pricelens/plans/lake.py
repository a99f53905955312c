"""Paths of the stored tables under a lake root."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pricelens.sources.sinks import lake_root


@dataclass(frozen=True)
class Lake:
    """Layout of one job's stored tables under ``root``."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def fact(self) -> str:
        return self.path("fact_sku_daily_price")

    @property
    def index(self) -> str:
        return self.path("price_index_daily")

    @property
    def products(self) -> str:
        return self.path("dim_product")

    @property
    def categories(self) -> str:
        return self.path("dim_category")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine_quotes")

    @property
    def review(self) -> str:
        return self.path("review_abnormal_prices")

    @property
    def basket(self) -> str:
        return self.path("state", "base_basket")

    @property
    def yearly_baskets(self) -> str:
        return self.path("yearly_baskets")

    @property
    def last_prices(self) -> str:
        return self.path("state", "sku_last_prices")

    @property
    def clean(self) -> str:
        return self.path("clean")

    @property
    def result(self) -> str:
        return self.path("result")

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def file_counts(self) -> str:
        return self.path("file_counts")

    @property
    def skipped_files(self) -> str:
        return self.path("skipped_files")

    @property
    def manifest(self) -> str:
        return self.path("landed_manifest")


FACT_SCHEMA = "dt DATE, product_id BIGINT, category_id BIGINT, name STRING, price DOUBLE"
INDEX_SCHEMA = "dt DATE, index_level STRING, category_name STRING, index_type STRING, index_value DOUBLE"
MANIFEST_SCHEMA = "file_key STRING, size_bytes BIGINT, landed_ts TIMESTAMP"
FACT_SORT = ["dt", "category_id", "product_id"]
INDEX_SORT = ["dt", "index_level", "category_name", "index_type"]


def job_lake(spark: SparkSession, job: str, raw_root: str) -> Lake:
    """Lake folder of one job over one raw folder.

    The raw folder's hash is part of the path, so tables and state kept for
    one set of inputs are never read by a run over another.
    """
    tag = hashlib.sha1(raw_root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return Lake(f"{lake_root(spark)}/{job}/{tag}")
