"""Readers for the raw inputs and writers for the stored tables."""

from pricelens.sources.tables import (
    read_categories,
    read_file_drops,
    read_landed_files,
    read_products,
    read_quotes,
)

__all__ = [
    "read_categories",
    "read_file_drops",
    "read_landed_files",
    "read_products",
    "read_quotes",
]
