"""Structured Streaming upkeep of the daily price fact and the index."""

from pricelens.streaming.quote_stream import (
    QUOTE_SCHEMA,
    FactAndIndexUpdater,
    quote_stream,
    run_quote_stream,
)

__all__ = [
    "QUOTE_SCHEMA",
    "FactAndIndexUpdater",
    "quote_stream",
    "run_quote_stream",
]
