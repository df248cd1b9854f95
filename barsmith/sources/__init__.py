"""Readers and writers. Every read declares its schema; nothing is inferred
unless the caller asks for it."""

from barsmith.sources.schemas import (
    API_LOOKUPS_SCHEMA, BAR_STORE_SCHEMA, FETCH_RUNS_SCHEMA, QUOTE_FEED_SCHEMA,
    WATCHLIST_SCHEMA, features_schema,
)
from barsmith.sources.bar_store import append_bars, read_bars
from barsmith.sources.tables import Tables

__all__ = [
    "API_LOOKUPS_SCHEMA", "BAR_STORE_SCHEMA", "FETCH_RUNS_SCHEMA", "QUOTE_FEED_SCHEMA",
    "WATCHLIST_SCHEMA", "features_schema",
    "append_bars", "read_bars", "Tables",
]
