"""Named access to the project's tables in one folder, each read with its
declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barsmith.sources.bar_store import read_bars
from barsmith.sources.schemas import (
    API_LOOKUPS_SCHEMA, BAR_STORE_SCHEMA, FETCH_RUNS_SCHEMA, QUOTE_FEED_SCHEMA,
    TRADING_CALENDAR_SCHEMA, WATCHLIST_SCHEMA,
)


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).format(self.fmt).load(self.path(name))

    @property
    def bar_store(self) -> DataFrame:
        return read_bars(self.spark, self.path("bar_store"), self.fmt, schema=BAR_STORE_SCHEMA)

    @property
    def quote_feed(self) -> DataFrame:
        return self._read("quote_feed", QUOTE_FEED_SCHEMA)

    @property
    def fetch_runs(self) -> DataFrame:
        return self._read("fetch_runs", FETCH_RUNS_SCHEMA)

    @property
    def watchlist(self) -> DataFrame:
        return self._read("watchlist", WATCHLIST_SCHEMA)

    @property
    def trading_calendar(self) -> DataFrame:
        return self._read("trading_calendar", TRADING_CALENDAR_SCHEMA)

    @property
    def api_lookups(self) -> DataFrame:
        return self._read("api_lookups", API_LOOKUPS_SCHEMA)
