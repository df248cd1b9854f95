"""Quotes from a live market-data provider, fetched on the executors.

The fetch plan (one row per symbol and start date) is split across tasks and
each task calls the caller's provider for its symbols, so downloads run in
parallel and never pass through the driver. The provider is the only Python
that runs per symbol; everything after it is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.sources.schemas import QUOTE_FEED_SCHEMA

# provider(symbol, start_date or None for the whole history) -> frame with the
# vendor's columns Date, Open, High, Low, Close, Volume (others are ignored).
Provider = Callable[[str, date | None], pd.DataFrame]

_PROVIDED = "symbol string, Date timestamp_ntz, Open double, High double, Low double, Close double, Volume bigint"


def provider_quotes(plan: DataFrame, provider: Provider, partitions: int | None = None) -> DataFrame:
    """Call ``provider`` for every planned symbol on the executors.

    Returns symbol, Date (the vendor timestamp), Open, High, Low, Close,
    Volume. ``partitions`` spreads the plan over that many tasks (one per
    symbol batch); by default the plan keeps its own partitioning.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, start in zip(batch["symbol"], batch["start_date"]):
                got = provider(symbol, None if pd.isna(start) else start)
                if got is None or len(got) == 0:
                    continue
                out = pd.DataFrame({
                    "symbol": symbol,
                    "Date": pd.to_datetime(got["Date"]).dt.tz_localize(None),
                    **{c: got[c].astype("float64") for c in ("Open", "High", "Low", "Close")},
                    "Volume": got["Volume"].astype("Int64"),
                })
                yield out

    wanted = plan.select("symbol", "start_date")
    if partitions:
        wanted = wanted.repartition(partitions, "symbol")
    return wanted.mapInPandas(fetch, _PROVIDED)


def as_landed(quotes: DataFrame, fetch_id: F.Column | None = None) -> DataFrame:
    """Provided quotes in the landed quote layout (fetch id, landing time and
    source filled in), so they flow through the same ingest as landed files."""
    cols = {f.name: f.dataType for f in QUOTE_FEED_SCHEMA.fields}
    extra = {
        "fetch_id": fetch_id if fetch_id is not None else F.lit(None).cast("bigint"),
        "Adj_Close": F.lit(None).cast("double"),
        "landed_at": F.current_timestamp(),
        "source_file": F.lit("provider"),
    }
    return quotes.select(*[(extra[c] if c in extra else F.col(c)).cast(cols[c]).alias(c) for c in cols])
