"""Small hand-built inputs for tests."""

from __future__ import annotations

from datetime import date, timedelta

from barsmith.sources.schemas import BAR_STORE_SCHEMA, QUOTE_FEED_SCHEMA


def store_rows(symbol: str, closes, start: date = date(2024, 1, 2), oid_prefix: str = "a",
               weekdays_only: bool = True, dates=None):
    """Stored documents for one symbol: consecutive trading days from ``start``."""
    rows, d, i = [], start, 0
    for n, close in enumerate(closes):
        if dates is not None:
            day = dates[n]
        else:
            while weekdays_only and d.weekday() >= 5:
                d += timedelta(days=1)
            day, d = d, d + timedelta(days=1)
        oid = f"{oid_prefix}{symbol}{i:06d}".ljust(24, "0")[:24]
        i += 1
        rows.append(((oid,), symbol, day if isinstance(day, str) else day.isoformat(),
                     close, close, close, close, 1000 + n))
    return rows


def store_df(spark, rows):
    return spark.createDataFrame(rows, BAR_STORE_SCHEMA)


def quote_df(spark, rows):
    return spark.createDataFrame(rows, QUOTE_FEED_SCHEMA)
