"""Seeded, order-independent random numbers for forecasting.

Each draw is a pure function of (seed, symbol, last date, step), so a forecast
is the same under any partitioning, retry or run order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.dates import format_dates

_TWO_TO_32 = 4294967296.0


def draw_key(seed: int, symbol: Column, last_date: Column, step: Column) -> Column:
    """The text hashed for one draw, e.g. ``42|KQX|2024-10-31|3``."""
    return F.concat_ws("|", F.lit(str(seed)), symbol, format_dates(last_date), step.cast("string"))


def seeded_uniform(seed: int, symbol: Column, last_date: Column, step: Column,
                   volatility: float) -> Column:
    """Uniform in [-volatility, volatility).

    The first 8 hex digits of the MD5 of :func:`draw_key`, read as an unsigned
    32-bit integer h, give u = (2h / 2^32 - 1) * volatility.
    """
    h = F.conv(F.substring(F.md5(draw_key(seed, symbol, last_date, step)), 1, 8), 16, 10).cast("bigint")
    return (F.lit(2.0) * h.cast("double") / F.lit(_TWO_TO_32) - F.lit(1.0)) * F.lit(float(volatility))
