"""Seeded multi-day forecast rows for every symbol at once.

The price path is a pure function of (seed, symbol, last date, step), built
with array expressions on the symbol's last bar: no driver loop, no window
and no shuffle beyond finding the last bar.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import add_days, day_of_week, iso_day_of_week, month_of_year, seeded_uniform
from barsmith.operators import cleaning
from barsmith.operators.cleaning import OHLCV
from barsmith.spec import FeatureSpec
from barsmith.workspace import written

SEED = 42
VOLATILITY = 0.02
HORIZON = 10


def latest_bars(bars: DataFrame) -> DataFrame:
    """The bar with the greatest date of every symbol (all columns).

    A partial ``max_by`` aggregate: each task keeps one candidate per symbol
    before the shuffle, however many rows a symbol has.
    """
    last = F.max_by(F.struct("date", *OHLCV), "date").alias("last")
    return (bars.groupBy("symbol").agg(last)
            .select("symbol", *[F.col(f"last.{c}").alias(c) for c in ("date", *OHLCV)]))


def latest_clean_bars(raw: DataFrame, missing: str = "zero", numeric: str = "double") -> DataFrame:
    """:func:`latest_bars` of the clean bars, read straight from stored
    documents: each symbol's greatest valid date comes from a partial
    ``max`` aggregate, which is written (a row per symbol) so that Spark knows
    its size, and only the documents of that date are deduplicated and
    cleaned."""
    if missing == "drop":
        return latest_bars(cleaning.clean_bars(raw, missing, numeric))
    docs = cleaning.parsed_documents(raw).where(F.col("date").isNotNull())
    newest = written(docs.groupBy("symbol").agg(F.max("date").alias("date")), "newest_dates")
    last = docs.join(newest, ["symbol", "date"], "left_semi")
    return cleaning.clean_documents(last, missing, numeric)


def future_dates(latest: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``horizon`` calendar days after each symbol's last bar, weekends included."""
    return (latest.select("symbol", "date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
            .select("symbol", "step", add_days("date", F.col("step")).alias("date")))


def project_closes(latest: DataFrame, seed: int = SEED, volatility: float = VOLATILITY,
                   horizon: int = HORIZON, carry: tuple[str, ...] = ()) -> DataFrame:
    """Random-walk closes: p_0 = last close, p_i = p_(i-1) * (1 + u_i), with
    u_i from :func:`seeded_uniform`. Multiplication runs in step order, exactly
    as the recurrence is written. ``carry`` names columns of ``latest`` to keep."""
    steps = F.sequence(F.lit(1), F.lit(horizon))
    draws = F.transform(steps, lambda i: seeded_uniform(seed, F.col("symbol"), F.col("date"), i, volatility))
    start = F.struct(F.col("close").cast("double").alias("p"),
                     F.array().cast("array<double>").alias("path"))

    def walk(acc, u):
        p = acc["p"] * (F.lit(1.0) + u)
        return F.struct(p.alias("p"), F.concat(acc["path"], F.array(p)).alias("path"))

    path = F.aggregate(draws, start, walk, lambda acc: acc["path"])
    return (latest.select("symbol", "date", *carry, F.posexplode(path).alias("pos", "projected_close"))
            .select("symbol", (F.col("pos") + 1).cast("int").alias("step"),
                    add_days("date", F.col("pos") + 1).alias("date"), "projected_close", *carry))


def future_features(latest: DataFrame, spec: FeatureSpec = FeatureSpec(), seed: int = SEED,
                    volatility: float = VOLATILITY, horizon: int = HORIZON,
                    iso_weekday: bool = False) -> DataFrame:
    """Model input for each future day: the projected close in open, close,
    every average and every lag (level mode; change lags are 0); high and low
    at +/- volatility; the last bar's volume; calendar fields from the date
    (Sunday = 1 unless ``iso_weekday``). Built straight from the last bars,
    so no join is needed to bring the volume back."""
    projected = project_closes(latest, seed, volatility, horizon, carry=("volume",))
    p = F.col("projected_close")
    lag_value = p if spec.lag_mode == "level" else F.lit(0.0)
    weekday = iso_day_of_week("date") if iso_weekday else day_of_week("date")
    return (projected
            .select("symbol", "step", "date",
                    p.alias("open"), (p * F.lit(1.0 + volatility)).alias("high"),
                    (p * F.lit(1.0 - volatility)).alias("low"), p.alias("close"),
                    F.col("volume"), weekday.cast("int").alias("day_of_week"),
                    month_of_year("date").alias("month"),
                    *[p.alias(c) for c in spec.average_columns],
                    *[lag_value.alias(c) for c in spec.lag_columns],
                    "projected_close"))


def forecast_bands(raw: DataFrame, seed: int = SEED, horizon: int = HORIZON, paths: int = 10_000) -> DataFrame:
    """Low, median and high price (5%, 50% and 95% quantiles) of each symbol's
    next ``horizon`` trading days.

    A path starts at the symbol's last stored close and multiplies it, step
    by step, with one of the symbol's past daily changes, drawn with
    replacement. Closes that are missing, infinite or not above 0 take no
    part; a symbol without any change has no band. The draws depend on
    ``seed`` and the symbol alone. One symbol's history, at most one close per
    day, is all that a task holds of it at once.
    """
    close = F.col("close")
    closes = (cleaning.first_documents(raw, ("close",)).where((close > 0) & (close < float("inf")))
              .select("symbol", "date", "close"))

    def bands(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("date")
        symbol, last = history["symbol"].iloc[0], history.iloc[-1]
        values = history["close"].to_numpy()
        changes = values[1:] / values[:-1]
        steps = np.arange(1, horizon + 1 if len(changes) else 1)
        draws = np.random.default_rng([seed, zlib.crc32(str(symbol).encode())])
        prices = np.full(paths, last["close"])
        rows = []
        for step in steps:
            prices = prices * draws.choice(changes, paths)
            rows.append((symbol, step, last["date"], last["close"],
                         *np.quantile(prices, (0.05, 0.5, 0.95), method="inverted_cdf")))
        return pd.DataFrame(rows, columns=["symbol", "step", "last_date", "last_close", "low", "median", "high"])

    return closes.groupBy("symbol").applyInPandas(
        bands, "symbol string, step int, last_date date, last_close double, low double, median double, high double")
