"""Price analysis per symbol: distributions, falls from a peak, bad ticks and periods of steady volatility.

Windows hold one symbol's history, at most one row per day, so the calendar bounds them and not the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.cleaning import PRICES, VENDOR_OHLCV, first_documents
from barsmith.operators.features import symbol_window
from barsmith.operators.ingest import latest_versions, quote_day, quote_fault


def stored_closes(raw: DataFrame) -> DataFrame:
    """symbol, date and close of the compacted store where the close is a finite number above 0."""
    close = F.col("close")
    return first_documents(raw, ("close",)).where((close > 0) & (close < float("inf"))).select("symbol", "date", "close")


def adjusted_bars(quotes: DataFrame) -> DataFrame:
    """Each symbol's latest landed bars with prices corrected for later distributions, and the ``factor`` used.

    A vendor's adjusted close only knows the distributions up to its own fetch, so two neighbouring days are compared
    inside one fetch, the latest that delivered both. The change of the ratio between adjusted and plain close from one
    day to the next is the correction that all days before it need; the factor is their running product, from 1 on the
    last day backwards. Where no fetch has both days, nothing is corrected between them. A missing ratio is that of the next
    day in the same fetch that has one, else 1. Rows that cannot be a real bar take no part.
    """
    valid = quotes.where(quote_fault().isNull())
    # Files loaded twice repeat whole rows.
    ratio = F.when((F.col("Adj_Close") > 0) & ~F.isnan("Adj_Close"), F.col("Adj_Close") / F.col("Close"))
    rows = (valid.groupBy("symbol", "fetch_id", quote_day().alias("date"))
            .agg(F.max("landed_at").alias("landed_at"), F.max(ratio).alias("ratio")))
    backwards = Window.partitionBy("symbol", "fetch_id").orderBy(F.desc("date"))
    known = F.coalesce(F.last("ratio", ignorenulls=True).over(backwards), F.lit(1.0))
    steps = (rows.withColumn("ratio", known)
             .select("symbol", "date", F.lag("date").over(backwards).alias("next_date"),
                     (F.col("ratio") / F.lag("ratio").over(backwards)).alias("step"), F.struct("landed_at", "fetch_id").alias("version"))
             .where(F.col("next_date").isNotNull())
             .groupBy("symbol", "date", "next_date").agg(F.max_by("step", "version").alias("step")))
    latest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    bars = latest_versions(valid).withColumn("next_date", F.lag("date").over(latest))
    factor = F.product(F.coalesce("step", F.lit(1.0))).over(latest)
    return (bars.join(steps, ["symbol", "date", "next_date"], "left").withColumn("factor", factor)
            .select("symbol", "date", *[(F.col(v) * F.col("factor") if c in PRICES else F.col(v)).alias(c) for v, c in VENDOR_OHLCV.items()], "factor"))


def drawdowns(raw: DataFrame) -> DataFrame:
    """Every fall of a symbol's stored closes below its highest close so far: peak, lowest close, depth, length and recovery.

    Closes compare as 32-bit floats, so that a vendor's rounding is no fall. ``recovery_date`` is NULL while a fall lasts.
    """
    w = symbol_window()
    price = F.col("close").cast("float")
    # A row that is no fall starts a group, and the rows below it follow.
    rows = (stored_closes(raw).withColumn("fallen", price < F.max(price).over(w)).withColumn("next_date", F.lead("date").over(w))
            .withColumn("peak", F.count_if(~F.col("fallen")).over(w)))
    low = F.min(F.when(F.col("fallen"), F.struct(price.alias("price"), "date", "close")))
    return (rows.groupBy("symbol", "peak")
            .agg(F.min("date").alias("peak_date"), F.min_by("close", "date").alias("peak_close"), low.alias("low"),
                 F.count_if("fallen").alias("days"), F.max_by("next_date", "date").alias("recovery_date"))
            .where(F.col("days") > 0)
            .select("symbol", "peak_date", "peak_close", F.col("low.date").alias("low_date"), F.col("low.close").alias("low_close"),
                    (F.col("low.close") / F.col("peak_close") - 1).alias("depth"), "days", "recovery_date"))


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def price_outliers(raw: DataFrame, reach: int = 5, deviations: float = 5.0) -> DataFrame:
    """Stored closes further from the median of their neighbours (``expected``) than ``deviations`` standard deviations.

    Neighbours are the ``reach`` rows before and after a close; one with fewer than ``reach`` in all is not judged. The
    deviation is estimated from the median distance of the neighbours (``spread``), which a second bad tick among them
    does not move. Closes are rounded to 32-bit floats first, so that a vendor's rounding is no difference.
    """
    w = symbol_window()
    near = F.concat(F.collect_list("close").over(w.rowsBetween(-reach, -1)), F.collect_list("close").over(w.rowsBetween(1, reach)))
    rows = stored_closes(raw).withColumn("close", F.col("close").cast("float").cast("double")).withColumn("near", near).where(F.size("near") >= reach)
    rows = rows.withColumn("expected", _median(F.col("near")))
    rows = rows.withColumn("spread", _median(F.transform("near", lambda x: F.abs(x - F.col("expected")))))
    return (rows.where(F.abs(F.col("close") - F.col("expected")) > deviations * 1.4826 * F.col("spread"))
            .select("symbol", "date", "close", "expected", "spread"))


def best_cuts(changes: np.ndarray, shortest: int = 20, penalty: float = 3.0) -> list[int]:
    """Where to cut a series of changes into periods of steady volatility: the end of each period.

    Of all cuts into periods of at least ``shortest`` changes, the one with the smallest sum of ``n * ln(v)`` (``v`` is a period's mean
    square, at least 1e-10) and ``penalty * ln(N)`` for each period. The best cut of every prefix follows from those of shorter ones.
    """
    n = len(changes)
    if n < 2 * shortest:
        return [n]
    squares = np.concatenate([[0.0], np.cumsum(changes ** 2)])
    best, before = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        size = end - start
        total = best[start] + size * np.log(np.maximum((squares[end] - squares[start]) / size, 1e-10))
        before[end] = total.argmin()
        best[end] = total[before[end]] + penalty * np.log(n)
    cuts = [n]
    while before[cuts[-1]]:
        cuts.append(int(before[cuts[-1]]))
    return cuts[::-1]


def price_regimes(raw: DataFrame) -> DataFrame:
    """Periods of steady volatility: each symbol's daily log changes cut into consecutive periods (see :func:`best_cuts`).

    Work per symbol grows with the square of its number of days, which the calendar bounds. Symbols without a change are absent.
    """
    def periods(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("date")
        changes = np.diff(np.log(history["close"].to_numpy()))
        days, ends = history["date"].to_numpy()[1:], best_cuts(changes) if len(changes) else []
        return pd.DataFrame([(history["symbol"].iloc[0], days[a], days[b - 1], b - a, max((changes[a:b] ** 2).mean(), 1e-10) ** 0.5)
                             for a, b in zip([0, *ends], ends)], columns=["symbol", "start_date", "end_date", "n", "volatility"])

    return stored_closes(raw).groupBy("symbol").applyInPandas(periods, "symbol string, start_date date, end_date date, n long, volatility double")
