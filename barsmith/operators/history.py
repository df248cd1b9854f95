"""Upkeep of the stored history: weekly bars, missing trading days and
back-corrections from landed quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import add_days, parse_dates
from barsmith.operators.cleaning import OHLCV, PRICES, VENDOR_OHLCV, cast_ohlcv, clean_bars, fill_missing, first_documents
from barsmith.operators.features import build_features, symbol_window
from barsmith.operators.ingest import VALUES, latest_versions, quote_day, quote_fault
from barsmith.spec import FeatureSpec
from barsmith.workspace import written


def weekly_bars(raw: DataFrame) -> DataFrame:
    """One bar per symbol and week (Monday to Sunday) from the stored days whose
    four prices are all present: first open, last close, extremes, summed
    volume (NULL counts as 0) and the number of days."""
    bars = first_documents(raw)
    for c in PRICES:
        bars = bars.where(F.col(c).isNotNull() & ~F.isnan(c))
    return (bars.groupBy("symbol", F.trunc("date", "week").alias("week_start"))
            .agg(F.min_by("open", "date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "date").alias("close"),
                 F.sum(F.coalesce("volume", F.lit(0))).cast("bigint").alias("volume"),
                 F.count(F.lit(1)).alias("days")))


def bar_gaps(raw: DataFrame, watchlist: DataFrame, calendar: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trading days without a stored bar between a symbol's first and last
    stored day, and whether a landed quote could fill them (``has_quote``).

    Trading days are Mondays to Fridays on which the symbol's exchange was
    open. Where the exchange is unknown, a day that any exchange lists as
    closed counts as closed. Only the days between two neighbouring stored
    days are generated, so the work follows the holes, not the calendar, and
    the quotes are narrowed to those days before anything is grouped.
    """
    days = (raw.select("symbol", parse_dates("date").alias("date"))
            .where(F.col("date").isNotNull()).distinct())
    following = F.lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    holes = (days.withColumn("next", following).where(F.datediff("next", "date") > 1)
             .select("symbol", F.explode(F.sequence(add_days("date", 1), add_days("next", -1))).alias("date"))
             .where(F.weekday("date") < 5))
    listed = watchlist.groupBy("symbol").agg(F.max("exchange").alias("exchange"))
    closed = calendar.select(F.col("exchange").alias("closed_exchange"), F.col("date").alias("closed_date")).distinct()
    shut = ((F.col("date") == F.col("closed_date"))
            & (F.col("exchange").isNull() | (F.col("exchange") == F.col("closed_exchange"))))
    gaps = written(holes.join(listed, "symbol", "left").join(closed, shut, "left_anti").select("symbol", "date"), "gaps")
    landed = (quotes.select("symbol", quote_day().alias("date")).join(gaps, ["symbol", "date"], "left_semi")
              .distinct().withColumn("landed", F.lit(True)))
    return (gaps.join(landed, ["symbol", "date"], "left")
            .select("symbol", "date", F.coalesce("landed", F.lit(False)).alias("has_quote")))


def repaired_bars(raw: DataFrame, quotes: DataFrame) -> DataFrame:
    """The stored bars with missing days added and outdated values replaced by
    the latest valid landed quote.

    Quotes count up to the symbol's last stored date; later days belong to
    the daily ingest. ``source`` tells where the values come from ('quote' or
    'store'), ``change`` what that means for the store: 'added', 'replaced'
    or NULL where nothing changes.
    """
    stored = first_documents(raw).select("symbol", "date", F.struct(*OHLCV).alias("stored"))
    last = written(raw.select("symbol", parse_dates("date").alias("date")).where(F.col("date").isNotNull())
                   .groupBy("symbol").agg(F.max("date").alias("last_date")), "last_dates")
    valid = (quotes.where(quote_fault().isNull()).join(last, "symbol")
             .where(quote_day() <= F.col("last_date")))
    landed = latest_versions(valid).select(
        "symbol", "date", F.struct(*[F.col(c).alias(VENDOR_OHLCV[c]) for c in VALUES]).alias("landed"))
    new = F.col("landed").isNotNull()
    value = F.coalesce("landed", "stored")
    change = (F.when(new & F.col("stored").isNull(), "added")
              .when(new & ~F.col("landed").eqNullSafe(F.col("stored")), "replaced"))
    return (stored.join(landed, ["symbol", "date"], "full")
            .select("symbol", "date", *[value[c].alias(c) for c in OHLCV],
                    F.when(new, "quote").otherwise("store").alias("source"), change.alias("change")))


def repaired_features(raw: DataFrame, repaired: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """The training feature rows that a repair changes: those of added and corrected bars, and of the rows after them whose
    windows and lags reach back to an added bar or a corrected close.

    ``repaired`` are the bars of :func:`repaired_bars` over the store ``raw``. Prices differ only if they do as 32-bit
    floats. The windows run over the histories of symbols with a changed bar alone, in one pass together with the mark
    that tells which rows a change reaches.
    """
    old = clean_bars(raw).select("symbol", "date", F.struct(*OHLCV).alias("old"))
    new = fill_missing(cast_ohlcv(repaired.select("symbol", "date", *OHLCV)))

    def differs(c: str):
        kind = "float" if c in PRICES else "bigint"
        return F.col("old").isNull() | (F.col(c).cast(kind) != F.col(f"old.{c}").cast(kind))

    changed = differs("open") | differs("high") | differs("low") | differs("close") | differs("volume")
    bars = written(new.join(old, ["symbol", "date"], "left").select("symbol", "date", *OHLCV, changed.alias("changed"), differs("close").alias("moved")), "compared_bars")
    bars = bars.join(written(bars.where("changed").select("symbol").distinct(), "changed_symbols"), "symbol", "left_semi")
    reached = F.col("changed") | F.coalesce(F.max("moved").over(symbol_window().rowsBetween(-spec.max_lookback, -1)), F.lit(False))
    return build_features(bars, spec, reached.alias("reached")).where("reached").drop("reached")


def renew_features(stored: DataFrame, renewed: DataFrame) -> DataFrame:
    """The ``stored`` feature table with the ``renewed`` rows in place of those of the same symbol and date, and added where there are none."""
    return stored.join(renewed, ["symbol", "date"], "left_anti").select(*renewed.columns).unionByName(renewed)
