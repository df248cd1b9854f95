"""Per-symbol window features: calendar fields, trailing moving averages and
lags over trading rows.

All window columns share one ``Window.partitionBy("symbol").orderBy("date")``
and are produced in a single ``select``, so the plan has one exchange on
``symbol``, one sort and one window operator. A partition holds one symbol's
history, at most one row per day, so its size is bounded by the calendar,
not by the data volume; Spark spills it if needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import day_of_week, month_of_year
from barsmith.operators import cleaning
from barsmith.operators.cleaning import OHLCV, clean_bars, first_documents, cast_ohlcv
from barsmith.spec import FeatureSpec
from barsmith.workspace import written

CUTOFF = date(2023, 12, 31)
KEYS = ("symbol", "date")


def symbol_window() -> Window:
    """Each symbol's rows in date order: the frame of every window feature."""
    return Window.partitionBy("symbol").orderBy("date")


def moving_average_columns(spec: FeatureSpec, close: Column | None = None) -> list[Column]:
    """Mean close of the current row and up to n-1 preceding rows (NULLs skipped)."""
    w = symbol_window()
    close = F.col("close") if close is None else close
    return [F.avg(close).over(w.rowsBetween(1 - n, 0)).cast("double").alias(spec.average_column(n))
            for n in spec.windows]


def lag_columns(spec: FeatureSpec, close: Column | None = None) -> list[Column]:
    """``lag_k``: the close k rows earlier ("level") or close minus it ("change")."""
    w = symbol_window()
    close = F.col("close") if close is None else close
    cols = []
    for k in spec.lags:
        earlier = F.lag(close, k).over(w)
        value = earlier if spec.lag_mode == "level" else close - earlier
        cols.append(value.cast("double").alias(spec.lag_column(k)))
    return cols


def calendar_columns() -> list[Column]:
    """Day of week (1 = Sunday) and month of the bar's date."""
    return [day_of_week("date").alias("day_of_week"), month_of_year("date").alias("month")]


def build_features(bars: DataFrame, spec: FeatureSpec, *more: Column) -> DataFrame:
    """Bars (symbol, date, OHLCV) plus calendar, averages and lags, and ``more`` columns, in one select."""
    return bars.select(
        "symbol", "date", *OHLCV, *calendar_columns(),
        *moving_average_columns(spec), *lag_columns(spec), *more)


def training_features(raw: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Training feature table from stored documents: clean (zero-filled,
    deduplicated) bars, calendar fields, moving averages and lagged closes.
    One row per clean bar; NULL lags stay."""
    return build_features(clean_bars(raw, spec.missing, spec.numeric), spec)


def history_tail(raw: DataFrame, cutoff: date, rows: int) -> DataFrame:
    """Parsed stored documents needed to window the bars after ``cutoff``:
    those dated after it plus, per symbol, the documents of its last ``rows``
    distinct valid dates on or before it.

    Each symbol's tail start is the ``rows``-th latest of its distinct dates,
    taken from one partial aggregate over the (symbol, date) columns: a set of
    dates per symbol, at most one entry per calendar day, so it is bounded
    however many documents repeat a day. That table, a row per symbol, is
    written first: Spark then knows its size and need not shuffle the
    documents to meet it, and only the tail and the rows after the cutoff go
    on to deduplication and windowing.
    """
    docs = cleaning.parsed_documents(raw).where(F.col("date").isNotNull())
    days = F.sort_array(F.collect_set("date"), asc=False)
    starts = written(docs.where(F.col("date") <= F.lit(cutoff)).groupBy("symbol").agg(days.alias("_days"))
                     .select("symbol", F.coalesce(F.try_element_at("_days", F.lit(rows)),
                                                  F.array_min("_days")).alias("_tail_start")), "tail_starts")
    # One pass over the documents: rows after the cutoff, or in the tail.
    keep = (F.col("date") > F.lit(cutoff)) | (F.col("date") >= F.col("_tail_start"))
    return docs.join(starts, "symbol", "left").where(keep).drop("_tail_start")


def training_features_since(raw: DataFrame, marks: DataFrame,
                            spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Training feature rows of the bars dated after each symbol's mark
    (``marks``: symbol, last_date; a symbol without a mark gets all its rows),
    equal to filtering :func:`training_features` of the whole store.

    Only the rows after the mark and each symbol's last ``spec.max_lookback``
    distinct dates at or before it are deduplicated and windowed, so a daily
    refresh costs in proportion to the new bars, not the history. The tail
    start comes from one partial per-symbol aggregate of dates (bounded by
    the calendar) and is written, a row per symbol; pass ``marks`` as a
    written table too, so that Spark knows the size of both.
    """
    if spec.missing == "drop":
        full = training_features(raw, spec).join(marks.select("symbol", F.col("last_date").alias("_since")),
                                                 "symbol", "left")
        return (full.where(F.col("_since").isNull() | (F.col("date") > F.col("_since")))
                .drop("_since"))
    since = marks.select("symbol", F.col("last_date").alias("_since"))
    docs = (cleaning.parsed_documents(raw).where(F.col("date").isNotNull())
            .join(since, "symbol", "left"))
    days = F.sort_array(F.collect_set("date"), asc=False)
    starts = written(docs.where(F.col("date") <= F.col("_since")).groupBy("symbol").agg(days.alias("_days"))
                     .select("symbol", F.coalesce(F.try_element_at("_days", F.lit(spec.max_lookback)),
                                                  F.array_min("_days")).alias("_tail_start")), "tail_starts")
    keep = (F.col("_since").isNull() | (F.col("date") > F.col("_since"))
            | (F.col("date") >= F.col("_tail_start")))
    needed = docs.join(starts, "symbol", "left").where(keep).drop("_since", "_tail_start")
    built = build_features(cleaning.clean_documents(needed, spec.missing, spec.numeric), spec)
    return (built.join(since, "symbol", "left")
            .where(F.col("_since").isNull() | (F.col("date") > F.col("_since")))
            .drop("_since"))


def training_features_after(raw: DataFrame, cutoff: date = CUTOFF,
                            spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Training feature rows dated after ``cutoff``, equal to filtering
    :func:`training_features` but without windowing the whole history: a
    row's features depend only on its symbol's previous ``spec.max_lookback``
    clean rows (see :func:`history_tail`)."""
    if spec.missing == "drop":
        # Dropped rows would make the tail too short; window everything.
        return after_cutoff(training_features(raw, spec), cutoff)
    bars = cleaning.clean_documents(history_tail(raw, cutoff, spec.max_lookback), spec.missing, spec.numeric)
    return after_cutoff(build_features(bars, spec), cutoff)


def serving_features_after(raw: DataFrame, cutoff: date = CUTOFF,
                           spec: FeatureSpec = FeatureSpec(lag_mode="change", missing="keep")) -> DataFrame:
    """:func:`serving_features` rows dated after ``cutoff``, windowing only the
    rows after it and each symbol's last ``spec.max_lookback`` stored dates."""
    docs = cleaning.first_of_parsed(history_tail(raw, cutoff, spec.max_lookback))
    return after_cutoff(_serving_from_documents(docs, spec), cutoff)


def serving_features(raw: DataFrame, spec: FeatureSpec = FeatureSpec(lag_mode="change", missing="keep")
                     ) -> DataFrame:
    """Serving feature table: deduplicated bars with nothing filled; NaN counts
    as missing, averages use the non-missing closes of the frame and change
    lags are NULL when either close is missing. Windows see the whole history."""
    return _serving_from_documents(first_documents(raw), spec)


def _serving_from_documents(docs: DataFrame, spec: FeatureSpec) -> DataFrame:
    bars = cast_ohlcv(docs.drop("oid"), spec.numeric)
    bars = bars.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in OHLCV})
    return build_features(bars, spec)


def serving_features_restart(raw: DataFrame, cutoff: date = CUTOFF,
                             spec: FeatureSpec = FeatureSpec(lag_mode="change", missing="keep",
                                                             numeric="float")) -> DataFrame:
    """Served features as computed by filtering to dates after ``cutoff`` before
    windowing: windows restart at the cutoff, values are 32-bit, lags are
    changes, and rows whose model inputs are incomplete (each symbol's first
    ``max(lags)`` rows among them) are dropped."""
    # Valid yyyy-MM-dd text sorts like the date it names, so this filter on the
    # stored text drops nothing the strict parse would keep after the cutoff,
    # and Parquet can push it to the scan to skip old row groups.
    recent = raw.where(F.col("date") > F.lit(cutoff.isoformat()))
    docs = first_documents(recent).where(F.col("date") > F.lit(cutoff))
    bars = cast_ohlcv(docs.drop("oid"), "float")
    features = build_features(bars, spec)
    return complete_rows(features, spec)


def complete_rows(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows whose model inputs are all present and not NaN."""
    ok = F.lit(True)
    for c in spec.feature_columns:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return features.where(ok)


def moving_averages(raw: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """symbol, date, close and the trailing averages of the clean bars."""
    bars = clean_bars(raw, spec.missing, spec.numeric)
    return bars.select("symbol", "date", "close", *moving_average_columns(spec))


def lag_levels(raw: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """symbol, date, close and the closes k rows earlier."""
    bars = clean_bars(raw, spec.missing, spec.numeric)
    return bars.select("symbol", "date", "close", *lag_columns(FeatureSpec(
        spec.windows, spec.lags, "level", spec.missing, spec.numeric)))


def lag_changes(raw: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """symbol, date, close and the change in close over k rows."""
    bars = clean_bars(raw, spec.missing, spec.numeric)
    return bars.select("symbol", "date", "close", *lag_columns(FeatureSpec(
        spec.windows, spec.lags, "change", spec.missing, spec.numeric)))


def after_cutoff(df: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Rows dated strictly after ``cutoff``."""
    return df.where(F.col("date") > F.lit(cutoff))


def time_split(df: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Adds ``split``: 'train' on or before ``cutoff``, 'test' after; a NULL
    date is in neither (NULL split)."""
    d = F.col("date")
    return df.withColumn("split", F.when(d <= F.lit(cutoff), "train").when(d > F.lit(cutoff), "test"))


def assemble_features(features: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Complete rows as (symbol, date, features ARRAY<DOUBLE> in model order, label)."""
    return complete_rows(features, spec).select(
        "symbol", "date",
        F.array(*[F.col(c).cast("double") for c in spec.feature_columns]).alias("features"),
        F.col("close").cast("double").alias("label"))


def split_rows(features: DataFrame, spec: FeatureSpec = FeatureSpec(), cutoff: date = CUTOFF) -> DataFrame:
    """(symbol, date, split) of the complete feature rows."""
    return time_split(complete_rows(features, spec), cutoff).select("symbol", "date", "split")
