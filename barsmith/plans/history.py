"""Upkeep jobs of the stored history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import format_dates
from barsmith.operators import forecasting, history
from barsmith.operators.cleaning import VENDOR_OHLCV
from barsmith.operators.features import training_features
from barsmith.operators.ingest import with_document_ids
from barsmith.plans.common import tables
from barsmith.sources.versioned import commit_version, read_current
from barsmith.workspace import new_run_dir, written


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly price bars per symbol from the whole stored daily history."""
    return history.weekly_bars(tables(spark, data_dir).bar_store)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days missing from the stored history, which silently shift every
    row-counted window, and whether a landed quote could fill them."""
    t = tables(spark, data_dir)
    return history.bar_gaps(t.bar_store, t.watchlist, t.trading_calendar, t.quote_feed)


def repaired_features(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """After a repair of the store, renew only the feature rows that the corrected bars affect.

    The feature table under ``table_root`` (computed from the unrepaired store if none is named) gets a new version, in which
    these rows replace theirs or are added and all others stay as they are. Returns the renewed rows.
    """
    t = tables(spark, data_dir)
    renewed = written(history.repaired_features(t.bar_store, history.repaired_bars(t.bar_store, t.quote_feed)), "renewed_features")
    stored = read_current(spark, table_root) if table_root else training_features(t.bar_store)
    commit_version(spark, history.renew_features(stored, renewed), table_root or new_run_dir(spark, "feature_table"))
    return renewed


def repair_bar_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Back-correct the stored history from landed quotes, which the daily
    ingest never revisits.

    Publishes under ``out`` the repaired store (``bar_store``, in the stored
    document layout; it replaces the version before only once it is complete)
    and the bars added and replaced per symbol (``repairs``). Returns the
    repaired bars with the source of their values.
    """
    t = tables(spark, data_dir)
    root = out or new_run_dir(spark, "repair_bar_store")
    repaired = written(history.repaired_bars(t.bar_store, t.quote_feed), "repaired_bars")
    documents = repaired.select("symbol", format_dates("date").alias("date"),
                                *[F.col(c).alias(vendor) for vendor, c in VENDOR_OHLCV.items()])
    commit_version(spark, with_document_ids(documents, datetime.now(timezone.utc)), f"{root}/bar_store")
    repairs = repaired.groupBy("symbol").agg(F.count_if(F.col("change") == "added").alias("added"),
                                             F.count_if(F.col("change") == "replaced").alias("replaced"))
    commit_version(spark, repairs, f"{root}/repairs")
    return repaired.drop("change")


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each symbol's price may move in ten trading days, judged by its
    own past daily changes."""
    return forecasting.forecast_bands(tables(spark, data_dir).bar_store)
