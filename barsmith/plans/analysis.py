"""Price analysis jobs over stored bars and landed quotes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import analysis, versions
from barsmith.plans.common import tables
from barsmith.sources.versioned import commit_version, read_current
from barsmith.workspace import new_run_dir


def point_in_time_bars(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Write what was known about each trading day, and from when until when, as a table under ``table_root``."""
    return commit_version(spark, versions.bar_versions(tables(spark, data_dir).quote_feed), table_root or new_run_dir(spark, "bar_versions"))


def extend_point_in_time_bars(spark: SparkSession, table_root: str, new_quotes: DataFrame) -> DataFrame:
    """Bring the written versions up to date with quotes that have landed since; readers see them once complete."""
    return commit_version(spark, versions.extend_versions(read_current(spark, table_root), new_quotes), table_root)


def bars_known_at(spark: SparkSession, table_root: str, moment: datetime) -> DataFrame:
    """The bars as they were known at ``moment``, for training and backtests without later restatements."""
    return versions.known_at(read_current(spark, table_root), moment)


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed price history corrected for distributions, so that a payout does not look like a fall in price."""
    return analysis.adjusted_bars(tables(spark, data_dir).quote_feed)


def drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fall from a peak in the stored history, with depth and recovery."""
    return analysis.drawdowns(tables(spark, data_dir).bar_store)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored closes far from those around them: bad ticks that no check of a single row finds."""
    return analysis.price_outliers(tables(spark, data_dir).bar_store)


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each symbol has been as calm or volatile as now, and the periods before."""
    return analysis.price_regimes(tables(spark, data_dir).bar_store)
