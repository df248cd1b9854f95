"""What was known about each trading day at any moment, from landed quotes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.cleaning import OHLCV, VENDOR_OHLCV
from barsmith.operators.ingest import quote_day

COLUMNS = ("symbol", "date", "valid_from", "valid_to", *OHLCV)


def bar_versions(quotes: DataFrame) -> DataFrame:
    """Every version of each symbol's bar of a day, as landed: it starts with the first quote and with each later one
    whose values differ from the quote before, and is valid until the next version starts (``valid_to`` is NULL for
    the current one).

    Of quotes that landed at the same moment the one with the largest fetch_id counts. Repeated deliveries meet in a
    partial aggregate before anything is shuffled; the windows then hold one day of one symbol.
    """
    landed = (quotes.groupBy("symbol", quote_day().alias("date"), F.col("landed_at").alias("valid_from"))
              .agg(F.max_by(F.struct(*[F.col(v).alias(c) for v, c in VENDOR_OHLCV.items()]), "fetch_id").alias("bar")))
    return _versions(landed)


def _versions(landed: DataFrame) -> DataFrame:
    by_time = Window.partitionBy("symbol", "date").orderBy("valid_from")
    before = F.lag("bar").over(by_time)
    starts = landed.withColumn("new", before.isNull() | ~F.col("bar").eqNullSafe(before)).where("new")
    return (starts.withColumn("valid_to", F.lead("valid_from").over(by_time))
            .select("symbol", "date", "valid_from", "valid_to", *[F.col(f"bar.{c}").alias(c) for c in OHLCV]))


def known_at(versions: DataFrame, moment: datetime) -> DataFrame:
    """The bars known at ``moment``: symbol, date and values."""
    return (versions.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
            .select("symbol", "date", *OHLCV))


def extend_versions(versions: DataFrame, quotes: DataFrame) -> DataFrame:
    """``versions`` brought up to date with ``quotes`` that landed after all quotes in it.

    Only the current version of each bar can end, so closed ones pass through as they are.
    """
    current = versions.where(F.col("valid_to").isNull()).select("symbol", "date", "valid_from", F.struct(*OHLCV).alias("bar"))
    new = bar_versions(quotes).select("symbol", "date", "valid_from", F.struct(*OHLCV).alias("bar"))
    return versions.where(F.col("valid_to").isNotNull()).select(*COLUMNS).unionByName(_versions(current.unionByName(new)))
