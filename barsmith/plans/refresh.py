"""The scheduled end-to-end run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions import round_prices
from barsmith.operators import features, forecasting, modeling
from barsmith.plans.common import tables
from barsmith.plans.ingest import AS_OF, open_store, update_store
from barsmith.plans.models import publish_scored, saved_gbt
from barsmith.sources.versioned import commit_version
from barsmith.workspace import new_run_dir


def daily_refresh(spark: SparkSession, data_dir: str, as_of: date = AS_OF, out: str | None = None,
                  marks: str | None = None) -> DataFrame:
    """Ingest new landed bars into the store, rebuild features over the updated
    history, score the bars after the cutoff with the saved model and publish a
    fresh ten-day forecast from each symbol's new last bar.

    Publishes ``scored``, ``predictions`` and ``forecast`` (JSON Lines, each a
    new current version) under ``out`` and returns the forecast: symbol, step,
    date, projected_close, predicted_close. ``marks`` names a high-water-mark
    table kept with the store, so the ingest skips scanning the store. New bars
    are kept under ``out`` as well: the next run with the same ``out`` starts
    from them.
    """
    t = tables(spark, data_dir)
    root = out or new_run_dir(spark, "daily_refresh")
    store = open_store(spark, data_dir, f"{root}/bar_store_appends", marks)
    update_store(spark, store, t.watchlist, t.quote_feed, as_of)

    model, spec = saved_gbt(spark, data_dir)
    raw = store.read(spark)
    history = features.complete_rows(features.training_features_after(raw, features.CUTOFF, spec), spec)
    scored = modeling.score(model, history).withColumnRenamed("prediction", "predicted_close")
    publish_scored(spark, scored, root)

    latest = forecasting.latest_clean_bars(raw, spec.missing, spec.numeric)
    future = modeling.score(model, forecasting.future_features(latest, spec))
    result = future.select("symbol", "step", "date", "projected_close",
                           round_prices("prediction").alias("predicted_close"))
    return commit_version(spark, result, f"{root}/forecast", fmt="json")
