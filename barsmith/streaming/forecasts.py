"""Next-close forecasts of bars as a streaming ingest appends them.

Features look back over a fixed number of bars, so the stream carries each symbol's last bars from one micro-batch to the next
(``tails``) and never reads the stored history again. Like the ingest's own state, tails and forecasts are written per batch id:
a replayed batch starts from the same tail and writes its own folders again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators.cleaning import clean_bars
from barsmith.operators.features import build_features, complete_rows
from barsmith.operators.ingest import active_symbols
from barsmith.operators.next_close import predict_next_close
from barsmith.spec import FeatureSpec
from barsmith.streaming.ingest import StreamIngest, read_if_written, stream_bars

FORECAST_SCHEMA = "symbol string, date date, close double, predicted_next_close double"


@dataclass(frozen=True)
class LiveForecasts:
    """Where the forecasts of a stream and the bars they look back on are kept."""

    root: str

    def tail_path(self, batch_id: int | None) -> str:
        return f"{self.root.rstrip('/')}/tails/" + ("initial" if batch_id is None else f"batch-{batch_id:012d}")

    def forecast_path(self, batch_id: int) -> str:
        return f"{self.root.rstrip('/')}/forecasts/batch_id={batch_id}"

    def published(self, spark: SparkSession) -> DataFrame:
        """All forecasts so far, one row per appended bar with a close and all its features."""
        found = read_if_written(spark, f"{self.root.rstrip('/')}/forecasts", f"{FORECAST_SCHEMA}, batch_id bigint")
        return spark.createDataFrame([], FORECAST_SCHEMA) if found is None else found.drop("batch_id")


def last_bars(bars: DataFrame, rows: int) -> DataFrame:
    """The latest ``rows`` bars of each symbol."""
    latest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    return bars.withColumn("_back", F.row_number().over(latest)).where(F.col("_back") <= rows).drop("_back")


def stream_forecasts(spark: SparkSession, landing: str, watchlist: DataFrame, raw_store: DataFrame, target: StreamIngest,
                     live: LiveForecasts, model: PipelineModel, spec: FeatureSpec = FeatureSpec(),
                     max_files_per_trigger: int | None = None, timeout_seconds: float | None = None) -> LiveForecasts:
    """Run :func:`stream_bars` and publish the model's estimate of the next close for the bars of each micro-batch.

    ``model`` is a saved next-close model and ``spec`` its feature settings; it is not fitted again here. Neither the grouping of
    files into micro-batches nor a restart changes the forecasts.
    """
    if spec.missing == "drop":
        raise ValueError("live forecasts need settings that keep rows with missing prices")
    clean = lambda documents: clean_bars(documents, spec.missing, spec.numeric)
    started = read_if_written(spark, live.tail_path(None), "symbol string")
    if started is None or started.isEmpty():  # a first start that was cut short leaves an empty folder
        watched = raw_store.join(active_symbols(watchlist).select("symbol"), "symbol", "left_semi")
        last_bars(clean(watched), spec.max_lookback).write.mode("overwrite").parquet(live.tail_path(None))

    def publish(appended: DataFrame, batch_id: int) -> None:
        tail = spark.read.parquet(live.tail_path(batch_id - 1 if batch_id else None))
        new = clean(appended)
        bars = tail.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
        rows = complete_rows(build_features(bars, spec, F.col("_new")).where("_new AND close > 0"), spec)
        (predict_next_close(model, rows).select("symbol", "date", "close", "predicted_next_close")
         .write.mode("overwrite").parquet(live.forecast_path(batch_id)))
        last_bars(bars.drop("_new"), spec.max_lookback).write.mode("overwrite").parquet(live.tail_path(batch_id))

    stream_bars(spark, landing, watchlist, raw_store, target, max_files_per_trigger, timeout_seconds, on_append=publish)
    return live
