"""Model jobs: fit, evaluate, persist, score history and forecast.

Training jobs always fit the store as it is now. The boosted-tree model is
saved with its feature settings where later applications find it, and every
scoring job loads it from there.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barsmith.functions import round_prices
from barsmith.functions.boosted_trees import BoostedTrees
from barsmith.operators import (baselines, drift, features, forecasting, metrics, modeling, next_close, reports, symbol_models,
                                tuning)
from barsmith.operators import ingest as ingest_ops
from barsmith.plans.bars import export_training_features, read_training_features
from barsmith.plans.common import tables
from barsmith.sources.versioned import commit_version, read_current
from barsmith.spec import FeatureSpec
from barsmith.workspace import lasting_dir, new_run_dir, written

TRAINING = FeatureSpec()
CUTOFF = features.CUTOFF


@dataclass(frozen=True)
class Fit:
    split: DataFrame
    model: PipelineModel
    metrics: DataFrame


def feature_split(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """The exported feature table (CSV, declared schema), complete rows only,
    with the train/test split column. Exports the store as it is now."""
    table = read_training_features(spark, export_training_features(spark, data_dir))
    return features.time_split(features.complete_rows(table, TRAINING), cutoff)


def fit(spark: SparkSession, data_dir: str, kind: str = "gbt", split: DataFrame | None = None) -> Fit:
    """Fit ``kind`` on the train split of the store as it is now; boosted trees
    become the data folder's saved model."""
    split = feature_split(spark, data_dir) if split is None else split
    model = modeling.fit_model(split.where(F.col("split") == "train"), TRAINING, kind)
    if kind == "gbt":
        modeling.save_model(spark, model, TRAINING, model_path(spark, data_dir))
    return Fit(split, model, modeling.evaluate(model, split, kind))


def model_path(spark: SparkSession, data_dir: str, name: str = "gbt") -> str:
    """Where the data folder's model of that name is kept for later applications. A folder given as a URI is the same from
    everywhere; a plain path counts from the working directory."""
    folder = data_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", data_dir) else os.path.abspath(data_dir)
    return f"{lasting_dir(spark, 'models')}/{name}-{hashlib.sha1(folder.encode()).hexdigest()[:12]}"


def saved_gbt(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, FeatureSpec]:
    """The boosted-tree model last saved for this data folder, by this or an
    earlier application, with its feature settings; fitted only if there is none."""
    path = model_path(spark, data_dir)
    try:
        return modeling.load_model(spark, path)
    except (FileNotFoundError, AnalysisException) as err:
        if isinstance(err, AnalysisException) and "PATH_NOT_FOUND" not in str(err):
            raise
    fit(spark, data_dir)
    return modeling.load_model(spark, path)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the train split, evaluate on the test split, save."""
    return fit(spark, data_dir, "gbt").metrics


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the same split and evaluate it (nothing saved)."""
    return fit(spark, data_dir, "rf").metrics


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of both fitted models and the two naive baselines."""
    split = feature_split(spark, data_dir)
    test = F.col("split") == "test"
    cols = ["model", "n_test", "rmse", "mae", "r2"]
    naive = []
    for name, scored in (("train_mean", baselines.train_mean(split)),
                         ("previous_close", baselines.previous_close(split))):
        naive.append(scored.agg(*metrics.metric_columns(mask=test))
                     .select(F.lit(name).alias("model"), F.col("n").alias("n_test"), "rmse", "mae", "r2"))
    fitted_rows = [fit(spark, data_dir, kind, split).metrics.select(*cols) for kind in ("gbt", "rf")]
    out = fitted_rows[0]
    for part in (*fitted_rows[1:], *naive):
        out = out.unionByName(part)
    return out


def score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved boosted-tree model on every test row. Only the rows after the cutoff and the tail of each history
    that their windows need are read into features."""
    model, spec = saved_gbt(spark, data_dir)
    return modeling.score(model, _rows_after_cutoff(spark, data_dir, spec)).select("symbol", "date", "close", "prediction")


def _rows_after_cutoff(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> DataFrame:
    return features.complete_rows(features.training_features_after(tables(spark, data_dir).bar_store, CUTOFF, spec), spec)


def model_metrics_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the single fitted boosted-tree model, reported per symbol."""
    return metrics.regression_metrics(score_test_split(spark, data_dir), by=["symbol"])


def model_metrics_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the fitted boosted-tree model per symbol and calendar
    year of the test rows, to see whether one model over all symbols degrades
    as prices drift away from the training range."""
    scored = score_test_split(spark, data_dir).withColumn("year", F.year("date"))
    return metrics.regression_metrics(scored, by=["symbol", "year"])


def save_and_load_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the fitted model with its feature settings to a fresh location,
    load both back and score the test rows with the fitted and the loaded
    model side by side."""
    fresh = fit(spark, data_dir)
    location = path or new_run_dir(spark, "saved_model")
    modeling.save_model(spark, fresh.model, TRAINING, location)
    loaded, spec = modeling.load_model(spark, location)
    if spec != TRAINING:
        raise ValueError(f"feature settings changed in the round trip: {spec}")
    test = fresh.split.where(F.col("split") == "test")
    both = modeling.score(loaded, modeling.score(fresh.model, test, "prediction_fitted"), "prediction_loaded")
    return both.select("symbol", "date", "prediction_fitted", "prediction_loaded")


def predict_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score every complete bar after the cutoff with the saved model (windows
    over the whole history first), publish the scored table and the listing
    as JSON Lines, and return the listing as published."""
    model, spec = saved_gbt(spark, data_dir)
    scored = modeling.score(model, _rows_after_cutoff(spark, data_dir, spec)).withColumnRenamed("prediction", "predicted_close")
    root = out or new_run_dir(spark, "predict_history")
    return publish_scored(spark, scored, root)


def publish_scored(spark: SparkSession, scored: DataFrame, root: str) -> DataFrame:
    """Publish the scored table and the prediction listing as JSON Lines
    (``root``/scored and ``root``/predictions; each run replaces the current
    version) and return the listing as published. The listing is derived from
    the written scored table, so features and scoring run once."""
    written = commit_version(spark, scored, f"{root}/scored", fmt="json")
    listing = reports.list_predictions(written, prediction="predicted_close")
    return commit_version(spark, listing, f"{root}/predictions", fmt="json")


def forecast(spark: SparkSession, data_dir: str, out: str | None = None,
             seed: int = forecasting.SEED) -> DataFrame:
    """Ten-day forecast for every symbol in one pass: the seeded price path
    from each last bar, scored once per future day by the saved model (the
    predictions are not fed back into the path); published as JSON Lines
    under ``out``, replacing the current forecast there."""
    model, spec = saved_gbt(spark, data_dir)
    latest = forecasting.latest_clean_bars(tables(spark, data_dir).bar_store, spec.missing, spec.numeric)
    future = forecasting.future_features(latest, spec, seed)
    scored = modeling.score(model, future)
    result = scored.select("symbol", "step", "date", "projected_close",
                           round_prices("prediction").alias("predicted_close"))
    path = out or f"{new_run_dir(spark, 'forecast')}/forecast"
    return commit_version(spark, result, path, fmt="json")


def forecast_vs_actual(spark: SparkSession, data_dir: str, seed: int = forecasting.SEED) -> DataFrame:
    """Forecast skill where the truth has since arrived: each forecast day of
    the saved model (built from the stored history) joined to the latest
    landed close for that symbol and day. Days with no landed bar (weekends,
    the future) or no usable close are absent.

    Columns: symbol, step, date, projected_close, predicted_close,
    actual_close, error (predicted - actual), path_error (projected - actual).
    """
    model, spec = saved_gbt(spark, data_dir)
    t = tables(spark, data_dir)
    latest = forecasting.latest_clean_bars(t.bar_store, spec.missing, spec.numeric)
    scored = written(modeling.score(model, forecasting.future_features(latest, spec, seed)).select(
        "symbol", "step", "date", "projected_close", F.col("prediction").alias("predicted_close")), "forecast")
    # Only quotes of forecast days are deduplicated: at most ten days a symbol.
    landed = (t.quote_feed.withColumn("day", ingest_ops.quote_day())
              .join(scored.select("symbol", F.col("date").alias("day")), ["symbol", "day"], "left_semi").drop("day"))
    actual = (ingest_ops.latest_versions(landed, values=("Close",))
              .where(F.col("Close").isNotNull() & ~F.isnan("Close"))
              .select("symbol", "date", F.col("Close").alias("actual_close")))
    return (scored.join(actual, ["symbol", "date"], "inner")
            .select("symbol", "step", "date", "projected_close", "predicted_close", "actual_close",
                    (F.col("predicted_close") - F.col("actual_close")).alias("error"),
                    (F.col("projected_close") - F.col("actual_close")).alias("path_error")))


def fit_next_close(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel]:
    """All next-close rows of the store as it is now, and the model fitted on those whose next day is not after the cutoff, which
    is saved with its feature settings beside the same-day model."""
    rows = written(next_close.next_close_rows(tables(spark, data_dir).bar_store, TRAINING), "next_close_rows")
    model = next_close.fit_next_close(rows, TRAINING, CUTOFF)
    modeling.save_model(spark, model, TRAINING, model_path(spark, data_dir, "next-close"))
    return rows, model


def forecast_next_close(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each symbol's next close as estimated from what is known at the close of a day.

    Fits and saves the model (:func:`fit_next_close`) and returns all days it was not fitted on: those with a next day test the
    model, those without are the live forecast. The test errors, beside those of repeating the last close, are published as a
    table (``out``/errors).
    """
    rows, model = fit_next_close(spark, data_dir)
    unseen = rows.where(F.col("next_date").isNull() | (F.col("next_date") > F.lit(CUTOFF)))
    scored = written(next_close.predict_next_close(model, unseen)
                     .select("symbol", "date", "close", "next_date", "next_close", "predicted_next_close"), "next_closes")
    commit_version(spark, next_close.next_close_errors(scored), f"{out or new_run_dir(spark, 'forecast_next_close')}/errors")
    return scored


def tune_gbt(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Choose the depth of the boosted trees on 2021 to 2023, each year scored by models of the years before it.

    The chosen depth is fitted again on all train rows and saved with its feature settings; its test errors are published as a
    table (``out``/errors). Returns the errors that the choice rests on.
    """
    table = features.training_features(tables(spark, data_dir).bar_store, TRAINING)
    split = written(features.time_split(features.complete_rows(table, TRAINING), CUTOFF), "tuning_rows")
    train = modeling.spread_rows(split.where(F.col("split") == "train")).persist()
    try:
        results = tuning.tune_depth(train, TRAINING)
        chosen = next((row[0] for row in results if row[-1]), None)
        model = None if chosen is None else modeling.fit_model(train, TRAINING, max_depth=chosen, held=True)
    finally:
        train.unpersist()
    if model is not None:
        modeling.save_model(spark, model, TRAINING, model_path(spark, data_dir, "tuned-gbt"))
        commit_version(spark, modeling.evaluate(model, split, "gbt"), f"{out or new_run_dir(spark, 'tune_gbt')}/errors")
    return spark.createDataFrame(results, tuning.RESULT_SCHEMA)


def train_symbol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a next-close model for every symbol with a year of training days; returns how each does on later days beside
    repeating the last close."""
    rows = next_close.next_close_rows(tables(spark, data_dir).bar_store, TRAINING)
    saved = commit_version(spark, symbol_models.fit_symbol_models(rows, TRAINING, CUTOFF), model_path(spark, data_dir, "symbol-next-close"))
    return saved.select("symbol", "n_train", "n_test", "rmse", "rmse_last_close")


def load_symbol_model(spark: SparkSession, data_dir: str, symbol: str) -> tuple[BoostedTrees, FeatureSpec]:
    """The next-close model last saved for one symbol, with its feature settings."""
    return symbol_models.symbol_model(read_current(spark, model_path(spark, data_dir, "symbol-next-close")), symbol)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's bars have moved away from the model's training data, to know when to retrain."""
    return drift.feature_drift(tables(spark, data_dir).bar_store, TRAINING)
