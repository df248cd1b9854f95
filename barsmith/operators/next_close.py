"""Models of each symbol's next trading day, from what is known at the close."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators import modeling
from barsmith.operators.features import CUTOFF, complete_rows, symbol_window, training_features
from barsmith.operators.metrics import metric_columns
from barsmith.spec import FeatureSpec


def next_close_rows(raw: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Complete feature rows of the days with a close, with the symbol's following such day as ``next_date`` and ``next_close``
    (NULL on its last)."""
    w = symbol_window()
    days = training_features(raw, spec).where(F.col("close") > 0)
    return complete_rows(days.withColumns({"next_date": F.lead("date").over(w), "next_close": F.lead("close").over(w)}), spec)


def fit_next_close(rows: DataFrame, spec: FeatureSpec = FeatureSpec(), cutoff: date = CUTOFF) -> PipelineModel:
    """Boosted trees fitted on the rows whose next day is not after ``cutoff``, so nothing later leaks into the model.

    They learn the logarithm of next close over close, which means the same for cheap and dear symbols.
    """
    known = rows.where(F.col("next_date") <= F.lit(cutoff)).withColumn("change", F.log(F.col("next_close") / F.col("close")))
    return modeling.fit_model(known, spec, features=["close", *spec.feature_columns], label="change")


def predict_next_close(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's estimate of the next close, a price, as ``predicted_next_close``."""
    scored = modeling.score(model, rows, "_change")
    return scored.withColumn("predicted_next_close", F.col("close") * F.exp("_change")).drop("_change")


def next_close_errors(scored: DataFrame) -> DataFrame:
    """One row for the model and one for repeating the last close: ``model``, ``n``, ``rmse``, ``mae`` and ``r2`` on the rows with a next close."""
    tested = scored.where(F.col("next_close").isNotNull())
    model, repeat = (tested.agg(*metric_columns("next_close", c)).select(F.lit(name).alias("model"), "*")
                     for name, c in (("gbt", "predicted_next_close"), ("last_close", "close")))
    return model.unionByName(repeat)
