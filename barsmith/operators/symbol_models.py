"""One next-close model per symbol, fitted where the symbol's rows are."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.boosted_trees import BoostedTrees, fit_boosted_trees
from barsmith.operators.features import CUTOFF
from barsmith.spec import FeatureSpec

#: About a trading year.
MIN_TRAIN_ROWS = 250
MODEL_SCHEMA = ("symbol string, n_train long, n_test long, rmse double, rmse_last_close double, "
                "spec string, feature array<int>, threshold array<double>, leaf array<double>")


def fit_symbol_models(rows: DataFrame, spec: FeatureSpec = FeatureSpec(), cutoff: date = CUTOFF, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Boosted trees for each symbol of ``rows`` (see ``next_close_rows``) with ``min_rows`` rows whose next day is not after ``cutoff``.

    A symbol has at most one row per trading day, so its rows fit one task, and its model depends on no other symbol. Returns a
    row (``MODEL_SCHEMA``) per model: its trees and settings, and its error on the later rows beside that of repeating the close.
    """
    inputs = ["close", *spec.feature_columns]
    settings = spec.to_json()

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        x, following = _matrix(table, inputs), table.column("next_close").to_numpy()
        train = table.column("train").to_numpy()
        if train.sum() < min_rows:
            return _SCHEMA.empty_table()
        close = x[:, 0]
        model = fit_boosted_trees(x[train], np.log(following[train] / close[train]))
        test = ~train
        error = lambda guess: float(np.sqrt(np.mean((guess - following[test]) ** 2))) if test.any() else None
        return pa.Table.from_pylist([{
            "symbol": table.column("symbol")[0].as_py(), "n_train": int(train.sum()), "n_test": int(test.sum()),
            "rmse": error(close[test] * np.exp(model.predict(x[test]))), "rmse_last_close": error(close[test]), "spec": settings,
            "feature": model.feature.ravel(), "threshold": model.threshold.ravel(), "leaf": model.leaf.ravel()}], schema=_SCHEMA)

    known = rows.where(F.col("next_date").isNotNull())
    return (known.select("symbol", "date", "next_close", (F.col("next_date") <= F.lit(cutoff)).alias("train"),
                         *(F.col(c).cast("double").alias(c) for c in inputs))
            .groupBy("symbol").applyInArrow(fit, MODEL_SCHEMA))


_SCHEMA = pa.schema([("symbol", pa.string()), ("n_train", pa.int64()), ("n_test", pa.int64()), ("rmse", pa.float64()),
                     ("rmse_last_close", pa.float64()), ("spec", pa.string()), ("feature", pa.list_(pa.int32())),
                     ("threshold", pa.list_(pa.float64())), ("leaf", pa.list_(pa.float64()))])


def symbol_model(models: DataFrame, symbol: str) -> tuple[BoostedTrees, FeatureSpec]:
    """One symbol's model and feature settings from the table of all models."""
    row = models.where(F.col("symbol") == symbol).select("spec", "feature", "threshold", "leaf").first()
    if row is None:
        raise LookupError(f"no model of symbol {symbol!r}")
    inner = len(row.feature) // (len(row.leaf) - len(row.feature))  # a tree has one leaf more than inner nodes
    arrays = np.array(row.feature), np.array(row.threshold), np.array(row.leaf)
    return BoostedTrees(*(a.reshape(-1, w) for a, w in zip(arrays, (inner, inner, inner + 1)))), FeatureSpec.from_json(row.spec)


def predict_next_close(model: BoostedTrees, spec: FeatureSpec, rows: DataFrame) -> DataFrame:
    """``symbol``, ``date``, ``close`` and ``predicted_next_close`` of a symbol's complete feature rows."""
    inputs = ["close", *spec.feature_columns]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, inputs)
            yield pa.RecordBatch.from_pydict({"symbol": batch.column("symbol"), "date": batch.column("date"), "close": x[:, 0],
                                              "predicted_next_close": x[:, 0] * np.exp(model.predict(x))})

    return (rows.select("symbol", "date", *(F.col(c).cast("double").alias(c) for c in inputs))
            .mapInArrow(predict, "symbol string, date date, close double, predicted_next_close double"))


def _matrix(table: pa.Table | pa.RecordBatch, columns: list[str]) -> np.ndarray:
    return np.column_stack([table.column(c).to_numpy() for c in columns])
