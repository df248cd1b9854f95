"""Jobs over the stored bar history: typed scans, cleaning, validation,
compaction and the feature tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.operators import cleaning, features, forecasting
from barsmith.operators.modeling import features_by_position as choose_by_position
from barsmith.plans.common import tables
from barsmith.sources import features_schema, read_csv, write_csv
from barsmith.sources.versioned import commit_version
from barsmith.spec import FeatureSpec
from barsmith.workspace import new_run_dir

TRAINING = FeatureSpec()


def load_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document, typed, with lower-case names and parsed dates."""
    return cleaning.load_bar_store(tables(spark, data_dir).bar_store)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled, deduplicated daily bars: the input of features, models and forecasts."""
    return cleaning.clean_bars(tables(spark, data_dir).bar_store)


def quarantine_bad_bars(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the documents cleaning drops or alters, with reasons, as a side
    table under ``out`` (a new current version; the store itself is
    untouched) and return it."""
    flagged = cleaning.quarantine_bad_bars(tables(spark, data_dir).bar_store)
    return commit_version(spark, flagged, out or new_run_dir(spark, "quarantine_bad_bars"))


def compact_bar_store(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Rewrite the store as one typed row per (symbol, date) into a new version
    of the compacted table; the version becomes current only after it is
    completely written.

    The version is partitioned by year (date-bounded reads prune folders) and
    range-partitioned on (year, symbol) with rows sorted by symbol and date,
    so each task writes one ordered run per year however the symbols are
    skewed.
    """
    compacted = cleaning.compact_bar_store(tables(spark, data_dir).bar_store)
    laid_out = (compacted.withColumn("year", F.year("date"))
                .repartitionByRange("year", "symbol")
                .sortWithinPartitions("year", "symbol", "date"))
    root = table_root or new_run_dir(spark, "compact_bar_store")
    written = commit_version(spark, laid_out, root, partition_by=("year",))
    return written.select(*compacted.columns)


def training_feature_table(spark: SparkSession, data_dir: str, spec: FeatureSpec = TRAINING) -> DataFrame:
    """The training feature table computed from the store (no export): clean bars,
    calendar fields, 5/10/20-row averages and six lagged closes per symbol."""
    return features.training_features(tables(spark, data_dir).bar_store, spec)


def export_training_features(spark: SparkSession, data_dir: str, out: str | None = None,
                             spec: FeatureSpec = TRAINING) -> str:
    """Write the training feature table as CSV with a header row; returns the path."""
    path = out or new_run_dir(spark, "training_features_csv")
    write_csv(training_feature_table(spark, data_dir, spec), path)
    return path


def read_training_features(spark: SparkSession, path: str, spec: FeatureSpec = TRAINING) -> DataFrame:
    """The exported feature table read back with its declared schema."""
    return read_csv(spark, path, features_schema(spec))


def training_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Training features, exported as CSV and read back with a declared schema,
    as the model jobs consume them."""
    return read_training_features(spark, export_training_features(spark, data_dir, out))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving features over each symbol's whole history: nothing filled (NaN counts as
    missing), averages of the present closes, price changes over 1 to 14 rows."""
    return features.serving_features(tables(spark, data_dir).bar_store)


def serving_features_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served features as computed when dates are filtered to after the cutoff before
    windowing: 32-bit values, change lags, incomplete warm-up rows dropped."""
    return features.serving_features_restart(tables(spark, data_dir).bar_store)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5-, 10- and 20-row mean close per symbol and day over the clean history."""
    return features.moving_averages(tables(spark, data_dir).bar_store)


def lag_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close 1, 2, 3, 5, 7 and 14 trading rows earlier per symbol and day."""
    return features.lag_levels(tables(spark, data_dir).bar_store)


def lag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in close over 1, 2, 3, 5, 7 and 14 trading rows per symbol and day."""
    return features.lag_changes(tables(spark, data_dir).bar_store)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows: the 15 feature values of each complete training row in model
    order, with close as label."""
    return features.assemble_features(training_feature_table(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str, cutoff: date = features.CUTOFF) -> DataFrame:
    """Train/test membership of every model input row, split at the cutoff (a bar on the
    cutoff is train)."""
    return features.split_rows(training_feature_table(spark, data_dir), TRAINING, cutoff)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent clean bar of every symbol, which seeds the forecast."""
    return forecasting.latest_clean_bars(tables(spark, data_dir).bar_store)


def positional_layout(spec: FeatureSpec = TRAINING) -> T.StructType:
    """Exported layout for choosing features by position: keys first, the
    model inputs in order, the label last."""
    by_name = {f.name: f for f in features_schema(spec).fields}
    return T.StructType([by_name[c] for c in ("symbol", "date", *spec.feature_columns, "close")])


def export_positional_features(spark: SparkSession, data_dir: str, out: str | None = None,
                               spec: FeatureSpec = TRAINING) -> str:
    """Write the training features as CSV in :func:`positional_layout`."""
    path = out or new_run_dir(spark, "positional_features_csv")
    table = training_feature_table(spark, data_dir, spec)
    write_csv(table.select("symbol", "date", *spec.feature_columns, "close"), path)
    return path


def features_by_position(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Model input chosen by column position on an exported feature file: all
    but the first two columns (symbol, date) and the last (the label). The
    choice is validated, so a layout that would slip the label or a text
    column into the features is rejected. Returns the complete rows as
    (symbol, date, features, label)."""
    exported = read_csv(spark, export_positional_features(spark, data_dir, out), positional_layout())
    chosen = choose_by_position(exported.schema)
    ok = F.lit(True)
    for c in chosen:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    last = exported.columns[-1]
    return exported.where(ok).select(
        "symbol", "date", F.array(*[F.col(c).cast("double") for c in chosen]).alias("features"),
        F.col(last).cast("double").alias("label"))
