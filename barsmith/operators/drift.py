"""How far later feature values have moved away from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.features import CUTOFF, complete_rows, time_split, training_features
from barsmith.spec import FeatureSpec
from barsmith.workspace import written

#: Calendar fields come round every year, so they say nothing about drift.
CALENDAR = ("day_of_week", "month")


def feature_drift(raw: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """For each feature and month after the cutoff, over all symbols: ``n`` rows, their ``distance`` from the train rows (largest
    difference of the two cumulative distributions) and the share ``outside`` the range of the train values.

    Values are rounded to six decimals. Without train rows the result is empty.
    """
    split = time_split(complete_rows(training_features(raw, spec), spec), CUTOFF)
    names = [c for c in spec.feature_columns if c not in CALENDAR]
    # Adding 0.0 turns -0.0, which sorts apart, into 0.0.
    long = split.select(F.when(F.col("split") == "test", F.trunc("date", "month")).alias("month_start"),
                        *((F.round(F.col(c).cast("double"), 6) + 0.0).alias(c) for c in names))
    counts = (long.unpivot(["month_start"], names, "feature", "value")
              .groupBy("feature", "value", "month_start").agg(F.count("*").alias("n")))
    return distribution_distance(counts)


def distribution_distance(counts: DataFrame) -> DataFrame:
    """Compare each month's distribution with the one of the rows without a month.

    ``counts`` holds ``feature``, ``value``, ``month_start`` and ``n``. Running counts are summed within ranges of values and then
    over the ranges, so that no task sorts all values of a feature.
    """
    # Written, so that the ranges, which Spark samples, are the same for all that follows.
    ranged = written(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()), "drift_counts")
    train = F.when(F.col("month_start").isNull(), F.col("n")).otherwise(0)
    before = lambda *keys: Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = lambda *keys: Window.partitionBy(*keys)
    in_train = (ranged.groupBy("feature", "range").agg(F.sum(train).alias("own"))
                .select("feature", "range", F.coalesce(F.sum("own").over(before("feature")), F.lit(0)).alias("train_before"),
                        F.sum("own").over(whole("feature")).alias("n_train")).where("n_train > 0"))
    in_month = (ranged.where("month_start IS NOT NULL").groupBy("feature", "month_start", "range").agg(F.sum("n").alias("own"))
                .select("feature", "month_start", "range", F.coalesce(F.sum("own").over(before("feature", "month_start")), F.lit(0)).alias("month_before"),
                        F.sum("own").over(whole("feature", "month_start")).alias("n_month")))
    # The default frame of an ordered window takes in all rows with the same value.
    up_to = ranged.select("feature", "month_start", "range", "n",
                          F.sum(train).over(whole("feature", "range").orderBy("value")).alias("train_here"),
                          F.sum(train).over(whole("feature", "range", "value")).alias("train_equal"),
                          F.sum("n").over(whole("feature", "range", "month_start").orderBy("value")).alias("month_here"))
    # Between two values of a month its own share stands still, so the difference is largest at a value or just before one.
    train_at, month_at = F.col("train_before") + F.col("train_here"), F.col("month_before") + F.col("month_here")
    at = F.abs(train_at / F.col("n_train") - month_at / F.col("n_month"))
    just_before = F.abs((train_at - F.col("train_equal")) / F.col("n_train") - (month_at - F.col("n")) / F.col("n_month"))
    outside = (train_at == 0) | (train_at - F.col("train_equal") == F.col("n_train"))
    return (up_to.where("month_start IS NOT NULL").join(in_train, ["feature", "range"]).join(in_month, ["feature", "month_start", "range"])
            .groupBy("feature", "month_start")
            .agg(F.sum("n").alias("n"), F.max(F.greatest(at, just_before)).alias("distance"),
                 (F.sum(F.when(outside, F.col("n")).otherwise(0)) / F.sum("n")).alias("outside")))
