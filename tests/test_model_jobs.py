"""Model jobs on the project tables, checked by their invariants."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from barsmith.plans import bars, models


@pytest.fixture(scope="module")
def gbt(spark, sf001):
    return models.train_gbt(spark, sf001).first()


def test_gbt_beats_train_mean(spark, sf001, gbt):
    rows = {r["model"]: r for r in models.compare_models(spark, sf001).collect()}
    assert set(rows) == {"gbt", "rf", "train_mean", "previous_close"}
    assert len({r["n_test"] for r in rows.values()}) == 1
    assert rows["gbt"]["rmse"] < rows["train_mean"]["rmse"]
    assert rows["rf"]["rmse"] < rows["train_mean"]["rmse"]
    assert rows["gbt"]["rmse"] == pytest.approx(gbt["rmse"], rel=1e-12)


def test_saved_model_round_trip(spark, sf001, gbt):
    both = models.save_and_load_model(spark, sf001)
    assert both.count() == gbt["n_test"]
    assert both.where(~F.col("prediction_fitted").eqNullSafe(F.col("prediction_loaded"))).count() == 0


def test_features_by_position_equals_assembly(spark, sf001):
    a = {(r["symbol"], r["date"]): (tuple(r["features"]), r["label"])
         for r in bars.features_by_position(spark, sf001).collect()}
    b = {(r["symbol"], r["date"]): (tuple(r["features"]), r["label"])
         for r in bars.assemble_features(spark, sf001).collect()}
    assert a.keys() == b.keys()
    assert all(all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a[k][0], b[k][0])) for k in a)


def test_forecast_vs_actual(spark, sf001):
    from barsmith.plans import ingest
    got = models.forecast_vs_actual(spark, sf001)
    fc = models.forecast(spark, sf001).select("symbol", "step", "date")
    assert got.join(fc, ["symbol", "step", "date"], "left_anti").count() == 0
    actual = ingest.dedupe_quotes(spark, sf001).select("symbol", "date", F.col("Close").alias("c"))
    checked = got.join(actual, ["symbol", "date"])
    assert checked.count() == got.count()
    assert checked.where(F.col("c") != F.col("actual_close")).count() == 0
    assert got.where(F.abs(F.col("error") - (F.col("predicted_close") - F.col("actual_close"))) > 1e-12).count() == 0


def test_daily_refresh_forecasts_from_the_updated_store(spark, sf001, scratch):
    from barsmith.plans import ingest, refresh
    fc = refresh.daily_refresh(spark, sf001, out=f"{scratch}/refresh")
    appended = ingest.update_bars(spark, sf001)  # the same increment, against a fresh store layer
    stored_last = {r["symbol"]: r["date"] for r in bars.latest_bars(spark, sf001).collect()}
    new_last = dict(stored_last)
    for r in appended.groupBy("symbol").agg(F.max("date").alias("d")).collect():
        candidates = [stored_last.get(r["symbol"]), date.fromisoformat(r["d"])]
        new_last[r["symbol"]] = max(d for d in candidates if d is not None)
    first = {r["symbol"]: r["date"] for r in fc.where("step = 1").collect()}
    assert set(first) == set(new_last)
    for symbol, day in first.items():
        assert (day - new_last[symbol]).days == 1
    assert fc.groupBy("symbol").count().where("count <> 10").count() == 0
    from barsmith.sources.versioned import read_current
    assert read_current(spark, f"{scratch}/refresh/predictions").count() > 0


def test_metrics_by_year_agree_with_scored_rows(spark, sf001, gbt):
    by_year = models.model_metrics_by_year(spark, sf001)
    assert by_year.agg(F.sum("n")).first()[0] == gbt["n_test"]
    scored = models.score_test_split(spark, sf001).collect()
    groups = {}
    for r in scored:
        groups.setdefault((r["symbol"], r["date"].year), []).append((r["close"], r["prediction"]))
    for row in by_year.collect():
        pairs = groups[(row["symbol"], row["year"])]
        errors = [p - c for c, p in pairs]
        assert row["n"] == len(pairs)
        assert row["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)), rel=1e-9)
        assert row["mae"] == pytest.approx(sum(abs(e) for e in errors) / len(errors), rel=1e-9)
