"""Upkeep of the stored history and price bands."""

from datetime import date

import numpy as np

from barsmith.operators import forecasting
from barsmith.operators.features import training_features
from barsmith.operators.history import repaired_bars, repaired_features
from barsmith.plans import bars, history
from barsmith.sources import read_bars
from barsmith.sources.versioned import commit_version, current_path, read_current
from tests.helpers import quote_df, store_df, store_rows


def test_repaired_store_reads_as_a_bar_store_and_needs_no_second_repair(spark, sf001, tmp_path):
    first = history.repair_bar_store(spark, sf001, f"{tmp_path}/out")
    store = read_bars(spark, current_path(spark, f"{tmp_path}/out/bar_store"))
    assert store.count() == store.select("_id.oid").distinct().count() == first.count()
    repairs = spark.read.parquet(current_path(spark, f"{tmp_path}/out/repairs"))
    assert repairs.agg({"added": "sum", "replaced": "sum"}).first()[0] > 0

    data = tmp_path / "data"
    store.write.parquet(f"{data}/bar_store.parquet")
    (data / "quote_feed.parquet").symlink_to(f"{sf001}/quote_feed.parquet")
    history.repair_bar_store(spark, str(data), f"{tmp_path}/again")
    again = spark.read.parquet(current_path(spark, f"{tmp_path}/again/repairs"))
    assert again.where("added > 0 or replaced > 0").count() == 0


def test_a_stored_missing_day_removes_only_its_gap(spark, sf001, tmp_path):
    before = {(r.symbol, r.date) for r in history.bar_gaps(spark, sf001).collect()}
    symbol, day = sorted(before)[0]
    for name in ("watchlist", "trading_calendar", "quote_feed"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    store = read_bars(spark, f"{sf001}/bar_store.parquet")
    store.unionByName(store_df(spark, store_rows(symbol, [1.0], dates=[day]))).write.parquet(f"{tmp_path}/bar_store.parquet")
    after = {(r.symbol, r.date) for r in history.bar_gaps(spark, str(tmp_path)).collect()}
    assert before - after == {(symbol, day)} and not after - before


def test_bands_follow_the_exact_distribution(spark):
    """Made-up closes with two changes, x2 and x0.5: after n steps the price is a binomial power of two."""
    rows = store_rows("AAA", [8.0, 16.0, 8.0]) + store_rows("ONE", [5.0]) + store_rows("ODD", [float("nan"), None, 0.0, 3.0, float("inf"), 3.0])
    got = forecasting.forecast_bands(store_df(spark, rows)).collect()
    assert {r.symbol for r in got} == {"AAA", "ODD"}
    assert {(r.low, r.median, r.high) for r in got if r.symbol == "ODD"} == {(3.0, 3.0, 3.0)}
    rng = np.random.default_rng(0)
    for r in (r for r in got if r.symbol == "AAA"):
        ends = 8.0 * 2.0 ** (2 * rng.binomial(r.step, 0.5, 200_000) - r.step)
        for q, v in ((0.05, r.low), (0.5, r.median), (0.95, r.high)):
            assert (ends < v).mean() <= q + 0.03 and (ends <= v).mean() >= q - 0.03
        assert r.last_date == date(2024, 1, 4) and r.last_close == 8.0
    alone = forecasting.forecast_bands(store_df(spark, store_rows("AAA", [8.0, 16.0, 8.0]))).collect()
    assert sorted(map(tuple, alone)) == sorted(tuple(r) for r in got if r.symbol == "AAA")


def test_renewed_rows_complete_the_repaired_feature_table(spark, sf001, tmp_path):
    """Up to 32-bit rounding of prices, and only affected rows are renewed."""
    commit_version(spark, bars.training_feature_table(spark, sf001), f"{tmp_path}/features")
    renewed = history.repaired_features(spark, sf001, f"{tmp_path}/features")
    history.repair_bar_store(spark, sf001, f"{tmp_path}/out")
    store = read_bars(spark, current_path(spark, f"{tmp_path}/out/bar_store"))
    whole, merged = (df.toPandas().set_index(["symbol", "date"]).sort_index()
                     for df in (training_features(store), read_current(spark, f"{tmp_path}/features")))
    assert whole.index.equals(merged.index) and 0 < renewed.count() < len(whole)
    assert np.allclose(whole.astype(float), merged[whole.columns].astype(float), rtol=1e-6, equal_nan=True)
    old = bars.training_feature_table(spark, sf001).toPandas().set_index(["symbol", "date"])
    for key, row in renewed.toPandas().set_index(["symbol", "date"]).sample(200, random_state=0).iterrows():
        assert key not in old.index or not np.allclose(row.astype(float), old.loc[key].astype(float), rtol=1e-9, atol=1e-12, equal_nan=True)


def test_a_store_without_faults_renews_nothing(spark):
    raw = store_df(spark, store_rows("AAA", [1.0, 2.0, 3.0]))
    assert repaired_features(raw, repaired_bars(raw, quote_df(spark, []))).count() == 0
