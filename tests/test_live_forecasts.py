"""Forecasts of bars as the stream appends them, on made-up prices."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barsmith.operators import features, next_close
from barsmith.sources.schemas import WATCHLIST_SCHEMA
from barsmith.spec import TRAINING
from barsmith.streaming import LiveForecasts, StreamIngest, stream_forecasts
from tests.helpers import quote_df, store_df, store_rows

DAYS = [date(2023, 1, 2) + timedelta(i) for i in range(60)]
PRICE = lambda i: 10.0 + i * 7 % 11


def _quotes(symbol, fetch, first, last):
    landed = datetime(2023, 6, 1) + timedelta(hours=fetch)
    # One quote in thirteen has no close.
    return [(fetch, symbol, datetime.combine(DAYS[i], datetime.min.time()), PRICE(i), PRICE(i) + 1, PRICE(i) - 1, None if i % 13 == 0 else PRICE(i), None, 100, landed, f"{symbol}_{fetch}.csv")
            for i in range(first, last)]


def test_forecasts_equal_a_full_recomputation_for_any_micro_batches(spark, tmp_path):
    stored = store_df(spark, store_rows("AAA", [PRICE(i) for i in range(30)], dates=DAYS[:30]) + store_rows("CCC", [5.0] * 30, dates=DAYS[:30]))
    watch = spark.createDataFrame([(s, None, "USD", datetime(2020, 1, 1), True, None) for s in ("AAA", "BBB")], WATCHLIST_SCHEMA)
    model = next_close.fit_next_close(next_close.next_close_rows(stored))
    files = [_quotes("AAA", 1, 28, 33), _quotes("BBB", 2, 0, 20), _quotes("AAA", 3, 33, 34), _quotes("CCC", 4, 30, 40), _quotes("BBB", 5, 20, 22), _quotes("AAA", 6, 30, 50)]
    results = []
    for name, groups, per_trigger in (("once", [files], None), ("restarted", [files[:2], [], files[2:3], files[3:]], 1)):
        root, landing = tmp_path / name, str(tmp_path / name / "landing")
        target, live = StreamIngest(f"{root}/appends", f"{root}/state", f"{root}/checkpoint"), LiveForecasts(f"{root}/live")
        quote_df(spark, []).write.parquet(landing)
        for group in groups:
            for quotes in group:
                quote_df(spark, quotes).coalesce(1).write.mode("append").parquet(landing)
            stream_forecasts(spark, landing, watch, stored, target, live, model, max_files_per_trigger=per_trigger)
        results.append({(r.symbol, r.date): (r.close, r.predicted_next_close) for r in live.published(spark).collect()})
        assert live.published(spark).count() == len(results[-1])
    appended = spark.read.option("recursiveFileLookup", True).schema(stored.schema).parquet(target.appends)
    whole = features.complete_rows(features.training_features(stored.unionByName(appended)), TRAINING).join(
        appended.select("symbol", F.to_date("date").alias("date")), ["symbol", "date"], "left_semi").where("close > 0")
    expected = {(r.symbol, r.date): (r.close, r.predicted_next_close) for r in next_close.predict_next_close(model, whole).collect()}
    assert {s for s, _ in expected} == {"AAA", "BBB"} and len(expected) > 20
    for got in results:
        assert set(got) == set(expected) and all(got[k] == pytest.approx(expected[k]) for k in got)
