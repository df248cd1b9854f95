"""Next-close forecasts, depth tuning and where saved models are found."""

import os
from datetime import date

import pytest

from barsmith.operators import forecasting, next_close
from barsmith.plans import bars, models
from barsmith.plans.common import tables
from barsmith.sources.versioned import read_current
from tests.helpers import store_df, store_rows


def test_forecast_covers_every_unseen_day(spark, sf001, tmp_path):
    got = models.forecast_next_close(spark, sf001, str(tmp_path))
    days = {}
    for r in bars.clean_bars(spark, sf001).where("close > 0").orderBy("date").collect():
        days.setdefault(r.symbol, []).append((r.date, r.close))
    expected = {}
    for r in bars.assemble_features(spark, sf001).where("label > 0").collect():
        later = [x for x in days[r.symbol] if x[0] > r.date][:1]
        if not later or later[0][0] > date(2023, 12, 31):
            expected[r.symbol, r.date] = (r.label, *(later[0] if later else (None, None)))
    assert {(r.symbol, r.date): (r.close, r.next_date, r.next_close) for r in got.collect()} == expected
    assert got.where("predicted_next_close > 0 AND predicted_next_close < double('inf')").count() == len(expected)
    errors = {r.model: r.rmse for r in read_current(spark, f"{tmp_path}/errors").collect()}
    assert errors["gbt"] <= 1.25 * errors["last_close"]


@pytest.mark.parametrize("iso, saturday, sunday", [(True, 6, 7), (False, 7, 1)])
def test_weekday_numbers_of_future_days(spark, iso, saturday, sunday):
    latest = forecasting.latest_clean_bars(store_df(spark, store_rows("AAA", [1.0], dates=[date(2024, 3, 1)])))
    days = {r.date: r.day_of_week for r in forecasting.future_features(latest, iso_weekday=iso).collect()}
    assert (days[date(2024, 3, 2)], days[date(2024, 3, 3)]) == (saturday, sunday)
