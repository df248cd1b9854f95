"""Golden values of the served features, price formats and forecast dates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from barsmith.functions import format_prices, round_prices
from barsmith.operators import features, forecasting
from tests.helpers import store_df

# Sixteen January 2024 closes of one symbol; the last two days are the first
# two served rows. Dates follow the trading calendar (16 January is after a
# holiday).
DAYS = ["02", "03", "04", "05", "08", "09", "10", "11", "12", "16", "17", "18", "19", "22", "23", "24"]
CLOSES = [128.27, 122.35, 122.90, 122.21, 122.34, 121.00, 121.53, 119.92, 119.34, 118.25, 116.98,
          117.09, 119.08, 120.97, 118.98, 120.63]

EXPECTED = {
    "2024-01-23": dict(day_of_week=3, month=1, a5=118.620001, a10=119.314000, a20=120.747333,
                       l1=-1.989998, l2=-0.099998, l3=1.890007, l5=0.730003, l7=-0.939995, l14=-9.290001),
    "2024-01-24": dict(day_of_week=4, month=1, a5=119.350000, a10=119.277000, a20=120.740000,
                       l1=1.649994, l2=-0.340004, l3=1.549995, l5=3.649994, l7=1.290001, l14=-1.720001),
}


def golden_store(spark):
    rows = [((f"{i:024x}",), "BX", f"2024-01-{d}", c, c + 1.0, c - 1.0, c, 1000 + i)
            for i, (d, c) in enumerate(zip(DAYS, CLOSES))]
    return store_df(spark, rows)


def test_served_features_golden(spark):
    got = {r["date"].isoformat(): r for r in
           features.serving_features_restart(golden_store(spark)).collect()}
    assert set(got) == set(EXPECTED)
    for day, exp in EXPECTED.items():
        r = got[day]
        assert r["day_of_week"] == exp["day_of_week"] and r["month"] == exp["month"]
        for n, key in ((5, "a5"), (10, "a10"), (20, "a20")):
            assert r[f"{n}_day_moving_avg"] == pytest.approx(exp[key], abs=1e-6)
        for k in (1, 2, 3, 5, 7, 14):
            assert r[f"lag_{k}"] == pytest.approx(exp[f"l{k}"], abs=1e-6)


def test_served_closes_format(spark):
    got = (features.serving_features_restart(golden_store(spark))
           .select(format_prices(F.col("close").cast("double")).alias("f")).orderBy("date").collect())
    assert [r["f"] for r in got] == ["118.980", "120.630"]


def test_price_formats(spark):
    df = spark.createDataFrame([(1234.5,), (0.0625,), (118.98,), (-1.99,), (100.0015,)], "x double")
    rows = df.select(format_prices("x").alias("f"), round_prices("x").alias("r")).collect()
    assert [r["f"] for r in rows] == ["1,234.500", "0.062", "118.980", "-1.990", "100.001"]
    assert [r["r"] for r in rows] == [1234.5, 0.062, 118.98, -1.99, 100.001]


def test_future_dates_include_weekends(spark):
    latest = spark.createDataFrame([("BX", date(2024, 4, 12), 1.0, 1.0, 1.0, 1.0, 1)],
                                   "symbol string, date date, open double, high double, low double, "
                                   "close double, volume bigint")
    got = [r["date"] for r in forecasting.future_dates(latest).orderBy("step").collect()]
    assert got[0] == date(2024, 4, 13) and got[-1] == date(2024, 4, 22) and len(got) == 10
    assert sum(d.weekday() >= 5 for d in got) == 4


def test_projection_matches_recurrence(spark):
    import hashlib
    latest = spark.createDataFrame([("KQX", date(2024, 10, 31), 1.0, 1.0, 1.0, 50.0, 7)],
                                   "symbol string, date date, open double, high double, low double, "
                                   "close double, volume bigint")
    got = [r["projected_close"] for r in forecasting.project_closes(latest).orderBy("step").collect()]
    p, expected = 50.0, []
    for i in range(1, 11):
        h = int(hashlib.md5(f"42|KQX|2024-10-31|{i}".encode()).hexdigest()[:8], 16)
        p = p * (1.0 + (2.0 * h / 4294967296.0 - 1.0) * 0.02)
        expected.append(p)
    assert got == expected


def test_price_rounding_matches_exact_binary_rounding(spark):
    import random
    rnd = random.Random(9)
    values = [rnd.uniform(-5000, 5000) for _ in range(300)]
    values += [k / 16 + 0.0005 * s for k in range(-64, 64) for s in (0, 1)]  # exact binary ties
    values += [100.0015, 2.0005, 1234.5, 0.0625, -0.0625, 1e9 + 0.0625]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", format_prices("x").alias("f"), round_prices("x").alias("r")).collect()
    for row in rows:
        expected = f"{row['x']:,.3f}"
        assert row["f"] == expected, row
        assert row["r"] == float(expected.replace(",", "")), row
