"""Hand-written edge cases of cleaning, features, metrics, ingest and lookups."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from barsmith.operators import cleaning, features, forecasting, ingest
from barsmith.sources.schemas import WATCHLIST_SCHEMA
from tests.helpers import quote_df, store_df, store_rows


def rows_by_key(df, key=("symbol", "date")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_interleaved_symbols_equal_single_symbol(spark):
    a = store_rows("AAA", [10.0 + i for i in range(30)])
    b = store_rows("BBB", [50.0 - i for i in range(30)], oid_prefix="b")
    mixed = a + b
    random.Random(7).shuffle(mixed)
    both = rows_by_key(features.training_features(store_df(spark, mixed)))
    alone = rows_by_key(features.training_features(store_df(spark, a)))
    assert {k: v for k, v in both.items() if k[0] == "AAA"} == alone


@pytest.mark.parametrize("n,kept", [(1, 0), (14, 0), (15, 1)])
def test_warm_up_rows_drop_in_assembly(spark, n, kept):
    raw = store_df(spark, store_rows("AAA", [float(i + 1) for i in range(n)]))
    assert features.assemble_features(features.training_features(raw)).count() == kept


def test_lag_counts_rows_not_days(spark):
    raw = store_df(spark, store_rows("AAA", [1.0, 2.0], dates=["2024-01-05", "2024-01-09"]))
    row = features.training_features(raw).where(F.col("date") == date(2024, 1, 9)).first()
    assert row["lag_1"] == 1.0


def test_missing_prices_zero_or_drop(spark):
    rows = store_rows("AAA", [1.0, 2.0, 3.0])
    rows[0] = (rows[0][0], "AAA", rows[0][2], None, 1.0, 1.0, 1.0, 5)
    rows[1] = (rows[1][0], "AAA", rows[1][2], float("nan"), 1.0, 1.0, 1.0, 5)
    raw = store_df(spark, rows)
    zero = cleaning.clean_bars(raw, missing="zero").orderBy("date").collect()
    assert [r["open"] for r in zero] == [0.0, 0.0, 3.0]
    assert cleaning.clean_bars(raw, missing="drop").count() == 1


def test_junk_price_text_becomes_null(spark):
    df = spark.createDataFrame([("x", "12.5", "7")], "open string, high string, volume string") \
        .withColumns({"low": F.lit("1"), "close": F.lit(None).cast("string")})
    row = cleaning.cast_ohlcv(df).first()
    assert row["open"] is None and row["high"] == 12.5 and row["volume"] == 7


def test_junk_dates_removed_without_error(spark):
    rows = store_rows("AAA", [1.0, 2.0, 3.0, 4.0],
                      dates=["x", "2024-02-30", " 2024-02-05", "2024-02-06"])
    got = cleaning.clean_bars(store_df(spark, rows)).collect()
    assert [r["date"] for r in got] == [date(2024, 2, 6)]


def test_bar_on_cutoff_is_train(spark):
    df = spark.createDataFrame([(date(2023, 12, 31),), (date(2024, 1, 1),), (None,)], "date date")
    got = [r["split"] for r in features.time_split(df).collect()]
    assert got == ["train", "test", None]


def test_volume_precision(spark):
    rows = store_rows("AAA", [1.0])
    rows[0] = rows[0][:7] + (16_777_217,)
    raw = store_df(spark, rows)
    assert cleaning.clean_bars(raw).first()["volume"] == 16_777_217
    assert cleaning.clean_bars(raw, numeric="float").first()["volume"] == 16_777_216.0


def test_duplicate_documents_keep_smallest_oid(spark):
    rows = [(("b" * 24,), "AAA", "2024-01-02", 2.0, 2.0, 2.0, 2.0, 1),
            (("a" * 24,), "AAA", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1)]
    raw = store_df(spark, rows)
    assert cleaning.clean_bars(raw).first()["close"] == 1.0
    reasons = {r["oid"]: r["reason"] for r in cleaning.quarantine_bad_bars(raw).collect()}
    assert reasons == {"b" * 24: "duplicate"}


def test_compacting_twice_changes_nothing(spark):
    rows = store_rows("AAA", [1.0, 2.0]) + store_rows("AAA", [9.0, 9.0], oid_prefix="z")
    once = cleaning.compact_bar_store(store_df(spark, rows))
    as_documents = once.select(F.struct("oid").alias("_id"), "symbol",
                               F.date_format("date", "yyyy-MM-dd").alias("date"),
                               F.col("open").alias("Open"), F.col("high").alias("High"),
                               F.col("low").alias("Low"), F.col("close").alias("Close"),
                               F.col("volume").alias("Volume"))
    twice = cleaning.compact_bar_store(as_documents)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 2


def _watchlist(spark, symbols):
    return spark.createDataFrame([(s, None, "USD", datetime(2020, 1, 1), True, None) for s in symbols],
                                 WATCHLIST_SCHEMA)


def test_empty_store_or_new_symbol_is_full_load(spark):
    empty = store_df(spark, [])
    plan = ingest.fetch_plan(_watchlist(spark, ["AAA"]), ingest.latest_dates(empty)).first()
    assert plan["symbol"] == "AAA" and plan["start_date"] is None
    backfill = ingest.symbols_to_backfill(_watchlist(spark, ["AAA", "BBB"]),
                                          ingest.latest_dates(store_df(spark, store_rows("AAA", [1.0]))))
    assert [r["symbol"] for r in backfill.collect()] == ["BBB"]


def test_mark_one_day_before_as_of_then_up_to_date(spark):
    as_of = date(2024, 1, 10)
    wl = _watchlist(spark, ["AAA"])
    day_before = ingest.latest_dates(store_df(spark, store_rows("AAA", [1.0], dates=["2024-01-09"])))
    assert ingest.fetch_plan(wl, day_before, as_of).first()["start_date"] == as_of
    same_day = ingest.latest_dates(store_df(spark, store_rows("AAA", [1.0], dates=["2024-01-10"])))
    assert ingest.fetch_plan(wl, same_day, as_of).count() == 0


def _quote(fetch_id, symbol, day, close, landed):
    return (fetch_id, symbol, datetime.fromisoformat(day), close, close, close, close, None, 10,
            datetime.fromisoformat(landed), f"landing/{symbol}_{fetch_id}.csv")


def test_latest_version_wins_and_copies_collapse(spark):
    q = quote_df(spark, [_quote(1, "AAA", "2024-01-02", 1.0, "2024-01-03 09:00"),
                         _quote(2, "AAA", "2024-01-02", 2.0, "2024-01-04 09:00"),
                         _quote(2, "AAA", "2024-01-02", 2.0, "2024-01-04 09:00"),
                         _quote(3, "AAA", "2024-01-02", 3.0, "2024-01-04 09:00")])
    rows = ingest.dedupe_quotes(q).collect()
    assert len(rows) == 1 and rows[0]["Close"] == 3.0 and rows[0]["fetch_id"] == 3


def test_volatility_zero_keeps_last_close(spark):
    latest = spark.createDataFrame([("AAA", date(2024, 1, 5), 1.0, 1.0, 1.0, 42.5, 3)],
                                   "symbol string, date date, open double, high double, low double, "
                                   "close double, volume bigint")
    got = {r["projected_close"] for r in forecasting.project_closes(latest, volatility=0.0).collect()}
    assert got == {42.5}


def test_normalize_quotes_single_ticker(spark):
    q = quote_df(spark, [_quote(1, "ignored", "2024-01-02", 1.5, "2024-01-03 09:00")]).drop("symbol")
    row = ingest.normalize_quotes(q, symbol="BX").first()
    assert row.asDict() == {"symbol": "BX", "date": "2024-01-02", "Open": 1.5, "High": 1.5, "Low": 1.5,
                            "Close": 1.5, "Volume": 10}


def test_provider_quotes_run_on_executors(spark):
    import pandas as pd
    from barsmith.sources.quotes import as_landed, provider_quotes

    # A made-up provider standing in for a market-data client.
    def provider(symbol, start):
        days = pd.date_range(start or "2024-01-01", periods=2, freq="D")
        return pd.DataFrame({"Date": days, "Open": 1.0, "High": 2.0, "Low": 0.5, "Close": 1.5,
                             "Volume": 7, "Adj Close": 1.4})

    plan = spark.createDataFrame([("AAA", date(2024, 3, 1)), ("BBB", None)], "symbol string, start_date date")
    got = provider_quotes(plan, provider, partitions=2)
    rows = sorted((r["symbol"], r["Date"].date()) for r in got.collect())
    assert rows == [("AAA", date(2024, 3, 1)), ("AAA", date(2024, 3, 2)),
                    ("BBB", date(2024, 1, 1)), ("BBB", date(2024, 1, 2))]
    assert as_landed(got).columns[:3] == ["fetch_id", "symbol", "Date"]
