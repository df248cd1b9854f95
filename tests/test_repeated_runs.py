"""Jobs that run again and again: what one run leaves, the next one finds."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from barsmith.functions import round_prices
from barsmith.plans import bars, ingest
from barsmith.plans.refresh import daily_refresh
from barsmith.streaming.ingest import StreamIngest, stream_bars
from tests.helpers import store_df, store_rows


def files(path) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names}


def test_refresh_continues_where_the_last_run_ended(spark, sf001, scratch):
    out = f"{scratch}/refresh"
    early = date(2024, 9, 2)
    assert daily_refresh(spark, sf001, early, out).count() > 0
    store = ingest.open_store(spark, sf001, f"{out}/bar_store_appends")
    first = store.read(spark).count()
    daily_refresh(spark, sf001, out=out)
    second = store.read(spark).count()
    assert second > first
    before = files(f"{out}/bar_store_appends")
    daily_refresh(spark, sf001, out=out)
    assert files(f"{out}/bar_store_appends") == before


def test_crash_between_append_and_marks_doubles_nothing(spark, sf001, scratch, monkeypatch):
    store = ingest.open_store(spark, sf001, f"{scratch}/appends", f"{scratch}/marks")
    t = ingest.tables(spark, sf001)

    def crash(*_):
        raise RuntimeError("made-up crash")
    with monkeypatch.context() as m:
        m.setattr(ingest.BarStore, "advance_marks", crash)
        with pytest.raises(RuntimeError):
            ingest.update_store(spark, store, t.watchlist, t.quote_feed)
    stored = store.read(spark).count()
    again = ingest.update_store(spark, store, t.watchlist, t.quote_feed)
    assert again.appended.count() == 0 and store.read(spark).count() == stored


def test_streamed_bars_are_in_the_store(spark, sf001, scratch):
    t = ingest.tables(spark, sf001)
    store = ingest.open_store(spark, sf001, f"{scratch}/appends")
    before = store.read(spark).count()
    t.quote_feed.coalesce(1).write.parquet(f"{scratch}/landing")
    target = StreamIngest(store.appends, f"{scratch}/state", f"{scratch}/checkpoint")
    # A first start that ended while it wrote its state leaves a folder without data.
    os.makedirs(target.state_path(None))
    stream_bars(spark, f"{scratch}/landing", t.watchlist, store.read(spark), target)
    added = target.appended(spark)
    assert added.count() > 0 and store.read(spark).count() == before + added.count()
    stored = store.read(spark).join(added.select("symbol", "date"), ["symbol", "date"], "left_semi")
    assert stored.filter("_id.oid IS NULL OR length(_id.oid) != 24").isEmpty()
    assert stored.agg(F.max("Close")).first()[0] == added.agg(F.max("Close")).first()[0]
    assert ingest.update_store(spark, store, t.watchlist, t.quote_feed).appended.count() == 0


def test_odd_stores_and_prices(spark, scratch):
    rows = store_rows("AAA", [1.0, 2.0], dates=["x", "2024-02-30"])
    store_df(spark, rows).write.parquet(f"{scratch}/tables/bar_store.parquet")
    assert bars.compact_bar_store(spark, f"{scratch}/tables").count() == 0
    big = spark.createDataFrame([(1e17,), (-9.3e15,), (1.0005,)], "x double").select(round_prices("x").alias("x"))
    assert [r.x for r in big.collect()] == [1e17, -9.3e15, 1.0]
