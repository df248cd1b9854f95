"""Laws: features ignore other symbols, input order and later bars; ingest is
idempotent."""

from pyspark.sql import functions as F

from barsmith.operators import features
from barsmith.operators import ingest as ingest_ops
from barsmith.plans import ingest as ingest_jobs
from barsmith.plans.common import tables
from tests.helpers import store_df, store_rows


def keyed(df):
    return {(r["symbol"], r["date"]): r.asDict() for r in df.collect()}


def test_later_bars_do_not_change_earlier_features(spark):
    closes = [float(i % 9 + 1) for i in range(40)]
    full = keyed(features.training_features(store_df(spark, store_rows("AAA", closes))))
    head = keyed(features.training_features(store_df(spark, store_rows("AAA", closes[:25]))))
    assert all(full[k] == v for k, v in head.items())


def test_order_and_other_symbols_do_not_matter(spark, sf001):
    raw = tables(spark, sf001).bar_store
    base = keyed(features.training_features(raw))
    shuffled = raw.repartition(7, F.rand(3))
    extra = store_rows("ZZZZ", [float(i) for i in range(30)], oid_prefix="f")
    mixed = shuffled.unionByName(store_df(spark, extra))
    got = keyed(features.training_features(mixed))
    assert {k: v for k, v in got.items() if k[0] != "ZZZZ"} == base


def test_ingest_twice_appends_nothing(spark, sf001):
    t = tables(spark, sf001)
    store = ingest_jobs.open_store(spark, sf001)
    first = ingest_jobs.update_store(spark, store, t.watchlist, t.quote_feed)
    n = first.appended.count()
    assert n > 0
    assert first.appended.groupBy("symbol", "date").count().where("count > 1").count() == 0
    second = ingest_jobs.update_store(spark, store, t.watchlist, t.quote_feed)
    assert second.appended.count() == 0
    assert store.read(spark).count() == t.bar_store.count() + n


def test_appended_ids_are_unique(spark, sf001):
    t = tables(spark, sf001)
    store = ingest_jobs.open_store(spark, sf001)
    ingest_jobs.update_store(spark, store, t.watchlist, t.quote_feed)
    all_docs = store.read(spark)
    assert all_docs.select("_id.oid").distinct().count() == all_docs.count()


def test_features_after_cutoff_need_only_a_tail(spark, sf001):
    import os
    from tests.conftest import data_root
    folders = [sf001] + [p for p in [os.path.join(data_root(), "odd")] if os.path.isdir(p)]
    for folder in folders:
        raw = tables(spark, folder).bar_store
        full = keyed(features.after_cutoff(features.training_features(raw)))
        tail = keyed(features.training_features_after(raw))
        assert tail == full


def test_features_after_cutoff_with_repeated_tail_dates(spark):
    from datetime import date
    rows = store_rows("AAA", [float(i) for i in range(60)], start=date(2023, 10, 2))
    copies = [((f"z{i:023d}",), s, d, o + 100, h, l, c + 100, v) for i, (_, s, d, o, h, l, c, v) in enumerate(rows[20:45])]
    raw = store_df(spark, rows + copies)
    assert keyed(features.training_features_after(raw)) == keyed(features.after_cutoff(features.training_features(raw)))


def test_latest_clean_bars_equal_latest_of_clean(spark, sf001):
    import os
    from barsmith.operators import cleaning, forecasting
    from tests.conftest import data_root
    for folder in [sf001] + [p for p in [os.path.join(data_root(), "odd")] if os.path.isdir(p)]:
        raw = tables(spark, folder).bar_store
        assert keyed(forecasting.latest_clean_bars(raw)) == keyed(forecasting.latest_bars(cleaning.clean_bars(raw)))


def test_serving_features_after_cutoff_need_only_a_tail(spark, sf001):
    import os
    from tests.conftest import data_root
    for folder in [sf001] + [p for p in [os.path.join(data_root(), "odd")] if os.path.isdir(p)]:
        raw = tables(spark, folder).bar_store
        assert keyed(features.serving_features_after(raw)) == keyed(features.after_cutoff(features.serving_features(raw)))


def test_ingest_with_a_marks_table_matches_a_store_scan(spark, sf001, scratch):
    t = tables(spark, sf001)
    scanned = ingest_jobs.open_store(spark, sf001)
    kept = ingest_jobs.open_store(spark, sf001, marks=f"{scratch}/marks")
    a = ingest_jobs.update_store(spark, scanned, t.watchlist, t.quote_feed)
    b = ingest_jobs.update_store(spark, kept, t.watchlist, t.quote_feed)
    assert sorted(a.appended.collect()) == sorted(b.appended.collect())
    marks = {r["symbol"]: r["last_date"] for r in kept.latest_dates(spark).collect()}
    rescanned = {r["symbol"]: r["last_date"] for r in ingest_ops.latest_dates(kept.read(spark)).collect()}
    assert marks == rescanned
    assert ingest_jobs.update_store(spark, kept, t.watchlist, t.quote_feed).appended.count() == 0


def test_features_since_marks_equal_full_recomputation(spark, sf001):
    import os
    from tests.conftest import data_root
    for folder in [sf001] + [p for p in [os.path.join(data_root(), "odd")] if os.path.isdir(p)]:
        raw = tables(spark, folder).bar_store
        marks = ingest_ops.latest_dates(raw).where(F.col("symbol") != F.lit("KQX"))  # KQX: no mark, all rows
        marks = marks.withColumn("last_date", F.date_sub("last_date", 30))
        full = features.training_features(raw).join(marks.withColumnRenamed("last_date", "m"), "symbol", "left")
        expected = keyed(full.where(F.col("m").isNull() | (F.col("date") > F.col("m"))).drop("m"))
        assert keyed(features.training_features_since(raw, marks)) == expected


def test_new_bar_features_are_the_appended_bars(spark, sf001):
    got = keyed(ingest_jobs.new_bar_features(spark, sf001))
    appended = {(r["symbol"], r["date"]) for r in ingest_jobs.update_bars(spark, sf001).collect()}
    assert {(s, d.isoformat()) for s, d in got} == appended
