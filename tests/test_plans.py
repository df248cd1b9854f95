"""Plan shape: one shuffle for all window features, no Python in the hot
path, pruned and pushed-down scans."""

from barsmith.operators import features, forecasting
from barsmith.plans import bars, ingest
from barsmith.plans.common import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _physical(df) -> str:
    """The physical plan with its exchanges and sorts (the initial adaptive plan)."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_windows_share_one_exchange(spark, sf001):
    bars_ = tables(spark, sf001).bar_store
    text = _physical(features.training_features(bars_))
    # Deduplication shuffles on (symbol, date) after a map-side combine; all
    # nine window columns then share one shuffle on symbol, one sort, one window.
    window_part = text.split("SortAggregate")[0]
    assert window_part.count("Exchange hashpartitioning(symbol") == 1
    assert "Exchange hashpartitioning(symbol#" in window_part and ", date#" not in window_part.split("Exchange")[1].split("\n")[0]
    assert window_part.count("Sort [symbol") == 1
    assert window_part.count("Window [") == 1
    assert "SinglePartition" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_duplicates_combine_before_the_shuffle(spark, sf001):
    for df in (ingest.dedupe_quotes(spark, sf001), bars.clean_bars(spark, sf001)):
        text = _physical(df)
        below_exchange = text.split("Exchange hashpartitioning(symbol")[1]
        assert "partial_max_by" in below_exchange or "partial_min_by" in below_exchange


def test_no_single_partition_or_python_anywhere(spark, sf001):
    for job in (bars.clean_bars, bars.serving_features, ingest.dedupe_quotes, ingest.fetch_quotes,
                ingest.conflicting_quotes, ingest.fetch_outcomes):
        text = _physical(job(spark, sf001))
        assert "SinglePartition" not in text, job.__name__
        assert "EvalPython" not in text, job.__name__


def test_quote_scan_reads_only_needed_columns(spark, sf001):
    text = _physical(ingest.dedupe_quotes(spark, sf001))
    assert "source_file" not in text and "Adj_Close" not in text


def test_symbol_filter_reaches_the_scan(spark, sf001):
    df = tables(spark, sf001).quote_feed.where("symbol = 'KQX'")
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,KQX)]" in plan_text(df)


def test_run_date_bound_reaches_the_quote_scan(spark, sf001):
    text = plan_text(ingest.fetch_quotes(spark, sf001))
    assert "LessThan(Date,2025-01-01T00:00)" in text


def test_big_tables_are_not_shuffled_to_meet_a_row_per_symbol(spark, sf01):
    """With a broadcast threshold between the small tables' size and the big ones', Spark knows at once which side
    is small: raw documents and quotes are joined where they lie."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    try:
        store = tables(spark, sf01).bar_store
        for df in (features.training_features_after(store), features.serving_features_after(store),
                   forecasting.latest_clean_bars(store), ingest.fetch_quotes(spark, sf01),
                   ingest.skipped_quotes(spark, sf01)):
            text = _physical(df)
            assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_restart_features_push_the_cutoff_to_the_scan(spark, sf001):
    text = plan_text(features.serving_features_restart(tables(spark, sf001).bar_store))
    assert "GreaterThan(date,2023-12-31)" in text
