"""Readers and writers keep values and types; replace-after-success versions."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from barsmith.sources import append_bars, read_bars
from barsmith.sources.bar_store import create_append_location
from barsmith.sources.versioned import commit_version, current_path, read_current
from tests.helpers import store_df, store_rows


def test_append_then_read_store(spark, scratch):
    create_append_location(spark, f"{scratch}/appends")
    assert read_bars(spark, f"{scratch}/appends").count() == 0
    append_bars(store_df(spark, store_rows("AAA", [1.0, 2.0])), f"{scratch}/appends")
    append_bars(store_df(spark, store_rows("BBB", [3.0], oid_prefix="b")), f"{scratch}/appends")
    assert read_bars(spark, f"{scratch}/appends").count() == 3


def test_json_versions(spark, scratch):
    df = spark.createDataFrame([("AAA", date(2024, 1, 2), 1.5)], "symbol string, date date, v double")
    commit_version(spark, df, f"{scratch}/pub", fmt="json")
    newer = df.withColumn("v", F.lit(2.5))
    commit_version(spark, newer, f"{scratch}/pub", fmt="json")
    assert read_current(spark, f"{scratch}/pub", df.schema).collect() == newer.collect()


def test_versions_replace_after_success(spark, scratch):
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,), (3,)], "x int")
    commit_version(spark, one, f"{scratch}/t")
    first = current_path(spark, f"{scratch}/t")
    commit_version(spark, two, f"{scratch}/t")
    assert current_path(spark, f"{scratch}/t") != first
    assert sorted(r["x"] for r in read_current(spark, f"{scratch}/t").collect()) == [2, 3]
    assert spark.read.parquet(first).count() == 1  # the previous version stays readable


def test_command_line_jobs_are_dataframe_jobs():
    from barsmith.__main__ import jobs
    found = jobs()
    for name in ("clean_bars", "training_features", "update_bars", "train_gbt", "forecast", "daily_refresh"):
        assert name in found
    assert "open_store" not in found and "export_training_features" not in found


def test_outputs_go_under_the_session_checkpoint_folder(spark):
    from barsmith.workspace import checkpoint_root, lasting_dir, new_run_dir, work_root
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    assert work_root(spark).startswith(root)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(work_root(spark))
    # A later application has a checkpoint folder of its own, and finds the same lasting folder.
    own = root.rpartition("/")[2]
    assert lasting_dir(spark, "models").endswith("/barsmith/models") and own not in lasting_dir(spark, "models")


def test_command_line_publishes_a_version(spark, sf001, scratch):
    from barsmith.__main__ import main
    main(["latest_bars", sf001, "--show", "0", "--out", f"{scratch}/latest"])
    published = read_current(spark, f"{scratch}/latest")
    assert published.count() > 0 and published.columns[:2] == ["symbol", "date"]
