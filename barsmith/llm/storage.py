"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsmith.plans.common import publish_parquet
from barsmith.workspace import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back: its lineage ends there, so a
    lost executor costs no recomputation, and Spark knows its real size."""
    return publish_parquet(df.sparkSession, df, new_run_dir(df.sparkSession, label))
