"""Shared plumbing of the jobs: table access and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.sources import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    """The project's tables in ``data_dir``, each read with its declared schema."""
    return Tables(spark, data_dir)


def publish_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` (which must not exist) and
    return the written table, so later steps read the published rows instead
    of recomputing their lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
