"""Replace-after-success publishing.

A table that jobs replace (a published listing, a forecast, a side table, a
compacted store, a saved model) lives under a root folder as a series of
versions. A rewrite goes to a fresh version folder; only when that write has
committed is a row naming it appended to the root's log, so readers never see
a half-written table, the previous version stays readable until then, and no
existing file is ever deleted. A log append is one committed file, added
atomically by Spark's commit protocol.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = "version string, path string, format string, committed_at timestamp"


def new_version_path(root: str) -> tuple[str, str]:
    """A fresh (version id, folder) under ``root``; ids sort by time."""
    now = datetime.now(timezone.utc)
    version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    return version, f"{root.rstrip('/')}/versions/{version}"


def log_version(spark: SparkSession, root: str, version: str, path: str, fmt: str) -> None:
    """Make ``path`` the current version of ``root``."""
    (spark.createDataFrame([(version, path, fmt, datetime.now(timezone.utc))], LOG_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_log"))


def commit_version(spark: SparkSession, df: DataFrame, root: str,
                   partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new version under ``root``, make it current and return
    it as written.

    ``partition_by`` lays the version out in one folder per value (e.g. a
    year), so readers that filter on it skip the other folders. ``fmt`` is any
    file format Spark writes (Parquet by default, ``json`` for JSON Lines).
    """
    version, path = new_version_path(root)
    (df.write.mode("errorifexists").format(fmt).option("dateFormat", "yyyy-MM-dd")
     .partitionBy(*partition_by).save(path))
    log_version(spark, root, version, path, fmt)
    return _read(spark, path, fmt, df.schema)


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None) -> DataFrame:
    reader = spark.read.format(fmt).option("dateFormat", "yyyy-MM-dd")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def current_version(spark: SparkSession, root: str) -> tuple[str, str]:
    """(path, format) of the current version of ``root``."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_log")
    row = log.agg(F.max_by(F.struct("path", "format"), "version").alias("v")).first()
    if row is None or row["v"] is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return row["v"]["path"], row["v"]["format"]


def current_path(spark: SparkSession, root: str) -> str:
    """Folder of the current version of ``root``."""
    return current_version(spark, root)[0]


def read_current(spark: SparkSession, root: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The current version of ``root`` (with a declared schema if given)."""
    path, fmt = current_version(spark, root)
    return _read(spark, path, fmt, schema)
