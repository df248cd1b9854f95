"""The bar store: an append-only table of bar documents.

The store is one or more locations read as one table: typically the table
itself plus the folder later ingests append to. Reading never infers a schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from barsmith.sources.schemas import BAR_STORE_SCHEMA


def read_bars(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet",
              options: dict[str, str] | None = None,
              schema: T.StructType = BAR_STORE_SCHEMA) -> DataFrame:
    """Scan the whole bar store through any Spark source (Parquet by default;
    a document-store connector works when the caller supplies it and its options)."""
    locations = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "parquet":
        # A streaming ingest appends one folder per micro-batch.
        options = {"recursiveFileLookup": "true", **(options or {})}
    reader = spark.read.schema(schema).format(fmt).options(**(options or {}))
    return reader.load(locations[0]) if len(locations) == 1 else reader.load(locations)


def append_bars(df: DataFrame, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Append documents to the store location ``path``."""
    df.write.format(fmt).options(**(options or {})).mode("append").save(path)


def create_append_location(spark: SparkSession, path: str, fmt: str = "parquet") -> str:
    """Make an empty, schema-carrying append location so the store reads before
    the first append. A location that exists stays as it is."""
    try:
        spark.read.schema(BAR_STORE_SCHEMA).format(fmt).load(path)
        return path
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    spark.createDataFrame([], BAR_STORE_SCHEMA).write.format(fmt).mode("append").save(path)
    return path
