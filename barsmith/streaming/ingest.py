"""Streaming ingest: landed quote files applied in arrival order against each
symbol's rising high-water mark.

A landed file is all rows of one fetch; files arrive in order of landed_at,
then fetch_id. Applying a file appends its rows dated after the symbol's
current mark and raises the mark to the latest appended day, so the mark
after a file is simply max(mark, latest day in the file). Within a
micro-batch that makes the sequential rule a running maximum over *files*
(one row per file, never per quote): each file is compared with the latest
day of the files before it. The result therefore does not depend on how
files are grouped into micro-batches.

State between micro-batches is a small table with one row per planned symbol
(mark, rows inserted so far, last appended day), written as a new version per
batch id next to the appended rows of that batch. Micro-batch ids are
consecutive and batch N starts only after batch N-1 committed, so batch N
reads version N-1 (or the initial marks for batch 0). A replayed batch reads
the same previous version and overwrites its own outputs, so a restart from
the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barsmith.functions import format_dates
from barsmith.operators.ingest import VALUES, active_symbols, latest_dates, with_document_ids
from barsmith.sources.schemas import QUOTE_FEED_SCHEMA

STATE_SCHEMA = "symbol string, mark date, inserted bigint, last_date date"
APPENDED_SCHEMA = "_id struct<oid: string>, symbol string, date string, Open double, High double, Low double, Close double, Volume bigint"
_FLOOR_DAY = "0001-01-01"


def initial_state(watchlist: DataFrame, raw_store: DataFrame) -> DataFrame:
    """Planned symbols (active on the watchlist) with their stored mark (NULL
    when nothing valid is stored) and nothing inserted yet."""
    return (active_symbols(watchlist).join(latest_dates(raw_store), "symbol", "left")
            .select("symbol", F.col("last_date").alias("mark"),
                    F.lit(0).cast("bigint").alias("inserted"),
                    F.lit(None).cast("date").alias("last_date")))


def prior_file_max(files: DataFrame) -> DataFrame:
    """For each file (symbol, fetch_id, landed_at, max_day), the latest day
    among the same symbol's earlier files (NULL for its first file).

    A per-symbol running maximum in two bounded levels, so a symbol that is
    re-fetched constantly never lands in one task: first within each
    (symbol, landing day), then over each symbol's landing days, of which
    there is at most one per calendar day.
    """
    files = files.withColumn("landed_day", F.to_date("landed_at"))
    in_day = (Window.partitionBy("symbol", "landed_day").orderBy("landed_at", "fetch_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    per_day = files.groupBy("symbol", "landed_day").agg(F.max("max_day").alias("day_max"))
    earlier_days = (Window.partitionBy("symbol").orderBy("landed_day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    before_day = per_day.select("symbol", "landed_day",
                                F.max("day_max").over(earlier_days).alias("before_day"))
    return (files.select("symbol", "fetch_id", "landed_day",
                         F.max("max_day").over(in_day).alias("in_day"))
            .join(before_day, ["symbol", "landed_day"], "inner")
            .select("symbol", "fetch_id", F.greatest("in_day", "before_day").alias("prior_max")))


def apply_files(quotes: DataFrame, state: DataFrame) -> DataFrame:
    """Rows appended when the landed files in ``quotes`` are applied one at a
    time in arrival order, starting from the marks in ``state``. Output in the
    stored document layout (``date`` as ``yyyy-MM-dd`` text)."""
    rows = (quotes.join(state.select("symbol", "mark"), "symbol", "inner")
            .withColumn("day", F.to_date("Date")))
    files = rows.groupBy("symbol", "fetch_id").agg(F.min("landed_at").alias("landed_at"),
                                                   F.max("day").alias("max_day"))
    lowest = F.lit(_FLOOR_DAY).cast("date")
    floor = F.greatest(F.coalesce("mark", lowest), F.coalesce("prior_max", lowest))
    # Days up to the stored mark never count, so only later ones travel to meet their file.
    later = rows.where(F.col("day") > F.coalesce("mark", lowest))
    kept = later.join(prior_file_max(files), ["symbol", "fetch_id"], "inner").where(F.col("day") > floor)
    # A file loaded twice repeats whole rows: keep one per (symbol, day).
    one = (kept.groupBy("symbol", "day").agg(F.min_by(F.struct(*VALUES), "fetch_id").alias("v")))
    return one.select("symbol", format_dates("day").alias("date"), *[F.col(f"v.{c}").alias(c) for c in VALUES])


def advance_state(state: DataFrame, appended: DataFrame) -> DataFrame:
    """Raise marks to the latest appended day and add the batch's counts."""
    batch = (appended.select("symbol", F.to_date("date").alias("day"))
             .groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.max("day").alias("day")))
    return (state.join(batch, "symbol", "left")
            .select("symbol",
                    F.greatest("mark", "day").alias("mark"),
                    (F.col("inserted") + F.coalesce("n", F.lit(0))).cast("bigint").alias("inserted"),
                    F.greatest("last_date", "day").alias("last_date")))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


@dataclass(frozen=True)
class StreamIngest:
    """Where a streaming ingest keeps its outputs and state."""

    appends: str  # bar store append location; one folder per micro-batch
    state: str  # the initial marks and one state version per micro-batch
    checkpoint: str  # the streaming query's checkpoint

    def batch_path(self, batch_id: int) -> str:
        return f"{self.appends.rstrip('/')}/stream-batch-{batch_id:012d}"

    def state_path(self, batch_id: int | None) -> str:
        root = self.state.rstrip("/")
        return f"{root}/initial" if batch_id is None else f"{root}/v/batch_id={batch_id}"

    def previous_state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        previous = None if batch_id == 0 else batch_id - 1
        return spark.read.schema(STATE_SCHEMA).parquet(self.state_path(previous))

    def latest_state(self, spark: SparkSession) -> DataFrame:
        """The state after the last micro-batch that wrote one (the initial
        marks before any)."""
        versions = read_if_written(spark, f"{self.state.rstrip('/')}/v", f"{STATE_SCHEMA}, batch_id bigint")
        if versions is None:
            return spark.read.schema(STATE_SCHEMA).parquet(self.state_path(None))
        last = versions.agg(F.max("batch_id")).scalar()
        return versions.where(F.col("batch_id") == last).drop("batch_id")

    def appended(self, spark: SparkSession) -> DataFrame:
        """Every row appended by the stream so far."""
        return (spark.read.schema(APPENDED_SCHEMA).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").parquet(self.appends).drop("_id"))

    def counts(self, spark: SparkSession) -> DataFrame:
        """Running counts after the last committed micro-batch."""
        return self.latest_state(spark).where(F.col("inserted") > 0).select("symbol", "inserted", "last_date")


def stream_bars(spark: SparkSession, landing: str, watchlist: DataFrame, raw_store: DataFrame,
                target: StreamIngest, max_files_per_trigger: int | None = None,
                timeout_seconds: float | None = None,
                on_append: Callable[[DataFrame, int], None] | None = None) -> StreamIngest:
    """Process every landed file available now, then stop.

    ``landing`` is a folder (or glob) of Parquet quote files with the landed
    quote schema; the file source picks files up oldest first. The stored
    marks are read once, when the stream starts for the first time; after
    that the state versions carry them.

    ``on_append`` gets each micro-batch's appended documents and its id before
    the batch counts as done; after a failure it is called again with the same
    two, so what it writes should be keyed by the id.
    """
    started = read_if_written(spark, target.state_path(None), STATE_SCHEMA)
    if started is None or started.isEmpty():  # a first start that was cut short leaves an empty folder
        initial_state(watchlist, raw_store).write.mode("overwrite").parquet(target.state_path(None))

    # Each micro-batch rewrites only its own folders (keyed by batch id) from
    # the previous batch's state, so a replay after a failure writes the same
    # rows again instead of adding them twice.
    def process(batch: DataFrame, batch_id: int) -> None:
        previous = target.previous_state(spark, batch_id)
        out = target.batch_path(batch_id)
        rows = batch.persist()
        try:
            documents = with_document_ids(apply_files(rows, previous), datetime.fromtimestamp(batch_id, timezone.utc))
            documents.write.mode("overwrite").parquet(out)
        finally:
            rows.unpersist()
        appended = spark.read.schema(APPENDED_SCHEMA).parquet(out)
        if on_append:
            on_append(appended, batch_id)
        advance_state(previous, appended).write.mode("overwrite").parquet(target.state_path(batch_id))

    reader = spark.readStream.schema(QUOTE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", target.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError("streaming ingest did not finish in time")
    if query.exception() is not None:
        raise query.exception()
    return target
