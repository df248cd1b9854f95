"""Ingest jobs: plan the fetch, pick up landed quotes, append new bars to the
store, and the monitoring views of the landing area."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barsmith.operators import cleaning, features, ingest
from barsmith.plans.common import publish_parquet, tables
from barsmith.sources.bar_store import append_bars, create_append_location, read_bars
from barsmith.sources.schemas import NEW_BARS_SCHEMA
from barsmith.sources.versioned import commit_version, read_current
from barsmith.workspace import new_run_dir, written

AS_OF = ingest.AS_OF
MARKS_SCHEMA = "symbol string, last_date date"


def latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-water mark of the store: each stored symbol's latest valid bar date."""
    return ingest.latest_dates(tables(spark, data_dir).bar_store)


def fetch_plan(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """First day to request per active watched symbol (the day after its mark, or NULL
    for a full load); symbols already up to ``as_of`` are absent."""
    t = tables(spark, data_dir)
    return ingest.fetch_plan(t.watchlist, ingest.latest_dates(t.bar_store), as_of)


def symbols_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active watched symbols with no usable stored history, which need a full-history
    load."""
    t = tables(spark, data_dir)
    return ingest.symbols_to_backfill(t.watchlist, ingest.latest_dates(t.bar_store))


def fetch_quotes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Landed quote rows the fetch plan asks for, from each planned symbol's start date
    up to ``as_of``; repeats kept."""
    t = tables(spark, data_dir)
    plan = written(fetch_plan(spark, data_dir, as_of), "fetch_plan")
    return ingest.fetch_quotes(t.quote_feed, plan, as_of)


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed version of every (symbol, day) across all landed files."""
    return ingest.dedupe_quotes(tables(spark, data_dir).quote_feed)


def skipped_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active symbol, landed quotes dated on or before its stored mark, which an
    increment never picks up."""
    t = tables(spark, data_dir)
    return ingest.skipped_quotes(t.quote_feed, t.watchlist, ingest.latest_dates(t.bar_store))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monitoring per symbol: fetch runs by outcome, the last good run and the
    quote rows and days they landed."""
    t = tables(spark, data_dir)
    return ingest.fetch_outcomes(t.fetch_runs, t.quote_feed)


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restated quotes: symbol-days whose landed deliveries disagree on the close."""
    return ingest.conflicting_quotes(tables(spark, data_dir).quote_feed)


def stale_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored closes that differ from the latest landed close of the same symbol and
    day, corrections an increment never applies."""
    t = tables(spark, data_dir)
    return ingest.stale_stored_bars(cleaning.compact_bar_store(t.bar_store, values=("close",)),
                                    ingest.latest_versions(t.quote_feed, values=("Close",)))


def quarantine_bad_quotes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the landed rows that fail validation as a side table under
    ``out`` (a new current version; the landed files are untouched) and
    return it."""
    flagged = ingest.quarantine_bad_quotes(tables(spark, data_dir).quote_feed)
    return commit_version(spark, flagged, out or new_run_dir(spark, "quarantine_bad_quotes"))


@dataclass(frozen=True)
class BarStore:
    """A bar store read as one table: read-only base locations plus the
    location new bars are appended to.

    ``marks`` optionally names a versioned table of each symbol's high-water
    mark (symbol, last_date) that ingests keep in step with their appends, so
    a daily run reads one row per symbol instead of scanning the whole
    store's dates. It assumes these ingests are the store's only writers.
    """

    base: tuple[str, ...]
    appends: str
    marks: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_bars(spark, [*self.base, self.appends])

    def latest_dates(self, spark: SparkSession) -> DataFrame:
        """Each stored symbol's mark: from the marks table when one is kept
        (bootstrapped from a store scan the first time), else from a scan."""
        if self.marks is None:
            return ingest.latest_dates(self.read(spark))
        try:
            # A run may have ended between its append and its new marks: what was appended counts.
            kept = read_current(spark, self.marks, MARKS_SCHEMA)
            appended = ingest.latest_dates(read_bars(spark, self.appends)).select(*kept.columns)
            return kept.unionByName(appended).groupBy("symbol").agg(F.max("last_date").alias("last_date"))
        except (FileNotFoundError, AnalysisException) as err:
            if isinstance(err, AnalysisException) and "PATH_NOT_FOUND" not in str(err):
                raise
            return commit_version(spark, ingest.latest_dates(self.read(spark)), self.marks)

    def advance_marks(self, spark: SparkSession, marks: DataFrame, appended: DataFrame) -> None:
        """Publish the marks raised by the appended bars (a new version)."""
        if self.marks is None:
            return
        new = appended.select("symbol", F.to_date("date").alias("last_date"))
        raised = marks.unionByName(new).groupBy("symbol").agg(F.max("last_date").alias("last_date"))
        commit_version(spark, raised, self.marks)


def open_store(spark: SparkSession, data_dir: str, appends: str | None = None,
               marks: str | None = None) -> BarStore:
    """The project's bar store with a fresh append location (or ``appends``),
    optionally keeping a marks table at ``marks``."""
    location = appends or f"{new_run_dir(spark, 'bar_store')}/appends"
    create_append_location(spark, location)
    return BarStore((tables(spark, data_dir).path("bar_store"),), location, marks)


@dataclass(frozen=True)
class IngestResult:
    appended: DataFrame  # the rows written by this run, store layout without _id
    counts: DataFrame  # symbol, inserted
    before: DataFrame  # each symbol's mark before the run: symbol, last_date


def update_store(spark: SparkSession, store: BarStore, watchlist: DataFrame, quotes: DataFrame,
                 as_of: date | None = AS_OF, staging: str | None = None) -> IngestResult:
    """One incremental ingest into ``store``.

    The new rows are computed against the store as it is now and written to a
    staging table first, so the append and the counts read fixed rows: a lazy
    plan re-evaluated after the append would see the new high-water mark and
    find nothing. Nothing is appended when no row is new. The marks and the
    plan, a row per symbol, are written too: Spark then knows their size and
    need not shuffle the quotes to meet them. The counts are published with
    the run.
    """
    run = new_run_dir(spark, "ingest")
    marks = publish_parquet(spark, store.latest_dates(spark), f"{run}/marks")
    plan = publish_parquet(spark, ingest.fetch_plan(watchlist, marks, as_of), f"{run}/plan")
    rows = ingest.new_bars(quotes, plan, as_of)
    stamp = datetime.now(timezone.utc)
    staged_path = staging or f"{run}/staging"
    staged = publish_parquet(spark, ingest.with_document_ids(rows, stamp), staged_path)
    appended = staged.drop("_id")
    if staged.limit(1).count() > 0:
        append_bars(staged, store.appends)
        store.advance_marks(spark, marks, appended)
    counts = publish_parquet(spark, ingest.ingest_counts(appended), f"{run}/counts")
    return IngestResult(appended, counts, marks)


def update_bars(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Daily incremental ingest against the project's store; returns the rows
    appended (one per symbol and day)."""
    t = tables(spark, data_dir)
    result = update_store(spark, open_store(spark, data_dir), t.watchlist, t.quote_feed, as_of)
    return result.appended.select(*[f.name for f in NEW_BARS_SCHEMA.fields])


def ingest_counts(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rows the daily ingest appends per symbol."""
    t = tables(spark, data_dir)
    return update_store(spark, open_store(spark, data_dir), t.watchlist, t.quote_feed, as_of).counts


def new_bar_features(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """The daily increment, then training features for only the bars it
    appended: each new bar's calendar fields, averages and lags, computed
    from the symbol's stored tail and the new bars instead of the whole
    history."""
    t = tables(spark, data_dir)
    store = open_store(spark, data_dir)
    before = update_store(spark, store, t.watchlist, t.quote_feed, as_of).before
    # Rows after each symbol's previous mark are exactly the appended bars.
    return features.training_features_since(store.read(spark), before)
