"""Incremental ingest of landed vendor quotes into the bar store, and the
monitoring views around it.

Landed quotes are the largest table and one symbol may hold a large share of
them, so nothing here groups or windows by symbol alone over raw quotes:
versions of a quote collapse with a partial ``max_by`` on (symbol, day), and
per-symbol counts are pre-aggregated by (symbol, day) or by fetch first. The
plan table (one row per watched symbol) is the small side of every join: pass
it as a written table, so that Spark knows its size before it plans the join.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import add_days, format_dates, parse_dates
from barsmith.workspace import written

AS_OF = date(2024, 12, 31)
VALUES = ("Open", "High", "Low", "Close", "Volume")


def quote_day(c: str = "Date") -> Column:
    """The trading day of a landed quote's timestamp."""
    return F.to_date(F.col(c))


def latest_dates(raw_store: DataFrame) -> DataFrame:
    """High-water mark: each stored symbol's greatest strict ``yyyy-MM-dd`` date.
    Junk and NULL dates are ignored; a symbol with only those is absent."""
    return (raw_store.select("symbol", parse_dates("date").alias("date"))
            .where(F.col("date").isNotNull())
            .groupBy("symbol").agg(F.max("date").alias("last_date")))


def active_symbols(watchlist: DataFrame) -> DataFrame:
    """Watched symbols to keep up to date (``active`` is true; NULL is not)."""
    return watchlist.where(F.col("active") == F.lit(True)).select("symbol").distinct()


def fetch_plan(watchlist: DataFrame, latest: DataFrame, as_of: date | None = AS_OF) -> DataFrame:
    """First day to request per active symbol: the day after its mark, or NULL
    (whole history) when nothing is stored. Symbols whose start is after
    ``as_of`` are up to date and absent."""
    plan = (active_symbols(watchlist).join(latest, "symbol", "left")
            .select("symbol", "last_date", add_days("last_date", 1).alias("start_date")))
    if as_of is None:
        return plan
    return plan.where(F.col("start_date").isNull() | (F.col("start_date") <= F.lit(as_of)))


def symbols_to_backfill(watchlist: DataFrame, latest: DataFrame) -> DataFrame:
    """Active symbols with no usable stored history: a full load, not an increment."""
    return active_symbols(watchlist).join(latest, "symbol", "left_anti")


def fetch_quotes(quotes: DataFrame, plan: DataFrame, as_of: date | None = AS_OF) -> DataFrame:
    """Landed quote rows the plan asks for: day >= start (any day when the start
    is NULL) and <= ``as_of``. No deduplication."""
    day = quote_day()
    wanted = F.col("start_date").isNull() | (day >= F.col("start_date"))
    if as_of is not None:
        wanted = wanted & (day <= F.lit(as_of))
    return (quotes.join(plan.select("symbol", "start_date"), "symbol", "inner")
            .where(wanted)
            .select("fetch_id", "symbol", day.alias("date"), *VALUES, "landed_at"))


def latest_versions(quotes: DataFrame, values: tuple[str, ...] = VALUES) -> DataFrame:
    """One row per (symbol, day): the version from the latest landed file,
    ties broken by the larger fetch_id. ``values`` are copied as landed (carry
    only what the consumer needs: they travel through the shuffle), followed
    by fetch_id and landed_at."""
    if "date" not in quotes.columns:
        quotes = quotes.withColumn("date", quote_day())
    version = F.struct("landed_at", "fetch_id")
    carried = (*values, "fetch_id", "landed_at")
    payload = F.struct(*carried)
    return (quotes.groupBy("symbol", "date").agg(F.max_by(payload, version).alias("v"))
            .select("symbol", "date", *[F.col(f"v.{c}").alias(c) for c in carried]))


def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """Latest landed version of every quote across all landed files."""
    return latest_versions(quotes)


def normalize_quotes(quotes: DataFrame, symbol: str | None = None) -> DataFrame:
    """Vendor quotes in the stored document layout: the symbol (a column, or
    the constant ``symbol`` for a single-ticker batch), the trading day as
    ``yyyy-MM-dd`` text and the five value columns; other vendor columns go."""
    sym = F.lit(symbol) if symbol is not None else F.col("symbol")
    day = F.col("date") if "date" in quotes.columns and "Date" not in quotes.columns else F.col("Date")
    return quotes.select(sym.alias("symbol"), format_dates(F.to_date(day)).alias("date"), *VALUES)


def new_bars(quotes: DataFrame, plan: DataFrame, as_of: date | None = AS_OF) -> DataFrame:
    """Bars an incremental ingest appends: the latest version of each planned
    (symbol, day) inside the plan's window, in the stored document layout
    (``date`` as ``yyyy-MM-dd`` text)."""
    return normalize_quotes(latest_versions(fetch_quotes(quotes, plan, as_of)))


def ingest_counts(appended: DataFrame) -> DataFrame:
    """Rows appended per symbol (symbols with none are absent)."""
    return appended.groupBy("symbol").agg(F.count(F.lit(1)).alias("inserted"))


def skipped_quotes(quotes: DataFrame, watchlist: DataFrame, latest: DataFrame) -> DataFrame:
    """Landed quotes of active symbols dated on or before the stored mark, which
    an increment never requests: rows, distinct days and latest landing."""
    marks = written(active_symbols(watchlist).join(latest, "symbol", "inner"), "marks")
    per_day = (quotes.select("symbol", quote_day().alias("date"), "landed_at")
               .join(marks, "symbol", "inner")
               .where(F.col("date") <= F.col("last_date"))
               .groupBy("symbol", "date")
               .agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("landed_at")))
    return per_day.groupBy("symbol").agg(
        F.sum("rows").cast("bigint").alias("skipped_rows"),
        F.count(F.lit(1)).alias("skipped_days"),
        F.max("landed_at").alias("last_landed_at"))


def fetch_outcomes(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per symbol of the fetch log: runs by outcome, the last good run's day,
    and the quote rows and distinct days its fetches landed."""
    status = F.col("status")
    per_symbol = runs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(status == "ok", 1)).alias("ok_runs"),
        F.count(F.when(status == "empty", 1)).alias("empty_runs"),
        F.count(F.when(status == "error", 1)).alias("error_runs"),
        F.max(F.when(status == "ok", F.col("as_of"))).alias("last_ok_as_of"))
    per_fetch_day = (quotes.groupBy("fetch_id", quote_day().alias("date"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    landed = (per_fetch_day.join(runs.select("fetch_id", "symbol"), "fetch_id", "inner")
              .groupBy("symbol", "date").agg(F.sum("rows").alias("rows"))
              .groupBy("symbol").agg(F.sum("rows").cast("bigint").alias("landed_rows"),
                                     F.count(F.lit(1)).alias("landed_days")))
    return (per_symbol.join(landed, "symbol", "left")
            .select("symbol", "runs", "ok_runs", "empty_runs", "error_runs", "last_ok_as_of",
                    F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
                    F.coalesce("landed_days", F.lit(0)).cast("bigint").alias("landed_days")))


def conflicting_quotes(quotes: DataFrame) -> DataFrame:
    """Symbol-days whose deliveries disagree on the close (NULL and NaN ignored)."""
    close = F.when(~F.isnan("Close"), F.col("Close"))
    per_close = (quotes.groupBy("symbol", quote_day().alias("date"), close.alias("close"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("landed_at")))
    return (per_close.groupBy("symbol", "date").agg(
                F.sum("rows").cast("bigint").alias("n_rows"),
                F.count("close").alias("n_closes"),
                F.min("close").alias("min_close"),
                F.max("close").alias("max_close"),
                F.max("landed_at").alias("last_landed_at"))
            .where(F.col("n_closes") >= 2))


def stale_stored_bars(compacted: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Stored closes that differ from the latest landed close of the same
    (symbol, date). NaN equals NaN and NULL equals NULL; either differs from a
    number."""
    pairs = compacted.select("symbol", "date", F.col("close").alias("stored_close")).join(
        latest_quotes.select("symbol", "date", F.col("Close").alias("landed_close"), "landed_at"),
        ["symbol", "date"], "inner")
    return pairs.where(~F.col("stored_close").eqNullSafe(F.col("landed_close")))


def quote_fault() -> Column:
    """Why a landed row cannot be a real trading bar, the first of: missing_price,
    non_positive, high_below_low, weekend. NULL for a valid row."""
    prices = ("Open", "High", "Low", "Close")
    missing = F.lit(False)
    non_positive = F.lit(False)
    for c in prices:
        missing = missing | F.col(c).isNull() | F.isnan(c)
        non_positive = non_positive | (F.col(c) <= 0)
    return (F.when(missing, "missing_price")
            .when(non_positive, "non_positive")
            .when(F.col("High") < F.col("Low"), "high_below_low")
            .when(F.dayofweek(quote_day()).isin(1, 7), "weekend"))


def quarantine_bad_quotes(quotes: DataFrame) -> DataFrame:
    """Landed rows that cannot be a real trading bar, with the first failing
    reason (see :func:`quote_fault`)."""
    return (quotes.select("fetch_id", "symbol", quote_day().alias("date"), quote_fault().alias("reason"))
            .where(F.col("reason").isNotNull()))


def with_document_ids(bars: DataFrame, run_stamp: datetime) -> DataFrame:
    """Give new bars store ids: 8 hex digits of the run's epoch seconds and 16
    of a hash of (symbol, date). Deterministic, so a retried task writes the
    same ids, and unique because a (symbol, date) is appended at most once."""
    stamp = format(int(run_stamp.timestamp()) & 0xFFFFFFFF, "08x")
    key_hash = F.substring(F.sha2(F.concat_ws("|", "symbol", "date"), 256), 1, 16)
    oid = F.concat(F.lit(stamp), key_hash)
    return bars.select(F.struct(oid.alias("oid")).alias("_id"), *bars.columns)
