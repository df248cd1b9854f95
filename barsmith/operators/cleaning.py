"""Typing, cleaning, validation and compaction of stored bar documents.

Duplicate documents are resolved with partial (map-side) aggregation keyed by
(symbol, date), never with a window over the duplicates, so a key that holds
a large share of the rows is pre-combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import cast_price, cast_volume, parse_dates
from barsmith.workspace import written

OHLCV = ("open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")
VENDOR_OHLCV = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Lower-case the vendor's OHLCV names (or apply ``mapping``)."""
    return df.withColumnsRenamed(mapping or VENDOR_OHLCV)


def drop_store_id(df: DataFrame) -> DataFrame:
    """Drop the store-assigned document id, as stored or unpacked."""
    return df.drop("_id", "oid")


def cast_ohlcv(df: DataFrame, numeric: str = "double") -> DataFrame:
    """Prices to DOUBLE (or FLOAT), volume to BIGINT (or FLOAT); junk to NULL."""
    return df.withColumns({
        **{c: cast_price(c, numeric) for c in PRICES},
        "volume": cast_volume("volume", numeric),
    })


def fill_missing(df: DataFrame, columns: tuple[str, ...] = OHLCV) -> DataFrame:
    """NULL and NaN become 0 in the given numeric columns."""
    return df.fillna(0, subset=list(columns))


def drop_incomplete(df: DataFrame, columns: tuple[str, ...] = OHLCV) -> DataFrame:
    """Remove rows with a NULL or NaN in the given columns."""
    return df.dropna(how="any", subset=list(columns))


def nan_to_null(c: str) -> Column:
    """The column with NaN turned into NULL."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def load_bar_store(raw: DataFrame, numeric: str = "double") -> DataFrame:
    """Typed view of every stored document: lower-case names, parsed dates
    (NULL when not a strict ``yyyy-MM-dd`` day), no rows removed, NaN kept."""
    return cast_ohlcv(
        rename_columns(raw).select(
            "symbol", parse_dates("date").alias("date"), *OHLCV),
        numeric,
    )


def parsed_documents(raw: DataFrame) -> DataFrame:
    """Stored documents with oid, raw_date, the strictly parsed date (NULL when
    invalid) and lower-case value columns."""
    return rename_columns(raw).select(
        F.col("_id.oid").alias("oid"), "symbol", F.col("date").alias("raw_date"),
        parse_dates("date").alias("date"), *OHLCV)



def first_documents(raw: DataFrame, values: tuple[str, ...] = OHLCV) -> DataFrame:
    """One stored document per (symbol, valid date): the smallest ``_id.oid``.

    Columns: oid, symbol, date and ``values`` (as stored). Carry only the
    values a consumer needs: they travel through the shuffle.
    """
    return first_of_parsed(parsed_documents(raw), values)


def first_of_parsed(docs: DataFrame, values: tuple[str, ...] = OHLCV) -> DataFrame:
    """:func:`first_documents` over already parsed documents."""
    docs = docs.where(F.col("date").isNotNull())
    kept = F.min_by(F.struct("oid", *values), "oid").alias("doc")
    return (docs.groupBy("symbol", "date").agg(kept)
            .select(F.col("doc.oid").alias("oid"), "symbol", "date",
                    *[F.col(f"doc.{c}").alias(c) for c in values]))


def clean_bars(raw: DataFrame, missing: str = "zero", numeric: str = "double") -> DataFrame:
    """Typed, deduplicated daily bars: one row per (symbol, date).

    Dates parse strictly (bad or NULL dates are dropped); the first stored
    document of a repeated key wins; with ``missing="zero"`` NULL and NaN values
    become 0, with ``"drop"`` such rows are removed, with ``"keep"`` they stay.
    """
    return clean_documents(parsed_documents(raw), missing, numeric)


def clean_documents(docs: DataFrame, missing: str = "zero", numeric: str = "double") -> DataFrame:
    """:func:`clean_bars` over already parsed documents."""
    bars = cast_ohlcv(drop_store_id(first_of_parsed(docs)), numeric)
    if missing == "zero":
        return fill_missing(bars)
    if missing == "drop":
        return drop_incomplete(bars)
    return bars


def quarantine_bad_bars(raw: DataFrame) -> DataFrame:
    """Stored documents that cleaning drops or alters, with the first reason:
    'bad_date', then 'duplicate' (a smaller oid holds the same key), then
    'missing_value' (a NULL or NaN value).

    Only keys that hold more than one document need a second look. A partial
    aggregate finds them with their smallest oid; they are written, so Spark
    knows how few they are before it joins the documents to them.
    """
    missing = F.lit(False)
    for c in OHLCV:
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c))
    docs = parsed_documents(raw).select("oid", "symbol", "raw_date", "date", missing.alias("missing"))
    repeated = written(docs.where(F.col("date").isNotNull())
                       .groupBy("symbol", "date").agg(F.min("oid").alias("first"), F.count(F.lit(1)).alias("n"))
                       .where(F.col("n") > 1).drop("n"), "repeated_keys").alias("repeated")
    same_key = docs["symbol"].eqNullSafe(F.col("repeated.symbol")) & (docs["date"] == F.col("repeated.date"))
    reason = (F.when(docs["date"].isNull(), "bad_date")
              .when(F.col("oid") != F.col("first"), "duplicate")
              .when(F.col("missing"), "missing_value"))
    return (docs.join(repeated, same_key, "left")
            .select("oid", docs["symbol"], "raw_date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def compact_bar_store(raw: DataFrame, values: tuple[str, ...] = OHLCV) -> DataFrame:
    """The append-only store rewritten as one typed row per (symbol, date),
    keeping the first stored document; values unchanged (NaN and NULL kept).
    Compacting the output again changes nothing."""
    return first_documents(raw, values)
