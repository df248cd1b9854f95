"""Declared schemas of the stored and landed tables."""

from __future__ import annotations

from pyspark.sql import types as T

from barsmith.spec import FeatureSpec

# Stored bar documents: the vendor's capitalised value columns, a string date
# and the store-assigned document id.
BAR_STORE_SCHEMA = T.StructType([
    T.StructField("_id", T.StructType([T.StructField("oid", T.StringType())])),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

# One row per quote line of a landed vendor file; one file is one fetch.
QUOTE_FEED_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("Date", T.TimestampNTZType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Adj_Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

FETCH_RUNS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_start", T.DateType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_text", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("note", T.StringType()),
])

# Days on which an exchange was closed.
TRADING_CALENDAR_SCHEMA = T.StructType([
    T.StructField("closure_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
])

API_LOOKUPS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_date", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Appended bars: the stored document layout.
NEW_BARS_SCHEMA = T.StructType([f for f in BAR_STORE_SCHEMA.fields if f.name != "_id"])


def features_schema(spec: FeatureSpec = FeatureSpec()) -> T.StructType:
    """Schema of the exported training feature table."""
    price = T.FloatType() if spec.numeric == "float" else T.DoubleType()
    volume = T.FloatType() if spec.numeric == "float" else T.LongType()
    lag = T.DoubleType()
    return T.StructType(
        [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
        + [T.StructField(c, price) for c in ("open", "high", "low", "close")]
        + [T.StructField("volume", volume),
           T.StructField("day_of_week", T.IntegerType()),
           T.StructField("month", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in spec.average_columns]
        + [T.StructField(c, lag) for c in spec.lag_columns]
    )
