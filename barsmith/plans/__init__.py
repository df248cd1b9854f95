"""End-to-end jobs. Each takes a SparkSession and the folder holding the
project's tables (bar_store, quote_feed, fetch_runs, watchlist, api_lookups)
and returns the job's result as a DataFrame. Jobs that publish files write
them under the session's checkpoint folder unless told where."""
