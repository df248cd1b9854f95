"""barsmith: daily price-bar analytics on Spark.

Ingest landed vendor quotes into a bar store, clean and deduplicate bars, build
calendar / moving-average / lag features per symbol, fit and evaluate tree
regressors on a chronological split, score history, and publish seeded
multi-day forecasts. Every operator is a DataFrame-in, DataFrame-out function
so that Catalyst plans the whole job; the caller owns the SparkSession.
"""

from barsmith.spec import FeatureSpec

__all__ = ["FeatureSpec"]
