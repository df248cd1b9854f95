"""Versions of landed bars, periods of steady volatility and laws of the price analysis."""

import itertools
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.operators import analysis, versions
from barsmith.operators.ingest import dedupe_quotes
from barsmith.plans import analysis as jobs
from barsmith.plans.common import tables
from tests.helpers import store_df, store_rows


def keyed(df):
    """Rows as text, so that NaN equals NaN."""
    return sorted(map(str, df.collect()))


def test_known_bars_equal_the_quotes_landed_by_then(spark, sf001, tmp_path):
    quotes = tables(spark, sf001).quote_feed
    moments = [r[0] for r in quotes.select(F.percentile_approx("landed_at", [0.2, 0.7]).alias("m")).select(F.explode("m")).collect()]
    jobs.point_in_time_bars(spark, sf001, f"{tmp_path}/whole")
    for moment in moments:
        expected = dedupe_quotes(quotes.where(F.col("landed_at") <= F.lit(moment))).select(
            "symbol", "date", *[F.col(c).alias(c.lower()) for c in ("Open", "High", "Low", "Close", "Volume")])
        assert keyed(jobs.bars_known_at(spark, f"{tmp_path}/whole", moment)) == keyed(expected)
    versions.bar_versions(quotes.where(F.col("landed_at") <= F.lit(moments[0]))).write.parquet(f"{tmp_path}/old")
    grown = versions.extend_versions(spark.read.parquet(f"{tmp_path}/old"), quotes.where(F.col("landed_at") > F.lit(moments[0])))
    assert keyed(grown) == keyed(versions.bar_versions(quotes))


def test_known_bars_before_anything_landed(spark, sf001):
    assert versions.known_at(versions.bar_versions(tables(spark, sf001).quote_feed), datetime(1999, 1, 1)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_best_cuts_equal_all_cuts(seed):
    rng = np.random.default_rng(seed)
    changes = np.concatenate([rng.standard_normal(7) * s for s in (0.01, 0.05, 0.0)])[:19]
    n = len(changes)

    def total(cuts):
        parts = np.split(changes, cuts)
        return sum(len(p) * np.log(max((p ** 2).mean(), 1e-10)) + 3 * np.log(n) for p in parts)

    allowed = [c for k in range(4) for c in itertools.combinations(range(4, n - 3), k) if all(b - a >= 4 for a, b in itertools.pairwise([0, *c, n]))]
    assert total(analysis.best_cuts(changes, shortest=4)[:-1]) == pytest.approx(min(map(total, allowed)))


def test_regimes_cover_every_change(spark, sf001):
    raw = tables(spark, sf001).bar_store
    counts = {r.symbol: r.n for r in analysis.stored_closes(raw).groupBy("symbol").count().withColumnRenamed("count", "n").collect()}
    found = jobs.price_regimes(spark, sf001).toPandas()
    assert found.groupby("symbol")["n"].sum().to_dict() == {s: n - 1 for s, n in counts.items() if n > 1}
    for _, part in found.sort_values("start_date").groupby("symbol"):
        assert (part["start_date"].iloc[1:].to_numpy() > part["end_date"].iloc[:-1].to_numpy()).all()
        assert len(part) == 1 or part["n"].min() >= 20


def test_short_and_constant_histories(spark):
    raw = store_df(spark, store_rows("ONE", [5.0]) + store_rows("ODD", [float("nan"), None, 0.0, -1.0]) + store_rows("FLAT", [2.0] * 50))
    assert [(r.symbol, r.n, r.volatility) for r in analysis.price_regimes(raw).collect()] == [("FLAT", 49, pytest.approx(1e-5))]
    assert analysis.drawdowns(raw).count() == analysis.price_outliers(raw).count() == 0


def test_a_fall_and_a_bad_tick(spark):
    closes = [10.0, 11.0, 9.0, 8.0, 8.0, 11.0, 12.0, 90.0, 12.5, 12.0, 13.0, 12.0]
    raw = store_df(spark, store_rows("AAA", closes, start=date(2024, 1, 1), weekdays_only=False))
    first, second = sorted(analysis.drawdowns(raw).collect(), key=lambda r: r.peak_date)
    assert tuple(first) == ("AAA", date(2024, 1, 2), 11.0, date(2024, 1, 4), 8.0, 8.0 / 11.0 - 1, 3, date(2024, 1, 6))
    assert (second.peak_close, second.low_close, second.days, second.recovery_date) == (90.0, 12.0, 4, None)
    outliers = {(r.date, r.close) for r in analysis.price_outliers(raw).collect()}
    assert (date(2024, 1, 8), 90.0) in outliers
    doubled = analysis.price_outliers(raw.withColumn("Close", F.col("Close") * 2)).collect()
    assert {(r.date, r.close / 2) for r in doubled} == outliers
