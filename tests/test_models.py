"""Model invariants: evaluator agreement, persistence, split hygiene, skill."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import types as T
from barsmith.spec import FeatureSpec
from tests.helpers import store_df


def learnable_store(spark):
    """Two symbols with smooth, noisy-free price paths from 2021 to 2024."""
    rows, start = [], date(2021, 1, 4)
    for s, (level, amp) in {"AAA": (100.0, 10.0), "BBB": (30.0, 3.0)}.items():
        d, i = start, 0
        while d <= date(2024, 6, 28):
            if d.weekday() < 5:
                c = level + amp * math.sin(i / 15.0) + 0.01 * i
                rows.append(((f"{s}{i:021d}",), s, d.isoformat(), c - 0.3, c + 0.5, c - 0.6, c, 1000 + i % 17))
                i += 1
            d += timedelta(days=1)
    return store_df(spark, rows)


def test_spec_round_trip():
    spec = FeatureSpec(windows=(3, 7), lags=(1, 2), lag_mode="change", missing="keep", numeric="float")
    assert FeatureSpec.from_json(spec.to_json()) == spec
    with pytest.raises(ValueError):
        FeatureSpec(lag_mode="diff")
