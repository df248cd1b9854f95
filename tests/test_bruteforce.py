"""Cleaning and window features against a plain-Python computation on small
random stores with odd rows: NaN and NULL values, junk dates, duplicate
documents and gaps."""

import math
import random
from datetime import date, timedelta

import pytest

from barsmith.operators import features
from tests.helpers import store_df

WINDOWS = (5, 10, 20)
LAGS = (1, 2, 3, 5, 7, 14)
JUNK = ["x", "", "2024-02-30", "2019/05/07", "20200302", " 2020-01-02", None]


def random_store(seed: int):
    rnd = random.Random(seed)
    rows, oid = [], 0
    for symbol in ("AAA", "BB.B", "aaa"):
        day = date(2023, 12, 1)
        for _ in range(rnd.randint(0, 45)):
            day += timedelta(days=rnd.choice([1, 1, 1, 3, 4]))
            for _ in range(rnd.choice([1, 1, 1, 2, 3])):  # duplicate documents
                oid += 1
                text = day.isoformat() if rnd.random() > 0.05 else rnd.choice(JUNK)

                def price():
                    return rnd.choice([None, float("nan")]) if rnd.random() < 0.08 else round(rnd.uniform(1, 200), 2)

                rows.append(((f"{rnd.randrange(16**6):06x}{oid:018x}",), symbol, text,
                             price(), price(), price(), price(),
                             None if rnd.random() < 0.05 else rnd.randint(0, 10**7)))
    return rows


def expected_features(rows):
    def strict(text):
        if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
            return None
        if not (text[:4] + text[5:7] + text[8:]).isascii() or not (text[:4] + text[5:7] + text[8:]).isdigit():
            return None
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    def zero(v):
        return 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v

    first = {}
    for (oid,), symbol, text, o, h, l, c, v in rows:
        d = strict(text)
        if d is None:
            continue
        key = (symbol, d)
        if key not in first or oid < first[key][0]:
            first[key] = (oid, zero(o), zero(h), zero(l), zero(c), 0 if v is None else v)
    out = {}
    by_symbol = {}
    for (symbol, d), vals in first.items():
        by_symbol.setdefault(symbol, []).append((d, vals))
    for symbol, series in by_symbol.items():
        series.sort()
        closes = [vals[4] for _, vals in series]
        for i, (d, (_, o, h, l, c, v)) in enumerate(series):
            rec = {"open": o, "high": h, "low": l, "close": c, "volume": v,
                   "day_of_week": d.isoweekday() % 7 + 1, "month": d.month}
            for n in WINDOWS:
                frame = closes[max(0, i - n + 1): i + 1]
                rec[f"{n}_day_moving_avg"] = sum(frame) / len(frame)
            for k in LAGS:
                rec[f"lag_{k}"] = closes[i - k] if i >= k else None
            out[(symbol, d)] = rec
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_training_features_equal_plain_python(spark, seed):
    rows = random_store(seed)
    got = {(r["symbol"], r["date"]): r.asDict() for r in features.training_features(store_df(spark, rows)).collect()}
    want = expected_features(rows)
    assert got.keys() == want.keys()
    for key, rec in want.items():
        for col, value in rec.items():
            if isinstance(value, float):
                assert got[key][col] == pytest.approx(value, rel=1e-12, abs=1e-12), (key, col)
            else:
                assert got[key][col] == value, (key, col)
