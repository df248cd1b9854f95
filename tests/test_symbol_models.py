"""Models of single symbols and the trees they are made of."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.functions.boosted_trees import fit_boosted_trees
from barsmith.operators import next_close, symbol_models
from barsmith.plans import models
from barsmith.plans.common import tables
from tests.helpers import store_df, store_rows


def test_trees_learn_steps_and_find_the_best_cut():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 20, size=(600, 3)).astype(float)
    y = np.where(x[:, 1] > 7, 5.0, 1.0) + np.where(x[:, 2] > 12, 2.0, 0.0)
    model = fit_boosted_trees(x, y)
    assert np.allclose(model.predict(x), y)
    one = fit_boosted_trees(x, y, trees=1, depth=1)
    errors = {(j, c): sum(((y[m] - y[m].mean()) ** 2).sum() for m in (x[:, j] <= c, x[:, j] > c)) for j in range(3) for c in range(19)}
    assert (one.feature[0, 0], one.threshold[0, 0]) == min(errors, key=errors.get)
    same = fit_boosted_trees(np.ones((5, 2)), np.arange(5.0))
    assert np.allclose(same.predict(np.ones((2, 2))), 2) and same.predict(np.ones((0, 2))).shape == (0,)


def test_errors_and_saved_models(spark, sf01):
    got = {r.symbol: r for r in models.train_symbol_models(spark, sf01).collect()}
    rows = next_close.next_close_rows(tables(spark, sf01).bar_store).where("next_date IS NOT NULL").withColumn("train", F.expr("next_date <= DATE '2023-12-31'"))
    plain = {r.symbol: r for r in rows.groupBy("symbol").agg(
        F.count_if("train").alias("n_train"), F.count_if(~F.col("train")).alias("n_test"),
        F.sqrt(F.avg(F.when(~F.col("train"), (F.col("next_close") - F.col("close")) ** 2))).alias("last")).collect()}
    assert set(got) == {s for s, r in plain.items() if r.n_train >= 250} != set()
    for s, r in got.items():
        assert (r.n_train, r.n_test) == (plain[s].n_train, plain[s].n_test)
        assert r.rmse_last_close == (pytest.approx(plain[s].last) if r.n_test else None)
    tested = [r for r in got.values() if r.n_test]
    assert 2 * sum(r.rmse <= 2 * r.rmse_last_close for r in tested) >= len(tested)

    symbol = tested[0].symbol
    model, spec = models.load_symbol_model(spark, sf01, symbol)
    own = rows.where((F.col("symbol") == symbol) & ~F.col("train"))
    scored = symbol_models.predict_next_close(model, spec, own).join(own.select("date", "next_close"), "date")
    assert scored.agg(F.sqrt(F.avg((F.col("next_close") - F.col("predicted_next_close")) ** 2))).first()[0] == pytest.approx(tested[0].rmse)
    with pytest.raises(LookupError):
        models.load_symbol_model(spark, sf01, "no such symbol")


def test_other_symbols_never_change_a_model(spark):
    """Made-up prices: two symbols with enough days, one without."""
    price = lambda i, s: 20.0 + s + (i * 7 % 11)
    stored = {s: store_rows(s, [price(i, k) for i in range(n)], start=date(2022, 9, 1)) for k, (s, n) in enumerate({"AAA": 400, "BBB": 330, "CCC": 100}.items())}
    fit = lambda *names: {r.symbol: r for r in symbol_models.fit_symbol_models(next_close.next_close_rows(store_df(spark, [r for n in names for r in stored[n]]))).collect()}
    both = fit("AAA", "BBB", "CCC")
    assert set(both) == {"AAA", "BBB"} and both["BBB"].n_test == 0 and both["BBB"].rmse is None
    assert fit("AAA")["AAA"] == both["AAA"]
