"""Graph search against exact distances on made-up vectors with copies and odd rows."""

import numpy as np
import pytest

from barsmith.llm import neighbours


def test_recall_and_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 1500)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    x = (centres[rng.integers(40, size=4000)] + 0.4 * rng.normal(size=(4000, 24))).astype(np.float32)
    x[1000:2200] = x[5]  # a large group of copies
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(4000, None, 1), (4100, [0.0] * 24, 1), (4200, [float("nan")] * 24, 1), (4300, [None] * 24, 1), (4400, [float("inf")] + [1.0] * 23, 1), (None, x[3].tolist(), 1), rows[7]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int").repartition(4)
    found = neighbours.search_index(neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0")).collect()
    by = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(by) == set(range(0, 4000, 50))
    hits = 0
    for q, got in by.items():
        distance = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort([np.arange(4000), distance]) if i != q][:10]
        assert len(got) == 10 and got == sorted(got) and all(abs(s - distance[v]) < 1e-12 for s, v in got)
        hits += len({v for _, v in got} & set(best))
    assert hits >= 0.95 * 10 * len(by)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = [(r.query_id, r.rank, r.vec_id) for r in neighbours.search_index(neighbours.build_index(few), few).collect()]
    assert sorted(got) == [(1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 1), (3, 1, 2), (3, 2, 1)]
    assert neighbours.search_index(neighbours.build_index(few.limit(0)), few).count() == 0


def test_lengths_never_mix_and_large_searches_are_rejected(spark):
    mixed = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0, 0.0, 1.0]), (4, [1.0, 0.0, 1.0, 1.0]), (5, [3.0])], "vec_id long, embedding array<float>")
    index = neighbours.build_index(mixed, copies=4)
    assert sorted((r.query_id, r.vec_id) for r in neighbours.search_index(index, mixed, neighbours=3).collect()) == [(1, 2), (2, 1), (3, 4), (4, 3)]
    with pytest.raises(ValueError):
        neighbours.search_index(index, mixed, neighbours=4)
