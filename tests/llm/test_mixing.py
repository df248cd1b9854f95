"""Mixing: targets against the rule they follow, totals near the targets, equal reruns."""

import random

import numpy as np

from barsmith.llm import mixing


def targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0):
    """Reshare what a source can't take until none is above its limit."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(w for s, w in weight.items() if s not in full)
        got = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in sizes}
        over = {s for s in sizes if got[s] > most * sizes[s] * (1 + 1e-12)} - full
        if not over:
            return got
        full |= over


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 200)
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        source = rng.choice(["a"] * 9 + ["b", "c", "é", None, "z"])
        rows.append((i, source, " ".join(["w"] * rng.choice([0, 1, 3, 10, 10, 40, 90])), 7))
    rows += [(3000, "void", None, 7), (3000, "void", "", 7), (None, "a", "x y", 7), (5, *rows[5][1:]), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = mixing.plan_mix(docs).collect()
    assert len(got) == len(rows)
    source = {(r[0], len((r[2] or "").split())): r[1] for r in rows}
    sizes, taken, seen = {}, {}, {}
    for r in got:
        s = source[r.doc_id, r.size]
        sizes[s], taken[s], seen[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken, r.target
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
    for s, target in targets(sizes).items():
        assert abs(seen[s] - target) < 1e-6 * (1 + target)
        assert abs(taken[s] - target) <= 180, (s, taken[s], target)
    again = mixing.plan_mix(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(0)
    chance, size = rng.random(500), rng.integers(0, 50, 500).astype(float)
    after = mixing.fly(chance, size, rng)
    assert ((after > 0) & (after < 1)).sum() <= 2
    assert abs(after.sum() - chance.sum()) < 1e-6 and abs(after @ size - chance @ size) < 1e-4
