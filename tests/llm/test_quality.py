"""Quality scores on made-up clean and noisy texts."""

import random

import numpy as np
import pyarrow as pa

from barsmith.llm import quality, text
from barsmith.llm.quality import document_frequencies, fit_quality, score_quality


def test_scores_separate_held_out_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeiourtnslm") for _ in range(rng.randrange(2, 9)))
    rows, labels = [], []
    for i in range(900):
        words = [word() for _ in range(rng.randrange(5, 80))]
        good = rng.random() < 0.7
        if not good:
            words = rng.choice([lambda: [w.upper() + "!!" for w in words], lambda: [w + "***" for w in words], lambda: [w for w in words for _ in range(9)]])()
        rows.append((i, " ".join(words), "x", i))
        labels.append((i, int(good)))
    rows += [(900, None, "x", 0), (901, "", "x", 0), (None, "some text", "x", 0), (5, "again", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, features int")
    known = spark.createDataFrame(labels[:600] + [(None, 1), (3, None), (7, 5)], "doc_id long, label int")
    model = fit_quality(docs, known, sample=500)
    assert len(model.labels) <= 502
    scored = score_quality(docs, model)
    assert scored.columns == docs.columns + ["score"]
    scores = {r.doc_id: r.score for r in scored.collect() if r.text != "again"}
    assert all(0 <= s <= 1 for s in scores.values())
    held = labels[600:]
    assert sum((scores[i] >= 0.5) == bool(y) for i, y in held) >= 0.95 * len(held)
    assert fit_quality(docs, known.limit(0)) is None
    assert score_quality(docs, None).filter("score = 0.5").count() == len(rows)
    assert score_quality(docs.limit(0), model).count() == 0


def test_words_alone_tell_quality(spark):
    """Made-up texts of both labels have the same letters, marks and word lengths, and half of their words in common."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeiourtnslm") for _ in range(6)) for _ in range(180)]
    rows = [(i, " ".join(rng.choice(words[:60] if rng.random() < 0.5 else words[60:120] if i % 3 else words[120:]) for _ in range(60)) + ".") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, label int")
    held = score_quality(docs, fit_quality(docs, labels)).filter("doc_id >= 600").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held)


def test_document_frequencies_cover_all_documents(spark):
    docs = spark.createDataFrame([("The cat, the dog",), ("CAT!",), (None,), ("dog cat",)], "text string").repartition(3)
    found = document_frequencies(docs)
    words = found[quality._WORDS:]
    assert found[0] == 4 and sorted(words[words > 0]) == [1, 2, 3]


def test_terms_do_not_depend_on_the_pass_size(monkeypatch):
    rng = random.Random(1)
    texts = pa.array([None, "", *("".join(rng.choice("ab !é\n") for _ in range(rng.randrange(300))) for _ in range(20))])
    whole = quality.Terms.of(texts)
    monkeypatch.setattr(quality, "PASS_BYTES", 7)
    monkeypatch.setattr(text, "PASS_BYTES", 5)
    for name in ("text", "term", "count"):
        assert np.array_equal(getattr(whole, name), getattr(quality.Terms.of(texts), name))


def test_score_equals_a_plain_vote(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, " ".join(rng.choice(["red", "green", "blue", "Blue!", "x9"]) for _ in range(9))) for i in range(60)], "doc_id long, text string")
    model = fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS label").filter("doc_id < 40"))
    for row in score_quality(docs, model).collect():
        mine = model.embed(quality.Terms.of(pa.array([row.text])))[0]
        votes = sorted(((float(sum(a * b for a, b in zip(mine, v))), y) for v, y in zip(model.vectors, model.labels)), reverse=True)[:model.neighbours]
        weights = [(max(c, 1e-3) ** 4, y) for c, y in votes]
        assert abs(row.score - sum(w * y for w, y in weights) / sum(w for w, _ in weights)) < 1e-2
