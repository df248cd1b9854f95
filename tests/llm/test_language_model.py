"""Language-model likeness on made-up texts of two kinds, and losses that are chances."""

import random
from collections import Counter

import numpy as np

from barsmith.llm import language_model


def test_target_like_texts_score_higher(spark):
    rng = random.Random(8)
    kinds = [["river", "stone", "under", "winter", "apple"], ["kwyjibo", "zzgrub", "xqat", "vlimp", "fnord"]]
    rows = [(i, " ".join(rng.choice(kinds[(i + (rng.random() < 0.2)) % 2]) for _ in range(rng.randrange(60, 120))), 0.0) for i in range(200)]
    rows += [(200, None, 0.0), (201, "", 0.0), (None, "é?\n", 0.0), (3, "x", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    target = docs.filter("doc_id % 2 = 0 AND doc_id < 150")
    got = language_model.score_likeness(docs, target).collect()
    assert len(got) == len(rows)
    for r in got:
        if not r.n_tokens:
            assert (r.target_loss, r.background_loss, r.score) == (0, 0, 0)
    held = [r for r in got if r.doc_id is not None and 150 <= r.doc_id < 200]
    assert min(r.score for r in held if r.doc_id % 2 == 0) > max(r.score for r in held if r.doc_id % 2)
    assert language_model.score_likeness(docs.limit(0), target.limit(0)).count() == 0


def test_losses_match_plain_loop(spark):
    texts = ["the cat saw the dog", "The cat", "ñu é ñu", "the dog saw é", "the cat saw the dog"]
    docs = spark.createDataFrame([(min(i, 3), t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    sides = {"background_loss": [*texts, texts[0]], "target_loss": texts[2:4]}
    words = {w for t in texts for w in t.split()}
    got = {(r.doc_id, r.n_tokens, r.target_loss, r.background_loss) for r in language_model.score_likeness(docs, docs.filter("text IN ('ñu é ñu', 'the dog saw é')")).collect()}
    chances = {}
    for side, own in sides.items():
        pairs = Counter(p for t in own for p in zip(["", *t.split()], t.split()))
        single, before = Counter(), Counter()
        for (b, w), n in pairs.items():
            single[w] += n
            before[b] += n
        chances[side] = {(b, w): (pairs[b, w] + 5 * (single[w] + 5 / len(words)) / (single.total() + 5)) / (before[b] + 5) for b in {"", *words} for w in words}
        for b in {"", *words}:
            assert np.isclose(sum(chances[side][b, w] for w in words), 1)
    for i, text in enumerate(texts):
        loss = {s: -np.mean([np.log2(c[p]) for p in zip(["", *text.split()], text.split())]) for s, c in chances.items()}
        assert any(r[:2] == (min(i, 3), len(text.split())) and np.allclose(r[2:], (loss["target_loss"], loss["background_loss"])) for r in got)


def test_letters_of_other_scripts_and_case_count(spark):
    """Made-up texts that differ in accents or case alone."""
    rows = [(i, " ".join([("é", "ñ", "Ab", "aB")[i % 4]] * 20)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_likeness(docs, docs.filter("doc_id % 2 = 0")).collect()}
    assert min(score[i] for i in range(0, 40, 2)) > 0 > max(score[i] for i in range(1, 40, 2))


def _scores(rows):
    return sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, *(round(x, 9) for x in r[2:])) for r in rows.collect())


def test_slices_ids_and_texts_give_the_same_losses(spark, monkeypatch):
    """However many slices the texts are dealt into, and whether the target is given by its texts or by ids."""
    rng = random.Random(3)
    rows = [(i % 90, " ".join(rng.choice("abcdefghijk") * rng.randrange(1, 4) for _ in range(rng.randrange(40)))) for i in range(100)]
    docs = spark.createDataFrame([*rows, (None, "a b a"), (None, "a b a"), (95, None)], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 90, 4), 8, 777, None]], "doc_id long")
    texts = docs.join(ids, "doc_id", "left_semi")
    whole = _scores(language_model.score_likeness(docs, texts))
    monkeypatch.setattr(language_model, "SLICE_BYTES", 300)
    assert len(whole) == 103
    assert whole == _scores(language_model.score_likeness(docs, texts)) == _scores(language_model.score_likeness(docs, ids))


def test_word_pairs_travel_packed(spark):
    """Scoring shuffles less than 16 bytes for each word, the least that a row for each pair of words in a document would take."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"{rng.randrange(3000)}" for _ in range(500))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.filter("doc_id % 3 = 0").localCheckpoint()

    def shuffled():
        # Task figures arrive shortly after a job's end.
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark.sparkContext._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()

    before = shuffled()
    assert language_model.score_likeness(docs, target).count() == 400
    assert 0 < shuffled() - before < 16 * 400 * 500
