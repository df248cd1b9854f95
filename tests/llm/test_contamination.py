"""Benchmark passages planted in made-up documents, and edit counts against a plain table."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from barsmith.llm import contamination


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_edits():
    rng = random.Random(0)
    for _ in range(30):
        item, text = [rng.randrange(4) for _ in range(6)], [rng.randrange(4) for _ in range(11)]
        assert contamination.edits(np.array([item]), np.array([text]))[0] == plain_edits(item, text)


def test_planted_passages(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(15, 50)))) for i in range(40)]
    rows, planted = [], {}
    for i in range(400):
        text = [word() for _ in range(rng.randrange(200))]
        if i % 2:
            item, passage = rng.choice(items)
            passage = passage.split()
            limit = int(0.2 * len(passage) + 1e-9)
            changes = rng.choice([0, 0, limit // 2, limit])
            for at in rng.sample(range(len(passage)), changes):
                passage[at] = f"new{rng.randrange(99)}"
            at = rng.randrange(len(text) + 1)
            text[at:at] = [x.upper() + rng.choice(["", ",", "."]) for x in passage]
            planted[i] = (item, changes)
        rows.append((i, " ".join(text), 1))
    rows += [(1000, None, 1), (1001, "", 1), (None, items[0][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items + [(77, None), (78, ""), (79, "the"), (None, items[5][1])], "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert all((d, item) in pairs for d, (item, changes) in planted.items() if not changes)
    hit = [(d, item) in pairs for d, (item, changes) in planted.items() if changes]
    assert sum(hit) >= 0.95 * len(hit)
    assert {d for d, _ in pairs} <= set(planted) | {None}
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 2000)
    clean = contamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    left = {r.doc_id for r in clean.collect()}
    assert {1000, 1001} <= left and None not in left and {i for i in range(0, 400, 2)} <= left
    assert contamination.find_contamination(docs, benchmark.limit(0)).count() == 0
    assert contamination.find_contamination(docs.limit(0), benchmark).count() == 0


def made_up_table(rng):
    """Made-up items and documents; some documents hold an item with edits, at their end with words missing, or little else."""
    word = lambda: f"w{rng.randrange(60)}" if rng.random() < 0.5 else f"v{rng.randrange(3000)}"
    items = [(i, [word() for _ in range(rng.randrange(5, 40))]) for i in range(30)]
    docs = []
    for i in range(300):
        text = [word() for _ in range(rng.randrange(60))]
        if i % 3:
            passage = list(rng.choice(items)[1])
            for _ in range(rng.randrange(int(0.2 * len(passage) + 1e-9) + 1)):
                at, kind = rng.randrange(len(passage)), rng.randrange(3)
                passage[at:at + (kind != 1)] = [] if kind == 0 else [word()]
            text = text + passage if i % 3 == 1 else text[:3] + passage + text[3:]
        docs.append((i, " ".join(text)))
    return items, docs


def test_results_equal_a_plain_search_for_any_partitioning(spark, monkeypatch):
    items, rows = made_up_table(random.Random(8))
    number = {}
    code = lambda words: np.array([[number.setdefault(w, len(number)) for w in words]]).reshape(1, -1)
    real = {(d, i): int(contamination.edits(code(item), code(text.split()))[0]) for d, text in rows for i, item in items}
    real = {k: v for k, v in real.items() if v <= 0.2 * len(items[k[1]][1]) + 1e-9}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items], "item_id long, text string")
    results = []
    for parts, stretch, cells in ((1, 1 << 21, 1 << 22), (64, 1 << 21, 1 << 22), (300, 1 << 21, 50), (2, 97, 1000)):
        monkeypatch.setattr(contamination, "STRETCH", stretch)
        monkeypatch.setattr(contamination, "CELLS", cells)
        results.append({(r.doc_id, r.item_id): r.edits for r in contamination.find_contamination(docs.repartition(parts), benchmark).collect()})
    assert all(r == results[0] for r in results)
    assert results[0].items() <= real.items()
    assert len(results[0]) >= 0.95 * len(real) and all(k in results[0] for k, v in real.items() if v == 0)


def test_short_items_match_only_whole_documents(spark):
    docs = spark.createDataFrame([(1, "Yes, it is!"), (2, "it is yes it is"), (3, "it is"), (4, "yes it is so")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "yes it is"), (8, "It is."), (9, "yes it is")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_contamination(docs, benchmark).collect()} == {(1, 7), (1, 9), (3, 8)}


def test_memory_follows_the_words_of_a_repeated_passage():
    """A made-up text that consists of one benchmark passage thousands of times."""
    passage = " ".join(f"w{i}" for i in range(40))
    index = contamination.PassageIndex([passage], similarity=0.8, recall=0.95, min_words=5)
    tracemalloc.start()
    row, item, distance = index.find(pa.array([" ".join([passage] * 5000)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (row.tolist(), item.tolist(), distance.tolist()) == ([0], [0], [0])
    assert peak < 250e6
