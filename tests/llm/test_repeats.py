"""Repeated passages and lines against plain loops over small made-up texts."""

import hashlib
import random
from collections import defaultdict

from barsmith.llm.lines import remove_repeated_lines
from barsmith.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id long, text string, kept string, runs int"


def corpus(seed: int, joiner: str, alphabet: int):
    """Made-up documents that share passages, with copies, NULLs, blanks, periodic text and equal ids."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(alphabet)}"
    passages = [[word() for _ in range(rng.randrange(3, 30))] for _ in range(6)]
    rows = []
    for i in range(60):
        units = []
        for _ in range(rng.randrange(5)):
            units += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(20))]
        rows.append((i, joiner.join(units)))
    rows += [(60, rows[3][1]), (61, rows[3][1]), (62, None), (63, ""), (64, " \n\t "), (65, joiner.join(["a"] * 40)),
             (66, joiner.join(["a", "b"] * 20)), (67, "ein Wort é x " + joiner.join(passages[0])), (None, rows[5][1])]
    return [(i, t, "x", 1) for i, t in rows]


def test_passages_match_plain_loop(spark):
    length = 9
    for seed, alphabet in ((1, 400), (2, 3)):
        rows = corpus(seed, " ", alphabet)
        words = [(t or "").encode().split() for _, t, *_ in rows]
        seen = defaultdict(int)
        for w in words:
            for s in range(len(w) - length + 1):
                seen[tuple(w[s:s + length])] += 1
        expected = []
        for (i, *_), w in zip(rows, words):
            gone = {s + j for s in range(len(w) - length + 1) if seen[tuple(w[s:s + length])] > 1 for j in range(length)}
            kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
            expected.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
        got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), min_words=length, seed_words=3)
        order = lambda r: (r[0] is None, r[0])
        assert sorted(map(tuple, got.collect()), key=order) == sorted(expected, key=order)


def test_lines_match_plain_loop(spark):
    for seed, alphabet in ((3, 300), (4, 2)):
        rows = [r for r in corpus(seed, "\n", alphabet) if r[0] is not None]
        seen, expected = set(), []
        for i, text, *_ in rows:
            lines = [x for x in (text or "").encode().split(b"\n") if x.strip()]
            gone = set()
            for s in range(len(lines) - 2):
                run = tuple(x.strip() for x in lines[s:s + 3])
                gone |= {s, s + 1, s + 2} if run in seen else set()
                seen.add(run)
            expected.append((i, len(lines), len(gone)))
        got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3))
        assert sorted((r.doc_id, r.n_lines, r.n_removed) for r in got.collect()) == expected


def test_long_lines_match_plain_loop(spark):
    rng = random.Random(6)
    pool = [" ".join(f"{i}w{j}" for j in range(rng.choice([1, 4, 9, 12, 30]))) for i in range(25)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 5)))) for i in range(80)]
    seen, expected = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for s in range(len(lines)):
            for e in range(s + 1, min(s + 3, len(lines)) + 1):
                run = tuple(lines[s:e])
                if e - s == 3 or len(" ".join(run).split()) >= 20:
                    gone |= set(range(s, e)) if run in seen else set()
                    seen.add(run)
        expected[i] = "\n".join(x for j, x in enumerate(lines) if j not in gone)
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.kept for r in got.collect()} == expected


def test_kept_lines(spark):
    rows = [(1, "a\nb\n\nc\nd"), (2, "x\n a\nb \nc\n\ny"), (3, None)]
    got = {r.doc_id: r.kept for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "a\nb\n\nc\nd", 2: "x\n\ny", 3: None}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeated_lines(empty).count() == 0
