"""Fingerprints, their links and groups against plain loops over made-up values."""

import random

import xxhash

from barsmith.llm import simhash
from barsmith.llm.components import connected_components


def components(n, linked):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_fingerprint_matches_definition():
    for text in ("One TWO three four five six", "a b", "É x y z é", "a a a a a a a"):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_links_connect_like_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)} | {0}
    for _ in range(260):  # drifting copies: chains and dense groups
        x = rng.choice(sorted(values))
        for _ in range(rng.randrange(1, 6)):
            x ^= 1 << rng.randrange(64)
        values.add(x)
    values = sorted(values)
    expected = components(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= 4)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for block in (4096, 20):
        monkeypatch.setattr(simhash, "BLOCK", block)
        links = [(r.a, r.b) for r in simhash.fingerprint_links(frame).collect()]
        at = {v: i for i, v in enumerate(signed)}
        pairs = {(max(at[a], at[b]), min(at[a], at[b])) for a, b in links}
        assert components(len(values), lambda i, j: (i, j) in pairs) == expected


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_groups_and_kept_documents(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base, "x"), (3, base + " end", "x"), (9, "other words here", "x"), (4, None, "x"), (6, "", "x"), (None, base, "x"),
            (5, base, "x"), (None, "alone without id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (5, 3), (3, 3), (9, 9), (4, 4), (6, 4), (None, 3), (None, None)], key=str)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id) for r in kept.collect())) == ["3", "4", "9", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
