"""Fingerprints against a plain one-permutation MinHash and exact shares of common word sequences."""

import random
import re

from pyspark.sql import functions as F

from barsmith.llm import fingerprints
from barsmith.llm.fingerprints import BINS, WORDS, add_fingerprints, likeness


def plain_sequences(text):
    words = [w for w in re.split("[ \t\n\x0b\f\r]+", text or "") if w]
    return {tuple(words[i:i + WORDS]) for i in range(max(len(words) - WORDS, 0) + 1)}


def test_bins_keep_their_smallest_hash(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-2 ** 63, 2 ** 63) for _ in range(rng.randrange(1, 400))]) for i in range(40)]
    got = spark.createDataFrame(rows, "i int, hashes array<long>").select("i", fingerprints._filled(fingerprints._smallest_by_bin(F.col("hashes"))).alias("x"))
    for i, filled in got.collect():
        kept = {}
        for h in rows[i][1]:
            place = (h % 2 ** 64) * BINS >> 64
            kept[place] = min(kept.get(place, h), h)
        assert len(filled) == BINS and all(filled[p] == h % 256 for p, h in kept.items())
        assert set(filled) <= {h % 256 for h in kept.values()}


def test_likeness_estimates_the_common_share(spark):
    """Made-up texts that share none to all of their words."""
    rng = random.Random(2)
    rows = []
    for i in range(300):
        a = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(1, 300))]
        b = a[:int(len(a) * rng.random())] + [f"v{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(100))]
        rows.append((i, " ".join(a), "\n".join(b)))
    rows += [(300, None, ""), (301, " ", None), (302, "", "a"), (303, "a b", "a  b\t"), (304, "x " * 5000, "x " * 9000)]
    docs = spark.createDataFrame(rows, "i int, text string, other string")
    both = add_fingerprints(docs).withColumn("second", fingerprints.fingerprint("other"))
    errors = []
    for r in both.select("*", likeness("fingerprint", "second").alias("near")).collect():
        a, b = plain_sequences(r.text), plain_sequences(r.other)
        share = len(a & b) / len(a | b)
        assert re.fullmatch(f"[0-9a-f]{{{2 * BINS}}}", r.fingerprint) and 0 <= r.near <= 1
        assert (r.near == 1) if a == b else abs(r.near - share) < 0.25
        errors.append(r.near - share)
    assert abs(sum(errors)) / len(errors) < 0.01 and (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.045


def test_built_in_functions_only(spark):
    plan = add_fingerprints(spark.createDataFrame([("a",)], "text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
