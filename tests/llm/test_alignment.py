"""Token alignment against plain loops over whole texts."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from barsmith.llm import alignment, jobs
from barsmith.llm.tokens import BYTE_OF


def plain_alignment(texts):
    """Groups of each text, from one call of each tokenizer for the whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    out = []
    for text in texts:
        groups = []
        if text:
            a = one.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(BYTE_OF[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
            b = [(i, bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()) for i in two.encode(text)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                ends = lambda ids: np.cumsum([len(x) for _, x in ids]).tolist()
                common = sorted(set(ends(a)) & set(ends(b)))
                place = lambda ids, end: bisect_left(ends(ids), end) + 1
                cuts = [(0, 0), *((place(a, e), place(b, e)) for e in common)]
                groups = [([i for i, _ in a[p:r]], [i for i, _ in b[q:s]]) for (p, q), (r, s) in zip(cuts, cuts[1:])]
        out.append(groups)
    return out


def made_up_texts(rng):
    parts = ["word", "Wörter", "words,", "don't", " ", "  ", "\n", "\n\n", "\t", "12345", "日本語", "▁", " ", "<|endoftext|>", "</s>", "<0x41>", "\U0001f600", "é", "!!!", "a" * 50, "\r\n", "　", "x=1;", "\x00", "\x1c"]
    return [None, "", " ", "a", "\n", *("".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(300))]


def test_alignment_equals_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PASS_LINKS", 30)
    texts = made_up_texts(random.Random(6)) + ["the same text"] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, a_ids string").repartition(5)
    aligned = alignment.align_tokens(docs, jobs.tokenizer_definition(), jobs._tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in alignment.describe_alignment(aligned, alignment.count_links(aligned)).collect()}
    plain = plain_alignment(texts)
    assert len(got) == len(texts) and sum(map(bool, plain)) > 100
    counts = Counter((a[-1], b[-1]) for groups in plain for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, groups in enumerate(plain):
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join("|".join(",".join(map(str, x)) for x in pair) for pair in groups)
        assert tuple(got[i]) == (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                                 sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                                 hashlib.sha256(written.encode()).hexdigest() if groups else ""), texts[i]


def test_new_words_are_tokenized_together():
    """One call for each word takes many times as long as one for all of them. The words and what ends the texts are made up."""
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.calls = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.calls += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    texts = [" ".join(f"w{i * i}" for i in range(2000)) + end for end in ("", "\n", " x \t", "  ")]
    aligner, alone = (alignment.Aligner(jobs.tokenizer_definition(), jobs._tokenizer_file("piece_bpe_32k.model")) for _ in range(2))
    aligner._a = Counting(aligner._a)
    together = aligner.align(texts)
    assert aligner._a.calls <= 2 * len(texts)
    for (values, ends), *single in zip(together, *(alone.align([t]) for t in texts)):
        assert values.tolist() == [x for v, _ in single for x in v.tolist()]
        assert np.diff(ends, prepend=0).tolist() == [e[0] for _, e in single]


def test_frequent_words_are_kept():
    """A full memory keeps the words met often. All words are made up."""
    common, model = " ".join(f"often{i}" for i in range(20)), (jobs.tokenizer_definition(), jobs._tokenizer_file("piece_bpe_32k.model"))
    small, large = alignment.Aligner(*model, remember=1000), alignment.Aligner(*model)
    for i in range(20):
        texts = [common, f"{common} " + " ".join(f"rare{i}x{j}" for j in range(60)), None]
        for (values, ends), (same, same_ends) in zip(small.align(texts), large.align(texts)):
            assert values.tolist() == same.tolist() and ends.tolist() == same_ends.tolist()
        small._forget()
        assert set(small._codes) == {f" often{i}" for i in range(20)}


@pytest.mark.parametrize("seed", range(5))
def test_shared_values_of_rising_lists(seed):
    rng = np.random.default_rng(seed)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        hints = [np.maximum(np.searchsorted(y, x) - rng.integers(0, 9, len(x)), 0) for x, y in ((a, b), (b, a))]
        places = alignment.intersect(a, b, *hints)
        assert a[places[0]].tolist() == b[places[1]].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_tokens(docs, jobs.tokenizer_definition(), jobs._tokenizer_file("piece_bpe_32k.model"))
    assert alignment.describe_alignment(aligned, alignment.count_links(aligned)).count() == 0
