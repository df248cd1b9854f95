"""Token blocks: ids equal the tokenizer's own, and every way to read them back agrees."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from barsmith.llm import tokens


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


def texts():
    rng = random.Random(6)
    blanks = [" ", "  ", "\n", "\n ", " \n", "\t", "\xa0", "　", "\x1c", "\x85", "   \n\n  ", "​"]
    parts = ["word", "don't", "it's", "A1b2", "é", "日本語", "***", "!!", "'s", "🙂", "\x00", "x" * 300, "12345"]
    made = ["".join(rng.choice(parts if rng.random() < 0.6 else blanks) for _ in range(rng.randrange(60))) for _ in range(300)]
    return made + [None, "", " ", "a <|endoftext|> b", "the same text " * 3000, "the same text " * 3000]


def test_round_trip(spark):
    rows = [(7 * i % 1000, t, 1) for i, t in enumerate(texts())] + [(7, "again", 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    blocks = tokens.write_tokens(docs, definition())
    plain = Tokenizer.from_str(definition())
    got = sorted(tokens.read_tokens(blocks).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    expected = {}
    for i, t, _ in rows:
        expected.setdefault(i, []).append(plain.encode(t or "", add_special_tokens=False).ids + [0])
    at = 0
    for r in got:
        read = np.frombuffer(r.ids, "<u4").tolist()
        expected[r.doc_id].remove(read)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(read), zlib.crc32(r.ids))
        at += len(read)
    assert not any(expected.values())
    assert tokens.read_tokens(tokens.write_tokens(docs.limit(0), definition())).count() == 0


def test_compression_and_random_access():
    encoder = tokens.Encoder(definition(), remember=10)
    for _ in range(2):
        ids, ends = encoder.encode(texts())
        symbols, symbol_ends, rules = tokens.compress(ids, ends, encoder.vocabulary)
        assert len(symbols) < len(ids) / 2
        block = tokens.Block(encoder.vocabulary, 4, rules.astype("<u4").tobytes(), tokens.expansion_lengths(rules, encoder.vocabulary).astype("<u4").tobytes(),
                             symbols.astype("<u4").tobytes(), symbol_ends.astype("<u4").tobytes())
        documents = np.split(ids, ends[:-1])
        assert len(block) == len(documents) and all(map(np.array_equal, block.documents(), documents))
        for i, document in enumerate(documents):
            for start, stop in ((0, None), (2, 5), (len(document) - 1, None), (len(document) // 2, len(document) // 2 + 9)):
                assert np.array_equal(block.read(i, start, stop), document[start:stop]), (i, start, stop)


def test_rules_build_on_rules():
    """A made-up periodic text shrinks to a few symbols, for small and large vocabularies, and no rule crosses a document's end."""
    for first in (10, 70_000):
        ids = np.tile(np.array([3, 5, 7], np.uint32), 4000)
        symbols, ends, rules = tokens.compress(ids, np.array([6000, 12000]), first)
        lengths = tokens.expansion_lengths(rules, first)
        assert len(symbols) < 40 and lengths.max() > 500 and len(ends) == 2
        assert np.array_equal(tokens.expand(symbols, rules, first), ids) and np.array_equal(tokens.expand(symbols[:ends[0]], rules, first), ids[:6000])
