"""Cross-entropy difference between a target and a background language model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.text import mix, word_hashes

#: Text bytes whose words one task counts, or scores, at a time.
SLICE_BYTES = 8 << 20
#: Weight, in occurrences, of the simpler model on which each model leans.
SMOOTHING = 5.0

#: What stands before the first word of a text.
_START = np.uint64(0)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def _pack(values: np.ndarray) -> bytes:
    """64-bit values as bytes that take little room: the first bytes of all values, then the second ones, and so on, compressed."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: pa.Scalar, n: int, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 8 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).reshape(n)


def _texts(table: pa.Table, column: str = "text") -> pa.Array:
    """A group's texts; one without rows comes without columns."""
    return table[column].combine_chunks().cast(pa.large_string()) if len(table) else pa.array([], pa.large_string())


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different words (odd keys) and pairs of a word and the one before it (even keys) of some texts, in rising order; for each
    occurrence, the places of its pair, its word and the word before; and each text's number of occurrences."""
    word, bounds = word_hashes(texts, plain=False)
    before = np.concatenate([[_START], word[:-1]])[:len(word)]
    before[bounds[:-1][np.diff(bounds) > 0]] = _START
    keys, places = np.unique(np.concatenate([mix(before * _ODD + word) & ~_ONE, word | _ONE, before | _ONE]), return_inverse=True)
    return keys, places.reshape(3, -1), np.diff(bounds)


def _count(part_edges: np.ndarray, number: int, texts: pa.Array, background: np.ndarray, target: np.ndarray) -> pa.Table:
    """Count the words and pairs of slice ``number``, whose texts count ``background`` and ``target`` times in the two models.

    Returns a row for each range of keys: the keys' steps and four counts of each key, packed. The first two count its occurrences
    on both sides, the others those of a word before another one.
    """
    keys, places, sizes = _keys(texts)
    counts = [np.bincount(seen.ravel(), np.tile(np.repeat(side, sizes), len(seen)), len(keys)).astype(np.int64)
              for seen in (places[:2], places[2:]) for side in (background, target)]
    cuts = np.concatenate([[0], np.searchsorted(keys, part_edges), [len(keys)]])
    ranges = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    return pa.table({"slice": pa.array([number] * len(ranges), pa.int32()), "part": pa.array(range(len(ranges)), pa.int32()), "n": np.diff(cuts),
                     "steps": [_pack(np.diff(keys[r], prepend=_START)) for r in ranges],
                     "counts": pa.array([[_pack(c[r]) for c in counts] for r in ranges], pa.list_(pa.binary()))})


def add_up(counted: DataFrame) -> DataFrame:
    """Add up the counts of equal keys over all slices, and give each slice the sums for its own keys, with the part's number of
    different words and their occurrences on both sides."""
    def add(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_numpy()
        keys = [np.cumsum(_unpack(s, n, np.uint64), dtype=np.uint64) for s, n in zip(table["steps"], sizes)]
        keys, places = np.unique(np.concatenate(keys), return_inverse=True)
        stops = np.cumsum(sizes)
        answers, totals = [[] for _ in sizes], []
        for i in range(4):
            counts = np.concatenate([_unpack(c[i], n) for c, n in zip(table["counts"], sizes)])
            sums = np.bincount(places, counts, len(keys)).astype(np.int64)
            totals.append(sums[(keys & _ONE) == 1])
            for answer, size, stop in zip(answers, sizes, stops):
                answer.append(_pack(sums[places[stop - size:stop]]))
        totals = [np.count_nonzero(totals[0] + totals[1]), totals[0].sum(), totals[1].sum()]
        return pa.table({"slice": table["slice"], "part": table["part"], "n": sizes, "counts": pa.array(answers, pa.list_(pa.binary())),
                         "totals": pa.array([totals] * len(sizes), pa.list_(pa.int64()))})

    return counted.groupBy("part").applyInArrow(add, "slice int, part int, n long, counts array<binary>, totals array<long>")


def _score(docs: pa.Table, sums: pa.Table) -> pa.Table:
    """Score the texts of one slice by the sums for its keys."""
    if not len(docs):
        return docs
    _, places, sizes = _keys(_texts(docs))
    sums = sums.sort_by("part")
    counts = [np.concatenate([_unpack(c[i], n) for c, n in zip(sums["counts"], sums["n"].to_numpy())]) for i in range(4)]
    words, *occurrences = np.sum(sums["totals"].to_pylist(), axis=0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    pair, word, before = places
    losses = []
    for own, as_before, total in zip(counts[:2], counts[2:], occurrences):
        single = (own[word] + SMOOTHING / max(words, 1)) / (total + SMOOTHING)
        loss = -np.log2((own[pair] + SMOOTHING * single) / (as_before[before] + SMOOTHING))
        losses.append(np.bincount(text, loss, len(sizes)) / np.maximum(sizes, 1))
    background, target = losses
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": sizes, "target_loss": target, "background_loss": background, "score": background - target})


def score_likeness(docs: DataFrame, target: DataFrame) -> DataFrame:
    """How much better a model of ``target`` predicts each document than a model of all ``docs`` does.

    ``target`` has texts of its own (``text``), or only the ids (``doc_id``) of the documents that it is made of. Both models predict
    each word from the one before it, with the same words and smoothing, and are counted over every text of their side: pairs lean
    on single words, and these on an even chance for all words of both sides. Words are compared unchanged. Returns one row per
    document: ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` (bits per word) and ``score``, background minus
    target: above 0, the document is more like the target. NULL and empty texts have no tokens, losses of 0 and score 0. An
    empty target predicts all words alike.

    The counts grow with the corpus and stay distributed. Documents are dealt into slices once; each slice sends its different
    words and pairs, not their occurrences, to be added up, and gets the sums back in the same order.
    """
    own_texts = "text" in target.columns
    n = sum(x.agg(F.sum(F.octet_length("text"))).first()[0] or 0 for x in (docs, target)[:1 + own_texts]) // SLICE_BYTES + 1
    # Equal ids share a slice; rows without an id are dealt by their texts.
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    docs = docs.select(F.pmod(key, F.lit(n)).cast("int").alias("slice"), "doc_id", "text").repartition("slice")
    edges = np.array([(i << 64) // n for i in range(1, n)], np.uint64)

    def count(key: tuple, docs: pa.Table, good: pa.Table) -> pa.Table:
        """The slice's documents, and the target's texts or ids in it."""
        own, chosen = _texts(docs), np.zeros(len(docs))
        if not own_texts and len(docs) and len(good):
            chosen = pc.is_in(docs["doc_id"], good["chosen"].combine_chunks()).to_numpy()
        counted = [_count(edges, key[0].as_py(), own, np.ones(len(docs)), chosen)]
        if own_texts and len(good):
            # Counted by themselves, as a slice's sums must be for the keys of its documents alone.
            counted.append(_count(edges, -1, _texts(good, "chosen"), np.zeros(len(good)), np.ones(len(good))))
        return pa.concat_tables(counted)

    dealt = F.pmod(F.xxhash64(*target.columns) if own_texts else F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("slice")
    chosen = target.select(dealt, F.col("text" if own_texts else "doc_id").alias("chosen")).filter("chosen IS NOT NULL")
    counted = docs.groupBy("slice").cogroup(chosen.groupBy("slice")).applyInArrow(count, "slice int, part int, n long, steps binary, counts array<binary>")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, target_loss double, background_loss double, score double"
    return docs.groupBy("slice").cogroup(add_up(counted).filter("slice >= 0").groupBy("slice")).applyInArrow(_score, schema)
