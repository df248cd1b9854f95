"""Text quality by the votes of the most similar labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.text import PASS_BYTES, passes, text_bytes, word_hashes

#: Byte kinds, whose pairs are terms: digit, upper, lower, non-ASCII, space, line end, other control, then each
#: punctuation mark (the last ones share a kind).
_KINDS = 32
_KIND = np.full(256, 6, np.uint8)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:], _KIND[32], _KIND[10] = 0, 1, 2, 3, 4, 5
for _i, _mark in enumerate(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"):
    _KIND[_mark] = min(7 + _i, _KINDS - 1)
#: Number of terms. The first one stands for the document itself, then come the pairs of byte kinds, a word that
#: repeats the one before it, and the words by hash.
TERMS = 1 << 16
_AGAIN = 1 + _KINDS * _KINDS
_WORDS = _AGAIN + 1
#: How much more than a word a term of form (a pair of byte kinds or a repeat) counts: a text has few kinds of them.
FORM_WEIGHT = 3.0
#: Text bytes and rows of one block, which is compared with thousands of vectors.
BLOCK = {"max_bytes": 1 << 20, "max_rows": 512}


class Terms:
    """How often each text has each term: parallel arrays, ordered by text and term."""

    def __init__(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, size: int):
        self.text, self.term, self.count, self.size = text, term, count, size

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        """Counts over whole texts; NULL and empty ones have no terms."""
        data, offsets = text_bytes(texts)
        rows = np.arange(len(texts))
        codes, counts = [], []

        def add(text: np.ndarray, term: np.ndarray | int) -> None:
            code, count = np.unique(text * TERMS + term, return_counts=True)
            codes.append(code)
            counts.append(count)

        for start in range(0, len(data), PASS_BYTES):
            end = min(start + PASS_BYTES + 1, len(data))
            kind, text = _KIND[data[start:end]].astype(np.int64), np.repeat(rows, np.diff(np.clip(offsets, start, end)))
            same = text[1:] == text[:-1]
            add(text[1:][same], 1 + (kind[:-1] * _KINDS + kind[1:])[same])
        word, bounds = word_hashes(texts, plain=False)
        text = np.repeat(rows, np.diff(bounds))
        add(text[1:][(word[1:] == word[:-1]) & (text[1:] == text[:-1])], _AGAIN)
        word, bounds = word_hashes(texts)
        add(np.repeat(rows, np.diff(bounds)), (word % np.uint64(TERMS - _WORDS)).astype(np.int64) + _WORDS)
        code, place = np.unique(np.concatenate(codes), return_inverse=True)
        return cls(code // TERMS, code % TERMS, np.bincount(place, np.concatenate(counts), len(code)), len(texts))

    def weighted(self, rarity: np.ndarray) -> np.ndarray:
        """The entries of unit rows: damped counts times the rarity of their term."""
        value = (1 + np.log(self.count)) * rarity[self.term]
        norm = np.sqrt(np.bincount(self.text, value ** 2, self.size))
        return value / np.maximum(norm, 1e-9)[self.text]


def _product(row: np.ndarray, column: np.ndarray, value: np.ndarray, size: int, dense: np.ndarray) -> np.ndarray:
    """A sparse matrix with ``size`` rows times a dense one."""
    out = np.empty((size, dense.shape[1]), np.float32)
    for i in range(dense.shape[1]):
        out[:, i] = np.bincount(row, value * dense[column, i], size)
    return out


def _axes(terms: Terms, value: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors of the weighted counts, by subspace iteration over the terms that occur."""
    found, column = np.unique(terms.term, return_inverse=True)
    axes = np.random.default_rng(0).standard_normal((len(found), min(dimensions, terms.size, len(found)))).astype(np.float32)
    for _ in range(4):
        left, _ = np.linalg.qr(_product(terms.text, column, value, terms.size, axes))
        axes, _ = np.linalg.qr(_product(column, terms.text, value, len(found), left))
    out = np.zeros((TERMS, axes.shape[1]), np.float32)
    out[found] = axes
    return out


@dataclass
class QualityModel:
    """Labelled documents as unit vectors in a latent-semantic space. ``labels`` holds 0 or 1 for each."""

    rarity: np.ndarray
    axes: np.ndarray
    centre: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, terms: Terms, frequencies: np.ndarray, labels: np.ndarray, dimensions: int = 32, neighbours: int = 15) -> QualityModel:
        """``frequencies`` tells how many documents of the corpus have each term."""
        rarity = np.log((frequencies[0] + 1) / (frequencies + 1)).astype(np.float32)
        rarity[:_WORDS] *= FORM_WEIGHT
        axes = _axes(terms, terms.weighted(rarity), dimensions)
        model = cls(rarity, axes, np.zeros(axes.shape[1], np.float32), np.zeros((0, 0), np.float32), labels.astype(np.float32), neighbours)
        model.centre = model._place(terms).mean(axis=0)
        model.vectors = model.embed(terms)
        return model

    def _place(self, terms: Terms) -> np.ndarray:
        return _product(terms.text, terms.term, terms.weighted(self.rarity), terms.size, self.axes) - self.centre

    def embed(self, terms: Terms) -> np.ndarray:
        rows = self._place(terms)
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.float32(1e-9))

    def score(self, terms: Terms) -> np.ndarray:
        """The share of label 1 among the nearest labelled vectors, each weighted by its cosine to the power 4."""
        cosine = self.embed(terms) @ self.vectors.T
        k = min(self.neighbours, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-3).astype(float) ** 4
        return (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)


def document_frequencies(docs: DataFrame, parts: int = 64) -> np.ndarray:
    """How many documents have each term, over every whole ``text``; the first entry counts all documents.

    Each task adds up its own part and sends it as ``parts`` arrays, which are then added up place by place.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, np.int64)
        for batch in passes(batches):
            total += np.bincount(Terms.of(batch.column("text")).term, minlength=TERMS)
            total[0] += batch.num_rows
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "counts": [x.tobytes() for x in total.reshape(parts, -1)]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in rows.column("counts"))
        return pa.table({"part": rows.column("part")[:1], "counts": [total.tobytes()]})

    schema, out = "part int, counts binary", np.zeros((parts, TERMS // parts), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        out[row.part] = np.frombuffer(row.counts, np.int64)
    return out.ravel()


def fit_quality(docs: DataFrame, labels: DataFrame, *, sample: int = 4096) -> QualityModel | None:
    """Fit on at most ``sample`` labelled documents, those whose ids have the smallest hashes, and on the term
    frequencies of all ``docs``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; other values and NULLs take no part); ``docs`` has ``doc_id`` and ``text``.
    Of texts with equal ids and labels, the one with the smallest hash counts. The driver receives the term counts of the
    chosen documents, six bytes for each of their distinct terms. None if no labelled document exists.
    """
    chosen = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", "label").distinct().orderBy(F.xxhash64("doc_id"), "label").limit(sample)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches, **BLOCK):
            terms = Terms.of(batch.column("text"))
            ends = np.searchsorted(terms.text, np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in ("doc_id", "label", "hash")},
                                              "terms": pa.array([r.astype(np.uint16).tobytes() for r in np.split(terms.term, ends)], pa.binary()),
                                              "counts": pa.array([r.astype(np.float32).tobytes() for r in np.split(terms.count, ends)], pa.binary())})

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", F.col("label").cast("int").alias("label"), F.xxhash64("text").alias("hash"), "text")
             .mapInArrow(rows, "doc_id long, label int, hash long, terms binary, counts binary")
             .groupBy("doc_id", "label").agg(F.min_by(F.struct("terms", "counts"), "hash").alias("x"))
             .select("doc_id", "label", "x.terms", "x.counts").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")]))
    if not found.num_rows:
        return None
    sizes = np.array([len(x.as_py()) // 2 for x in found["terms"]])
    term, count = (np.frombuffer(b"".join(found[k].to_pylist()), t) for k, t in (("terms", np.uint16), ("counts", np.float32)))
    labelled, size = found["label"].to_numpy(), found.num_rows
    del found
    return QualityModel.fit(Terms(np.repeat(np.arange(size), sizes), term, count, size), document_frequencies(docs), labelled)


def score_quality(docs: DataFrame, model: QualityModel | None, column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for the whole ``text``; higher means that label 1 is likelier.

    Only the text counts: its words, the pairs of letters, digits and marks in it, and words that repeat the one
    before. NULL and empty texts are scored as a text without any terms. Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(column, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(Terms.of(part.column(0))) for part in passes(iter([batch]), **BLOCK))]))

    return docs.withColumn(column, score("text"))
