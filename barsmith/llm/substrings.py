"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.winnowing import Units, repeats


def remove_repeated_passages(docs: DataFrame, *, min_words: int = 35, seed_words: int = 8) -> DataFrame:
    """Remove every word that lies in a passage of ``min_words`` or more words that also occurs elsewhere.

    Documents meet on winnowed anchors of ``seed_words`` words; matches grow from there both ways (see
    ``winnowing``), and overlapping repeated windows merge into the longest repeats, all copies of which go.
    Words are compared unchanged. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words,
    joined by one space) and ``kept`` (these words as text). NULL and empty texts have no words. Rows that
    repeat a text lose it like any other copies.
    """
    def finish(batch: pa.RecordBatch, units: Units, repeated: np.ndarray) -> pa.RecordBatch:
        data, bounds = units.data.tobytes(), units.bounds
        kept = []
        for i in range(batch.num_rows):
            words = slice(bounds[i], bounds[i + 1])
            stay = ~repeated[words]
            text = data[units.offsets[i]:units.offsets[i + 1]].split() if stay.any() else []
            kept.append(b" ".join(text if stay.all() else [text[j] for j in np.flatnonzero(stay)]))
        gone = np.concatenate([[0], np.cumsum(repeated)])
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_words": np.diff(bounds), "n_removed": np.diff(gone[bounds]),
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return repeats(docs, finish, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string",
                   unit="word", length=min_words, seed_length=seed_words, keep_first=False)
