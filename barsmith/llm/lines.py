"""Removal of runs of lines that occurred earlier in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.winnowing import Units, repeats


def remove_repeated_lines(docs: DataFrame, *, min_lines: int = 3, min_words: int = 20) -> DataFrame:
    """Delete every run of consecutive lines that occurred earlier, and keep its first copy.

    A run counts if it has ``min_lines`` lines or ``min_words`` words, so one long line is enough.
    Window minima over line hashes are the fingerprints that find the runs (see ``winnowing``). Earlier means
    in a document with a smaller ``doc_id``, or further up in the same one. Lines are compared without the
    white space around them; lines of white space alone do not count and stay.

    Returns one row per document: ``doc_id``, ``n_lines``, ``n_removed`` and ``kept``, the text without the
    deleted lines (NULL for a NULL text). Rows with equal ids, and all rows without one, are treated as one
    place in the corpus: none of them is earlier than the others.
    """
    def finish(batch: pa.RecordBatch, units: Units, repeated: np.ndarray) -> pa.RecordBatch:
        gone = np.concatenate([[0], np.cumsum(repeated)])
        removed = np.diff(gone[units.bounds])
        texts = batch.column("text").to_pylist()
        for i in np.flatnonzero(removed):
            # Whole lines go: from the end of the line before to the end of this one.
            text = units.data[units.offsets[i]:units.offsets[i + 1]].tobytes()
            flags = iter(repeated[units.bounds[i]:units.bounds[i + 1]])
            texts[i] = b"\n".join(x for x in text.split(b"\n") if not x.strip() or not next(flags)).decode()
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_lines": np.diff(units.bounds),
                                           "n_removed": removed, "kept": pa.array(texts, pa.string())})

    return repeats(docs, finish, "doc_id long, n_lines long, n_removed long, kept string",
                   unit="line", length=min_lines, seed_length=1, keep_first=True, min_words=min_words)
