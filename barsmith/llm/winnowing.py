"""Repeated stretches of words or lines, found from winnowed anchors.

Of every window of ``length`` units, the seed (``seed_length`` units) with
the smallest hash is the window's anchor. The choice depends on the window's
content alone, so equal windows anywhere in the corpus have equal anchors:
documents are joined on anchors, and no repeat is missed. Neighbouring
windows with the same anchor form a run, so a text has about
``2 / (length - seed_length + 2)`` runs per unit.

A match grows from its anchor both ways in two steps. First whole runs are
compared: the run reaches as far to each side as windows hold the anchor.
Only where an anchor occurs in different surroundings are single windows
compared, and then each distinct run takes part once, however many copies it
has.

Nothing gathers a group. Runs and windows are counted by hash with partial
aggregates, and what travels back to a document is the list of runs and
windows that it *owns* (those that occur nowhere else or, with
``keep_first``, first there). Everything else in it is a repeat. A passage
that a third of the corpus shares is therefore one counted row per task.

Shorter windows can take part as well if they hold many words. Each of them is
a run of its own, with an anchor that nothing else has.

Hashes have 64 bits each for anchor and run; a repeat is decided by both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.text import Sequences, hash_spans, line_bounds, mix, passes, text_bytes, word_bounds

#: What a document hears of a run that it owns: nobody else has its anchor; compare its windows; compare
#: them, and they are known to be repeats.
SETTLED, OPEN, REPEATED = 0, 1, 2
_HASH = np.uint64(0xFFFFFFFFFFFFFFFC)
_BOUNDS = {"word": word_bounds, "line": line_bounds}


class Units:
    """The units of a batch of texts, and the runs of windows with one anchor."""

    def __init__(self, texts: pa.Array, unit: str, length: int, seed_length: int, min_words: int | None = None):
        self.data, self.offsets = text_bytes(texts)
        self.starts, self.ends, self.bounds = _BOUNDS[unit](self.data, self.offsets)
        n, width = len(self.starts), length - seed_length + 1
        self.sequences = Sequences(hash_spans(self.data, self.starts, self.ends))
        doc = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        room = max(n - length + 1, 0)
        inside = np.flatnonzero(doc[:room] == doc[n - room:])
        at = np.arange(max(n - seed_length + 1, 0))
        seeds = self.sequences.hash(at, at + seed_length)
        # The 32 high bits order the seeds, the position breaks ties towards the left.
        least = (seeds & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:len(least) - step], least[step:])
            reach += step
        anchors = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.windows = np.diff(np.append(first, len(inside)))
        self.run_starts = inside[first]
        self.anchor = seeds[anchors[first]]
        self.run = self.sequences.hash(self.run_starts, self.run_starts + self.windows - 1 + length)
        self.lengths = np.full(len(first), length)
        if min_words is not None:
            self._add_wordy(doc, length, min_words)
        self.doc = doc[self.run_starts]

    def _add_wordy(self, doc: np.ndarray, length: int, min_words: int) -> None:
        """Add each window of fewer than ``length`` units that holds ``min_words`` words or more as a run of its own."""
        words, _, _ = word_bounds(self.data, self.offsets)
        before = np.append(np.searchsorted(words, self.starts), len(words))
        starts, lengths = [self.run_starts], [self.lengths]
        for k in range(1, length):
            inside = doc[:max(len(doc) - k + 1, 0)] == doc[k - 1:]
            starts.append(np.flatnonzero(inside & (before[k:] - before[:-k] >= min_words)))
            lengths.append(np.full(len(starts[-1]), k))
        old, self.run_starts, self.lengths = len(self.run), np.concatenate(starts), np.concatenate(lengths)
        added = self.sequences.hash(self.run_starts[old:], self.run_starts[old:] + self.lengths[old:])
        self.windows = np.concatenate([self.windows, np.ones(len(added), np.int64)])
        self.anchor, self.run = np.concatenate([self.anchor, mix(added)]), np.concatenate([self.run, added])

    def hash_windows(self, starts: np.ndarray, runs: np.ndarray) -> np.ndarray:
        return self.sequences.hash(starts, starts + self.lengths[runs])

    def windows_of(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each window of the chosen runs, and the run it belongs to."""
        count = self.windows[runs]
        first = np.cumsum(count) - count
        return np.repeat(self.run_starts[runs] - first, count) + np.arange(count.sum()), np.repeat(runs, count)


def repeats(docs: DataFrame, finish: Callable[[pa.RecordBatch, Units, np.ndarray], pa.RecordBatch], schema: str, *,
            unit: str, length: int, seed_length: int, keep_first: bool, min_words: int | None = None) -> DataFrame:
    """Apply ``finish`` to ``docs`` (columns ``doc_id`` BIGINT and ``text``) in batches, with a mask of the
    units that lie in a repeated window: ``length`` units or, if given, fewer with ``min_words`` words or more.

    A window is repeated if its units also follow each other anywhere else (the same document included)
    or, with ``keep_first``, earlier: in a document with a smaller ``doc_id`` or further up in the same one.
    NULL ids come last and, like rows with equal ids, are one place: each keeps its own first windows.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"))

    def units(batch: pa.RecordBatch) -> Units:
        return Units(batch.column("text"), unit, length, seed_length, min_words)

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            u = units(batch)
            yield _longs(anchor=u.anchor, run=u.run & _HASH, place=_places(batch)[u.doc])

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            u = units(batch)
            state = _owned(batch, "runs", u.doc, u.run)
            start, run = u.windows_of(np.flatnonzero(state >= OPEN))
            yield _longs(anchor=u.anchor[run], window=u.hash_windows(start, run),
                         place=_places(batch)[u.doc[run]], weight=state[run])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            u = units(batch)
            state = _owned(batch, "runs", u.doc, u.run)
            repeated = np.ones(len(u.run), bool)
            settled = np.flatnonzero(state == SETTLED)
            repeated[_first(u.doc[settled], u.run[settled], settled)] = False
            start, run = u.windows_of(np.flatnonzero(repeated))
            window = u.hash_windows(start, run)
            mine = np.flatnonzero((state[run] == OPEN) & (_owned(batch, "windows", u.doc[run], window) >= 0))
            gone = np.ones(len(start), bool)
            gone[_first(u.doc[run[mine]], window[mine], mine)] = False
            cover = np.zeros(len(u.starts) + 1, np.int64)
            np.add.at(cover, start[gone], 1)
            np.add.at(cover, start[gone] + u.lengths[run[gone]], -1)
            yield finish(batch, u, np.cumsum(cover)[:-1] > 0)

    runs = (docs.mapInArrow(emit_runs, "anchor long, run long, place long")
            .groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min("place").alias("place")))
    crowded = runs.groupBy("anchor").agg(F.count("*").alias("runs")).filter("runs > 1")
    # With keep_first the owner of a run is its first document; else only a run without copies has one, and a
    # copied run sends one document to compare windows on behalf of all copies.
    state = F.when(F.col("runs").isNull(), SETTLED).when((F.col("copies") > 1) & F.lit(not keep_first), REPEATED).otherwise(OPEN)
    owned_runs = (runs.join(crowded, "anchor", "left")
                  .filter(F.lit(keep_first) | (F.col("copies") == 1) | F.col("runs").isNotNull())
                  .groupBy("place").agg(F.collect_list(F.col("run").bitwiseOR(state.cast("long"))).alias("runs")))
    known = docs.join(owned_runs, "place", "left")
    windows = (known.mapInArrow(emit_windows, "anchor long, window long, place long, weight long")
               .groupBy("anchor", "window").agg(F.sum("weight").alias("copies"), F.min("place").alias("place")))
    owned_windows = (windows.filter(F.lit(keep_first) | (F.col("copies") == 1))
                     .groupBy("place").agg(F.collect_list(F.col("window").bitwiseAND(-4)).alias("windows")))
    return known.join(owned_windows, "place", "left").mapInArrow(mark, schema)


def _longs(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v.astype(np.int64))
                                       for k, v in columns.items()})


def _places(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("place").to_numpy()


def _owned(batch: pa.RecordBatch, column: str, doc: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The state that a list column of the batch gives each (document, hash), -1 where it is not listed."""
    lists = batch.column(column)
    flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    if not len(flat):
        return np.full(len(value), -1)
    listed = mix((flat & _HASH) + owner.astype(np.uint64))
    order = np.argsort(listed)
    asked = mix((value & _HASH) + doc.astype(np.uint64))
    at = np.minimum(np.searchsorted(listed[order], asked), len(flat) - 1)
    found = order[at]
    return np.where(listed[found] == asked, (flat[found] & np.uint64(3)).astype(np.int64), -1)


def _first(doc: np.ndarray, value: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Of the ascending ``index``, the first for each (document, hash)."""
    return index[np.unique(mix(value + doc.astype(np.uint64)), return_index=True)[1]]
