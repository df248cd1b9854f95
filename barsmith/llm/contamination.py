"""Benchmark passages in documents, exact or edited."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.text import Sequences, mix, passes, word_hashes

#: Benchmark bytes that one pass over the documents looks for; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20
#: Text bytes of one search, which costs most per call.
PASS_BYTES = 16 << 20
#: Words in which windows start at one time, and word pairs that one count of edits compares.
STRETCH, CELLS = 1 << 21, 1 << 22
_SAMPLED = 3


def embed_and_sample(words: np.ndarray, starts: np.ndarray, length: int, repeat: int, room: np.ndarray | None = None) -> np.ndarray:
    """One locality-sensitive hash of each window of ``length`` words.

    The CGK embedding walks through the window with three steps per word: each step writes down the current word
    and moves on if a random bit of that word and step says so. Two windows that differ by an edit fall back into
    step after a few places, so edits become Hamming distance. The hash samples a few of the places written.
    ``room`` tells how many words of a window its document still has (1 or more); what lies beyond counts as blank.
    """
    rng = np.random.default_rng([length, repeat])
    places = set(rng.choice(3 * length, _SAMPLED, replace=False).tolist())
    room = np.full(len(starts), length) if room is None else np.minimum(room, length)
    at, out = np.zeros(len(starts), np.int64), np.full(len(starts), repeat, np.uint64)
    for step in range(max(places) + 1):
        if step % 64 == 0:
            bits = mix(words + np.uint64(rng.integers(1 << 63)))
        here = starts + np.minimum(at, room - 1)
        if step in places:
            out = mix(out ^ np.where(at < room, words[here], np.uint64(0))) + np.uint64(1)
        at += ((bits[here] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
    return out


def edits(item: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn ``item`` (one per row) into some stretch of the row's text."""
    place = np.arange(texts.shape[1] + 1, dtype=np.int32)
    cost = np.zeros((len(texts), len(place)), np.int32)
    for i in range(item.shape[1]):
        change = np.full_like(cost, i + 1)
        change[:, 1:] = np.minimum(cost[:, :-1] + (texts != item[:, i:i + 1]), cost[:, 1:] + 1)
        cost = np.minimum.accumulate(change - place, axis=1) + place
    return cost.min(axis=1)


class PassageIndex:
    """Benchmark items by length, ready to be looked up in batches of documents.

    An item with ``n`` words matches a document that holds it with at most ``e = (1 - similarity) * n`` word edits.
    Each edit touches at most ``seed`` of the item's stretches of ``seed`` words, so at least ``n - seed + 1 - seed * e``
    of them stay, and one always does: only windows over so many are embedded, and no match is lost there. The number
    of repeats is the smallest that finds the share ``recall`` of made-up copies of the items with as many edits as
    allowed. An item with fewer than ``min_words`` words matches only a document that has no other words.
    """

    def __init__(self, texts: list[str | None], similarity: float, recall: float, min_words: int):
        words, bounds = word_hashes(pa.array(texts, pa.large_string()))
        self.items = [words[a:b] for a, b in zip(bounds, bounds[1:])]
        self.allowed = np.array([int((1 - similarity) * len(x) + 1e-9) for x in self.items], np.int64)
        lengths = np.array([len(x) for x in self.items], np.int64)
        used = np.flatnonzero(lengths >= min_words)
        self.groups = {int(n): used[lengths[used] == n] for n in np.unique(lengths[used])}
        self.seed = max(1, min((int((n - e) // (e + 1)) for n, e in zip(lengths[used], self.allowed[used])), default=1))
        self.seeds = {n: np.unique(np.concatenate([self._grams(self.items[i]) for i in g])) for n, g in self.groups.items()}
        self.all_seeds = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.seeds.values()]))
        # A small table of hash ends settles most places without a search.
        self.quick = np.zeros(1 << 20, bool)
        self.quick[self.all_seeds & np.uint64((1 << 20) - 1)] = True
        short = np.flatnonzero((lengths > 0) & (lengths < min_words))
        self.whole = Sequences(words).hash(bounds[short], bounds[short + 1])
        self.short = short[np.argsort(self.whole, kind="stable")]
        self.whole, self.min_words = np.sort(self.whole), min_words
        self.repeats = self._calibrated(recall)
        self.signatures = {(n, r): self._signatures(g, n, r) for n, g in self.groups.items() for r in range(self.repeats)}

    def _grams(self, words: np.ndarray) -> np.ndarray:
        at = np.arange(max(len(words) - self.seed + 1, 0))
        return Sequences(words).hash(at, at + self.seed)

    def _signatures(self, group: np.ndarray, length: int, repeat: int) -> tuple[np.ndarray, np.ndarray]:
        values = embed_and_sample(np.concatenate([self.items[i] for i in group]), np.arange(len(group)) * length, length, repeat)
        order = np.argsort(values)
        return values[order], group[order]

    def _calibrated(self, recall: float, most: int = 64) -> int:
        rng, missed = np.random.default_rng(0), []
        for n, group in self.groups.items():
            group = group[:max(1, 256 // len(self.groups))]
            copies = []
            for i in group:
                copy = self.items[i].tolist()
                for _ in range(self.allowed[i]):
                    at, kind = rng.integers(len(copy)), rng.integers(3)
                    copy[at:at + (kind != 1)] = [] if kind == 0 else [int(rng.integers(1 << 62))]
                copies += (copy + rng.integers(1 << 62, size=n).tolist())[:n]
            both = np.concatenate([*(self.items[i] for i in group), np.array(copies, np.uint64)])
            left, tried = np.ones(len(group), bool), 0
            while left.any() and tried < most:
                item, copy = embed_and_sample(both, np.arange(2 * len(group)) * n, n, tried).reshape(2, -1)
                missed += [tried] * int((left & (item == copy)).sum())
                left, tried = left & (item != copy), tried + 1
            missed += [most] * int(left.sum())
        needed = int(np.quantile(missed, recall, method="higher")) + 1 if missed else 1
        if needed > most:
            raise ValueError(f"{most} repeats do not reach a recall of {recall} for these items; ask for less or for a higher similarity")
        return max(4, needed)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches in a batch: row, item and number of edits, once for each row and item."""
        words, bounds = word_hashes(texts)
        doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
        found = [np.zeros((0, 3), np.int64), self._whole_documents(words, bounds)]
        reach = 2 * max(self.groups, default=0)
        for start in range(0, len(words), STRETCH):
            part = slice(start, start + STRETCH + reach)
            pairs = self._candidates(words[part], bounds[doc[part]] - start, bounds[doc[part] + 1] - start)
            found += [self._check(i, pairs[pairs[:, 0] == i, 1] + start, words, doc) for i in np.unique(pairs[:, 0])]
        rows = np.concatenate(found)
        rows = rows[np.lexsort(rows.T[::-1])]
        first = np.flatnonzero(np.any(np.diff(rows[:, :2], axis=0, prepend=-1), axis=1))
        return tuple(rows[first].T)

    def _whole_documents(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        size = np.diff(bounds)
        brief = np.flatnonzero((size > 0) & (size < self.min_words)) if len(self.short) else np.zeros(0, np.int64)
        value = Sequences(words).hash(bounds[brief], bounds[brief + 1]) if len(brief) else np.zeros(0, np.uint64)
        low, high = np.searchsorted(self.whole, value), np.searchsorted(self.whole, value, side="right")
        at = _ranges(low, high)
        return np.column_stack([np.repeat(brief, high - low), self.short[at], np.zeros(len(at), np.int64)])

    def _candidates(self, words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Items and windows that share a hash: pairs of an item and a window's start. ``first`` and ``end`` are the bounds of each word's document."""
        grams = self._grams(words)
        hits = np.flatnonzero(self.quick[grams & np.uint64((1 << 20) - 1)])
        hits = hits[np.isin(grams[hits], self.all_seeds) & (hits + self.seed <= end[hits])]
        found = [np.zeros((0, 2), np.int64)]
        for n, group in self.groups.items():
            over = hits[np.isin(grams[hits], self.seeds[n])]
            if not len(over):
                continue
            e = int(self.allowed[group[0]])
            # How many of these stretches lie in the n + e words from each place on, inside one document.
            low = np.maximum(over - (n + e - self.seed), np.maximum(first[over], 0))
            inside = np.cumsum(np.bincount(low, minlength=len(words) + 1) - np.bincount(over + 1, minlength=len(words) + 1))
            starts = np.flatnonzero(inside[:min(len(words), STRETCH)] >= max(1, n - self.seed + 1 - self.seed * e))
            if not len(starts):
                continue
            # Only words of such windows are embedded; every window lies in one unbroken piece of them.
            near = np.bincount(starts, minlength=len(words) + 1) - np.bincount(np.minimum(starts + n, len(words)), minlength=len(words) + 1)
            near = np.flatnonzero(np.cumsum(near) > 0)
            nearby, local, room = words[near], np.searchsorted(near, starts), np.minimum(end[starts], len(words)) - starts
            for r in range(self.repeats):
                values, items = self.signatures[n, r]
                window = embed_and_sample(nearby, local, n, r, room)
                low, high = np.searchsorted(values, window), np.searchsorted(values, window, side="right")
                # One check for all windows of an item that start in the same stretch of n words of a document.
                block = first[starts] + (starts - first[starts]) // n * n
                found.append(np.unique(np.column_stack([items[_ranges(low, high)], np.repeat(block, high - low)]), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def _check(self, item: int, blocks: np.ndarray, words: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Rows of document, item and edits where the item is found in the stretch of words that begins at a block."""
        n, e = len(self.items[item]), int(self.allowed[item])
        rows, width = [], 2 * n + 2 * e
        for part in np.array_split(blocks, len(blocks) * width // CELLS + 1):
            owner = doc[np.maximum(part, 0)]
            reach = part[:, None] - e + np.arange(width)
            inside = np.clip(reach, 0, len(words) - 1)
            text = np.where((reach == inside) & (doc[inside] == owner[:, None]), words[inside], np.uint64(0))
            distance = edits(np.broadcast_to(self.items[item], (len(part), n)), text)
            good = distance <= e
            rows.append(np.column_stack([owner[good], np.full(good.sum(), item), distance[good]]).astype(np.int64))
        return np.concatenate(rows)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All places from each ``low`` up to its ``high``, one after another."""
    count = high - low
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


def _indexes(benchmark: DataFrame, settings: dict) -> Iterator[tuple[list, PassageIndex]]:
    """Indexes over blocks of the benchmark, each of a bounded size, with the ids of their items."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toPandas()
        ids = part["item_id"].astype(object).where(part["item_id"].notna(), None).tolist()
        yield [None if i is None else int(i) for i in ids], PassageIndex(part["text"].tolist(), **settings)


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, similarity: float = 0.8, recall: float = 0.95, min_words: int = 5) -> DataFrame:
    """Documents that hold a benchmark item's words with at most ``1 - similarity`` edits per word.

    Items (``item_id``, ``text``) are embedded, hashed and looked up in windows of their own length in every whole
    text; an exact count of word edits decides. Case and ASCII punctuation do not count. Items with fewer than
    ``min_words`` words occur in any text, so they count only where they are a document's only words. NULL and empty
    texts match nothing. The result does not depend on how documents are partitioned.

    Returns ``doc_id``, ``item_id``, ``edits`` and ``similarity``, one row for each document row and item found in it.
    """
    result = None
    for ids, index in _indexes(benchmark, {"similarity": similarity, "recall": recall, "min_words": min_words}):
        shared = docs.sparkSession.sparkContext.broadcast((ids, index))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in passes(batches, max_bytes=PASS_BYTES):
                row, item, distance = index.find(batch.column("text"))
                length = np.array([len(index.items[i]) for i in item], float)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row)), "item_id": pa.array([ids[i] for i in item], pa.int64()),
                    "edits": pa.array(distance, pa.int32()), "similarity": pa.array(1 - distance / np.maximum(length, 1))})

        part = docs.select("doc_id", "text").mapInArrow(find, "doc_id long, item_id long, edits int, similarity double")
        result = part if result is None else result.union(part)
    return result


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, similarity: float = 0.8, recall: float = 0.95, min_words: int = 5) -> DataFrame:
    """``docs`` without the rows in which ``find_contamination`` finds an item."""
    for _, index in _indexes(benchmark, {"similarity": similarity, "recall": recall, "min_words": min_words}):
        docs = docs.filter(_is_clean(docs.sparkSession.sparkContext.broadcast(index))("text"))
    return docs


def _is_clean(shared: Broadcast):
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        keep = []
        for part in passes(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), max_bytes=PASS_BYTES):
            good = np.ones(part.num_rows, bool)
            good[shared.value.find(part.column(0))[0]] = False
            keep.append(good)
        return pa.array(np.concatenate([np.zeros(0, bool), *keep]))
    return clean
