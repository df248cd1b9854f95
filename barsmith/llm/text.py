"""Whole-batch text handling inside tasks: word and line bounds and their
hashes, as numpy arrays over an Arrow column's bytes.

White space is the six ASCII characters space and ``\\t\\n\\v\\f\\r``; a word is
a longest run of other bytes, so UTF-8 text is split without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Text bytes that one numpy pass handles; a longer document gets a pass of its own.
PASS_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A-Z count as a-z, ASCII punctuation as white space.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256)], np.uint8)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def passes(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = PASS_BYTES, max_rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of text and at most ``max_rows`` rows, never inside a document."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows, start + (max_rows or batch.num_rows))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each document's bounds in them; NULL counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each document's bounds in the list of words."""
    return _runs_of(~SPACE[data], offsets)


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for lines that hold more than white space, without the white space around them."""
    starts, ends, lines = _runs_of(data != 10, offsets)
    words, word_ends, _ = word_bounds(data, offsets)
    first, last = np.searchsorted(words, starts), np.searchsorted(words, ends)
    full = first < last
    kept = np.concatenate([[0], np.cumsum(full)])
    return words[first[full]], word_ends[last[full] - 1], kept[lines]


def _runs_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    after = np.concatenate([inside[1:], [False]])
    ends = np.flatnonzero(inside & (~after[:len(inside)] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes of every span at a time."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * _ODD
    for i in np.flatnonzero(length > 2048):
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    live, at = None, starts
    left = np.where(length > 2048, 0, length)
    while True:
        some = left > 0
        if not some.all():
            live = np.flatnonzero(some) if live is None else live[some]
            at, left = at[some], left[some]
        if not len(at):
            return mix(out)
        part = eight[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (8 * (8 - np.minimum(left, 8))).astype(np.uint64))
        if live is None:
            out = mix(out ^ part) + _ODD
        else:
            out[live] = mix(out[live] ^ part) + _ODD
        at, left = at + 8, left - 8


def word_hashes(texts: pa.Array, *, plain: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and each document's bounds in them; ``plain``: without regard to case and ASCII punctuation.

    Works through ``PASS_BYTES`` at a time, cut at white space, so a very long document needs little more memory than
    its bytes and eight more for each word.
    """
    data, offsets = text_bytes(texts)
    hashes, counts, start = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64), 0
    while start < len(data):
        end = _next_space(data, start + PASS_BYTES)
        part = data[start:end]
        if plain:
            part = _PLAIN[part]
        starts, ends, bounds = word_bounds(part, np.clip(offsets, start, end) - start)
        hashes.append(hash_spans(part, starts, ends))
        counts += np.diff(bounds)
        start = end
    return np.concatenate(hashes), np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])


def _next_space(data: np.ndarray, at: int) -> int:
    while at < len(data):
        found = np.flatnonzero(SPACE[data[at:at + 4096]])
        if len(found):
            return at + int(found[0])
        at += 4096
    return len(data)


class Sequences:
    """Hashes of any stretch of a sequence of 64-bit values, from one running sum.

    The sum weighs value i with an odd number to the power i (modulo 2^64);
    the difference of two sums, times the inverse power, depends only on the
    values in between.
    """

    _base = 0x5851F42D4C957F2D
    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if n > len(Sequences._powers[0]):
            def powers(b: int) -> np.ndarray:
                x = np.full(max(n, 1 << 16), b, np.uint64)
                x[0] = 1
                return np.multiply.accumulate(x)
            Sequences._powers = powers(self._base), powers(pow(self._base, -1, 1 << 64))
        self._sum = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + _ODD) * self._powers[0][:n - 1], dtype=np.uint64)])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sum[ends] - self._sum[starts]) * self._powers[1][starts] + (ends - starts).astype(np.uint64))
