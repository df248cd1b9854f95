"""Token ids of whole documents in compact binary blocks.

A file is a Parquet table with one row per block of neighbouring documents.
Inside a block the ids are compressed by a grammar (Re-Pair): frequent pairs
of neighbouring ids become new symbols, again and again. The columns:

- ``shard``, ``block``: place in the order of all documents
- ``doc_ids``: the documents' ids
- ``first_id``: the smallest symbol that stands for a pair
- ``rules``: the pairs, two little-endian unsigned 32-bit symbols each
- ``lengths``: how many ids each rule expands to, 32-bit
- ``symbols``: the compressed sequence, 16-bit if all symbols fit, else 32-bit (``width`` tells the bytes)
- ``ends``: for each document, where its symbols end in the sequence, 32-bit

No rule crosses the end of a document, so one can be decoded alone, and the
lengths lead to any id inside it without expanding the rest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.storage import written
from barsmith.llm.text import passes

BLOCK_SCHEMA = ("shard int, block int, doc_ids array<long>, n_ids long, first_id int, width int, rules binary, lengths binary, "
                "symbols binary, ends binary")
#: White space of Unicode, as tokenizers split at it.
_BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of common letters up to a blank or to punctuation other than an apostrophe; else all up to a blank; else blanks.
_PIECE = re.compile(f" ?[{_LETTER}]+(?=[{_BLANK}!-&(-/:-@\\[-`{{-~]|$)| ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
_WORD = re.compile(f" ?[{_LETTER}]+")
#: Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_WRITTEN = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
_SPACE = chr(_WRITTEN[32])
#: The byte that each character of such a vocabulary stands for.
BYTE_OF = {chr(b): b for b in _PRINTED} | {chr(c): b for b, c in _WRITTEN.items()}


class Encoder:
    """Encodes texts with a byte-level tokenizer and remembers the pieces between spaces that it has met.

    Such a tokenizer never merges across the start of a piece, so the ids of a text are those of its pieces. Texts
    with one of its special tokens are encoded whole. At most ``remember`` pieces are kept; after that it starts afresh.
    """

    def __init__(self, definition: str, end_id: int = 0, remember: int = 1_200_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._end_id, self._remember = end_id, remember
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes({None: 0})  # the end of a document is the first piece
        self._pool, self._used = np.full(1 << 20, self._end_id, np.uint32), 1
        self._ends = np.ones(1 << 18, np.int32)
        self._ends[0] = 0

    def _learn(self, pieces: list[str]) -> None:
        # A word is one unit of the vocabulary's merges and skips the rest of the tokenizer.
        tokenize = self._model.tokenize
        ids = [[t.id for t in tokenize(p.replace(" ", _SPACE) if p.isascii() else p.encode().decode("latin-1").translate(_WRITTEN))]
               if _WORD.fullmatch(p) else None for p in pieces]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(rest, self._tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            ids[i] = x.ids
        flat = np.fromiter(chain.from_iterable(ids), np.uint32)
        known = len(self._codes) - len(ids)
        while self._used + len(flat) > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        while len(self._codes) + 1 > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._pool[self._used:self._used + len(flat)] = flat
        self._ends[known + 1:len(self._codes) + 1] = self._used + np.cumsum([len(x) for x in ids])
        self._used += len(flat)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with the end id after each document, and where each document ends."""
        if len(self._codes) > self._remember:
            self._forget()
        pieces = (chain([t] if any(s in t for s in self._special) else _PIECE.findall(t), (None,)) for t in (t or "" for t in texts))
        codes = np.fromiter(map(self._codes.__getitem__, chain.from_iterable(pieces)), np.int32)
        if self._codes.new:
            self._learn(self._codes.new)
            self._codes.new = []
        starts, size = self._ends[codes], self._ends[codes + 1] - self._ends[codes]
        ends = np.cumsum(size, dtype=np.int32)
        ids = self._pool[np.repeat(starts - ends + size, size) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
        return ids, ends[codes == 0].astype(np.int64)


class _Codes(dict):
    """Numbers pieces in the order in which they are first asked for, and lists the new ones."""

    def __init__(self, known: dict):
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = code = len(self)
        return code


def compress(ids: np.ndarray, ends: np.ndarray, first: int, least: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs that occur ``least`` times or more by new symbols from ``first`` on: symbols, their document ends, and the pairs.

    Every round counts all pairs by hash class, one pair for each class, and replaces the most frequent ones. Early rounds take
    few, so that later ones find the new symbols among the pairs and rules build on rules. It goes on until no pair is frequent
    or no symbol is free: they fit 16 bits or, with a larger vocabulary, there are up to 8,192 rules.
    """
    narrow = first < 1 << 16
    kind_of, half, odd, shift = (np.uint32, 16, 0x9E3779B1, 14) if narrow else (np.uint64, 32, 0x9E3779B97F4A7C15, 46)
    half, odd, shift = kind_of(half), kind_of(odd), kind_of(shift)
    symbols, last = ids.astype(kind_of), np.zeros(len(ids), bool)
    last[ends - 1] = True
    classes, rules, room, share = 1 << 18, [np.zeros((0, 2), np.uint32)], (1 << 16) - first if narrow else 1 << 13, 1024
    while room:
        pair = symbols[:-1] << half | symbols[1:]
        kind = (pair * odd >> shift).astype(np.int32)
        kind[last[:-1]] = classes  # no rule crosses the end of a document
        count = np.bincount(kind, minlength=classes)[:classes]
        often = np.flatnonzero(count >= least)
        if len(often) > share:
            often = often[np.argpartition(-count[often], share - 1)[:share]]
        frequent = np.zeros(classes + 1, bool)
        frequent[often] = True
        at = np.flatnonzero(frequent[kind])
        kind, pair = kind[at], pair[at]
        chosen = np.zeros(classes, kind_of)
        chosen[kind] = pair
        same = np.flatnonzero(chosen[kind] == pair)
        kind, at = kind[same], at[same]
        often = often[np.bincount(kind, minlength=classes)[often] >= least][:room]
        if not len(often):
            break
        number = np.full(classes, -1, np.int32)
        number[often] = np.arange(len(often))
        number = number[kind]
        at, number = at[number >= 0], number[number >= 0]
        # Of overlapping pairs in a row, every other one is replaced.
        start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        even = (np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))) % 2 == 0
        at, number = at[even], number[even]
        symbols[at] = (first + number).astype(kind_of)
        last[at] = last[at + 1]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last = symbols[stay], last[stay]
        rules.append(np.column_stack([chosen[often] >> half, chosen[often] & kind_of((1 << int(half)) - 1)]).astype(np.uint32))
        first, room, share = first + len(often), room - len(often), 4 * share
    return symbols.astype(np.uint32), np.flatnonzero(last) + 1, np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule stands for. A rule uses only earlier ones."""
    lengths = np.ones(first + len(rules), np.int64)
    while True:
        now = lengths[rules[:, 0]] + lengths[rules[:, 1]]
        if np.array_equal(now, lengths[first:]):
            return now
        lengths[first:] = now


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that symbols stand for."""
    while True:
        paired = symbols >= first
        if not paired.any():
            return symbols
        at = np.arange(len(symbols)) + np.cumsum(paired) - paired
        out = np.empty(len(symbols) + paired.sum(), np.uint32)
        out[at[~paired]] = symbols[~paired]
        out[at[paired]], out[at[paired] + 1] = rules[symbols[paired] - first].T
        symbols = out


class Block:
    """One stored row, opened for reading."""

    def __init__(self, first_id: int, width: int, rules: bytes, lengths: bytes, symbols: bytes, ends: bytes):
        self._first, self._rules = first_id, np.frombuffer(rules, "<u4").reshape(-1, 2)
        self._lengths = np.concatenate([np.ones(first_id, np.int64), np.frombuffer(lengths, "<u4")])
        self._symbols = np.frombuffer(symbols, f"<u{width}").astype(np.uint32)
        self._bounds = np.concatenate([[0], np.frombuffer(ends, "<u4").astype(np.int64)])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def documents(self) -> list[np.ndarray]:
        """The ids of every document."""
        ends = np.concatenate([[0], np.cumsum(self._lengths[self._symbols])])[self._bounds]
        ids = expand(self._symbols, self._rules, self._first)
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def read(self, document: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of one document, expanding only the symbols that hold them."""
        symbols = self._symbols[self._bounds[document]:self._bounds[document + 1]]
        ends = np.cumsum(self._lengths[symbols])
        stop = int(ends[-1]) if stop is None else min(stop, int(ends[-1]))
        low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop)
        before = int(ends[low - 1]) if low else 0
        return expand(symbols[low:high + 1], self._rules, self._first)[start - before:stop - before]


#: The encoder of this process, which later tasks go on using.
_encoders: dict[tuple[str, int], Encoder] = {}


def write_tokens(docs: DataFrame, tokenizer: str, *, end_id: int = 0) -> DataFrame:
    """Encode every whole ``text`` and write the ids, in ascending ``doc_id`` order, as blocks in the shared folder.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer. Documents are sorted by range, so each task
    writes the next stretch of the order; NULL ids come first, equal ids by text hash. NULL texts are empty. Each
    document ends with ``end_id``. Returns the written blocks (see the module's description).
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = shared.value, end_id
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(*key)
        encoder = _encoders[key]
        first = max(encoder.vocabulary, end_id + 1)
        for number, batch in enumerate(passes(batches)):
            ids, ends = encoder.encode(batch.column("text").to_pylist())
            symbols, symbol_ends, rules = compress(ids, ends, first)
            width = 2 if first + len(rules) <= 1 << 16 else 4
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "block": number, "doc_ids": batch.column("doc_id").to_pylist(),
                "n_ids": len(ids), "first_id": first, "width": width, "rules": rules.astype("<u4").tobytes(),
                "lengths": expansion_lengths(rules, first).astype("<u4").tobytes(), "symbols": symbols.astype(f"<u{width}").tobytes(),
                "ends": symbol_ends.astype("<u4").tobytes()}], schema=_BLOCK)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return written(order.mapInArrow(blocks, BLOCK_SCHEMA), "tokens")


_BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("first_id", pa.int32()),
                    ("width", pa.int32()), *((x, pa.binary()) for x in ("rules", "lengths", "symbols", "ends"))])


def read_tokens(blocks: DataFrame, *, with_ids: bool = True) -> DataFrame:
    """Decode written blocks: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids`` (little-endian
    unsigned 32-bit integers; NULL unless ``with_ids``), one row per document. The checksum is that of the ids in this form."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                documents = Block(*(row[c] for c in ("first_id", "width", "rules", "lengths", "symbols", "ends"))).documents()
                documents = [np.ascontiguousarray(x, "<u4") for x in documents]
                size = np.array([len(x) for x in documents], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(np.full(len(size), row["shard"], np.int32)), "block": pa.array(np.full(len(size), row["block"], np.int32)),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "inside": np.cumsum(size) - size, "n_tokens": size,
                    "ids_crc32": pa.array([zlib.crc32(x) for x in documents], pa.int64()),
                    "ids": pa.array([x.tobytes() if with_ids else None for x in documents], pa.binary())})

    order = Window.partitionBy(F.lit(0)).orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of some thousand documents.
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))
    rows = blocks.mapInArrow(decode, "shard int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long, ids binary")
    return rows.join(starts, ["shard", "block"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", "ids")
