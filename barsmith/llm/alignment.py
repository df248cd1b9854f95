"""Where the tokens of two tokenizers meet in the same texts.

Both tokenizers cut a text into byte ranges. The offsets at which a token of each ends cut the text into groups, the
smallest stretches that both write with whole tokens; the last tokens of a group end together and are linked.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.storage import written
from barsmith.llm.text import passes
from barsmith.llm.tokens import BYTE_OF

ALIGNED_SCHEMA = ("doc_id long, n_a long, n_b long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>, "
                  "links array<long>, groups_sha256 string")
#: Links that one numpy pass over an aligned table handles; a longer document gets a pass of its own.
PASS_LINKS = 1 << 18
#: A space, more white space, other characters, and what follows up to the next space after such a character.
_STRETCH = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")

#: What a token without a spelling stands for: bytes that no UTF-8 text has.
_NO_TEXT = b"\xff\xff"


def intersect(a: np.ndarray, b: np.ndarray, a_hint: np.ndarray, b_hint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two strictly rising lists share.

    The shorter list drives: each of its values looks into the longer one from its hint on (a place in the other list
    that is not behind the value), in steps that double until they pass it, then by halving the last step.
    """
    if len(b) < len(a):
        return intersect(b, a, b_hint, a_hint)[::-1]
    low, step = a_hint.astype(np.int64), 1
    high, live = low.copy(), np.arange(len(a))
    while len(live := live[b[np.minimum(high[live], len(b) - 1)] < a[live]]):
        low[live] = high[live] + 1
        high[live] = np.minimum(high[live] + step, len(b) - 1)
        live, step = live[low[live] <= high[live]], step * 2
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live]) // 2
        behind = b[middle] < a[live]
        low[live[behind]], high[live[~behind]] = middle[behind] + 1, middle[~behind]
    same = np.flatnonzero(b[np.minimum(low, len(b) - 1)] == a) if len(b) else low[:0]
    return same, low[same]


class _Vocabulary:
    """The bytes of each token and the tokens of each stretch of text met so far."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self._flat, self._ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]

    def keep(self, codes: np.ndarray) -> None:
        """Forget all stretches but these, which are numbered anew in this order."""
        flat, ends = self.look_up(codes)
        self._flat, self._ends = [flat], [np.concatenate([[0], ends]).astype(np.int64)]

    def learn(self, stretches: list[bytes], ids: list[list[int]]) -> np.ndarray:
        """Add the stretches' ids; whether each spells its stretch."""
        flat = np.fromiter(chain.from_iterable(ids), np.int32)
        stops = np.cumsum([len(x) for x in ids])
        self._add(flat, stops)
        good = np.diff(np.concatenate([[0], np.cumsum(self.sizes[flat])])[stops], prepend=0) == [len(s) for s in stretches]
        maybe = np.flatnonzero(good).tolist()
        spell = self.pieces.__getitem__
        if b"".join(map(spell, flat[np.repeat(good, np.diff(stops, prepend=0))].tolist())) != b"".join([stretches[i] for i in maybe]):
            good[maybe] = [b"".join(map(spell, ids[i])) == stretches[i] for i in maybe]
        return good

    def learn_run(self, stretches: list[bytes], ids: list[int]) -> bool:
        """Add the stretches from the ids of all of them in a row; nothing is added, and the result is false, where these do not
        spell each stretch with tokens of its own."""
        if b"".join(map(self.pieces.__getitem__, ids)) != b"".join(stretches):
            return False
        flat = np.array(ids, np.int32)
        token_ends, ends = np.cumsum(self.sizes[flat]), np.cumsum([len(s) for s in stretches])
        last = np.searchsorted(token_ends, ends)
        if (token_ends[last] != ends).any():
            return False
        self._add(flat, last + 1)
        return True

    def _add(self, flat: np.ndarray, stops: np.ndarray) -> None:
        self._flat.append(flat)
        self._ends.append(self._ends[-1][-1] + stops)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all stretches, one after another, and where each stretch ends in them."""
        for parts in (self._flat, self._ends):
            if len(parts) > 1:
                parts[:] = [np.concatenate(parts)]
        (flat,), (bounds,) = self._flat, self._ends
        size = bounds[codes + 1] - bounds[codes]
        ends = np.cumsum(size)
        return flat[np.repeat(bounds[codes] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)], ends


class Aligner:
    """Tokenizes with a byte-level tokenizer (A, JSON definition) and a sentence-piece model (B, serialised).

    A reads a space and the text, B the text, before which it puts a space itself. No token of either reaches from
    another character into a space, so a text's tokens are those of its stretches from such a place to the next,
    and each stretch is tokenized once. When all stretches met so far have ``remember`` characters, only those met often
    since the last such time are kept, with half as many characters at most.
    """

    def __init__(self, a: str, b: bytes, remember: int = 1_000_000):
        self._a = Tokenizer.from_str(a)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b)
        words = [self._a.id_to_token(i) for i in range(self._a.get_vocab_size())]
        self.a = _Vocabulary([bytes(BYTE_OF[c] for c in w) if w and all(c in BYTE_OF for c in w) else _NO_TEXT for w in words])
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("a piece of the model reaches over the space before a word")
        self.b = _Vocabulary([_NO_TEXT if self._b.is_control(i) or self._b.is_unknown(i) else
                              bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                              for i, p in enumerate(pieces)])
        self._remember = remember
        # A new stretch gets the next number.
        self._codes: dict[str, int] = defaultdict(count().__next__)
        self._characters, self._good, self._uses = 0, np.zeros(0, bool), np.zeros(0, np.int64)

    def _forget(self) -> None:
        known = list(self._codes)
        often = np.argsort(-self._uses, kind="stable")[:np.count_nonzero(self._uses > 1)]
        characters = np.cumsum([len(known[i]) for i in often.tolist()], dtype=np.int64)
        often = often[:np.searchsorted(characters, self._remember // 2, side="right")]
        self._characters = int(characters[len(often) - 1]) if len(often) else 0
        self._codes = defaultdict(count(len(often)).__next__, zip([known[i] for i in often.tolist()], range(len(often))))
        self._good, self._uses = self._good[often], np.zeros(len(often), np.int64)
        self.a.keep(often)
        self.b.keep(often)

    def align(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of A and of B and the group sizes in tokens of A and of B (see ``align_tokens``): the values of all texts, and where
        each text ends in them."""
        if self._characters > self._remember:
            self._forget()
        stretches = [_STRETCH.findall(" " + t) if t else [] for t in texts]
        known = len(self._codes)
        codes = np.fromiter(map(self._codes.__getitem__, chain.from_iterable(stretches)), np.int64)
        new = list(islice(self._codes, known, None))
        if new:
            self._characters += sum(map(len, new))
            spelled = [s.encode() for s in new]
            a = self._learn_a(new, spelled)
            # Before nothing, the model would put no space.
            b = self.b.learn(spelled, [x or [self._b.piece_to_id("▁")] for x in self._b.encode([s[1:] for s in new], num_threads=1)])
            self._good = np.concatenate([self._good, a & b])
        uses = np.bincount(codes, minlength=len(self._codes))
        uses[:known] += self._uses
        self._uses = uses
        doc = np.repeat(np.arange(len(texts)), [len(s) for s in stretches])
        bad = np.bincount(doc[~self._good[codes]], minlength=len(texts)) > 0
        codes, doc = codes[~bad[doc]], doc[~bad[doc]]
        (a, a_stops), (b, b_stops) = self.a.look_up(codes), self.b.look_up(codes)
        # Both lists of ends count the bytes of all texts together, so one search serves them all.
        a_bytes, b_bytes = np.cumsum(self.a.sizes[a], dtype=np.int64), np.cumsum(self.b.sizes[b], dtype=np.int64)
        a_size, b_size = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
        a_last, b_last = intersect(a_bytes, b_bytes, np.repeat(b_stops - b_size, a_size), np.repeat(a_stops - a_size, b_size))
        stretch_ends = np.searchsorted(doc, np.arange(len(texts)), side="right")
        a_doc, b_doc = (np.concatenate([[0], x])[stretch_ends] for x in (a_stops, b_stops))
        groups = np.searchsorted(a_last, a_doc)
        return [(a, a_doc), (b, b_doc), (np.diff(a_last, prepend=-1), groups), (np.diff(b_last, prepend=-1), groups)]

    def _learn_a(self, new: list[str], spelled: list[bytes]) -> np.ndarray:
        """Tokenize new stretches with A in runs, as if they were one text, which takes far less time than one by one. A stretch
        that ends in white space ends its run, since the next one's space would join it."""
        cuts = [0, *(i for i, s in enumerate(new, 1) if s[-1].isspace()), len(new)]
        runs = ["".join(new[i:j]) for i, j in zip(cuts, cuts[1:]) if i < j]
        ids = list(chain.from_iterable(x.ids for x in self._a.encode_batch_fast(runs, add_special_tokens=False)))
        if self.a.learn_run(spelled, ids):
            return np.ones(len(new), bool)
        return self.a.learn(spelled, [x.ids for x in self._a.encode_batch_fast(new, add_special_tokens=False)])


#: The aligner of this process, which later tasks go on using.
_aligners: dict[tuple[str, bytes], Aligner] = {}


def align_tokens(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """Tokenize every whole ``text`` with both tokenizers (see ``Aligner``) and find where their tokens end together.

    Returns, as a written table with one row per row of ``docs``:

    - ``doc_id``, the numbers of tokens (``n_a``, ``n_b``) and their ids (``a_ids``, ``b_ids``)
    - for each group, in order, how many tokens of A and of B it has (``a_sizes``, ``b_sizes``) and its link: the id of its last
      token of A, times 2^32, plus that of B (``links``)
    - ``groups_sha256``: a hash of the groups written as ``a1,a2|b1;a3|b2,b3``, by which alignments can be compared

    All are zero or empty for NULL and empty texts and for those that a tokenizer does not spell out byte by byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value not in _aligners:
            _aligners.clear()
            _aligners[shared.value] = Aligner(*shared.value)
        for batch in passes(batches, max_bytes=1 << 19):
            columns = [pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values.astype(np.int32))
                       for values, ends in _aligners[shared.value].align(batch.column("text").to_pylist())]
            found = pa.RecordBatch.from_arrays(columns, ["a_ids", "b_ids", "a_sizes", "b_sizes"])
            links = pa.ListArray.from_arrays(columns[2].offsets, _links(found))
            sizes = (c.value_lengths().cast(pa.int64()) for c in columns[:2])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *sizes, *columns, links, pa.array(_digests(found), pa.string())],
                                             ["doc_id", "n_a", "n_b", *found.schema.names, "links", "groups_sha256"])

    return written(docs.select("doc_id", "text").mapInArrow(align, ALIGNED_SCHEMA), "aligned")


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and each row's bounds in them."""
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(np.int64)


def _passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends, start = np.cumsum(batch.column("links").value_lengths().to_numpy()), 0
        while start < batch.num_rows:
            end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PASS_LINKS, side="right"))
            yield batch.slice(start, max(end - start, 1))
            start = max(end, start + 1)


def _last(sizes: pa.Array) -> np.ndarray:
    """The place of each group's last token among those of all rows."""
    return np.cumsum(sizes.flatten().to_numpy(), dtype=np.int64) - 1


def _links(batch: pa.RecordBatch) -> np.ndarray:
    a, b = (batch.column(f"{x}_ids").flatten().to_numpy()[_last(batch.column(f"{x}_sizes"))] for x in "ab")
    return a.astype(np.int64) << 32 | b


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (``a``, ``b``) ends together in all texts: ``count``, and ``best`` where no other id of A
    is linked to ``b`` more often.

    Of two tokens that end together, one's bytes are the end of the other's. So there are at most as many pairs as all
    tokens of both vocabularies have bytes, however large the corpus is.
    """
    pairs = (aligned.select(F.explode("links").alias("pair")).groupBy("pair").count()
             .select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "count"))
    pairs = written(pairs, "links")
    return (pairs.join(pairs.groupBy("b").agg(F.max("count").alias("most")), "b")
            .select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")))


def describe_alignment(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """One row per row of ``aligned``: ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links, how many of the links are
    the corpus's best for their id of B (``n_best``), the sum of their counts, and ``groups_sha256``.

    ``links`` is the result of ``count_links``, whose size the vocabularies bound; every task holds it.
    """
    table = links.select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "count", "best").toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "count", "best")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in _passes(batches):
            found, rows = _values(batch.column("links"))
            place = np.searchsorted(pairs, found)
            n_best, count_sum = (np.diff(np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)])[rows]) for x in (best, counts))
            size = np.diff(rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_a"), batch.column("n_b"),
                                              *map(pa.array, (size, size, n_best, count_sum)), batch.column("groups_sha256")], names)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    names = [c.split()[0] for c in schema.split(", ")]
    # Only these columns are read again.
    return aligned.select("doc_id", "n_a", "n_b", "links", "groups_sha256").mapInArrow(describe, schema)


@lru_cache
def _numbers(n: int, mark: str) -> np.ndarray:
    """The numbers below ``n`` as decimal text, each with ``mark`` behind it."""
    return np.array([f"{i}{mark}" for i in range(n)], object)


def _digests(batch: pa.RecordBatch) -> Iterator[str]:
    texts = []
    for side, mark in ("a", "|"), ("b", ";"):
        ids, last = batch.column(f"{side}_ids").flatten().to_numpy(), _last(batch.column(f"{side}_sizes"))
        # Rounded up, so that all batches share a few lists.
        n = 1 << int(ids.max(initial=0)).bit_length()
        text = _numbers(n, ",")[ids]
        text[last] = _numbers(n, mark)[ids[last]]
        texts.append(text)
    # Before a token stand those of its own side, and of the other side those of earlier groups (A) or up to its own group's end (B).
    a_sizes, b_sizes = (_values(batch.column(c))[0] for c in ("a_sizes", "b_sizes"))
    both = np.empty(len(texts[0]) + len(texts[1]), object)
    both[np.arange(len(texts[0])) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = texts[0]
    both[np.arange(len(texts[1])) + np.repeat(np.cumsum(a_sizes), b_sizes)] = texts[1]
    rows = _values(batch.column("a_ids"))[1] + _values(batch.column("b_ids"))[1]
    for start, end in zip(rows.tolist(), rows[1:].tolist()):
        digest = hashlib.sha256()
        for part in range(start, end, PASS_LINKS):
            text = "".join(both[part:min(part + PASS_LINKS, end)].tolist())
            digest.update((text if part + PASS_LINKS < end else text[:-1]).encode())
        yield digest.hexdigest() if start < end else ""
