"""Near-duplicate documents by SimHash fingerprints of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.storage import written

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Fingerprints of one index key that are compared in one go; more are dealt out in blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64 bits, each set if it is set in over half of the XXH64 hashes (seed 42) of the text's shingles.

    A-Z are lower-cased; shingles are runs of ``shingle_words`` words joined by one space, repeats included. A
    shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    shingles = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, 1 << 15):
        part = words[start:min(start + (1 << 15), shingles) + shingle_words - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(x), 42) for x in zip(*(part[i:] for i in range(min(shingle_words, len(words)))))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of its ``text`` as a signed BIGINT column."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(x.as_py(), shingle_words) for x in texts], np.uint64).view(np.int64))

    return docs.withColumn(column, of("text"))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints with at most ``max_bits`` differing bits.

    The 64 bits are cut into so few segments that two such fingerprints differ by at most one bit in one of
    them: ``max_bits // 2 + 1``. For each bit there is one index key, the rest of its segment with that bit left
    out. Equal keys bring the pairs together, and the distance of all bits decides. A key gives links that
    connect its fingerprints as all pairs would, not all pairs.
    """
    cuts = np.linspace(0, 64, max_bits // 2 + 2).round().astype(int)
    masks = [((1 << int(e)) - (1 << int(s))) & ~(1 << b) for s, e in zip(cuts, cuts[1:]) for b in range(s, e)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fingerprints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("bit", "rest"))
    key = F.xxhash64("bit", "rest")
    keyed = keyed.select(key.alias("key"), "fingerprint")

    crowded = written(keyed.groupBy("key").count().filter(F.col("count") > BLOCK), "crowded")
    if not crowded.isEmpty():
        keyed = keyed.join(crowded, "key", "left").select(F.explode(_block_pairs()).alias("key"), "fingerprint")
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (keyed.repartition(partitions, "key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long").distinct())


def _block_pairs() -> Column:
    """The keys under which a fingerprint of a crowded key meets every other block, each pair of blocks once."""
    blocks = F.ceil(2 * F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    return F.when(F.col("count").isNull(), F.array("key")).otherwise(pairs)


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each key of rows sorted by key; the last key of a batch waits for the next one."""
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(a ^ b) <= max_bits

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        found = []
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        size = np.diff(np.append(first, len(keys)))
        # Small groups: all rows against the row `step` further down at once.
        small = np.repeat(size <= 8, size)
        for step in range(1, 8):
            near = np.flatnonzero(small[step:] & (keys[step:] == keys[:-step]))
            near = near[close(values[near], values[near + step])]
            found.append((values[near], values[near + step]))
        for at, n in zip(first[size > 8], size[size > 8]):
            # Grow from one fingerprint to all it reaches; each is linked once.
            left, front = np.unique(values[at:at + n]), []
            while len(left):
                one = front.pop() if front else left[0]
                if one == left[0]:
                    left = left[1:]
                near = close(left, one)
                if near.any():
                    found.append((np.full(near.sum(), one), left[near]))
                    front.extend(left[near])
                    left = left[~near]
        a, b = (np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.uint64) for i in (0, 1))
        return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
        if len(keys):
            done = int(np.searchsorted(keys, keys[-1]))
            yield links(keys[:done], values[:done])
            keys, values = keys[done:], values[done:]
    if len(keys):
        yield links(keys, values)


def near_duplicates(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by ``max_bits`` or fewer differing bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest ``doc_id`` of its group (NULL if no document of the group has an id). NULL and empty texts have
    fingerprint 0 and are linked like any other. Equal rows stay separate rows of one group.
    """
    marked = written(with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text"), "fingerprints")
    groups = fingerprint_groups(marked, max_bits)
    return marked.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """For each distinct ``fingerprint`` of ``marked``, the smallest ``doc_id`` of its group and whose fingerprint is
    the group's smallest: ``component_id`` and ``root``."""
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "component_id", "root")


def keep_one_per_group(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``.

    Rows without an id come last; among rows with the same id, the one with the smallest text hash stays.
    """
    keys = ["__text", "__row"]
    keyed = docs.withColumns({"__text": F.xxhash64("text"), "__row": F.xxhash64(F.lit(1), "doc_id", "text")})
    marked = written(with_fingerprint(keyed.select("doc_id", "text", *keys), shingle_words).drop("text"), "fingerprints")
    # The first row of each fingerprint, then of each group: copies are reduced before they meet.
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *keys)
    chosen = (marked.groupBy("fingerprint").agg(F.min(first).alias("first"))
              .join(fingerprint_groups(marked, max_bits), "fingerprint")
              .groupBy("root").agg(F.min("first").alias("first")).select("first.__text", "first.__row"))
    # Rows that are equal in id and text are one choice, of which one row stays.
    order = Window.partitionBy(*keys).orderBy(*keys)
    return (keyed.join(chosen, keys, "left_semi").withColumn("__rank", F.row_number().over(order))
            .filter("__rank = 1").select(*docs.columns))
