"""Short fingerprints of whole texts, whose likeness estimates how many word sequences two texts share.

One-permutation MinHash in built-in functions: every sequence of five words is hashed once. The upper bits of the hash
choose one of ``BINS`` bins, and each bin keeps its smallest hash. An empty bin takes over the hash of a bin drawn
at random for it (optimal densification). Of each hash, eight low-order bits are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
#: The bins are numbered by the upper bits of a hash, so there must be a power of two of them.
BINS = 128
_SHIFT = 64 - (BINS - 1).bit_length()
#: Two different hashes agree in their eight low-order bits by chance this often.
_CHANCE = 1 / 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed only once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sequence_hashes(text: Column) -> Column:
    """A hash of each sequence of ``WORDS`` words; of the whole text if it has fewer. White space is ASCII's."""
    words = F.transform(F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    return _once(words, lambda w: F.when(F.size(w) <= WORDS, F.array(F.xxhash64(w))).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(w) - (WORDS - 1)), lambda i: F.xxhash64(F.slice(w, i, WORDS)))))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, _SHIFT)


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin that has one: in sorted order, bins follow one another."""
    return _once(F.sort_array(hashes), lambda s: F.filter(s, lambda x, i: ~_bin(x).eqNullSafe(_bin(F.get(s, i - 1)))))


def _filled(smallest: Column) -> Column:
    """The low-order byte of every bin. An empty bin looks through the others in a random order of its own."""
    def low(x: Column) -> Column:
        return x.bitwiseAND(F.lit(255))

    def drawn(place: Column, kept: Column) -> Column:
        # The draw fills the upper bits and the byte the low ones, so the smallest number brings its byte along.
        return low(F.array_min(F.transform(kept, lambda x: F.xxhash64(place, _bin(x)).bitwiseAND(F.lit(-256)).bitwiseOR(low(x)))))

    def fill(kept: Column, bins: Column) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), lambda place: _once(
            F.array_position(bins, place), lambda at: F.when(at > 0, low(F.get(kept, (at - 1).cast("int")))).otherwise(drawn(place, kept))))

    return _once(smallest, lambda kept: _once(F.transform(kept, _bin), lambda bins: fill(kept, bins)))


def fingerprint(text: Column | str) -> Column:
    """The packed fingerprint of a text as ``2 * BINS`` hex digits. NULL counts as empty; equal texts have equal fingerprints."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_join(F.transform(_filled(_smallest_by_bin(sequence_hashes(text))), lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """The estimated share, from 0 to 1, that two texts have in common of all their word sequences, from their fingerprints.

    Bytes that agree by chance are taken off. The standard error is below 0.045. NULL if a fingerprint is NULL.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(a, i * 2 + 1, F.lit(2)) == F.substring(b, i * 2 + 1, F.lit(2))))
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), (same / BINS - _CHANCE) / (1 - _CHANCE)))


def add_fingerprints(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole ``text`` as ``column``."""
    return docs.withColumn(column, fingerprint("text"))
