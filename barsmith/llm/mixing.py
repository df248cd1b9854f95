"""Mixing sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.storage import written

#: Words: longest runs of characters other than ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
#: Documents that one flight moves at a time.
BLOCK = 5_000
_EPS = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_repeats: float) -> DataFrame:
    """For each source its size in words, the words the mix should take from it, and the number of its documents.

    Sources in code-point order, NULL last, take the weights in turn. Together they get ``share`` times all
    words; none gets more than ``max_repeats`` times its own, and what it can't take goes to the others by
    weight. So a source gets the smaller of its limit and its weight times one common level. ``sizes`` has
    ``source`` and ``size``; the result has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    fill = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    return (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
            .withColumn("most", max_repeats * F.col("source_size"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            # The level if this source and all that fill up later are below their limits.
            .withColumn("level", (share * F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                        / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", "documents",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def fly(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move inclusion chances to 0 or 1 until fewer than three are left in between, keeping their sum and their
    sum weighted by ``size``.

    Any three documents leave one direction in which both totals stand still. All threes move along theirs at
    once, up or down as far as the first of the three settles, with odds that keep each chance on average.
    """
    chance = chance.copy()
    while len(open_ := np.flatnonzero((chance > _EPS) & (chance < 1 - _EPS))) > 2:
        three = open_[rng.permutation(len(open_))[:len(open_) // 3 * 3]].reshape(-1, 3)
        s, p = size[three], chance[three]
        way = np.stack([s[:, 2] - s[:, 1], s[:, 0] - s[:, 2], s[:, 1] - s[:, 0]], axis=1)
        way[~way.any(axis=1)] = 1.0, -1.0, 0.0
        way /= np.abs(way).max(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.where(way > 0, (1 - p) / way, np.where(way < 0, -p / way, np.inf)).min(axis=1)
            down = np.where(way > 0, p / way, np.where(way < 0, (p - 1) / way, np.inf)).min(axis=1)
        step = np.where(rng.random(len(three)) * (up + down) < down, up, -down)
        chance[three] = np.clip(p + way * step[:, None], 0, 1)
    return np.where(chance < _EPS, 0.0, np.where(chance > 1 - _EPS, 1.0, chance))


def land(chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle the last chances with one draw, so that their number stays within one of its sum."""
    ends = np.cumsum(chance) + rng.random()
    return np.floor(ends) - np.floor(ends - chance)


def _flight(last: bool):
    def move(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        rng = np.random.default_rng([int(rows["key"][0]) & 0x7FFFFFFFFFFFFFFF, len(rows)])
        chance = fly(rows["chance"].to_numpy(), rows["size"].to_numpy(float), rng)
        if last:
            open_ = (chance > 0) & (chance < 1)
            chance[open_] = land(chance[open_], rng)
        return rows.assign(chance=chance)
    return move


def plan_mix(docs: DataFrame, *, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target (see ``source_targets``).

    The ratio of target to size is every document's expected number of copies. Its whole part is taken; the rest
    is a chance that the cube method settles, balancing words and documents of each source. Blocks of ``BLOCK``
    documents fly on their own, so no source gathers in one task, and leave at most two open chances each; these
    fly again together, and the last two of a source land by one draw. The draws depend on the documents alone:
    reruns agree.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Returns one row per document: ``doc_id``, ``key`` (a hash of the
    three), ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken``, the words taken with repeats. Rows
    that are equal in all three move as one and get the same number of copies. NULL and empty texts have size 0.
    """
    rows = written(docs.select("doc_id", "source", F.xxhash64("doc_id", "source", "text").alias("key"),
                               F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = written(source_targets(rows, weights, share, max_repeats).withColumn("stratum", F.xxhash64("source", F.col("source").isNull())), "sources")
    units = (rows.groupBy("key", "source").agg(F.sum("size").alias("size"))
             .join(sources, rows["source"].eqNullSafe(sources["source"])))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.select("key", "stratum", "size", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"),
                         F.ceil(F.col("documents") / BLOCK).alias("blocks"))

    most = sources.agg(F.max(F.ceil(F.col("documents") / BLOCK))).first()[0] or 1
    schema, settled = "key long, stratum long, size long, whole long, chance double, blocks long", []
    while True:
        moved = units.groupBy("stratum", F.pmod(F.xxhash64("key", "blocks"), "blocks").alias("block")).applyInPandas(_flight(most == 1), schema)
        moved = written(moved, "flight")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(moved.filter(~is_open))
        if most == 1:
            break
        most = -(-2 * most // BLOCK)
        units = moved.filter(is_open).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK))
    copies = settled[0]
    for more in settled[1:]:
        copies = copies.union(more)
    copies = copies.select("key", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
    return (rows.join(copies, "key").join(sources.drop("documents", "stratum"), rows["source"].eqNullSafe(sources["source"]))
            .select("doc_id", "key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row repeated as often as ``plan_mix`` takes it (not at all for 0 copies)."""
    copies = plan_mix(docs, **settings).select(F.col("key").alias("__key"), F.col("copies").alias("__copies")).distinct()
    return (docs.withColumn("__key", F.xxhash64("doc_id", "source", "text")).join(copies, "__key").filter("__copies > 0")
            .withColumn("__copies", F.explode(F.sequence(F.lit(1).cast("long"), "__copies"))).select(*docs.columns))
