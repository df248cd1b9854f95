"""Approximate nearest neighbours: one navigable small-world graph per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.storage import written

#: Distinct vectors of one graph.
SHARD = 8192
INDEX_SCHEMA = "shard long, dimensions int, copies int, layers array<int>, vectors binary, neighbours binary, ids binary, id_ends binary"


class Graph:
    """A hierarchical navigable small-world graph as flat arrays.

    Nodes are sorted by their highest layer, so layer ``l`` is the first ``layers[l]`` nodes, and its links are one array of
    ``layers[l]`` rows with ``width`` neighbours each (-1: none). Searches and insertions advance for many vectors at once.
    """

    def __init__(self, vectors: np.ndarray, layers: list[int], links: list[np.ndarray]):
        self.vectors, self.layers, self.links = vectors, layers, links
        self._norms = np.einsum("ij,ij->i", vectors, vectors)

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 32, breadth: int = 64, batch: int = 512) -> Graph:
        layers = [len(vectors)]
        while layers[-1] > 4 * width:
            layers.append(layers[-1] // 16)
        graph = cls(vectors, layers, [np.full((n, width), -1, np.int32) for n in layers])
        for layer in reversed(range(len(layers))):
            known = layers[layer + 1] if layer + 1 < len(layers) else 0
            for start, end in cls._batches(known, layers[layer], batch):
                new = np.arange(start, end)
                near, far = graph._compare(vectors[new], new[:-1] if start == 0 else new)
                near[near == new[:, None]] = -1
                if start:
                    old, distance = graph.search(vectors[new], breadth, layer)
                    near, far = np.hstack([old, near]), np.hstack([distance, far])
                far[near < 0] = np.inf
                order = np.argsort(far, axis=1)[:, :breadth]
                graph._connect(layer, new, np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1))
        return graph

    @staticmethod
    def _batches(known: int, total: int, batch: int) -> list[tuple[int, int]]:
        # The nodes of the layer above come first, in one go: all others find their way through them.
        cuts = [0, known] if known else [0]
        while cuts[-1] < total:
            cuts.append(min(total, cuts[-1] + batch))
        return list(zip(cuts, cuts[1:]))

    def _compare(self, queries: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = self._norms[nodes] - 2 * queries @ self.vectors[nodes].T + np.einsum("ij,ij->i", queries, queries)[:, None]
        return np.tile(nodes.astype(np.int32), (len(queries), 1)), distance

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        own = np.einsum("ij,ij->i", queries, queries)[:, None]
        return np.where(nodes < 0, np.inf, self._norms[nodes] - 2 * np.einsum("ij,ikj->ik", queries, self.vectors[nodes], optimize=True) + own)

    def search(self, queries: np.ndarray, breadth: int, bottom: int = 0, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for each query, nearest first, and their squared distances (-1 and infinity: none)."""
        top = len(self.layers) - 1
        nodes = np.full((len(queries), breadth), -1, np.int32)
        first = min(breadth, self.layers[top])
        nodes[:, :first] = np.arange(first)
        for layer in range(top, bottom - 1, -1):
            nodes, distance = self._walk(queries, nodes, breadth if layer == bottom else min(breadth, 16), self.links[layer], at_once)
        return nodes, distance

    def _walk(self, queries: np.ndarray, nodes: np.ndarray, breadth: int, links: np.ndarray, at_once: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column takes the missing ones
        seen[rows, nodes] = True
        distance = self._distances(queries, nodes)
        order = np.argsort(distance, axis=1)[:, :breadth]
        nodes, distance = np.take_along_axis(nodes, order, 1), np.take_along_axis(distance, order, 1)
        if nodes.shape[1] < breadth:
            more = breadth - nodes.shape[1]
            nodes, distance = np.pad(nodes, ((0, 0), (0, more)), constant_values=-1), np.pad(distance, ((0, 0), (0, more)), constant_values=np.inf)
        done = nodes < 0
        live = np.arange(len(queries))
        while len(live := live[~done[live].all(axis=1)]):
            pick = np.argsort(done[live], axis=1, kind="stable")[:, :at_once]
            line = live[:, None]
            from_ = np.where(done[line, pick], -1, nodes[line, pick])
            done[line, pick] = True
            new = np.where(from_[:, :, None] < 0, -1, links[from_]).reshape(len(live), -1)
            new = np.where(seen[line, new], -1, new)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            seen[line, new] = True
            far = self._distances(queries[live], new)
            both, all_far = np.hstack([nodes[live], new]), np.hstack([distance[live], far])
            order = np.argsort(all_far, axis=1)[:, :breadth]
            nodes[live], distance[live] = np.take_along_axis(both, order, 1), np.take_along_axis(all_far, order, 1)
            done[live] = np.take_along_axis(np.hstack([done[live], new < 0]), order, 1) | (nodes[live] < 0)
        return nodes, distance

    def _connect(self, layer: int, new: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        links = self.links[layer]
        width = links.shape[1]
        links[new] = self._spread(near, far, width // 2, width)
        # The other way round: each chosen neighbour weighs its links against the new ones, the nearest first.
        back, to = np.repeat(new, width), links[new].ravel()
        back, to = back[to >= 0], to[to >= 0]
        distance = ((self.vectors[back] - self.vectors[to]) ** 2).sum(axis=1)
        order = np.lexsort([distance, to])
        back, to = back[order], to[order]
        node, first, count = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, count)
        offered = np.full((len(node), width), -1, np.int32)
        offered[np.repeat(np.arange(len(node)), count)[place < width], place[place < width]] = back[place < width]
        for part in np.array_split(np.arange(len(node)), len(node) // 1024 + 1):
            both = np.hstack([links[node[part]], offered[part]])
            both.sort(axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            distance = self._distances(self.vectors[node[part]], both)
            order = np.argsort(distance, axis=1)
            links[node[part]] = self._spread(np.take_along_axis(both, order, 1), np.take_along_axis(distance, order, 1), width, width)

    def _spread(self, near: np.ndarray, far: np.ndarray, most: int, width: int) -> np.ndarray:
        """Of candidates in order of distance, those nearer to the node than to any chosen before, then the nearest of the rest."""
        at = self.vectors[near]
        norms = self._norms[near]
        between = norms[:, :, None] + norms[:, None, :] - 2 * at @ at.transpose(0, 2, 1)
        closest, chosen = np.full(near.shape, np.inf, np.float32), np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            take = (far[:, i] < closest[:, i]) & (near[:, i] >= 0) & (chosen.sum(axis=1) < most)
            chosen[:, i] = take
            closest = np.where(take[:, None], np.minimum(closest, between[:, i]), closest)
        order = np.argsort(np.where(near < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :most]
        out = np.full((len(near), width), -1, np.int32)
        out[:, :order.shape[1]] = np.take_along_axis(near, order, 1)
        return out


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has a direction: not NULL, empty or all zero, and every component a finite number."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.filter("vec_id IS NOT NULL").filter(F.coalesce(good & F.exists("embedding", lambda x: x != 0), F.lit(False)))


def build_index(vectors: DataFrame, *, copies: int = 11) -> DataFrame:
    """Index ``vectors`` (``vec_id``, ``embedding``) in shards of about ``SHARD`` distinct vectors and write them to the shared folder.

    Equal vectors are one node, which keeps their ``copies`` smallest ids: a search for fewer neighbours never needs more of them, since
    ties go to smaller ids. Rows that ``usable`` turns down are left out. Vectors of different lengths have no distance, so each length has
    shards of its own.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = written(usable(vectors).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).distinct()
                    .withColumn("copy", F.row_number().over(order)).filter(F.col("copy") <= copies)
                    .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nodes")
    shards = -(-nodes.count() // SHARD) or 1

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table.column("embedding").combine_chunks()
        x = lists.flatten().to_numpy().reshape(len(lists), -1)
        ids = table.column("ids").to_pylist()
        # The order decides the layers: by id hash, so that it is random but the same in every run.
        first = np.array([i[0] for i in ids], np.uint64)
        order = np.argsort(first * np.uint64(0x9E3779B97F4A7C15))
        graph = Graph.build(np.ascontiguousarray(x[order], np.float32))
        ids = [ids[i] for i in order]
        return pa.Table.from_pylist([{
            "shard": table.column("shard")[0].as_py(), "dimensions": x.shape[1], "copies": copies, "layers": graph.layers, "vectors": graph.vectors.tobytes(),
            "neighbours": b"".join(x.tobytes() for x in graph.links), "ids": np.concatenate(ids).astype(np.int64).tobytes(),
            "id_ends": np.cumsum([len(i) for i in ids]).astype(np.int64).tobytes()}], schema=_INDEX)

    sharded = nodes.withColumn("shard", F.size("embedding") * F.lit(shards).cast("long") + F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)))
    return written(sharded.groupBy("shard").applyInArrow(build, INDEX_SCHEMA), "index")


_INDEX = pa.schema([("shard", pa.int64()), ("dimensions", pa.int32()), ("copies", pa.int32()), ("layers", pa.list_(pa.int32())),
                    *((x, pa.binary()) for x in ("vectors", "neighbours", "ids", "id_ends"))])


def search_index(index: DataFrame, queries: DataFrame, *, neighbours: int = 10, breadth: int = 128) -> DataFrame:
    """The nearest rows found for each query (``vec_id``, ``embedding``) in all shards, by Euclidean distance.

    Each query visits every shard of vectors as long as its own; a task opens one shard's graph at a time and the queries stream past it. The distances of what was
    found are computed anew in double precision. A row with the query's own id is no neighbour. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (the distance), nearest first and ties to the smaller ``vec_id``; unusable queries get no rows. Raises ValueError for as many ``neighbours`` as the index
    keeps copies of a vector, or more: one copy may be the query itself.
    """
    copies = index.agg(F.min("copies")).first()[0]
    if copies is not None and neighbours >= copies:
        raise ValueError(f"the index keeps {copies} copies of a vector, enough for {copies - 1} neighbours, not {neighbours}")
    shards = index.select(F.struct("shard", "dimensions").alias("shard"))
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<float>").alias("embedding")).distinct()
    # Stated queries against every shard: each graph must be asked.
    asked = asked.join(shards.agg(F.collect_list("shard").alias("shards"))).select(F.explode("shards").alias("to"), "query_id", "embedding")
    asked = asked.filter(F.col("to.dimensions") == F.size("embedding")).select("to.shard", "query_id", "embedding")
    partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stream = (index.unionByName(asked, allowMissingColumns=True).repartition(partitions, "shard")
              .sortWithinPartitions("shard", F.col("query_id").asc_nulls_first()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            shard, is_graph = batch.column("shard").to_numpy(), batch.column("query_id").is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(is_graph | (np.diff(shard, prepend=shard[:1]) != 0))
            for start, end in zip(np.union1d([0], cuts), np.append(np.setdiff1d(cuts, [0]), len(shard))):
                if is_graph[start]:
                    row = batch.slice(start, 1).to_pylist()[0]
                    graph, ids, id_ends = _opened(row)
                    start += 1
                for low in range(start, end, 256):
                    part = batch.slice(low, min(256, end - low))
                    yield _answers(graph, ids, id_ends, part, neighbours, breadth)

    found = stream.mapInArrow(find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _opened(row: dict) -> tuple[Graph, np.ndarray, np.ndarray]:
    flat, links = np.frombuffer(row["neighbours"], np.int32).reshape(-1, 32), []
    for n in row["layers"]:
        links.append(flat[:n])
        flat = flat[n:]
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dimensions"])
    return Graph(vectors, row["layers"], links), np.frombuffer(row["ids"], np.int64), np.frombuffer(row["id_ends"], np.int64)


def _answers(graph: Graph, ids: np.ndarray, id_ends: np.ndarray, part: pa.RecordBatch, neighbours: int, breadth: int) -> pa.RecordBatch:
    own = part.column("query_id").to_numpy()
    queries = part.column("embedding").flatten().to_numpy().reshape(len(own), -1)
    nodes, _ = graph.search(queries, breadth)
    query, place = np.nonzero(nodes >= 0)
    node = nodes[query, place]
    exact = np.sqrt(((queries[query].astype(np.float64) - graph.vectors[node]) ** 2).sum(axis=1))
    count = np.diff(id_ends, prepend=0)[node]
    last = np.cumsum(count)
    vec = ids[np.repeat(id_ends[node] - last, count) + np.arange(count.sum())]
    query, exact = np.repeat(query, count), np.repeat(exact, count)
    other = vec != own[query]
    query, exact, vec = query[other], exact[other], vec[other]
    order = np.lexsort([vec, exact, query])
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[rank < neighbours]
    return pa.RecordBatch.from_pydict({"query_id": own[np.sort(query[rank < neighbours])], "vec_id": vec[order], "score": exact[order]})
