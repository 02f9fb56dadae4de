"""Exact top-k search by inner product over KD-trees, one tree per shard of the vectors.

Trees split at the median of their widest dimension and keep tight bounding boxes. A query
first searches the shard it lies in; the k-th best match found there travels with it to the
other shards, where whole boxes that can't reach it are skipped. Many queries go through a
tree together, so that a box costs one matrix product. Every block of queries meets every
shard; both are large and packed tightly, which keeps the bytes moved small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countywise.llm.common import stored

SHARD_VECTORS = 16384
LEAF_VECTORS = 256
QUERIES_PER_BLOCK = 16384
#: Queries whose scores for one box are in memory together.
QUERIES_AT_ONCE = 2048


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A KD-tree over the rows of ``vectors``: their order, node bounds and node boxes.

    Nodes are numbered like a heap: the children of node i are 2 i + 1 and 2 i + 2. Node i
    holds rows ``bounds[i, 0]`` to ``bounds[i, 1]`` of the order; ``boxes[i]`` has its lowest
    and highest value in each dimension. All leaves have the same depth.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, len(vectors)) / LEAF_VECTORS))))
    nodes = 2 ** (depth + 1) - 1
    order, bounds = np.arange(len(vectors)), np.zeros((nodes, 2), np.int64)
    boxes = np.zeros((nodes, 2, vectors.shape[1]), np.int64)
    bounds[0] = 0, len(vectors)
    for i in range(nodes):
        a, b = bounds[i]
        own = vectors[order[a:b]]
        boxes[i] = own.min(axis=0), own.max(axis=0)
        if 2 * i + 2 < nodes:
            middle = (b - a) // 2
            widest = np.argmax(boxes[i, 1] - boxes[i, 0]) if vectors.shape[1] else 0
            if vectors.shape[1]:
                order[a:b] = order[a:b][np.argpartition(own[:, widest], middle)]
            bounds[2 * i + 1], bounds[2 * i + 2] = (a, a + middle), (a + middle, b)
    return order, bounds, boxes


def packed(vector: np.ndarray) -> bytes:
    """Whole numbers as bytes, in the narrowest of three widths that holds them."""
    highest = int(np.abs(vector).max(initial=0))
    return vector.astype(np.int16 if highest < 2**15 else np.int32 if highest < 2**31 else np.int64).tobytes()


def unpacked(vectors: list[bytes], dim: int) -> np.ndarray:
    """The rows that ``packed`` made, as one array."""
    out = np.zeros((len(vectors), dim), np.int64)
    widths = np.array([len(v) // max(1, dim) for v in vectors], int)
    for width in set(widths.tolist()) - {0}:
        own = np.flatnonzero(widths == width)
        out[own] = np.frombuffer(b"".join([vectors[i] for i in own]), f"i{width}").reshape(-1, dim)
    return out


def exact_type(dim: int, *largest: int) -> type:
    """The fastest number type in which inner products of such components are exact."""
    bound = dim * int(np.prod([int(x) for x in largest], dtype=object))
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


class Shard:
    """The tree of one shard, ready to search."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, bounds, boxes = build_tree(vectors)
        leaves = len(bounds) // 2
        self.bounds, self.boxes = bounds[leaves:], boxes[leaves:]
        self.ids, self.vectors = ids[order], vectors[order]

    def search(
        self, queries: np.ndarray, own_ids: np.ndarray, k: int, floors: list[tuple[int, int] | None]
    ) -> list[list[tuple[int, int]]]:
        """For every query its k best rows as (score, id), best first; ties go to the smaller id.

        Rows no better than a query's floor, a (score, id) itself, are left out.
        """
        kind = exact_type(queries.shape[1], np.abs(self.vectors).max(initial=0), np.abs(queries).max(initial=0))
        vectors, boxes = self.vectors.astype(kind), self.boxes.astype(kind)
        found = []
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            found += self._search(vectors, boxes, queries[part].astype(kind), own_ids[part], k, floors[part])
        return found

    def _search(self, vectors, boxes, queries, own_ids, k, floors) -> list[list[tuple[int, int]]]:
        last = np.iinfo(np.int64).max
        none = -last if vectors.dtype == np.int64 else -np.inf
        scores = np.full((len(queries), k), none, vectors.dtype)
        ids = np.full((len(queries), k), last)
        floor = np.array([none if f is None else f[0] for f in floors], vectors.dtype)
        floor_id = np.array([last if f is None else f[1] for f in floors], np.int64)
        highest = np.maximum(queries, 0) @ boxes[:, 1].T + np.minimum(queries, 0) @ boxes[:, 0].T
        for leaf in np.argsort(-highest.astype(float).sum(axis=0)):
            a, b = self.bounds[leaf]
            asking = np.flatnonzero(highest[:, leaf] >= floor)
            if a == b or not len(asking):
                continue
            new, low = queries[asking] @ vectors[a:b].T, floor[asking, None]
            better, level = new > low, new == low
            if level.any():
                better |= level & (self.ids[a:b] < floor_id[asking, None])
            better &= self.ids[a:b] != own_ids[asking, None]
            hit = np.flatnonzero(better.any(axis=1))
            rows = asking[hit]
            all_scores = np.hstack([scores[rows], np.where(better[hit], new[hit], none)])
            all_ids = np.hstack([ids[rows], np.where(better[hit], self.ids[a:b], last)])
            best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
            full = rows[scores[rows, -1] != none]
            floor[full], floor_id[full] = scores[full, -1], ids[full, -1]
        return [[(int(s), int(i)) for s, i in zip(*row) if s != none] for row in zip(scores, ids)]


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``dim`` and ``vector``: components times ``scale``, rounded down, packed.

    Vectors that are NULL or hold NULL or non-finite components are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.floor(scale * np.array(v, float)) for v in batch["embedding"].to_pylist()]
            if any(len(v) and len(v) * np.abs(v).max() ** 2 >= 2**63 for v in whole):
                raise ValueError("components are too large for 64-bit scores")
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"],
                    "dim": pa.array([len(v) for v in whole], pa.int32()),
                    "vector": pa.array([packed(v) for v in whole], pa.binary()),
                }
            )

    good = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    return good.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        convert, "vec_id long, dim int, vector binary"
    )


def top_k(rows: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` marks.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers;
    ties go to the smaller ``vec_id``. A query's own id is no candidate, and only vectors of
    equal length are compared. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; fewer than ``k`` rows where there are fewer candidates.

    A repeated query row is searched once. Query rows that share an id but not their vector
    are ranked together. Every row is a candidate, so a repeated one takes a place each time.
    """
    queries = rows.where(is_query).select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    vectors = stored(whole_vectors(rows, scale), "vectors")
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    placed = vectors.join(queries.withColumn("is_query", F.lit(True)), "vec_id", "left").select(
        "dim", shard, "vec_id", "vector", F.coalesce("is_query", F.lit(False)).alias("is_query")
    )

    def pack(table: pa.Table) -> pa.Table:
        """One row per shard: its ids and vectors; and what its own queries find in it."""
        ids, vectors = table["vec_id"].to_numpy(), table["vector"].to_pylist()
        own = unpacked(vectors, table["dim"][0].as_py())
        asked = list({(ids[i], vectors[i]): i for i in np.flatnonzero(table["is_query"].to_numpy())}.values())
        found = Shard(ids, own).search(own[asked], ids[asked], k, [None] * len(asked))
        best = [[{"score": s, "vec_id": v} for s, v in f] for f in found]
        return pa.table(
            {
                "dim": table["dim"][:1],
                "shard": table["shard"][:1],
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "vectors": pa.array([packed(own)], pa.binary()),
                "queries": pa.array(
                    [[{"query_id": int(ids[i]), "vector": vectors[i], "best": b} for i, b in zip(asked, best)]],
                    pa.list_(pa.struct([("query_id", pa.int64()), ("vector", pa.binary()), ("best", pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())])))])),
                ),
            }
        )

    hits = "array<struct<score:long,vec_id:long>>"
    trees = stored(
        placed.groupBy("dim", "shard").applyInArrow(
            pack, f"dim int, shard int, ids binary, vectors binary, queries array<struct<query_id:long,vector:binary,best:{hits}>>"
        ),
        "vector-shards",
    )
    asked = trees.select("dim", F.col("shard").alias("home"), F.explode("queries").alias("q")).select("dim", "home", "q.*")
    block = F.pmod(F.xxhash64("query_id"), F.lit(max(1, asked.count() // QUERIES_PER_BLOCK))).alias("block")
    floor = F.when(F.size("best") == k, F.element_at("best", -1)).alias("floor")
    blocks = asked.groupBy("dim", block).agg(F.collect_list(F.struct("query_id", "home", "vector", floor)).alias("asked"))
    everywhere = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):  # a row holds a whole shard, so one at a time
                row = batch.slice(i, 1).to_pylist()[0]
                ids, dim = np.frombuffer(row["ids"], np.int64), row["dim"]
                asked = [q for q in row["asked"] if q["home"] != row["shard"]]
                own_ids = np.array([q["query_id"] for q in asked], np.int64)
                floors = [q["floor"] and (q["floor"]["score"], q["floor"]["vec_id"]) for q in asked]
                tree = Shard(ids, unpacked([row["vectors"]], len(ids) * dim).reshape(len(ids), dim))
                found = tree.search(unpacked([q["vector"] for q in asked], dim), own_ids, k, floors)
                hits = [(q, s, v) for q, own in zip(own_ids.tolist(), found) for s, v in own]
                columns = np.array(hits, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "score", "vec_id"])

    elsewhere = everywhere.join(trees.select("dim", "shard", "ids", "vectors"), ["dim", "shard"]).mapInArrow(
        search, "query_id long, score long, vec_id long"
    )
    at_home = asked.select("query_id", F.explode("best").alias("b")).select("query_id", "b.score", "b.vec_id")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = at_home.unionByName(elsewhere).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
