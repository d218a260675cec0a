"""Nearest vectors by inner product, through one small-world graph per shard.

Rows are dealt into shards by a hash, so a group of equal or similar vectors is
spread evenly. Each shard becomes one row of the index: its distinct vectors,
the ids that have them, and the neighbour arrays of its graph (see
``graph_index``). A query searches every shard, and the shards' best are merged.

The graph proposes candidates; their scores are then computed exactly, in double
precision, from the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.llm.graph_index import Graph, build_graph, directions, lifted
from casework.llm.store import stored

#: Shards for any input; a larger one has more, so that the vectors of one take at most SHARD_BYTES.
SHARDS = 16
SHARD_BYTES = 32_000_000
#: Queries that one task searches in one shard.
QUERIES_PER_TASK = 16_384
#: Nodes kept as the best during a search; wider finds more and takes longer.
WIDTH = 48
#: Tasks are dealt by hash, so there are more partitions than shards.
SPREAD = 4

INDEX_SCHEMA = ("shard int, dims int, vectors binary, row_ids array<long>, vec_ids array<long>, "
                "first_member array<int>, level_sizes array<int>, neighbours binary")


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(row_id, vec_id, vector) of the rows that take part, written once.

    Rows without an id or vector, and vectors that are empty, zero, or hold a
    null or non-finite component are left out. Repeated rows stay apart: each
    has its own row_id.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    used = vectors.where(F.col(id_column).isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))
    return stored(used.select(F.monotonically_increasing_id().alias("row_id"),
                              F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")), "vectors")


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as rows of equal length; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(column), dims), values.dtype)
    out[np.arange(dims) < lengths[:, None]] = values
    return out


def _shard_index(dims: int):
    def build(rows: pa.Table) -> pa.Table:
        vectors = np.ascontiguousarray(_matrix(rows["vector"], dims) + 0.0)  # -0.0 becomes 0.0
        shard = rows["shard"][0].as_py()
        row_ids, vec_ids = rows["row_id"].to_numpy(), rows["vec_id"].to_numpy()
        _, first, node = np.unique(vectors.view(f"V{vectors.itemsize * dims}")[:, 0], return_index=True, return_inverse=True)
        # The order of insertion decides who is on the upper levels, so it is mixed, but the same in each attempt.
        order = np.random.default_rng(shard).permutation(len(first))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        node = place[node]
        members = np.lexsort((row_ids, vec_ids, node))
        distinct = vectors[first[order]]
        graph = build_graph(lifted(distinct))
        starts = np.searchsorted(node[members], np.arange(len(distinct) + 1)).astype(np.int32)
        values = [shard, dims, distinct.tobytes(), row_ids[members], vec_ids[members], starts,
                  [len(level) for level in graph.levels], b"".join(level.tobytes() for level in graph.levels)]
        types = [pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()),
                 pa.list_(pa.int32()), pa.binary()]
        names = ["shard", "dims", "vectors", "row_ids", "vec_ids", "first_member", "level_sizes", "neighbours"]
        return pa.table({n: pa.array([v], t) for n, v, t in zip(names, values, types)})
    return build


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard over the rows of ``usable_vectors``; see ``INDEX_SCHEMA``."""
    seen = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dims")).first()
    shards = max(SHARDS, -(-seen.n * (seen.dims or 0) * 4 // SHARD_BYTES))
    dealt = (vectors.withColumn("shard", F.pmod(F.xxhash64("row_id"), F.lit(shards)).cast("int"))
             .repartition(SPREAD * shards, "shard"))
    return stored(dealt.groupBy("shard").applyInArrow(_shard_index(seen.dims or 0), INDEX_SCHEMA), "vector-index")


def _graph_of(index: pa.Table, vectors: np.ndarray) -> Graph:
    links = np.frombuffer(index["neighbours"][0].as_py(), np.int32)
    sizes = index["level_sizes"][0].as_py()
    # The lowest level has twice as many neighbours per node as the others.
    degree = len(links) // (2 * sizes[0] + sum(sizes[1:]))
    levels, at = [], 0
    for depth, size in enumerate(sizes):
        width = degree if depth else 2 * degree
        levels.append(links[at: at + size * width].reshape(size, width))
        at += size * width
    return Graph(lifted(vectors), levels)


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row in double precision, added up component by component, so equal vectors score equally anywhere."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k].astype(np.float64) * b[:, k]
    return total


def _shard_search(k: int, width: int, kind: str):
    names = ["row_id", "query_id", "vec_id", "score"]

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        if not len(queries) or not len(index):
            return pa.table([pa.array([], pa.int64())] * 3 + [pa.array([], pa.float64())], names)
        dims = index["dims"][0].as_py()
        vectors = np.frombuffer(index["vectors"][0].as_py(), kind).reshape(-1, dims)
        row_ids, vec_ids, starts = (index[c].combine_chunks().flatten().to_numpy()
                                    for c in ("row_ids", "vec_ids", "first_member"))
        asked, own, ids = _matrix(queries["vector"], dims), queries["row_id"].to_numpy(), queries["vec_id"].to_numpy()
        found = _graph_of(index, vectors).search(directions(asked), width)
        query, place = np.nonzero(found >= 0)
        node = found[query, place]
        score = _inner_products(asked[query], vectors[node])
        # Of the rows with one vector, no more than k besides the query itself can be among the k nearest.
        copies = np.minimum(starts[node + 1] - starts[node], k + 1)
        member = np.repeat(starts[node], copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        other = row_ids[member] != own[query]
        query, score, member = query[other], score[other], member[other]
        order = np.lexsort((vec_ids[member], -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = order[rank < k]
        return pa.table([own[query[best]], ids[query[best]], vec_ids[member[best]], score[best]], names)
    return search


def nearest_vectors(queries: DataFrame, index: DataFrame, k: int = 20, width: int = WIDTH) -> DataFrame:
    """The ``k`` rows with the largest inner product per query: (query_id, rank, vec_id, score).

    ``queries`` are rows of ``usable_vectors``; a query never finds its own row,
    but it does find other rows with the same vector or id. Equal scores are
    ranked by the smaller vec_id. With fewer than ``k`` other rows, all are returned.
    Vectors of different lengths are compared as if the shorter ones ended in zeros.
    """
    shards = [row.shard for row in index.select("shard").collect()]
    blocks = max(1, -(-queries.count() // QUERIES_PER_TASK))
    tasks = SPREAD * max(1, len(shards)) * blocks
    kind = "f4" if isinstance(queries.schema["vector"].dataType.elementType, T.FloatType) else "f8"
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("row_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.array(*map(F.lit, shards)).cast("array<int>")))
             .repartition(tasks, "shard", "block"))
    graphs = (index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .repartition(tasks, "shard", "block"))
    found = (asked.groupBy("shard", "block").cogroup(graphs.groupBy("shard", "block"))
             .applyInArrow(_shard_search(k, max(width, k + 16), kind), "row_id long, query_id long, vec_id long, score double"))
    best = Window.partitionBy("row_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
