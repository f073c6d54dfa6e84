"""Approximate nearest neighbours by a permutation index.

A fixed number of pivots is drawn from the vectors. Every vector is represented
by its nearest pivots in order and posted in the inverted file of each of them.
A query looks up the files of its own nearest pivots, ranks the vectors found
there by the footrule distance of the two orders, and compares the best with
exact inner products.

Pivots are ordered by angle. One more component brings all indexed vectors to
the same length and is 0 in queries, so that the smallest angle is the largest
inner product also where lengths vary.

Equal vectors are indexed once, with the smallest ids that a result can hold,
so many copies of one vector neither fill a posting file nor crowd out others.
Queries are taken in blocks of bounded size; each block is broadcast for one
pass over the index, and only the nearest of every partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS = 1024
# Nearest pivots kept of a vector, and share of a partition compared exactly.
ORDER = 64
RERANKED = 0.15
# Queries broadcast at a time.
QUERY_BLOCK = 20_000
# Vectors of the index held by a task at a time.
INDEX_BLOCK = 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector by angle, nearest first."""
    near = vectors @ pivots.T
    count = min(ORDER, len(pivots))
    some = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


def _same_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that brings each to the length ``longest``."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack((vectors, rest))


class _Postings:
    """Inverted file of one block of vectors: for each pivot, who has it among its nearest, and at which rank."""

    def __init__(self, order: np.ndarray, pivots: int):
        self.size, width = order.shape
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.vector = (by_pivot // width).astype(np.int32)
        self.rank = (by_pivot % width).astype(np.int32)
        self.begin = np.searchsorted(order.ravel()[by_pivot], np.arange(pivots + 1))

    def nearest(self, order: np.ndarray, count: int) -> np.ndarray:
        """Positions of the ``count`` vectors with the smallest footrule distance to a query's order."""
        # A pivot missing from a vector's nearest counts as if it came right
        # after them, so each shared pivot saves distance.
        saved = np.zeros(self.size, np.int32)
        width = len(order)
        for rank, pivot in enumerate(order):
            a, b = self.begin[pivot], self.begin[pivot + 1]
            other = self.rank[a:b]
            saved[self.vector[a:b]] += (width - rank) + (width - other) - np.abs(other - rank)
        if count >= self.size:
            return np.arange(self.size)
        return np.argpartition(-saved, count)[:count]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", pivots: int = PIVOTS,
                       reranked: float = RERANKED) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where the column ``is_query`` holds.

    Candidates are all rows but the query's own. Vectors that are null, zero,
    of another length than most, or hold null or non-finite components take no
    part; neither do null ids. Products are computed in double precision.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), the
    neighbour's id and ``score``.
    """
    spark = vectors.sparkSession
    v = F.col("v")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                          is_query.alias("query")).where("id is not null and v is not null")
    rows = rows.where(F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                      & F.exists(v, lambda x: x != 0))
    width = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = f"query_id long, rank int, {id_column} long, score double"
    if width is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("v") == width.n)
    # Of equal vectors only the smallest k + 1 ids can be among a query's k nearest.
    copy = rows.groupBy("v", F.pmod(F.xxhash64("id"), F.lit(64)).alias("part"))
    ids = F.slice(F.array_sort(F.collect_set("id")), 1, k + 1)
    index = (copy.agg(ids.alias("ids")).groupBy("v")
             .agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"))).checkpoint()
    drawn = index.orderBy(F.xxhash64("v")).limit(pivots).select("v").collect()
    longest = index.agg(F.max(F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x)))).first()[0]
    points = _same_length(np.array([r.v for r in drawn]), longest)
    points /= np.linalg.norm(points, axis=1, keepdims=True)

    def search(block: pa.Table, shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, queries, orders = shared.value
            for batch in batches:
                for at in range(0, batch.num_rows, INDEX_BLOCK):
                    part = batch.slice(at, INDEX_BLOCK)
                    held, ids = _matrix(part.column("v")), part.column("ids").to_pylist()
                    postings = _Postings(pivot_order(_same_length(held, longest), points), len(points))
                    count = max(10 * k, int(len(held) * reranked))
                    q, n, s = [], [], []
                    for query, vector, order in zip(query_ids, queries, orders):
                        near = postings.nearest(order, count)
                        score = held[near] @ vector
                        if len(near) > k + 1:
                            # Keep all that tie with the last place.
                            least = np.partition(score, -(k + 1))[-(k + 1)]
                            near, score = near[score >= least], score[score >= least]
                        for i, x in zip(near.tolist(), score.tolist()):
                            for other in ids[i]:
                                if other != query:
                                    q.append(query)
                                    n.append(other)
                                    s.append(x)
                    yield pa.record_batch([pa.array(q, pa.int64()), pa.array(n, pa.int64()), pa.array(s, pa.float64())],
                                          ["query_id", "id", "score"])
        return run

    found = None
    asked = rows.where("query").select("id", "v")
    block_ids, block = [], []

    def one_pass():
        queries = np.array(block)
        shared = spark.sparkContext.broadcast((block_ids, queries, pivot_order(np.column_stack((queries, np.zeros(len(queries)))), points)))
        return index.mapInArrow(search(block, shared), "query_id long, id long, score double")

    for row in asked.toLocalIterator():
        block_ids.append(row.id)
        block.append(row.v)
        if len(block) == QUERY_BLOCK:
            found = one_pass() if found is None else found.unionByName(one_pass())
            block_ids, block = [], []
    if block:
        found = one_pass() if found is None else found.unionByName(one_pass())
    if found is None:
        return spark.createDataFrame([], empty)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("b.id").alias(id_column), (-F.col("b.s")).alias("score")))
