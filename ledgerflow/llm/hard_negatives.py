"""Hard negatives of labelled vectors, found with the threshold algorithm.

A hard negative of an anchor and one of its positives has another label and
nearly the positive's score. Vectors are scored by integer inner products, so
all results are exact and ties are real.

Rows are dealt into blocks. In each, every component has a list of the rows sorted
by it. A search reads the lists of the anchor's components from the end that
raises its score, scores every row it meets, and stops when no row further
down any list can enter a result. The best rows of all blocks are then merged. Blocks and
anchors meet in tasks of a fixed size, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows and anchors that meet in one task.
BLOCK_ROWS = 5000
BLOCK_ANCHORS = 5000
# Rows read from each list before the first test whether to stop.
FIRST_DEPTH = 32
# Components are multiplied by this and rounded down.
SCALE = 256
# Inner products of larger components may not fit 64 bits.
LARGEST = 1 << 26

FOUND = "anchor_id long, positive_id long, id long, score long"
_LEAST = np.iinfo(np.int64).min


class SortedLists:
    """The rows of a block, sorted by each component."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.values = np.take_along_axis(codes.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest score, highest score) the ids and scores of its ``k`` best allowed rows."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen = np.zeros(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth = 0
        while depth < n:
            # A zero anchor has no list to read; all rows score 0.
            to = min(n, max(FIRST_DEPTH, 2 * depth)) if len(up) + len(down) else n
            met = np.full(n, len(up) + len(down) == 0)
            met[self.order[up, n - to:n - depth]] = True
            met[self.order[down, depth:to]] = True
            fresh = np.flatnonzero(met & ~seen & allowed)
            seen |= met
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, self.codes[fresh] @ anchor])
            depth = to
            most = anchor[up] @ self.values[up, n - depth] + anchor[down] @ self.values[down, depth - 1]
            if all(most < max(low, self._last(scores, low, high, k)) for low, high in windows):
                break
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
            found.append((self.ids[rows[best]], scores[best]))
        return found

    @staticmethod
    def _last(scores: np.ndarray, low: int, high: int, k: int) -> int:
        """The k-th best score of a window, if it has that many."""
        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else _LEAST


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("codes").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _found(parts: list[tuple[int, int | None, np.ndarray, np.ndarray]]) -> pa.Table:
    size = [len(ids) for _, _, ids, _ in parts]
    columns = [[x for x, n in zip([p[i] for p in parts], size) for _ in range(n)] for i in (0, 1)]
    joined = [np.concatenate([p[i] for p in parts]) if parts else [] for i in (2, 3)]
    return pa.table([pa.array(c, pa.int64()) for c in [*columns, *joined]], ["anchor_id", "positive_id", "id", "score"])


def _find_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, codes = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows)
        parts, lists = [], {}
        for anchor, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors)):
            if label not in lists:
                lists[label] = SortedLists(ids[labels == label], codes[labels == label])
            found, = lists[label].search(vector, lists[label].ids != anchor, [(_LEAST, -_LEAST - 1)], k)
            parts.append((anchor, None, *found))
        return _found(parts)

    return run


def _find_negatives(k: int, lowest: int, highest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        labels = rows["label"].to_numpy()
        lists, parts = SortedLists(rows["id"].to_numpy(), _matrix(rows)), []
        for anchor, label, vector, positives in zip(
                anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors), anchors["positives"].to_pylist()):
            windows = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in positives]
            found = lists.search(vector, labels != label, windows, k)
            parts += [(anchor, p["id"], *best) for p, best in zip(positives, found)]
        return _found(parts)

    return run


def _searched(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, search) -> DataFrame:
    """What ``search`` finds for each anchor in each block; only vectors of one length meet."""
    def dealt(frame: DataFrame, block: Column, part: Column) -> DataFrame:
        # New names for the columns: a cogroup loses those that both of its sides take from one table.
        return frame.select(*[F.col(c).alias(c) for c in frame.columns], F.size("codes").alias("length"),
                            block.alias("block")).withColumn("part", part)

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        return search(rows, anchors) if rows.num_rows and anchors.num_rows else _found([])

    key = ["length", "block", "part"]
    return (dealt(rows, own(blocks), each(parts)).groupBy(*key)
            .cogroup(dealt(anchors, each(blocks), own(parts)).groupBy(*key)).applyInArrow(run, FOUND))


def _best(found: DataFrame, key: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Components are multiplied by 256 and rounded down; a score is the inner product of
    two such vectors. Higher scores come first, then smaller ids. An anchor's
    positives are its ``positives`` best other rows of the same label. Their
    negatives are the ``negatives`` best rows of other labels whose score is
    from ``lowest`` to ``highest`` percent of the positive's score.

    Rows with a null id or label, or a vector that is null or holds a null or
    non-finite component, take no part. Of rows that repeat an id, the one with the
    smallest label, then vector, counts. Vectors of different lengths are never
    compared. A component of 262,144 or more, whose scores may not fit 64 bits,
    stops the job with an error. An empty table gives an empty result.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    x = F.col(vector_column).cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    code = F.transform(x, lambda c: F.when(F.abs(c * SCALE) < LARGEST, F.floor(c * SCALE)).otherwise(
        F.raise_error(F.lit("a vector component is too large to be scored")).cast("long")))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.struct(F.col(label_column).cast("long").alias("label"), code.alias("codes")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select(
        "id", "row.*", "is_anchor").checkpoint()
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    parts = -(-anchors.count() // BLOCK_ANCHORS) or 1

    near = _best(_searched(rows, anchors, blocks, parts, _find_positives(positives)), ["anchor_id"], positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = anchors.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id").checkpoint()
    found = _searched(rows, anchors, blocks, parts, _find_negatives(negatives, lowest, highest))
    scores = anchors.select(F.col("id").alias("anchor_id"), F.inline("positives").alias("positive_id", "positive_score"))
    return _best(found, ["anchor_id", "positive_id"], negatives).join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
