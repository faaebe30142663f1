"""Hard negatives: rows of another label that score nearly as well with an anchor as one of its own label.

Scores are integer inner products, computed by Strassen's multiplication over
tiles of anchors and candidates, so they are exact and ties are real ties. Each
task multiplies blocks of bounded size and keeps bounded heaps, however many
rows a label has.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.words import prepare

#: Rows in a block of anchors and of candidates, on average.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 8192, 16384
#: The blocks of candidates are dealt to so many tasks for each block of anchors.
BANDS = 64
_TILE = 512, 4096
# Matrices with a side up to this are multiplied as they are.
_LEAF = 32
_LEAST = np.iinfo(np.int64).min


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Doubles hold whole numbers up to 2**53 exactly and multiply much faster.
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def _halves(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Strassen's seven products; all sides are even until one of them is small."""
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    if min(m, k, n) < _LEAF // 2 or a.shape[0] % 2 or a.shape[1] % 2 or b.shape[1] % 2:
        return _leaf_product(a, b)
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    both, lower, first, last = _halves(a11 + a22, b11 + b22), _halves(a21 + a22, b11), _halves(a11, b12 - b22), _halves(a22, b21 - b11)
    upper, down, across = _halves(a11 + a12, b22), _halves(a21 - a11, b11 + b12), _halves(a12 - a22, b21 + b22)
    found = np.empty((2 * m, 2 * n), np.int64)
    found[:m, :n] = both + last - upper + across
    found[:m, n:] = first + upper
    found[m:, :n] = lower + last
    found[m:, n:] = both - lower + first + down
    return found


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, exact where its values fit in 64 bits.

    Both are padded with zeros to sides that can be halved down to small
    matrices. Sums on the way may wrap around, which the result undoes.
    """
    steps = 0
    while min(a.shape[0], a.shape[1], b.shape[1]) > _LEAF << steps:
        steps += 1
    m, k, n = (-(-side // (1 << steps)) << steps for side in (*a.shape, b.shape[1]))
    padded = lambda x, rows, columns: x if x.shape == (rows, columns) else np.pad(x, ((0, rows - x.shape[0]), (0, columns - x.shape[1])))
    return _halves(padded(a, m, k), padded(b, k, n))[: a.shape[0], : b.shape[1]]


def _offer(heaps: list[list[tuple[int, int]]], scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Keep the k best of each row's allowed scores as (score, -id), beside those that its heap has."""
    floor = np.array([x[0][0] if len(x) == k else _LEAST for x in heaps])
    allowed = allowed & (scores >= floor[:, None])
    if scores.shape[1] > k and np.count_nonzero(allowed) > 4 * k * len(heaps):
        best = np.partition(np.where(allowed, scores, _LEAST), -k, axis=1)[:, -k]
        allowed &= scores >= best[:, None]
    row, column = np.nonzero(allowed)
    for heap, found in zip(map(heaps.__getitem__, row.tolist()), zip(scores[row, column].tolist(), (-ids[column]).tolist())):
        if len(heap) < k:
            heapq.heappush(heap, found)
        elif found > heap[0]:
            heapq.heapreplace(heap, found)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of int64; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    size, found = np.diff(vectors.offsets.to_numpy()), np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return found


def _best_pairs(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int, int], k: int, window: tuple[int, int] | None) -> DataFrame:
    """anchor_id, positive_id, positive_score, id, score, rank: the k best rows for each anchor, or for each of its positives.

    Without a window these are other rows of the anchor's label. With one they
    have another label and a score within these percentages of the positive's.
    """
    n_anchors, n_rows, width = sizes
    lefts, rights = -(-n_anchors // ANCHOR_BLOCK) or 1, -(-n_rows // CANDIDATE_BLOCK) or 1

    def dealt(frame: DataFrame, anchor: bool, own: int, others: int) -> DataFrame:
        block, every = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        placed = frame.select("*", F.lit(anchor).alias("anchor"), block.alias("left" if anchor else "right"), every.alias("right" if anchor else "left"))
        return placed.withColumn("band", F.col("right") % BANDS)

    def run(block: pa.Table) -> pa.Table:
        asked, held = block.filter(block["anchor"]), block.filter(pc.invert(block["anchor"]))
        found = []
        if len(asked) and len(held):
            ids, others, label, labels = (t[c].to_numpy() for c in ("id", "label") for t in (asked, held))
            left, right = _matrix(asked["vector"], width), np.ascontiguousarray(_matrix(held["vector"], width).T)
            targets = asked["positives"].to_pylist() if window else [[{"id": None, "score": None}]] * len(asked)
            heaps = [[[] for _ in each] for each in targets]
            for i in range(0, len(asked), _TILE[0]):
                part = range(i, min(i + _TILE[0], len(asked)))
                for j in range(0, len(held), _TILE[1]):
                    b = slice(j, j + _TILE[1])
                    scores, alike = product(left[part.start : part.stop], right[:, b]), label[part.start : part.stop, None] == labels[b]
                    if not window:
                        _offer([heaps[q][0] for q in part], scores, alike & (ids[part.start : part.stop, None] != others[b]), others[b], k)
                        continue
                    for place in range(max(map(len, targets[part.start : part.stop]))):
                        having = [q for q in part if place < len(targets[q])]
                        bounds = [targets[q][place]["score"] for q in having]
                        low = np.array([-(-window[0] * x // 100) for x in bounds])[:, None]
                        high = np.array([window[1] * x // 100 for x in bounds])[:, None]
                        at = np.array(having) - i
                        _offer([heaps[q][place] for q in having], scores[at], ~alike[at] & (scores[at] >= low) & (scores[at] <= high), others[b], k)
            found = [(a, p["id"], p["score"], -c, s) for a, told, each in zip(ids.tolist(), targets, heaps) for p, heap in zip(told, each) for s, c in heap]
        columns = zip(*found) if found else [()] * 5
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    parts = dealt(anchors, True, lefts, rights).unionByName(dealt(rows, False, rights, lefts), allowMissingColumns=True)
    parts = parts.repartition(lefts * min(rights, BANDS), "left", "band")
    best = parts.groupBy("left", "band", "right").applyInArrow(run, "anchor_id long, positive_id long, positive_score long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Each component times `scale`, rounded down; null for vectors whose products might not fit in 64 bits.

    Also null where the vector is null or has a component that is null or not finite.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    size = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.abs(F.floor(x.cast("double") * scale)).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite & (size < 2**31), whole.cast("array<int>"))


def hard_negatives(anchors: DataFrame, table: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   id: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    An anchor's positives are the other rows of its label with the highest
    scores. For each of them the best rows of other labels are returned whose
    score lies within `window` percent of the positive's: hard, yet not so near
    that they may be positives themselves. Fewer are returned if there are
    fewer; ties go to the smaller id. Scores are inner products of vectors in
    units of 1/scale (see `whole_vector`). Rows without an id, a label or such a
    vector take no part; shorter vectors count as ending in zeros.
    """
    prepare(table.sparkSession)
    pick = lambda frame: frame.select(
        F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), whole_vector(F.col(f"`{vector}`"), scale).alias("vector")
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    anchors, rows = pick(anchors), pick(table)
    n_rows, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_anchors, widest = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sizes = n_anchors, n_rows, max(width or 0, widest or 0, 1)
    own = _best_pairs(anchors, rows, sizes, positives, None)
    told = own.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    told = told.select("id", F.transform("found", lambda x: F.struct(x["id"].alias("id"), x["score"].alias("score"))).alias("positives"))
    found = _best_pairs(anchors.join(told, "id"), rows, sizes, negatives, window)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
