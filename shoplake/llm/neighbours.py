"""Nearest vectors by inner product: int8 products with error bounds, exact scores for what they leave.

Queries and candidates are dealt into blocks of bounded size, and each task
multiplies one block of either kind, so memory does not grow with the table. A
candidate is dropped only when its product cannot reach the best ones even at
the bound of its rounding error; the result is that of an exact search.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.words import prepare, read_documents

#: Rows in a block of queries and of candidates, on average.
QUERY_BLOCK, CANDIDATE_BLOCK = 32768, 16384
#: Most tasks that share the pairs of blocks; a task takes its pairs one at a time.
TASKS = 10_000
_TILE = 512, 4096


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or all zero, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    size, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
    if (size == width).all():
        return values.reshape(-1, width).astype(float)
    found = np.zeros((len(size), width))
    found[np.arange(width) < size[:, None]] = values
    return found


class Rounded:
    """Vectors as int8 with one scale each, and what bounds the error of their products."""

    def __init__(self, exact: np.ndarray):
        self.scale = np.abs(exact).max(axis=1) / 127
        self.small = np.rint(exact / self.scale[:, None]).astype(np.int8)
        self.sum = np.abs(exact).sum(axis=1)
        self.rounded_sum = np.abs(self.small, dtype=np.int16).sum(axis=1) * self.scale

    def products(self, other: Rounded, a: slice, b: slice) -> tuple[np.ndarray, np.ndarray]:
        """Products of rows a with the other's rows b, and how far they may be off."""
        kind = np.float32 if self.small.shape[1] <= 1000 else np.float64  # whole numbers stay exact
        whole = self.small[a].astype(kind) @ other.small[b].astype(kind).T
        scale, scales = self.scale[a][:, None], other.scale[b]
        off = 0.5 * (self.sum[a][:, None] * scales + scale * other.rounded_sum[b])
        return whole * (scale * scales), off * (1 + 1e-9)


def best_in_block(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, candidates: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query the k largest exact products as (score, -id), an id's product with itself left out."""
    best: list[list[tuple[float, int]]] = [[] for _ in ids]
    left, right = Rounded(queries), Rounded(candidates)
    for i in range(0, len(ids), _TILE[0]):
        a = slice(i, i + _TILE[0])
        floor = np.full(len(ids[a]), -np.inf)
        for j in range(0, len(others), _TILE[1]):
            b = slice(j, j + _TILE[1])
            score, off = left.products(right, a, b)
            own = ids[a][:, None] == others[b]
            low = np.where(own, -np.inf, score - off)
            if low.shape[1] >= k:
                floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
            row, column = np.nonzero((score + off >= floor[:, None]) & ~own)
            exact = (queries[a][row] * candidates[b][column]).sum(axis=1)
            for q, s, c in zip((row + i).tolist(), exact.tolist(), (-others[b][column]).tolist()):
                heap = best[q]
                if len(heap) < k:
                    heapq.heappush(heap, (s, c))
                elif (s, c) > heap[0]:
                    heapq.heapreplace(heap, (s, c))
            floor = np.maximum(floor, [x[0][0] if len(x) == k else -np.inf for x in best[a]])
    return best


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), `id`, score: the k candidates with the largest inner product with each query.

    All of them if there are fewer; ties go to the smaller id, and a query's own
    id is left out. Vectors that are not `usable` and rows without an id take
    no part. Shorter vectors count as ending in zeros.
    """
    prepare(queries.sparkSession)
    pick = lambda frame: frame.where(F.col(f"`{id}`").isNotNull() & usable(F.col(f"`{vector}`"))).select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"))
    queries, candidates = pick(queries), pick(candidates)
    n_queries = queries.count()
    n_candidates, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    lefts, rights = -(-n_queries // QUERY_BLOCK) or 1, -(-n_candidates // CANDIDATE_BLOCK) or 1

    def dealt(frame: DataFrame, query: bool) -> DataFrame:
        own, others = (lefts, rights) if query else (rights, lefts)
        block, every = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return frame.select(F.lit(query).alias("query"), "id", "vector", block.alias("own"), every.alias("other")).select(
            "query", "id", "vector", F.col("own" if query else "other").alias("left"), F.col("other" if query else "own").alias("right")
        )

    def run(block: pa.Table) -> pa.Table:
        is_query = block["query"]
        asked, held = block.filter(is_query), block.filter(pc.invert(is_query))
        found = []
        if len(asked) and len(held):
            ids = asked["id"].to_numpy()
            best = best_in_block(ids, _matrix(asked["vector"], width), held["id"].to_numpy(), _matrix(held["vector"], width), k)
            found = [(q, -c, s) for q, heap in zip(ids.tolist(), best) for s, c in heap]
        q, c, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "id": pa.array(c, pa.int64()), "score": pa.array(s, pa.float64())})

    parts = dealt(queries, True).unionByName(dealt(candidates, False)).repartition(min(lefts * rights, TASKS), "left", "right")
    found = parts.groupBy("left", "right").applyInArrow(run, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_documents(spark, folder, "embeddings")
    return nearest(embeddings.where("vec_id % 20 = 0"), embeddings)
