"""Exact top-k inner-product search by no-random-access aggregation.

Every dimension of the candidates is a sorted list that a query reads from
its better end: from the largest value when its own component is positive,
from the smallest otherwise. After a depth, a value already read is known and
any other lies between the list's last value read and its far end. That gives
each candidate a lower and an upper bound on its score. A query stops once
candidates that could still enter its top k are few, and only theirs are
scored in full.

Candidates and queries are dealt into blocks of bounded size; each pair of
blocks is one task's work, and the best of all blocks are merged by query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overage_audit.llm.common import materialize

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
# Queries bounded together; sets the memory of one step.
QUERIES_PER_STEP = 256
# Shares of each list read before the bounds are taken anew.
DEPTHS = (0.1, 0.3, 0.6)
# A query stops when at most this share of the candidates is left.
FEW = 0.02

RESULT = "query_id long, version long, vec_id long, score long"


def _bounds(lists: np.ndarray, values: np.ndarray, depth: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper score bounds, (candidates, queries), after ``depth``
    entries of each list. ``lists`` has every dimension in ascending order."""
    lowest, highest = lists[0], lists[-1]
    from_top, from_bottom = lists[-depth], lists[depth - 1]
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    upper = np.where(values >= from_top, values, from_top) @ up + np.where(values <= from_bottom, values, from_bottom) @ down
    lower = np.where(values >= from_top, values, lowest) @ up + np.where(values <= from_bottom, values, highest) @ down
    return lower, upper


def block_top(queries: np.ndarray, query_ids: np.ndarray, values: np.ndarray, ids: np.ndarray,
              k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its place among ``queries`` and the ids and scores of its ``k`` best candidates; ties go
    to the smaller id and a query never finds its own id."""
    whole, whole_queries = values.astype(np.int64), queries.astype(np.int64)
    values, queries = values.astype(np.float64), queries.astype(np.float64)
    # Sums of whole numbers below 2**53 are exact in double precision. Bounds of
    # larger ones are widened by what rounding may change.
    largest = np.abs(queries) @ np.abs(values).max(axis=0)
    slack = np.where(largest < 2**53, 0.0, largest * 2.0**-50 * values.shape[1])
    lists = np.sort(values, axis=0)
    n = len(ids)
    for start in range(0, len(queries), QUERIES_PER_STEP):
        step, step_ids = queries[start:start + QUERIES_PER_STEP], query_ids[start:start + QUERIES_PER_STEP]
        open_queries = np.arange(len(step))
        for share in (*DEPTHS, 1.0):
            if not len(open_queries):
                break
            depth = max(1, int(n * share))
            lower, upper = _bounds(lists, values, depth, step[open_queries])
            lower -= slack[start + open_queries]
            upper += slack[start + open_queries]
            own = ids[:, None] == step_ids[open_queries][None, :]
            lower[own] = upper[own] = -np.inf
            kth = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(lower.shape[1], -np.inf)
            can_qualify = (upper >= kth) & ~own
            done = (can_qualify.sum(axis=0) <= max(4 * k, FEW * n)) | (depth == n)
            for column in np.flatnonzero(done):
                left = np.flatnonzero(can_qualify[:, column])
                query = start + open_queries[column]
                scores = whole[left] @ whole_queries[query] if slack[query] else (values[left] @ queries[query]).astype(np.int64)
                best = np.lexsort((ids[left], -scores))[:k]
                yield query, ids[left[best]], scores[best]
            open_queries = open_queries[~done]


def top_k(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """For each row that satisfies ``is_query``, its ``k`` best other rows by
    inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Components count as ``floor(scale * x)``; scores are exact while they and
    their parts fit 64 bits. Vectors that are null or hold a
    null or non-finite component take no part. Vectors meet only others of
    their length; a query without such gets no rows. Ties go to the smaller
    id. Rows that repeat an id count as candidates one by one. Those that ask
    count once for each distinct vector, and each of these gets its own ``k``
    rows, ranked from 1.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = materialize(
        vectors.filter(finite).select(
            F.col(id_col).cast("long").alias("id"), whole.alias("v"), F.expr(is_query).alias("asks")),
        "vectors",
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = total // CANDIDATES_PER_BLOCK + 1, asking // QUERIES_PER_BLOCK + 1

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.select(
            "id", "v", F.xxhash64("v").alias("version"), F.size("v").alias("width"),
            F.pmod(F.xxhash64("id"), F.lit(own_blocks).cast("long")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        ).groupBy("width", "block", "query_block")

    def search(asked: pa.Table, candidates: pa.Table) -> pa.Table:
        def matrix(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            ids = t["id"].to_numpy()
            flat = t["v"].combine_chunks().flatten().to_numpy() if len(ids) else np.empty(0)
            return flat.reshape(len(ids), -1) if len(flat) else np.zeros((len(ids), 1)), ids

        if not asked.num_rows or not candidates.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "version", "vec_id", "score")})
        found = list(block_top(*matrix(asked), *matrix(candidates), k))
        query = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
        return pa.table({
            "query_id": asked["id"].to_numpy()[query],
            "version": asked["version"].to_numpy()[query],
            "vec_id": np.concatenate([f[1] for f in found]),
            "score": np.concatenate([f[2] for f in found]),
        })

    found = dealt(rows.filter("asks").dropDuplicates(["id", "v"]), "query_block", query_blocks, "block", blocks).cogroup(
        dealt(rows, "block", blocks, "query_block", query_blocks)
    ).applyInArrow(search, RESULT)
    best_first = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
