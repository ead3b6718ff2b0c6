"""Exact nearest vectors by inner product, with branch and bound over blocks of dimensions.

Candidates are kept dimension by dimension.  Queries add up one block of dimensions
after another, many at a time; what the remaining dimensions can still add is at most the
product of the two remaining lengths.  Candidates whose best case is, for all these queries,
below a score that ``k`` candidates reach are dropped, and the others move together.

Queries and candidates meet in pairs of blocks, so that no task holds all of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK, DIMENSIONS = 4096, 12_288, 16
QUERIES_TOGETHER, CANDIDATES_TOGETHER = 64, 2048


def rest_lengths(columns: np.ndarray) -> np.ndarray:
    """Length of each vector (a column) over every block of dimensions and the blocks after it."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), DIMENSIONS), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0, dtype=float)[::-1])


def best_candidates(queries: np.ndarray, own: np.ndarray, candidates: np.ndarray, rest: np.ndarray,
                    ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and scores of the ``k`` best of ``candidates`` (one row per dimension) for each of
    ``queries``, ties to smaller ids.  ``own`` has the queries' ids, ``rest`` the candidates' ``rest_lengths``."""
    first = queries @ candidates[:, :CANDIDATES_TOGETHER]
    first[own[:, None] == ids[:CANDIDATES_TOGETHER]] = -np.inf
    least = np.partition(first, -k)[:, [-k]] if first.shape[1] >= k else -np.inf  # k candidates reach it
    reach = rest_lengths(queries.T).max(axis=1) * (1 + 1e-9)  # rounding
    found = []
    for start in range(0, len(ids), CANDIDATES_TOGETHER):
        alive, score = np.arange(start, min(start + CANDIDATES_TOGETHER, len(ids))), 0
        for b in range(len(rest)):
            if b:
                gone = (score - least).max(axis=0) + reach[b] * rest[b][alive] < -1e-6
                if gone.any():
                    alive, score = alive[~gone], score[:, ~gone]
            block = slice(b * DIMENSIONS, (b + 1) * DIMENSIONS)
            score = score + queries[:, block] @ candidates[block, alive]
        query, place = np.nonzero(score >= least)
        found.append((query, ids[alive[place]], score[query, place]))
    query, near, score = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((near, -score, query))
    order = order[near[order] != own[query[order]]]
    query, near, score = query[order], near[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return own[query[best]], near[best], score[best].astype(np.int64)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20,
                vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best other rows for each query row: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Scores are inner products of integral components (exact up to 2**53), ties go to the smaller id.  Queries
    have fewer matches if there are fewer candidates.  Vectors that are null, have no
    components or hold null or non-finite ones take no part, nor do rows without an id.
    Vectors are compared with those of their own length.  Rows that repeat an id are one another's
    own row and can each be a match.
    """
    keyed = (vectors.where(F.col(vec_id).isNotNull())
             .select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                     F.coalesce(is_query, F.lit(False)).alias("asks")))
    rows, asking = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    queries = max(1, -(-asking // QUERY_BLOCK))
    blocks = max(1, -(-rows // CANDIDATE_BLOCK))

    def meet(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    pairs = (meet(keyed.where("asks"), "q", queries, "c", blocks)
             .unionByName(meet(keyed.withColumn("asks", F.lit(False)), "c", blocks, "q", queries)))

    def search(table: pa.Table) -> pa.Table:
        asks, ids = table["asks"].to_numpy(), table["id"].to_numpy()
        data = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        usable = np.isfinite(data).all(axis=1) & (data.shape[1] > 0)  # null components are read as NaN
        asks, ids, data = asks[usable], ids[usable], data[usable]
        found = [(np.zeros(0, np.int64),) * 3]
        if asks.any() and not asks.all():
            if (data == np.rint(data)).all() and (data**2).sum(axis=1).max() < 2**24:
                data = data.astype(np.float32)  # adds up such integers exactly
            own, queries, known, columns = ids[asks], data[asks], ids[~asks], np.ascontiguousarray(data[~asks].T)
            rest = rest_lengths(columns)
            for start in range(0, len(own), QUERIES_TOGETHER):
                some = slice(start, start + QUERIES_TOGETHER)
                found.append(best_candidates(queries[some], own[some], columns, rest, known, k))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    matches = (pairs.withColumn("size", F.size("v")).groupBy("q", "c", "size")
               .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
