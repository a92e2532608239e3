"""Exact top-k search by inner product with the MaxScore method.

A dimension and a sign make a term; its posting list holds the vectors whose
component has that sign.  A query's terms either raise a score (equal signs) or
lower it, and a raising term can add no more than the query's weight times the
largest component in its list.  Terms whose bounds together cannot reach the
current k-th best score are non-essential: a vector found in none of the other
lists cannot be an answer.  So essential lists are read in full, along with those
that only lower scores, and the non-essential terms are probed, largest bound
first, for vectors that are still competitive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacework.llm.tables import written
from pacework.llm.vector_blocks import beside, integer_rows, matrix, packed, usual_size

#: Bytes of vectors in one block, and queries that a block meets at once.
BLOCK_BYTES, QUERIES = 2 << 20, 256
#: Vectors that share posting lists; later ones profit from the best scores of earlier ones.
SHARD = 2_048
#: Terms probed before vectors that fell behind are dropped.
PROBED = 8


def _least(kind: np.dtype) -> float | int:
    """A score that every vector reaches."""
    return -np.inf if kind.kind == "f" else np.iinfo(kind).min


class Shard:
    """Posting lists of some vectors, given as rows of whole numbers.

    ``lists`` has a row for every term, positive components before negative
    ones, with the size of the component of each vector or 0.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.lists = np.concatenate([np.maximum(vectors, 0).T, np.maximum(-vectors, 0).T])
        self.tops = self.lists.max(axis=1)

    def best(self, queries: np.ndarray, own: np.ndarray, k: int, least: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, (scores, ids) of the ``k`` best vectors other than its ``own`` that score ``least`` or more."""
        positive, negative = np.maximum(queries, 0), np.maximum(-queries, 0)
        raising, lowering = np.hstack([positive, negative]), np.hstack([negative, positive])
        bounds = raising * self.tops
        order = np.argsort(bounds, axis=1)
        idle = np.zeros(bounds.shape, bool)  # the non-essential terms
        np.put_along_axis(idle, order, np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1) < least[:, None], axis=1)
        scores = (np.where(idle, 0, raising) - lowering) @ self.lists
        rest = np.where(idle, bounds, 0)
        competitive = scores + rest.sum(axis=1)[:, None] >= least[:, None]

        found = []
        for i, score in enumerate(scores):
            alive = np.flatnonzero(competitive[i] & (self.ids != own[i]))
            score = score[alive]
            terms = order[i, ::-1][np.count_nonzero(~idle[i]) :]
            for low in range(0, len(terms), PROBED):
                probed = terms[low : low + PROBED]
                score = score + raising[i, probed] @ self.lists[probed[:, None], alive]
                near = score + rest[i, terms[low + PROBED :]].sum() >= least[i]
                score, alive = score[near], alive[near]
            found.append(first_k(score, self.ids[alive], k))
        return found


def first_k(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, highest first, ties to the smaller id."""
    if len(scores) > k:
        kept = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[kept], ids[kept]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(k: int):
    def search(batches):
        for batch in batches:
            for q_ids, q_data, ids, data in zip(*(batch.column(n).to_pylist() for n in ("q_ids", "q_vectors", "ids", "vectors")), strict=True):
                q_ids, ids = np.frombuffer(q_ids, "i8"), np.frombuffer(ids, "i8")
                queries = matrix(q_data, len(q_ids))
                vectors = matrix(data, len(ids), int(np.abs(queries).max(initial=0)))
                queries = queries.astype(vectors.dtype)
                best = [(np.empty(0, vectors.dtype), np.empty(0, "i8"))] * len(q_ids)
                least = np.full(len(q_ids), _least(vectors.dtype), vectors.dtype)
                for low in range(0, len(ids), SHARD):
                    more = Shard(ids[low : low + SHARD], vectors[low : low + SHARD]).best(queries, q_ids, k, least)
                    best = [first_k(*map(np.concatenate, zip(*both, strict=True)), k) for both in zip(best, more, strict=True)]
                    least = np.array([scores[-1] if len(scores) == k else _least(vectors.dtype) for scores, _ in best], vectors.dtype)
                found = [(np.full(len(near), own), near, scores.astype("i8")) for own, (scores, near) in zip(q_ids, best, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, but itself; exact.

    Components count as ``floor(scale * x)``, so scores are whole numbers and
    equal on every machine.  Returns ``query_id, rank, vec_id, score``, ranked
    from 1, ties to the smaller ``vec_id``.

    Rows whose id or vector is null, whose vector holds a null or non-finite
    component, or is of another length than most take no part; of rows that
    share an id, one does.  An empty table gives an empty result.
    """
    rows = written(integer_rows(vectors, scale, id_col, vector_col))
    size = usual_size(rows)
    blocks, n = packed(rows.filter(F.size("v") == size), max(SHARD, BLOCK_BYTES // (8 * max(1, size))))
    asked, _ = packed(integer_rows(queries, scale, id_col, vector_col).filter(F.size("v") == size), QUERIES)
    asked = asked.select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    found = beside(asked, blocks.select("block", "ids", "vectors"), n).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
