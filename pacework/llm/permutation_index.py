"""Approximate nearest neighbours with a permutation index.

Each vector is represented by the order of its nearest pivots.  Close vectors
see the pivots in much the same order, so the footrule distance between two
orders, the sum of rank differences, ranks candidates cheaply.  Vectors are
posted in the inverted files of their first pivots; a query visits the files of
its own first pivots, keeps the closest orders, and reranks those by the exact
measure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacework.llm.tables import written

#: Vectors in one block of an inverted file.
POSTED = 8_192
#: Answers held before they are cut to the best of each query.
HELD = 1_000_000


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, the rank of every pivot."""
    nearest = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(nearest.shape, "i2")
    np.put_along_axis(ranks, nearest, np.arange(len(pivots), dtype="i2")[None], axis=1)
    return ranks


def _post(pivots: np.ndarray, files: int):
    """Pack vectors into blocks, one set for each of their first ``files`` pivots."""
    def pack(ids: np.ndarray, flat: np.ndarray):
        ranks = _orders(flat, pivots)
        for pivot in range(len(pivots)):
            own = np.flatnonzero(ranks[:, pivot] < files)
            for low in range(0, len(own), POSTED):
                some = own[low : low + POSTED]
                yield pivot, ids[some].tobytes(), flat[some].tobytes()

    def post(batches):
        ids, rows, held = [], [], 0
        for batch in batches:
            ids.append(np.array(batch.column(0).to_pylist(), "i8"))
            rows.append(np.array(batch.column(1).to_pylist(), "f8").reshape(len(ids[-1]), -1))
            held += len(ids[-1])
            if held >= 4 * POSTED:
                yield _blocks(pack(np.concatenate(ids), np.concatenate(rows)))
                ids, rows, held = [], [], 0
        if held:
            yield _blocks(pack(np.concatenate(ids), np.concatenate(rows)))
    return post


def _blocks(rows) -> pa.RecordBatch:
    pivot, ids, flat = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(pivot, pa.int32()), pa.array(ids, pa.binary()), pa.array(flat, pa.binary())], ["pivot", "ids", "vectors"])


def _best(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best different answers of each query; ties to the smaller id."""
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    new = np.concatenate(([True], (query[1:] != query[:-1]) | (found[1:] != found[:-1])))[: len(query)]
    query, found, score = query[new], found[new], score[new]
    head = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1])))
    nth = np.arange(len(query)) - np.repeat(head, np.diff(np.append(head, len(query))))
    return query[nth < k], found[nth < k], score[nth < k]


def _visit(pivots: np.ndarray, k: int, kept: float, least: int):
    def visit(batches):
        answers, held = [], 0
        for batch in batches:
            for q_ids, q_flat, v_ids, v_flat in zip(*(batch.column(n).to_pylist() for n in ("q_ids", "q_vectors", "ids", "vectors")), strict=True):
                q_ids, v_ids = np.frombuffer(q_ids, "i8"), np.frombuffer(v_ids, "i8")
                queries, vectors = (np.frombuffer(x, "f8").reshape(len(i), -1) for x, i in ((q_flat, q_ids), (v_flat, v_ids)))
                q_ranks, v_ranks = _orders(queries, pivots), np.ascontiguousarray(_orders(vectors, pivots).T)
                size = max(least, int(kept * len(v_ids)))
                # More than a matrix product can be off, so copies of a vector, which must tie, stay together.
                slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
                for i, own in enumerate(q_ids):
                    near = np.arange(len(v_ids))
                    if size < len(v_ids):
                        footrule = np.abs(v_ranks - q_ranks[i][:, None]).sum(axis=0, dtype="i2" if len(pivots) < 256 else "i4")
                        near = np.flatnonzero(footrule <= np.partition(footrule, size)[size])
                    near = near[v_ids[near] != own]
                    if len(near) > k:
                        rough = vectors[near] @ queries[i]
                        near = near[rough >= np.partition(rough, len(near) - k)[len(near) - k] - slack[i]]
                    score = (vectors[near] * queries[i]).sum(axis=1)
                    answers.append((np.full(len(near), own), v_ids[near], score))
                    held += len(near)
                if held > HELD:
                    answers = [_best(*map(np.concatenate, zip(*answers, strict=True)), k)]
                    held = len(answers[0][0])
                    if held > HELD // 2:
                        yield _rows(answers)
                        answers, held = [], 0
        if held:
            yield _rows([_best(*map(np.concatenate, zip(*answers, strict=True)), k)])
    return visit


def _rows(answers) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in answers[0]], ["query_id", "vec_id", "score"])


def _pivots(rows: DataFrame, n: int) -> list[list[float]]:
    """Different vectors, each with the smallest of its ids, in the order of a hash of those."""
    rows = rows.select("id", "v", F.xxhash64("v").alias("print"))  # prints travel instead of vectors
    chosen = [r["print"] for r in rows.groupBy("print").agg(F.min("id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(n).collect()]
    found = {r["print"]: r.v for r in rows.filter(F.col("print").isin(chosen)).groupBy("print").agg(F.first("v").alias("v")).collect()}
    return [found[p] for p in chosen]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, n_pivots: int = 64, posted: int = 4, visited: int = 20, kept: float = 0.35, least: int = 512,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, but itself.

    ``n_pivots`` different vectors, picked by a hash of their ids, are the pivots; every
    vector is indexed, in the files of its ``posted`` nearest, and a query
    visits those of its ``visited`` nearest.  Of each block of a file the
    closest ``kept`` share by footrule, at least ``least``, is reranked with
    exact scores.  Queries that find fewer than ``k`` there, such as those far from
    most vectors, then visit all files.  Returns ``query_id, rank, vec_id, score``.

    Rows whose id or vector is null, zero, of another length than most or not
    finite take no part.  Repeated rows answer once.  An empty table gives an
    empty result.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        sound = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).filter(F.col("id").isNotNull() & sound)

    rows, asked = usable(vectors), usable(queries)
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = size["size"] if size else 0
    rows, asked = rows.filter(F.size("v") == size), asked.filter(F.size("v") == size)
    pivots = np.array(_pivots(rows, n_pivots)).reshape(-1, max(1, size))

    blocks = "pivot int, ids binary, vectors binary"
    files = rows.mapInArrow(_post(pivots, posted), blocks)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def answers(asked: DataFrame, files: DataFrame, visited: int, kept: float) -> DataFrame:
        visits = asked.mapInArrow(_post(pivots, visited), blocks).withColumnsRenamed({"ids": "q_ids", "vectors": "q_vectors"})
        found = written(visits.join(files, "pivot").mapInArrow(_visit(pivots, k, kept, least), "query_id long, vec_id long, score double"))
        best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
        return written(best.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    best = answers(asked, files, visited, kept)
    full = best.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = written(asked.join(full, "id", "left_anti"))
    if short.isEmpty():
        return best
    return best.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(
        answers(short, rows.mapInArrow(_post(pivots, 1), blocks), n_pivots, 1.0))
