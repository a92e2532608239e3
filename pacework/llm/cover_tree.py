"""Hard negatives from a cover tree over norm-augmented vectors.

One more component, ``sqrt(M**2 - |x|**2)`` with ``M`` the largest norm, gives
all vectors the same norm.  The inner product with a query then falls as the
distance grows, so a search for inner products can use a tree made for
distances.  Every node knows its covering radius, the distance from its centre
to the farthest vector below it, which bounds the inner products of all of
them.  A search follows the most promising nodes first, skips those whose
bounds lie outside every window it looks for, and computes exact inner products
in the leaves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacework.llm.max_score import first_k
from pacework.llm.tables import written
from pacework.llm.vector_blocks import beside, integer_rows, matrix, packed, usual_size

#: Vectors under one tree, and queries that a tree meets at once.
TREE, QUERIES = 4_096, 128
#: Nodes with so few vectors are not split.
LEAF = 32
#: Radius of a node's children as a share of its own.
SHRINK = 0.8
#: Nodes looked at in the first step of a search; each step doubles it.
STEP = 16
#: The window of all scores.
ANY = np.array([np.iinfo("i8").min]), np.array([np.iinfo("i8").max])
_NODES = ["centre", "start", "end", "first", "last"]  # rows below a node, in tree order, and its children


def augmented(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with one more component that gives all rows the same norm."""
    squares = (vectors.astype("f8") ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)])


def plant(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order of the rows, nodes as whole numbers, their covering radii) of a cover tree over ``points``.

    Children's centres lie farther apart than their common reach, and every
    row lies within reach of the centre it is below.
    """
    order, nodes, radii = np.arange(len(points)), [[0, 0, len(points), 0, 0]], []
    for node in nodes:  # grows while it is read
        centre, start, end = node[:3]
        rows = order[start:end].copy()  # the order changes below
        away = np.linalg.norm(points[rows] - points[centre], axis=1)
        radii.append(away.max())
        node[3] = node[4] = len(nodes)
        if len(rows) <= LEAF or radii[-1] == 0:
            continue
        reach, left, nearest, place = SHRINK * radii[-1], rows, away, start
        while len(left):
            near = away <= reach
            order[place : place + near.sum()] = left[near]
            nodes.append([centre, place, place + int(near.sum()), 0, 0])
            place, left, nearest = nodes[-1][2], left[~near], nearest[~near]
            if len(left):
                centre = int(left[nearest.argmax()])
                away = np.linalg.norm(points[left] - points[centre], axis=1)
                nearest = np.minimum(nearest, away)
        node[4] = len(nodes)
    return order, np.array(nodes), np.array(radii)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class Tree:
    """A block of vectors and the cover tree over them."""

    def __init__(self, ids, labels, vectors, order, nodes, radii):
        self.ids, self.labels, self.vectors, self.order, self.radii = ids, labels, vectors, order, radii
        self.centre, self.start, self.end, self.first, self.last = nodes.T
        self.centres = vectors[self.centre].astype("f8")
        self.norm = (vectors.astype("f8") ** 2).sum(axis=1).max()  # the squared norm of all augmented vectors

    def search(self, query: np.ndarray, k: int, low: np.ndarray, high: np.ndarray, allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window, (scores, ids) of the ``k`` best ``allowed`` rows that score from ``low`` to ``high``."""
        best = [(np.empty(0, self.vectors.dtype), np.empty(0, "i8")) for _ in low]
        least, double = low.copy(), query.astype("f8")
        both = self.norm + double @ double
        slack = 1e-6 * (both + 1)  # far more than rounding can shift a bound

        def wanted(top, bottom):
            return ((top[:, None] >= least) & (bottom[:, None] <= high)).any(axis=1)

        def bounded(nodes):
            away = np.sqrt(np.maximum(both - 2 * (self.centres[nodes] @ double), 0))
            return (both - np.maximum(away - self.radii[nodes], 0) ** 2) / 2 + slack, (both - (away + self.radii[nodes]) ** 2) / 2 - slack

        nodes, step = np.zeros(1, int), STEP
        top, bottom = bounded(nodes)
        while len(nodes):
            ahead = np.argsort(-top)
            now, later = nodes[ahead[:step]], ahead[step:]
            leaf = self.first[now] == self.last[now]
            rows = self.order[_ranges(self.start[now[leaf]], self.end[now[leaf]])]
            rows = rows[allowed[rows]]
            scores = self.vectors[rows] @ query
            for i, (had, ids) in enumerate(best):
                fits = (scores >= least[i]) & (scores <= high[i])
                if fits.any():
                    best[i] = first_k(np.concatenate([had, scores[fits]]), np.concatenate([ids, self.ids[rows[fits]]]), k)
                    if len(best[i][0]) == k:
                        least[i] = best[i][0][-1]
            children = _ranges(self.first[now[~leaf]], self.last[now[~leaf]])
            more = bounded(children)
            nodes, top, bottom = (np.concatenate(x) for x in ((nodes[later], children), (top[later], more[0]), (bottom[later], more[1])))
            keep = wanted(top, bottom)
            nodes, top, bottom, step = nodes[keep], top[keep], bottom[keep], 2 * step
        return best


def _grown(vectors: np.ndarray) -> dict[str, list[bytes]]:
    order, nodes, radii = plant(augmented(vectors))
    return {"row_order": [order.tobytes()], "nodes": [nodes.tobytes()], "radii": [radii.tobytes()]}


def _visits(batches):
    """(tree, query ids, labels, vectors, row) for each row that pairs queries with a tree."""
    for batch in batches:
        for row in batch.to_pylist():
            q_ids, ids = np.frombuffer(row["q_ids"], "i8"), np.frombuffer(row["ids"], "i8")
            queries = matrix(row["q_vectors"], len(q_ids))
            vectors = matrix(row["vectors"], len(ids), int(np.abs(queries).max(initial=0)))
            tree = Tree(ids, np.frombuffer(row["labels"], "i8"), vectors, np.frombuffer(row["row_order"], "i8"),
                        np.frombuffer(row["nodes"], "i8").reshape(-1, len(_NODES)), np.frombuffer(row["radii"], "f8"))
            yield tree, q_ids, np.frombuffer(row["q_labels"], "i8"), queries.astype(vectors.dtype), row


def _positives(k: int):
    def search(batches):
        for tree, q_ids, q_labels, queries, _ in _visits(batches):
            found = []
            for own, label, query in zip(q_ids, q_labels, queries, strict=True):
                [(scores, ids)] = tree.search(query, k, *ANY, (tree.labels == label) & (tree.ids != own))
                found.append((np.full(len(ids), own), ids, scores.astype("i8")))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["anchor_id", "positive_id", "positive_score"])
    return search


def _negatives(k: int, percent: int):
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def search(batches):
        for tree, q_ids, q_labels, queries, row in _visits(batches):
            found = [tuple(np.empty(0, "i8") for _ in names)]
            for own, label, query, positives in zip(q_ids, q_labels, queries, row["positives"], strict=True):
                high = np.array([p["score"] for p in positives])
                low = -(-high * percent // 100)  # rounded up
                for p, (scores, ids) in zip(positives, tree.search(query, k, low, high, tree.labels != label), strict=True):
                    found.append((np.full(len(ids), own), np.full(len(ids), p["id"]), np.full(len(ids), p["score"]), ids, scores.astype("i8")))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)
    return search


def _best(found: DataFrame, keys: list[str], what: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{what}_score"), f"{what}_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as rows of its own label.

    Scores are inner products of components taken as ``floor(scale * x)``.  An
    anchor's positives are the ``positives`` other rows of its label that score
    highest.  For each, the ``negatives`` best rows of other labels are returned
    that score at most as high and at least ``percent`` percent of it: closer
    ones are likely mislabelled, farther ones are easy.  Ties go to the smaller
    id.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows whose id, label or vector is null, whose vector holds a null or
    non-finite component, or is of another length than most take no part; of
    rows that share an id, one does.  Anchors without positives or negatives in
    that range have no rows, and neither has an empty table.
    """
    rows = written(integer_rows(vectors, scale, id_col, vector_col, label_col))
    size = usual_size(rows)
    trees, n = packed(rows.filter(F.size("v") == size), TREE, _grown, ", row_order binary, nodes binary, radii binary")
    trees = written(trees)
    asked = written(integer_rows(anchors, scale, id_col, vector_col, label_col).filter(F.size("v") == size))
    blocks = lambda df: df.select(F.col("block").alias("asked"), F.col("ids").alias("q_ids"), F.col("labels").alias("q_labels"), F.col("vectors").alias("q_vectors"))
    queries, n_asked = packed(asked, QUERIES)
    queries = written(blocks(queries))
    found = beside(queries, trees, n).mapInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = written(_best(found, ["anchor_id"], "positive", positives))

    # A block lists its anchors in order of their ids; anchors without positives keep an empty list.
    pairs = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("p"))
    place = F.pmod(F.xxhash64("id"), F.lit(n_asked)).cast("long")
    lists = asked.select("id").join(pairs, "id", "left").groupBy(place.alias("asked")).agg(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("p", F.array().cast("array<struct<id: bigint, score: bigint>>")).alias("p")))).alias("l"))
    queries = queries.join(lists.select("asked", F.col("l.p").alias("positives")), "asked")
    found = beside(queries, trees, n).mapInArrow(
        _negatives(negatives, percent), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
