"""Exact searches over vectors and spelling variants, against brute force on small invented rows."""

import random
from collections import Counter

import numpy as np
import pytest

from pacework.llm import cover_tree, max_score, spelling
from pacework.llm.cover_tree import hard_negatives, plant
from pacework.llm.max_score import top_k
from pacework.llm.permutation_index import nearest
from pacework.llm.spelling import spelling_variants

SCHEMA = "vec_id long, embedding array<double>, label long, block string, score double"


def _vectors(n: int) -> list[tuple]:
    """Two clusters, copies, zeros and rows that must take no part; ``block`` and ``score`` clash with inner names."""
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) + (3 if i % 3 else -3)).tolist(), int(rng.integers(3)), "x", 1.0) for i in range(n)]
    rows += [(n + i, rows[3][1], i % 2, "x", None) for i in range(40)] + [(n + 50, [0.0] * 6, 1, None, None), rows[7]]
    bad = [None, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0] * 3]
    return rows + [(n + 60 + i, v, 1, None, None) for i, v in enumerate(bad)] + [(None, [1.0] * 6, 1, None, None)]


def _usable(rows):
    good = {r[0]: r for r in rows if r[0] is not None and r[1] and len(r[1]) == 6 and all(x is not None and np.isfinite(x) for x in r[1])}
    return np.array(list(good)), np.floor(256 * np.array([r[1] for r in good.values()])).astype("i8"), np.array([r[2] for r in good.values()])


@pytest.mark.parametrize("shard", [7, 2048])
def test_top_k_against_all_products(spark, monkeypatch, shard):
    monkeypatch.setattr(max_score, "SHARD", shard)
    monkeypatch.setattr(max_score, "BLOCK_BYTES", 4000)
    rows = _vectors(200)
    ids, vectors, _ = _usable(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    want = []
    for i in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:4]
        want += [(ids[i], rank, ids[j], score[j]) for rank, j in enumerate(order, 1)]
    assert sorted(tuple(r) for r in top_k(df, df.filter("vec_id % 10 = 0"), k=4).collect()) == sorted(want)


def test_products_beyond_doubles_stay_exact(spark):
    df = spark.createDataFrame([(1, [3e6, 1.0]), (2, [3e6, 2.0]), (3, [3e6, 3.0])], "vec_id long, embedding array<double>")
    got = [(r.vec_id, r.score) for r in top_k(df, df.filter("vec_id = 1"), scale=1000).collect()]
    assert got == [(3, 9 * 10**18 + 3 * 10**6), (2, 9 * 10**18 + 2 * 10**6)]


def test_hard_negatives_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "TREE", 60)
    monkeypatch.setattr(cover_tree, "LEAF", 3)
    rows = _vectors(200) + [(500, [1.0] * 6, None, None, None)]
    ids, vectors, labels = _usable([r for r in rows if r[2] is not None])
    df = spark.createDataFrame(rows, SCHEMA)
    want = []
    for i in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:3]:
            found = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]][:4]
            want += [(ids[i], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(found, 1)]
    assert want
    assert sorted(tuple(r) for r in hard_negatives(df, df.filter("vec_id % 10 = 0"), positives=3, negatives=4).collect()) == sorted(want)


def test_cover_tree_covers():
    points = np.random.default_rng(1).normal(size=(500, 4))
    order, nodes, radii = plant(points)
    assert sorted(order) == list(range(500))
    for (centre, start, end, first, last), radius in zip(nodes, radii, strict=True):
        assert np.linalg.norm(points[order[start:end]] - points[centre], axis=1).max() <= radius + 1e-12
        if first < last:
            assert nodes[first, 1] == start and nodes[last - 1, 2] == end and (nodes[first + 1 : last, 1] == nodes[first : last - 1, 2]).all()


def test_vector_searches_on_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert top_k(df, df).collect() == [] and hard_negatives(df, df).collect() == [] and nearest(df, df).collect() == []


def test_a_query_far_from_most_vectors_finds_enough(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=8) * 0.1 + (1 if i >= 15 else -1)).tolist()) for i in range(1500)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = Counter(r.query_id for r in nearest(df, df.filter("vec_id < 15")).collect())
    assert got == {i: 20 for i in range(15)}


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) > len(a) + 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


@pytest.mark.parametrize("group, chunk", [(20_000, 60_000), (5, 50)])
def test_spelling_variants_against_all_pairs(spark, monkeypatch, group, chunk):
    monkeypatch.setattr(spelling, "GROUP", group)
    monkeypatch.setattr(spelling, "ENTRIES", chunk)
    monkeypatch.setattr(spelling, "WORDS", chunk // 2)
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(3, 6))) for _ in range(300)] + ["x" * 5000, "x" * 5001]
    texts = [" ".join(rng.choices(words, weights=[1 + i % 50 for i in range(len(words))], k=300)) for _ in range(15)] + [None, "", "12 ab", " ".join(words[-2:] * 2)]
    df = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n long")
    n = {w: c for w, c in Counter(w for t in texts if t for w in t.split() if len(w) > 2).items() if c > 1}
    near = {w: sorted((v for v in n if _one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 3 * n[w] else None for w in n}

    def root(word):
        return root(form[word]) if form[word] else word

    assert sum(f is not None for f in form.values()) > 50
    got = {tuple(r) for r in spelling_variants(df, least_chars=3, ratio=3).collect()}
    assert got == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_upper_case_counts_as_lower_and_nothing_as_no_words(spark):
    df = spark.createDataFrame([("Streets STREETS strEets ÀStreets",), ("ÀSTREETS",)], "text string")
    assert {(r.word, r.n) for r in spelling_variants(df).collect()} == {("streets", 3), ("Àstreets", 2)}
    assert spelling_variants(df.filter("false")).collect() == []
