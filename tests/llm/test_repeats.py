"""Exact-repeat removal against brute force on small invented texts."""

import random

import numpy as np
import pytest

from pacework.llm import repeats
from pacework.llm.suffix_sort import cut_repeated_bytes
from pacework.llm.token_graph import cut_repeated_words

SCHEMA = "doc_id long, text string, lang string, n_words string"


def _texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["ab", "é", "the", "x", "longer", " y"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [say(40), say(25), "a" * 150]
    texts = [say(rng.randint(0, 12)) + "\n" + rng.choice(shared)[rng.randint(0, 9):] + "\t " + say(rng.randint(0, 30)) for _ in range(40)]
    return [*texts, None, "", "  ", texts[3], texts[3], texts[5][:60], say(700)]


def _later(sequences: dict[int, list], length: int) -> dict[int, np.ndarray]:
    seen, out = set(), {}
    for doc in sorted(sequences):
        symbols = sequences[doc]
        gone = np.zeros(len(symbols), bool)
        for i in range(len(symbols) - length + 1):
            window = tuple(symbols[i : i + length])
            if window in seen:
                gone[i : i + length] = True
            seen.add(window)
        out[doc] = gone
    return out


@pytest.mark.parametrize("crowd", [2, 10_000])
def test_bytes_against_brute_force(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = _texts(1)
    df = spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in cut_repeated_bytes(df, length=30, gram=9).collect()}
    data = {i: list((t or "").encode()) for i, t in enumerate(texts)}
    for doc, gone in _later(data, 30).items():
        kept = bytes(b for b, g in zip(data[doc], gone, strict=True) if not g)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans, bytes(got[doc].kept)) == (len(gone), int(gone.sum()), spans, kept), doc
    assert len(got) == len(texts)


def test_words_against_brute_force(spark):
    texts = _texts(2)
    df = spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    out = cut_repeated_words(df, length=7, gram=3)
    assert out.columns == ["doc_id", "text", "lang", "n_words", "n_removed"]
    got = {r.doc_id: r for r in out.collect()}
    data = {i: (t or "").encode().split() for i, t in enumerate(texts)}
    for doc, gone in _later(data, 7).items():
        kept = [w for w, g in zip(data[doc], gone, strict=True) if not g]
        assert (got[doc].n_words, got[doc].n_removed, (got[doc].text or "").encode().split()) == (len(gone), int(gone.sum()), kept), doc
        if not gone.any():
            assert got[doc].text == texts[doc]


@pytest.mark.parametrize("cut", [cut_repeated_bytes, cut_repeated_words])
def test_repeated_rows_null_ids_and_empty_tables(spark, cut):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, None, None), (1, text, None, None), (None, "alone", None, None), (2, text, None, None)]
    got = cut(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in got) == [(0, False), (1, False), (1, False), (2, True)]
    assert cut(spark.createDataFrame([], SCHEMA)).count() == 0


def test_periodic_passages_that_stand_once(spark):
    """A passage that repeats only itself keeps its first period."""
    plain = " ".join(f"word{i}" for i in range(60))
    df = spark.createDataFrame([(1, "Heer " * 25, None, None), (2, plain, None, None), (3, plain.upper() + " to and fro" * 9, None, None)], SCHEMA)
    words = {r.doc_id: (r.n_removed, r.text) for r in cut_repeated_words(df).collect()}
    assert words[1] == (24, "Heer ") and words[2] == (0, plain) and words[3][0] == 24
    df = spark.createDataFrame([(1, "z" * 150, None, None), (2, plain, None, None), (3, plain.upper() + "tofro" * 25, None, None)], SCHEMA)
    kept = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in cut_repeated_bytes(df).collect()}
    assert kept[1] == (149, b"z") and kept[2] == (0, plain.encode()) and kept[3][0] == 120


def test_suffix_groups_survive_flushes(spark, monkeypatch):
    """Groups that do not fit one sort still find their first occurrence."""
    from pacework.llm import suffix_sort

    monkeypatch.setattr(suffix_sort, "SORTED_BYTES", 100)
    sort = suffix_sort._sort_groups(10)
    import pyarrow as pa

    piece = b"0123456789"
    batches = [pa.RecordBatch.from_arrays([pa.array([7] * 20), pa.array(range(20 * k, 20 * k + 20)), pa.array([0] * 20), pa.array([piece] * 20)], ["k", "d", "s", "p"]) for k in range(5)]
    found = {d for b in sort(batches) for d in b.column(0).to_pylist()}
    assert found == set(range(1, 100))
