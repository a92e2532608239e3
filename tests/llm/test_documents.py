"""Decontamination, near duplicates and mixing on small invented tables."""

import random
import re

import pytest
import xxhash

from pacework.llm import decontamination
from pacework.llm.decontamination import contamination
from pacework.llm.mixing import mixing_plan, training_stream
from pacework.llm.simhash import near_duplicates

SCHEMA = "doc_id long, text string, source string, position string"


def _say(rng, n, words=("alpha", "Beta", "gamma", "délta", "x1", "of")):
    return " ".join(rng.choice(words) for _ in range(n))


def _frame(spark, texts, sources=("a",)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "clash") for i, t in enumerate(texts)], SCHEMA).repartition(4)


@pytest.mark.parametrize("block", [5, 100_000])
def test_contamination_against_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_WORDS", block)
    rng = random.Random(3)
    items = [(1, _say(rng, 9)), (2, "Gamma, of!"), (10, _say(rng, 14)), (3, "?!"), (4, None), (None, "x1 x1 x1 x1 x1"), (1, "alpha alpha alpha alpha alpha")]
    texts = [_say(rng, rng.randint(0, 30)).replace(" ", rng.choice([" ", ", ", "\n  "])) for _ in range(60)] + [None, "", "GAMMA of", items[0][1] + " end"]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = contamination(_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), window=5, share=0.5).collect()
    assert len(got) == len(texts)
    for row in got:
        line, hit, ids = words(texts[row.doc_id]), set(), set()
        for item, text in items:
            own = words(text)
            for i in range(max(1, len(own) - 4) if own else 0):
                window = own[i : i + 5]
                for j in range(len(line) - len(window) + 1):
                    if line[j : j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        ids.add(item)
        assert (row.n_words, row.n_hit, row["items"]) == (len(line), len(hit), sorted(str(i) for i in ids - {None}))
        assert row.contaminated == (len(hit) > 0 and 2 * len(hit) >= len(line))
        assert sum(len(words(texts[row.doc_id][s["from"] : s["to"]])) for s in row.spans) == len(hit)


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = _say(rng, 400, [f"w{i}" for i in range(300)]).split()
        for _ in range(6):
            base[rng.randrange(len(base))] = "edit"
            texts.append(" ".join(base))
    texts += [None, "", " \t", "Two Words", "two words", texts[0]]
    rows = near_duplicates(_frame(spark, texts)).collect()
    prints = {}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    find = lambda d: d if root[d] == d else find(root[d])
    for a in prints:
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {d: (f"{p:016x}", find(d)) for d, p in prints.items()}
    assert len({find(d) for d in prints}) < len(texts) - 20


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    texts = [_say(rng, rng.randint(0, 50)) for _ in range(200)] + [None, " ", _say(rng, 3000)]
    sources = ["b", "a", None, "c", "a", "é"]
    df = _frame(spark, texts, sources)
    plan = mixing_plan(df)
    rows = plan.collect()
    size = lambda t: len((t or "").split())
    total, by = {}, {}
    for r in rows:
        assert r["size"] == size(texts[r.doc_id]) and r.taken <= 2 * r["size"]
        total[r.source] = total.get(r.source, 0) + r["size"]
        by.setdefault(r.source, []).append(r)
    order = [*sorted(s for s in total if s), None]
    weights, target = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, dict.fromkeys(order, 0.0)
    left, free = 1.5 * sum(total.values()), set(order)
    while left > 1e-6:  # reshare what sources can't give until none is above its limit
        unit = left / sum(weights[s] for s in free)
        for s in free:
            target[s] += unit * weights[s]
        left = sum(max(0, target[s] - 2 * total[s]) for s in free)
        full = {s for s in free if target[s] >= 2 * total[s]}
        target |= {s: 2.0 * total[s] for s in full}
        free -= full
    for s, own in by.items():
        assert {r.source_size for r in own} == {total[s]}
        assert own[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in own) - target[s]) <= 1
    assert rows == mixing_plan(df.repartition(3)).collect()
    stream = training_stream(df, plan)
    assert stream.columns == ["doc_id", "text", "source", "position"]
    got = stream.collect()
    moments = [r.position for r in got]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1
    assert sum(size(r.text) for r in got) == sum(r.taken for r in rows)


def test_source_without_words_leaves_the_mix_alone(spark):
    df = _frame(spark, ["one two three", None, "four five", " \t"] * 5, ["a", "b"])
    taken = {r.doc_id: (r.taken, r.due) for r in mixing_plan(df).collect()}
    assert len(taken) == 20 and all(taken[i] == (0, []) for i in range(1, 20, 2))
    assert sum(t for t, _ in taken.values()) == 38  # one and a half times 25 words


def test_rates_change_over_training(spark):
    df = _frame(spark, ["one two three"] * 1200, ["a", "b", "c"])
    plan = mixing_plan(df, weights=(1, 1, 1), share=1.0, ramps=(0.5, 1.0, 1.5))
    due = plan.selectExpr("source", "explode(due) due").filter("due.position < 0.5").groupBy("source").count().collect()
    assert {r.source: round(r["count"] / 400, 2) for r in due} == {"a": 0.38, "b": 0.5, "c": 0.62}


def test_empty_tables(spark):
    none = _frame(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(none, items).count() == near_duplicates(none).count() == mixing_plan(none).count() == 0
    assert [r.n_hit for r in contamination(_frame(spark, ["some words"]), items).collect()] == [0]
