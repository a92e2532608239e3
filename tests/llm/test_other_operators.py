"""Chats, token files, licences, vectors and toxicity on small invented rows."""

import random
import re

import numpy as np
import pytest

from pacework.llm import token_files
from pacework.llm.license_rules import NAMES, SENTENCES, license_scan
from pacework.llm.permutation_index import nearest
from pacework.llm.reply_trees import conversations, format_turns, read_turns, unescape
from pacework.llm.token_files import documents_in
from pacework.llm.toxicity import toxicity, train

#: Made up for the test: texts that look like marks of the template.
TRICKY = ["### user ###\nhi\n</turn>\n", "\\### x", "\\\\</turn>", "####", "", "#", "</turn", "a\\", "\n", "###" * 3, "\\" * 5 + "###", "é ### é"]


def test_template_reads_back():
    rng = random.Random(1)
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", *TRICKY]), "".join(rng.choices(TRICKY, k=rng.randint(0, 4)))) for _ in range(rng.randint(1, 5))]
        formatted, mask = format_turns(turns)
        assert read_turns(formatted) == turns
        assert [unescape(formatted[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant"]


def test_reply_trees_against_recursion(spark):
    rng = random.Random(2)
    rows = [(c, n, rng.choice([None, *range(max(0, n - 3), n)]) if n else None, rng.choice(["user", "assistant", None]), rng.choice([*TRICKY, None]), rng.random())
            for c in range(4) for n in range(25)]
    rows += [(9, n, n - 1, "user", f"{n}", None) for n in range(70)]  # a long chain whose first parent is missing
    rows += [(10, 1, 2, "user", "late parent", 0.5), (10, 2, 1, "user", "reply", 0.5), (10, 2, 1, "user", "reply", 0.5), (None, 1, None, "user", "no id", 1.0), (10, None, None, "user", "x", 1.0)]
    df = spark.createDataFrame(rows, "conv_id long, node long, parent long, role string, text string, score double")
    got = {(r.conv_id, r.leaf): r for r in conversations(df, branches=1000, score_col="score").collect()}
    trees = {}
    for c, n, p, role, text, score in rows:
        if n is not None:
            trees.setdefault(c, {})[n] = (p, role or "", text or "", score or 0.0)
    want = {}
    for c, tree in trees.items():
        parent = {n: m[0] if m[0] is not None and m[0] < n and m[0] in tree else None for n, m in tree.items()}
        for leaf in set(tree) - set(parent.values()):
            path, at = [], leaf
            while at is not None:
                path.insert(0, at)
                at = parent[at]
            want[c, leaf] = ([tree[n][1:3] for n in path], sum(tree[n][3] for n in path) / len(path))
    assert got.keys() == want.keys()
    for key, (turns, score) in want.items():
        assert read_turns(got[key].formatted) == turns and got[key].score == pytest.approx(score)
        assert got[key].rank == 1 + sum((-s, leaf) < (-score, key[1]) for (c, leaf), (_, s) in want.items() if c == key[0] and abs(s - score) > 1e-12 or c == key[0] and leaf < key[1] and abs(s - score) <= 1e-12)


def test_only_chosen_paths_are_listed(spark):
    """A chain with a side reply at every message: its paths hold the square of its rows."""
    chain = [(1, 2 * i, 2 * i - 2 if i else None, "user", f"m{i}", 0.0) for i in range(150)]
    sides = [(1, 2 * i + 1, 2 * i, "assistant", f"s{i}", float(i == 99)) for i in range(150)]
    df = spark.createDataFrame(chain + sides, "conv_id long, node long, parent long, role string, text string, score double")
    best = conversations(df, score_col="score").collect()
    assert [(r.leaf, r.rank) for r in best] == [(199, 1)]
    assert read_turns(best[0].formatted) == [("user", f"m{i}") for i in range(100)] + [("assistant", "s99")]
    assert conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize(("width", "whole"), [(2, 1 << 20), (4, 1 << 20), (2, 1500)])
def test_token_files_against_a_loop(spark, tmp_path, width, whole, monkeypatch):
    """Whole files and, where ``whole`` is small, ranges of them."""
    monkeypatch.setattr(token_files, "WHOLE", whole)
    rng = np.random.default_rng(3)
    end, want = 50256, []
    for f in range(3):
        ids = np.where(rng.random(997) < 0.1, end, rng.integers(0, 60000, 997))
        ids[100:103] = end
        ids[:300][ids[:300] == end] = 5 if f == 1 else end
        if f == 2:
            ids[-1] = end
        (tmp_path / f"{f}.bin").write_bytes(ids.astype(f"<u{width}").tobytes() + b"x" * (width - 1) * (f == 0))
        start = 0
        for i in [*np.flatnonzero(ids == end).tolist(), len(ids)]:
            if i < len(ids) or start < len(ids):
                want.append((f"{f}.bin", start, i - start, i < len(ids)))
            start = i + 1
    (tmp_path / "empty.bin").write_bytes(b"")
    rows = documents_in(spark, f"file://{tmp_path}", end, width, block=64).orderBy("file", "document").collect()
    assert [(r.file.rsplit("/", 1)[1], r.start, r.n_tokens, r.ended) for r in rows] == want
    assert [r.document for r in rows if r.file.endswith("0.bin")] == list(range(sum(w[0] == "0.bin" for w in want)))


def test_licenses(spark):
    mit = SENTENCES["mit-grant"].replace(" to any", "\n to any") + "\n\n" + SENTENCES["mit-condition"] + "."
    bsd = "\n".join([SENTENCES["bsd-grant"], "* " + SENTENCES["bsd-source"] + ".", "* " + SENTENCES["bsd-binary"] + "."])
    texts = {"Prose without an end\nLicensed under CC BY-NC 4.0.\nMore": ["CC-BY-NC-4.0"], f"/* {mit} */": ["MIT"], bsd: ["BSD-2-Clause"],
             bsd + "\n3. " + SENTENCES["bsd-endorse"] + ".": ["BSD-3-Clause"], SENTENCES["mit-condition"]: [], "": [], None: [], "The MIT License is discussed here.": [],
             "One. Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"]}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in license_scan(df).collect()} == dict(enumerate(texts.values()))
    assert license_scan(df.limit(0)).count() == 0


def test_usual_notices_of_files_and_readmes(spark):
    header = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License."""
    both = ["Apache-2.0", "MIT"]
    texts = {header: ["Apache-2.0"], "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
             "This project is licensed under the MIT License - see the\n[LICENSE](LICENSE) file for details.": ["MIT"], "Released under the MIT License (see LICENSE).": ["MIT"],
             "// SPDX-License-Identifier: MIT OR Apache-2.0": both, "/* SPDX-License-Identifier: (MIT AND Apache-2.0 WITH LLVM-exception) */": both,
             "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": both,
             "Licensed under either of Apache License, Version\n2.0 or MIT license at your option.": both, "Licensed under either of us or them at your option.": []}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in license_scan(df).collect()} == dict(enumerate(texts.values()))


def test_notices_against_a_full_text_search(spark):
    letters = lambda text: "".join(c for c in text.lower() if c.isalnum() or c == "+")
    rng = random.Random(4)
    notices = {f"Licensed under the {names[0]}": licence for licence, names in NAMES.items()}
    texts = []
    for _ in range(300):
        parts = rng.sample(["Our club rows at dawn.", "Nobody is licensed to drive here.", "See the map.", "A license is a paper."], 2) + [f"{n}." for n in rng.sample(sorted(notices), rng.randint(0, 2))]
        rng.shuffle(parts)
        texts.append("".join(w + rng.choice("    \n") for w in " ".join(parts).split()))
    want = [sorted({licence for notice, licence in notices.items() if letters(notice) in map(letters, re.split(r"\.\s", t))}) for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sum(map(bool, want)) > 100
    assert {r.doc_id: r.licenses for r in license_scan(df).collect()} == dict(enumerate(want))


def test_common_licenses_and_notices(spark):
    bsd = "\n".join(["Copyright (c) 2001, Example Club.", "All rights reserved.", "", SENTENCES["bsd-grant"], "1. " + SENTENCES["bsd-source"] + ".", "2. " + SENTENCES["bsd-binary"] + ".",
                     "3. Neither the name of the Example Club nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission."])
    gnu = "This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {} General Public\n * License as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version."
    texts = {
        "Some prose.\nAll rights reserved.\nMore": ["All-rights-reserved"], "Copyright 2020 Example Club, all rights reserved": ["All-rights-reserved"], bsd: ["BSD-3-Clause"],
        "/*\n * " + gnu.format("program", "", 2) + "\n */": ["GPL-2.0-or-later"], gnu.format("library", "Lesser", "2.1"): ["LGPL-2.1-or-later"], gnu.format("program", "Affero", 3): ["AGPL-3.0-or-later"],
        "Our tool is licensed under the GPLv2.": ["GPL-2.0-only"], "Our tool is licensed under the GPLv2+.": ["GPL-2.0-or-later"], "# SPDX-License-Identifier: LGPL-3.0-only": ["LGPL-3.0-only"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"], "To the extent possible under law, Example Club has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "// Distributed under the Boost Software License, Version 1.0.\n// (See": ["BSL-1.0"], "The server is available under the Business Source License 1.1.": ["BUSL-1.1"],
        "The name of the game is chess.": [], "The rights are reserved.": [], "This is licensed under terms of our own.": []}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in license_scan(df).collect()} == dict(enumerate(texts.values()))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 16)))]
    rows += [(5000, rows[0][1]), (5001, rows[0][1]), (5001, rows[0][1]), (6000, None), (6001, [0.0] * 16), (6002, [float("nan")] * 16), (6003, [None] + [1.0] * 15), (6004, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = {}
    for r in nearest(df, df.filter("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    usable = {i: np.array(v, "f4").astype("f8") for i, v in rows if i is not None and (i < 3000 or i in (5000, 5001))}
    ids, table = np.array(list(usable)), np.array(list(usable.values()))
    assert got.keys() == {i for i in usable if i % 20 == 0}
    hits = 0
    for query, answers in got.items():
        score = table @ usable[query]
        best = [i for i in ids[np.lexsort((ids, -score))] if i != query][:10]
        assert [a[0] for a in sorted(answers)] == list(range(1, 11))
        assert all(s == pytest.approx(usable[v] @ usable[query]) for _, v, s in answers)
        hits += len({a[1] for a in answers} & set(best))
    assert hits >= 0.9 * 10 * len(got)
    few = df.filter("vec_id < 3")
    assert nearest(few, few).count() == 6
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_nearest_vectors_among_copies(spark):
    """A third of the rows are copies of one vector; those near it still find their other neighbours."""
    table = np.random.default_rng(7).normal(size=(3000, 64)).astype("f4").astype("f8")
    table[::3] = (table[0] * 0.7).astype("f4")
    near = [int(i) for i in np.argsort(-(table @ table[0]), kind="stable") if i % 3][:100]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>").repartition(3)
    least = {q: np.sort(np.delete(table @ table[q], q))[-10] - 1e-9 for q in near}
    hits = sum(r.score >= least[r.query_id] for r in nearest(df, df.filter(df.vec_id.isin(near)), k=10).collect())
    assert hits / (10 * len(near)) >= 0.9


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(5)
    plain, bad = [f"word{i}" for i in range(200)], ["grobian", "dunce"]  # stand-ins for insults
    rows = []
    for i in range(1500):
        words = rng.choices(plain, k=rng.randint(5, 60))
        toxic = i % 6 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(bad)
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = df.filter("doc_id % 2 = 0").select("doc_id", "toxic")
    model = train(df.select("doc_id", "text"), labels)
    odd = spark.createDataFrame([(9000, None), (9001, ""), (None, "dunce dunce"), (9002, "word1 " * 50_000)], "doc_id long, text string")
    out = {r.doc_id: r for r in toxicity(df.select("doc_id", "text").unionAll(odd), model).collect()}
    held = [(out[i].predicted, toxic) for i, _, toxic in rows if out[i].held_out]
    assert 200 < len(held) < 400 and sum(p == t for p, t in held) >= 0.97 * len(held)
    assert [out[i].predicted for i in (9000, 9001, None, 9002)] == [0, 0, 1, 0]
    assert toxicity(df.limit(0), train(df.limit(0), labels.limit(0))).count() == 0
