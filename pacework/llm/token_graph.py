"""Remove long word sequences that occur earlier in a corpus, by compacting a De Bruijn graph.

Every window of ``length`` words is an edge of the graph, from the node of its
first ``length - 1`` words to that of its last.  Most edges occur once or in
plain copies; :mod:`pacework.llm.repeats` settles those, and the graph is built
from the runs of edges that stay open.

A node branches if its occurrences differ in the edge before or after them; the
end of a run counts as an edge of its own.  Between branching nodes all
occurrences of an edge go the same way, so a path from one branching node to
the next is compacted to one row, named by its first edge.  A join on the nodes
finds where paths start, and the source coordinates tell the first occurrence
of a path from the later ones, whose words go.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacework.llm.repeats import gram_hashes, mix, open_texts, removed_spans, repeated_runs, unpacked, with_spans
from pacework.llm.tables import keyed, small_side, utf8, written

#: Runs of a text that are spelled out at once.
RUNS = 20_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _word_symbols(text: bytes) -> np.ndarray:
    words = text.split()  # on bytes: exactly the blanks of _WORD
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))


def _nodes(length: int):
    """Spell out the nodes on open runs: a hash of the edges around each, and the edge that leaves it."""
    def spell(batches):
        for batch in batches:
            for doc, text, runs in unpacked(batch):
                symbols, apart = _word_symbols(text), np.int64(xxhash.xxh3_64_intdigest(text) >> 1)
                for low in range(0, len(runs), RUNS):
                    run, n = np.array([r[:2] for r in runs[low : low + RUNS]]).T
                    # The words of all runs in a row; hashes across two runs are computed but never looked at.
                    base = np.cumsum(n + length - 1) - (n + length - 1)
                    words = symbols[np.arange(base[-1] + n[-1] + length - 1) + np.repeat(run - base, n + length - 1)]
                    nodes, edges = gram_hashes(words, length - 1, length)
                    nth = np.arange((n + 1).sum()) - np.repeat(np.cumsum(n + 1) - (n + 1), n + 1)
                    at, left = np.repeat(base, n + 1) + nth, np.repeat(n, n + 1) - nth
                    edges = np.pad(edges, 1)
                    before, after = edges[at] * (nth > 0), edges[at + 1] * (left > 0)
                    first = np.repeat(run, n + 1)
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, (nodes[at].view("i8"), mix(before, after).view("i8"), after.view("i8"), np.full(len(at), doc, "i8"),
                                         np.full(len(at), apart), first, first + nth, left))],
                        ["node", "around", "path", "doc", "text", "run", "start", "left"])
    return spell


def _compacted(nodes: DataFrame) -> DataFrame:
    """The nonbranching paths of all runs: ``path, doc, start`` and ``n``, the number of edges."""
    branching = written(nodes.groupBy("node").agg(F.min("around").alias("a"), F.max("around").alias("b")).filter("a != b").select("node"))
    starts = nodes.join(small_side(branching.withColumn("branches", F.lit(True)), 24), "node", "left").filter("left > 0 AND (branches OR start = run)")
    # A run has at most as many edges as a window has words, and repeated rows add nothing to a set.
    lists = starts.groupBy("doc", "text", "run").agg(F.sort_array(F.collect_set(F.struct("start", "path", "left"))).alias("starts"))
    until = lambda s, i: F.coalesce(F.try_element_at("starts", (i + 2).cast("int"))["start"], s["start"] + s["left"])
    paths = F.transform("starts", lambda s, i: F.struct(s["path"].alias("path"), s["start"].alias("start"), (until(s, i) - s["start"]).alias("n")))
    return lists.select("doc", F.inline(paths)).select("path", "doc", "start", "n")


def _later(paths: DataFrame) -> DataFrame:
    """Paths that also start earlier; the first coordinate is combined before the shuffle."""
    first = paths.groupBy("path").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("times"))
    return paths.join(first.filter("times > 1"), "path").filter(F.struct("doc", "start") > F.col("first")).select("doc", "start", "n")


def cut_repeated_words(docs: DataFrame, length: int = 20, gram: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts earlier.

    Words are runs of characters other than blanks (space, tab to carriage
    return).  Earlier means a smaller id, or the same document and an earlier
    start; windows are judged on the input.  Returns all columns of ``docs``
    with ``text_col`` cut, plus ``n_words`` and ``n_removed``, which replace
    columns of those names.  Texts that lose nothing come back unchanged.

    Null texts have no words and stay null.  Rows that share an id count as
    one document, so a repeated row is not its own earlier copy, and lose the
    same spans.  An empty table gives an empty result.
    """
    texts = keyed(docs, id_col, text_col)
    runs = repeated_runs(texts, _word_symbols, length, gram)
    nodes = written(open_texts(texts, runs).mapInArrow(
        _nodes(length), "node long, around long, path long, doc long, text long, run long, start long, left long"))
    later = _later(written(_compacted(nodes)))
    spans = removed_spans(runs.filter("copy").select("doc", "start", "n").unionByName(later), length)

    kept = docs.drop(*{"n_words", "n_removed"} - {id_col, text_col})
    names = kept.columns

    def cut(batches):
        for batch in batches:
            texts_out, totals, removed = [], [], []
            for text, gone in zip(utf8(batch.column(text_col)), batch.column("__spans").to_pylist(), strict=True):
                total = lost = 0
                if text is not None and not gone:
                    total = len(text.split())
                elif text is not None:
                    words = [m.start() for m in _WORD.finditer(text)] + [len(text)]
                    total, at, left = len(words) - 1, 0, []
                    for span in gone:
                        if span["from"] < total:
                            end = min(span["to"], total)
                            left.append(text[at : words[span["from"]]])
                            at, lost = words[end], lost + end - span["from"]
                    text = b"".join([*left, text[at:]])
                texts_out.append(text)
                totals.append(total)
                removed.append(lost)
            columns = [pa.array(texts_out, pa.binary()).cast(pa.string()) if n == text_col else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"])

    schema = kept.withColumn(text_col, F.col(text_col).cast("string")).schema.add("n_words", "long").add("n_removed", "long")
    return with_spans(kept, spans, id_col).mapInArrow(cut, schema)
