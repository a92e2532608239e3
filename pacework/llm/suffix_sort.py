"""Remove byte strings that occur earlier in a corpus, by a depth-limited suffix sort.

Suffixes are ordered only through their first ``length`` bytes, most
significant digits first, and leave the sort as soon as they stand alone.
Groups that last through all passes are exactly the repeated windows.

The first two passes run over the whole corpus as Spark shuffles, with hashed
digits (see :mod:`pacework.llm.repeats`): the anchor gram of the window, then
the content of its run.  Suffixes still undecided are a few percent of the
text; each group of them is sorted by real bytes, eight at a time, inside a
task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacework.llm.repeats import gram_hashes, open_texts, removed_spans, repeated_runs, unpacked, with_spans
from pacework.llm.tables import keyed, utf8

#: Bytes of suffix text one sort holds at a time.
SORTED_BYTES = 4 << 20


def _byte_symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, "u1").astype("u8")


def _slices(length: int):
    """Cut open runs out of their texts: one row a run, or one a window under crowded anchors."""
    def cut(batches):
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, runs in unpacked(batch):
                for start, n, key, crowded in runs:
                    piece = text[start : start + n + length - 1]
                    if not crowded:
                        rows.append((key, doc, start, piece))
                        continue
                    windows = gram_hashes(_byte_symbols(piece), length)[0].view("i8").tolist()
                    rows += [(w, doc, start + i, piece[i : i + length]) for i, w in enumerate(windows)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["key", "doc", "start", "piece"])
    return cut


def repeated_suffixes(group: np.ndarray, doc: np.ndarray, start: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the pieces occur earlier within their group.

    Returns the piece and the offset in it of every such window, in order.
    """
    sizes = np.fromiter(map(len, pieces), "i8", len(pieces))
    text, count = b"".join(pieces), sizes - length + 1
    owner = np.repeat(np.arange(len(pieces)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at, same = (np.cumsum(sizes) - sizes)[owner] + offset, group[owner]
    digits = np.ndarray(len(text) - 7, ">u8", text, strides=(1,)) if length >= 8 else np.frombuffer(text, "u1")
    step = 8 if length >= 8 else 1
    for depth in [*range(0, length - step, step), length - step]:
        digit = digits[at + depth].astype("u8")
        order = np.lexsort((digit, same))
        same, digit = same[order], digit[order]
        new = np.concatenate(([True], (same[1:] != same[:-1]) | (digit[1:] != digit[:-1])))
        alone = new & np.append(new[1:], True)
        same, order = np.cumsum(new)[~alone], order[~alone]
        at, owner, offset = at[order], owner[order], offset[order]
        if not len(at):
            return owner, offset
    place = start[owner] + offset
    order = np.lexsort((place, doc[owner], same))
    same, owner, offset, place = same[order], owner[order], offset[order], place[order]
    head = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1])))
    first = np.repeat(head, np.diff(np.append(head, len(same))))
    later = (doc[owner] != doc[owner[first]]) | (place != place[first])
    owner, offset = owner[later], offset[later]
    order = np.lexsort((offset, owner))
    return owner[order], offset[order]


def _sort_groups(length: int):
    def sort(batches):
        keys, docs, starts, pieces, held = [], [], [], [], 0

        def flush(last: bool):
            nonlocal keys, docs, starts, pieces, held
            key, doc, start = (np.array(x, "i8") for x in (keys, docs, starts))
            owner, offset = repeated_suffixes(key, doc, start, pieces, length)
            new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)))[: len(owner)])
            n = np.diff(np.append(new, len(owner)))
            out = pa.RecordBatch.from_arrays([pa.array(doc[owner[new]]), pa.array(start[owner[new]] + offset[new]), pa.array(n.astype("i8"))], ["doc", "start", "n"])
            if not last:  # the last group may go on; pieces that are repeated throughout add nothing to it
                whole = np.bincount(owner, minlength=len(pieces)) == [len(p) - length + 1 for p in pieces]
                stay = np.flatnonzero((key == key[-1]) & ~whole).tolist()
                keys, docs, starts, pieces = ([x[i] for i in stay] for x in (keys, docs, starts, pieces))
                held = sum(map(len, pieces))
            return out

        for batch in batches:
            keys += batch.column(0).to_pylist()
            docs += batch.column(1).to_pylist()
            starts += batch.column(2).to_pylist()
            more = batch.column(3).to_pylist()
            pieces += more
            held += sum(map(len, more))
            if held > SORTED_BYTES:
                yield flush(False)
        if pieces:
            yield flush(True)
    return sort


def cut_repeated_bytes(docs: DataFrame, length: int = 100, gram: int = 32, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means a smaller id, or the same document and an earlier start.
    Overlapping occurrences count, strings never cross documents, and all are
    judged on the input.  Returns ``id_col, n_bytes, n_removed, n_spans`` and
    ``kept``, the remaining bytes (binary: a cut may split a character).

    Null texts are empty.  Rows that share an id count as one document, so a
    repeated row is not its own earlier copy, and lose the same spans.  An
    empty table gives an empty result; other columns are not read.
    """
    texts = keyed(docs, id_col, text_col)
    runs = repeated_runs(texts, _byte_symbols, length, gram)
    sorted_runs = (open_texts(texts, runs).mapInArrow(_slices(length), "key long, doc long, start long, piece binary")
                   .repartition("key").sortWithinPartitions("key", "doc", "start")
                   .mapInArrow(_sort_groups(length), "doc long, start long, n long"))
    spans = removed_spans(runs.filter("copy").select("doc", "start", "n").unionByName(sorted_runs), length)

    def cut(batches):
        for batch in batches:
            rows = []
            for text, gone in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                text, at, kept, spans_cut = text or b"", 0, [], 0
                for span in gone or ():
                    if span["from"] < len(text):
                        kept.append(text[at : span["from"]])
                        at, spans_cut = min(span["to"], len(text)), spans_cut + 1
                left = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(left), spans_cut, left))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    pair = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return with_spans(pair, spans, id_col).mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
