"""Find windows of a fixed length that occur more than once in a corpus.

One row per window would be many times the text.  Instead, neighbouring
windows travel together: every window is filed under its *anchor*, the
smallest hash among the short grams inside it, and consecutive windows with
one anchor form a *run*.  Equal windows have equal anchors wherever they
stand, so all occurrences of a window meet in one anchor group.

Inside a group, a run whose whole content occurs earlier is a copy, and is
settled at once.  The first occurrence of a run stays open if it shares its
anchor with other runs, as some of its windows may occur there, or if it holds
a window twice, as short periodic passages do.  The callers settle those few
runs, each in its own way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacework.llm.tables import keyed, small_side, utf8, written

#: Symbols that are hashed at once; longer texts are read in overlapping pieces.
PIECE = 1 << 20
#: Runs one map task remembers to settle copies before the shuffle.
REMEMBERED = 1_000_000
#: Open runs under one anchor from which on its windows are filed one by one.
CROWD = 10_000

_M1, _M2, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring hashes."""
    x = left * _M1 + right
    x ^= x >> _HALF
    x *= _M2
    x ^= x >> _HALF
    return x


def gram_hashes(symbols: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, the hash of every gram, built by doubling."""
    powers, k = {1: symbols}, 1
    while 2 * k <= max(lengths):
        powers[2 * k] = mix(powers[k][:-k], powers[k][k:])
        k *= 2
    out = []
    for length in lengths:
        total, at = None, 0
        for p in sorted(powers, reverse=True):
            if length - at >= p:
                part = powers[p][at : at + len(symbols) - length + 1]
                total = part if total is None else mix(total[: len(part)], part)
                at += p
        out.append(total[: len(symbols) - length + 1])
    return out


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    k = 1
    while 2 * k <= width:
        x = np.minimum(x[:-k], x[k:])
        k *= 2
    rest = width - k
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def _holds_twice(windows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which runs, given by their first windows, hold two equal windows."""
    out, ordered = np.zeros(len(first), bool), np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        at = np.flatnonzero(np.isin(windows, twice))
        run, window = np.searchsorted(first, at, "right") - 1, windows[at]
        order = np.lexsort((window, run))
        run, window = run[order], window[order]
        out[run[1:][(run[1:] == run[:-1]) & (window[1:] == window[:-1])]] = True
    return out


def window_runs(symbols: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per piece of a text: anchor, content hash, first window and number of windows of each run, and whether it holds a window twice."""
    for low in range(0, len(symbols) - length + 1, PIECE):
        part = symbols[low : low + PIECE + length - 1]
        grams, windows = gram_hashes(part, gram, length)
        anchors = _sliding_min(grams, length - gram + 1)
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        count = np.diff(np.append(first, len(anchors)))
        if count.max() > length:  # periodic text; two windows must cover a run
            cuts = -(-count // length)
            nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            ends = np.repeat(first + count, cuts)
            first = np.repeat(first, cuts) + nth * length
            count = np.minimum(length, ends - first)
        content = mix(windows[first], windows[first + count - 1] + count.astype("u8"))
        yield anchors[first], content, first + low, count, _holds_twice(windows, first)


def _emit_runs(symbols_of: Callable[[bytes], np.ndarray], length: int, gram: int):
    def emit(batches):
        seen: dict[int, int] = {}
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], [], []]
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                symbols = symbols_of(text or b"")
                if len(symbols) < length:
                    continue
                for anchors, content, first, count, twice in window_runs(symbols, length, gram):
                    known, at = [], doc << 44
                    for key, start in zip((anchors ^ (content * _M1)).tolist(), first.tolist(), strict=True):
                        place = at + start
                        known_at = seen.get(key)
                        if known_at is not None:
                            known.append(known_at < place)
                            if known_at <= place:
                                continue
                        else:
                            known.append(False)
                        seen[key] = place
                    known = np.array(known)
                    # Neighbouring copies become one row, filed apart from all anchors.
                    new = np.flatnonzero(~known | np.concatenate(([True], ~known[:-1])))
                    total = np.add.reduceat(count, new)
                    apart = mix(first[new].astype("u8"), np.full(len(new), doc & (2**64 - 1), "u8"))
                    for column, values in zip(columns, (
                        np.where(known[new], apart, anchors[new]).view("i8"), content[new].view("i8"),
                        np.full(len(new), doc, "i8"), first[new].astype("i8"), total.astype("i8"), known[new], twice[new],
                    ), strict=True):
                        column.append(values)
                if len(seen) > REMEMBERED:
                    seen.clear()
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                                 ["anchor", "content", "doc", "start", "n", "known", "twice"])
    return emit


def repeated_runs(docs: DataFrame, symbols_of: Callable[[bytes], np.ndarray], length: int, gram: int) -> DataFrame:
    """Runs that may hold repeated windows, written to the shared folder.

    ``docs`` has columns ``doc`` and ``text``.  Returns ``doc, start, n``,
    ``copy`` (all windows occur earlier; else the run is open), ``anchor`` and
    ``crowded`` (the anchor has over :data:`CROWD` runs).
    """
    runs = docs.mapInArrow(_emit_runs(symbols_of, length, gram),
                           "anchor long, content long, doc long, start long, n long, known boolean, twice boolean")
    group, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content").orderBy("doc", "start")
    marked = runs.repartition("anchor").withColumns({
        "copy": F.col("known") | (F.first("doc").over(same) != F.col("doc")) | (F.first("start").over(same) != F.col("start")),
        "mixed": F.min("content").over(group) != F.max("content").over(group),
        "crowded": F.count("content").over(group) > CROWD,
    })
    return written(marked.filter("copy OR mixed OR twice").select("doc", "start", "n", "copy", "anchor", "crowded"))


def open_texts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that have open runs, with those runs packed in ``open`` and ``anchors``."""
    packed = F.shiftleft("start", 20).bitwiseOR(F.shiftleft("n", 1)).bitwiseOR(F.col("crowded").cast("long"))
    lists = written(runs.filter("NOT copy").groupBy("doc").agg(F.sort_array(F.collect_list(F.struct(packed.alias("open"), "anchor"))).alias("runs"))
                    .select("doc", F.col("runs.open").alias("open"), F.col("runs.anchor").alias("anchors")))
    return docs.join(small_side(lists, 64, "open", 16), "doc")


def unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, list[tuple[int, int, int, bool]]]]:
    """Document, text and open runs (start, windows, anchor, crowded) of each row of :func:`open_texts`."""
    for doc, text, runs, anchors in zip(batch.column("doc").to_pylist(), utf8(batch.column("text")), *(batch.column(n).to_pylist() for n in ("open", "anchors")), strict=True):
        yield doc, text, [(run >> 20, run >> 1 & 0x7FFFF, anchor, bool(run & 1)) for run, anchor in zip(runs, anchors, strict=True)]


def removed_spans(repeated: DataFrame, length: int) -> DataFrame:
    """Per document, the sorted disjoint spans that windows ``[start, start + n)`` cover."""
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    covered = repeated.select("doc", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))
    islands = (covered.withColumn("reach", F.max("end").over(before))
               .withColumn("island", F.sum((F.col("reach").isNull() | (F.col("start") > F.col("reach"))).cast("long")).over(upto))
               .groupBy("doc", "island").agg(F.min("start").alias("from"), F.max("end").alias("to")))
    return written(islands.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("spans")))


def with_spans(docs: DataFrame, spans: DataFrame, id_col: str) -> DataFrame:
    """``docs`` as they are plus ``__spans`` as last column, null where nothing is removed."""
    side = small_side(spans, 48, "spans", 32).select(F.col("doc").alias("__doc"), F.col("spans").alias("__spans"))
    key = F.coalesce(docs[id_col].cast("long"), F.lit(-(1 << 63)))
    return docs.join(side, key == side["__doc"], "left").drop("__doc")


__all__ = ["gram_hashes", "keyed", "mix", "open_texts", "removed_spans", "repeated_runs", "unpacked", "window_runs", "with_spans"]
