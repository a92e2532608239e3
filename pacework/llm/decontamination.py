"""Find passages of test questions and answers in documents.

Items and documents are normalised to lower-case words.  All windows of
``window`` consecutive item words go into one Aho-Corasick automaton over word
numbers, which reads each document once; the word offsets of its matches lead
back to the characters of the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacework.llm.tables import utf8

#: Item words in one automaton; larger item sets are read with several, one after another.
ITEM_WORDS = 100_000
#: Automata that a task keeps; it builds further ones anew for every batch, so memory does not grow with the items.
KEPT = 4
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))


def normalised_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all other non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def _blocks(items: DataFrame, id_col: str, text_col: str):
    """The items as lists of bounded size, each broadcast on its own."""
    context, block, size = items.sparkSession.sparkContext, [], 0
    for item, text in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        words = normalised_words((text or "").encode())
        if size and size + len(words) > ITEM_WORDS:
            yield context.broadcast(block)
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield context.broadcast(block)


def _automaton(block: list[tuple[str | None, list[bytes]]], window: int):
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str | None]] = {}
    for item, words in block:
        line = tuple(numbers.setdefault(w, len(numbers) + 1) for w in words)
        for i in range(max(1, len(line) - window + 1) if line else 0):
            owners.setdefault(line[i : i + window], set()).add(item)
    if not owners:
        return numbers, None
    machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for line, found in owners.items():
        machine.add_word(line, (len(line), found))
    machine.make_automaton()
    return numbers, machine


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Report the item passages in every document.

    Returns ``id_col, n_words, n_hit`` (words inside any occurrence of a
    window), ``items`` (ids with occurring windows, sorted as text), ``spans``
    (character offsets of the hits) and ``contaminated``: some word is hit, and
    at least ``share`` of all.  An item shorter than ``window`` words is one
    window.

    Null texts have no words; items without words match nothing, and items
    without an id count as hits but are not listed.  Repeated items or rows
    change nothing but the number of rows.  Empty tables give no rows or no
    hits.
    """
    blocks = list(_blocks(items, item_id, item_text))

    def scan(batches):
        ready = [_automaton(block.value, window) for block in blocks[:KEPT]]
        for batch in batches:
            texts = utf8(batch.column(1))
            sizes = [0] * len(texts)
            hits: list[list[tuple[int, int]]] = [[] for _ in texts]
            found: list[set] = [set() for _ in texts]
            for i, block in enumerate(blocks):
                numbers, machine = ready[i] if i < KEPT else _automaton(block.value, window)
                for place, text in enumerate(texts):  # only one text is held as words at a time
                    line = normalised_words(text)
                    sizes[place] = len(line)
                    if line and machine is not None:
                        for end, (size, owners) in machine.iter(tuple([numbers.get(w, 0) for w in line])):
                            hits[place].append((end - size + 1, end + 1))
                            found[place] |= owners
            rows = []
            for text, size, spans, ids in zip(texts, sizes, hits, found, strict=True):
                merged: list[list[int]] = []
                for start, end in sorted(spans):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                n_hit = sum(end - start for start, end in merged)
                places = []
                if merged:
                    at = np.array([m.span() for m in _WORD.finditer(text.translate(_FOLD))])
                    places = [{"from": len(text[: at[s, 0]].decode()), "to": len(text[: at[e - 1, 1]].decode())} for s, e in merged]
                rows.append((size, n_hit, sorted(i for i in ids if i is not None), places, n_hit > 0 and n_hit >= share * size))
            if rows:
                span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), span, pa.bool_())
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True))],
                                                 [id_col, "n_words", "n_hit", "items", "spans", "contaminated"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        scan, f"`{id_col}` {kind}, n_words long, n_hit long, items array<string>, spans array<struct<from: long, to: long>>, contaminated boolean")
