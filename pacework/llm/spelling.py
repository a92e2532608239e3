"""Group spelling variants: words one edit apart, found in sorted word lists.

Two words one edit apart agree in all of one half.  Words are therefore dealt
into groups that share a half, and each group is a sorted list of what lies
between the shared parts.  A scan down such a list fills the edit matrix of a
word and the list's entries row by row.  Neighbouring entries share their first
letters, and with them those rows, so a row is computed once for the whole range
of entries that share it.  Only the three cells within one edit of the diagonal
matter, and a range whose cells all exceed one edit is skipped.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacework.llm.tables import small_side, utf8, written

#: Different words counted in a task before it passes them on.
COUNTED = 300_000
#: Words in a group before it is split by another half.
GROUP = 20_000
#: List entries searched together, and words that search them at once.
ENTRIES, WORDS = 60_000, 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary(docs: DataFrame, least_chars: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters with A-Z in lower case, and how often they occur."""
    word = re.compile(rf"[A-Za-zÀ-ÿ]{{{least_chars},}}")

    def count(batches):
        counts: Counter[str] = Counter()

        def passed_on():
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(word.findall((text or b"").decode()))
                if len(counts) > COUNTED:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _halved(entries: DataFrame) -> DataFrame:
    """Deal words into one group by the first and one by the second half of what their group does not share yet.

    ``front`` and ``back`` are the letters shared so far, ``short`` is the length
    of the shorter of two words to compare.
    """
    half = F.floor((F.col("short") - F.col("front") - F.col("back")) / 2).cast("int")
    end = F.col("short") - F.col("front") - half
    groups = F.array(F.struct((F.col("front") + half).alias("front"), F.col("back").alias("back"), F.col("second").alias("second")),
                     F.struct(F.col("front").alias("front"), end.alias("back"), F.lit(True).alias("second")))
    return entries.select("word", "n", "short", F.inline(groups))


def _key() -> Column:
    return F.concat_ws("/", "short", "front", "back", F.left("word", F.col("front")), F.right("word", F.col("back")), F.col("second").cast("string"))


def _groups(words: DataFrame) -> DataFrame:
    """Every word in all groups in which it can meet a near word: ``key, middle, word, n, short, second``."""
    lengths = F.array(F.length("word") - 1, F.length("word"))
    zero = F.lit(0)
    entries = _halved(words.select("word", "n", F.explode(lengths).alias("short"), zero.alias("front"), zero.alias("back"), F.lit(False).alias("second")))
    while True:
        open_part = F.col("short") - F.col("front") - F.col("back")
        large = written(entries.filter(open_part > 1).groupBy(_key().alias("key")).count().filter(F.col("count") > GROUP).select("key"))
        if large.isEmpty():
            break
        keyed, large = entries.withColumn("key", _key()), small_side(large, 64)
        entries = written(keyed.join(large, "key", "left_anti").drop("key").unionByName(_halved(keyed.join(large, "key", "left_semi"))))
    middle = F.substring("word", F.col("front") + 1, F.length("word") - F.col("front") - F.col("back"))
    return entries.select(_key().alias("key"), middle.alias("middle"), "word", "n", "short", "second")


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code points of all texts in a row with one 0 at the end, where each text starts, how long it is)."""
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype("i8")
    flat = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "u4")
    return np.append(flat, 0), np.cumsum(sizes) - sizes, sizes


def _shared(flat: np.ndarray, at: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Letters that each entry shares with the one before it; -1 for the first of a group."""
    shared = np.where(first, -1, 0)
    same, depth = np.flatnonzero(~first), 0
    while len(same):
        same = same[(sizes[same] > depth) & (sizes[same - 1] > depth)]
        same = same[flat[at[same] + depth] == flat[at[same - 1] + depth]]
        depth += 1
        shared[same] = depth
    return shared


def one_edit_apart(middles: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (word, entry) of one group that are one edit apart, as positions in ``middles``.

    Each group is a sorted run of different texts, and ``first`` marks where one
    starts.  Where ``second`` is set, pairs that differ only in a letter added at
    the end are left to the group that shares the other half.
    """
    flat, at, sizes = _codes(middles)
    shared = _shared(flat, at, sizes, first)
    starts = np.flatnonzero(first)
    group = np.cumsum(first) - 1
    ends = np.append(starts[1:], len(first))

    def letter(word, place):
        return np.where((place >= 0) & (place < sizes[word]), flat[np.minimum(at[word] + max(place, 0), len(flat) - 1)], 0)

    words, entries = [], []
    for low in range(0, len(first), WORDS):
        word = np.arange(low, min(low + WORDS, len(first)))
        lo, hi = starts[group[word]], ends[group[word]]
        # Cells left of, on and right of the diagonal; 2 stands for more than one edit.
        left, on, right = np.full(len(word), 2, "u1"), np.zeros(len(word), "u1"), np.ones(len(word), "u1")
        alike = np.ones(len(word), bool)
        depth = 0
        while len(word):
            done = sizes[lo] == depth
            beyond = sizes[word] - depth
            edits = np.select([beyond == -1, beyond == 0, beyond == 1], [left, on, right], 2)
            hit = done & (edits == 1) & ~(alike & second[word])
            words.append(word[hit])
            entries.append(lo[hit])
            lo = lo + done
            branches = np.append(np.flatnonzero(shared <= depth), len(first))
            begin, end = np.searchsorted(branches, lo), np.searchsorted(branches, hi)
            n = np.where(lo < hi, end - begin, 0)
            parent = np.repeat(np.arange(len(word)), n)
            place = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
            word, left, on, right, alike = word[parent], left[parent], on[parent], right[parent], alike[parent]
            lo, hi = branches[place], np.minimum(branches[place + 1], hi[parent])
            new = flat[at[lo] + depth]
            here = letter(word, depth)
            left = np.minimum(left + (letter(word, depth - 1) != new), on + 1)
            on = np.minimum(np.minimum(on + (here != new), right + 1), left + 1)
            right = np.minimum(right + (letter(word, depth + 1) != new), on + 1)
            alike &= (here == new) | (depth >= sizes[word])
            near = np.minimum(np.minimum(left, on), right) <= 1
            word, lo, hi, alike = word[near], lo[near], hi[near], alike[near]
            left, on, right = (np.minimum(x[near], 2).astype("u1") for x in (left, on, right))
            depth += 1
    return np.concatenate(words), np.concatenate(entries)


def _near(batches):
    """Per word of each whole group: how many near words it has there, and the commonest of them."""
    def searched(table: pa.Table) -> pa.RecordBatch:
        key, middle, word = (table.column(c).combine_chunks() for c in ("key", "middle", "word"))
        n, short, second = (table.column(c).to_numpy() for c in ("n", "short", "second"))
        first = np.append(True, pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False))
        own, near = one_edit_apart(middle, first, second)
        size = pc.utf8_length(word).to_numpy(zero_copy_only=False)
        kept = np.minimum(size[own], size[near]) == short[own]  # two of the longer words meet in another group
        own, near = own[kept], near[kept]
        rank = np.empty(len(word), "i8")
        rank[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
        order = np.lexsort((rank[near], -n[near], own))
        own, near = own[order], near[order]
        head = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
        return pa.RecordBatch.from_arrays([word.take(pa.array(own[head])), pa.array(np.diff(np.append(head, len(own)))), word.take(pa.array(near[head])),
                                           pa.array(n[near[head]])], ["word", "n_near", "near", "near_n"])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < ENTRIES:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        key = table.column("key").combine_chunks()
        last = np.flatnonzero(pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False))
        if len(last):  # the last group may go on in the next batch
            yield searched(table[: last[-1] + 1])
            table = table[last[-1] + 1 :]
        held = table.to_batches()
    if sum(map(len, held)):
        yield searched(pa.Table.from_batches(held))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms from each word ends; every round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        longer = written(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")))
        roots = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_chars: int = 7, least_count: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """The usual form of every word that looks like a misspelling of a commoner one.

    Words are runs of Latin letters, with A-Z in lower case, of at least
    ``least_chars`` letters and ``least_count`` occurrences.  Two are near if one
    inserted, deleted or replaced letter turns one into the other.  A word's form
    is its commonest near word (ties: the first in code-point order) if that
    occurs at least ``ratio`` times as often, and its root is where the chain of
    forms ends.  Returns ``word, form, root, n, n_near, form_n``; a word without a
    form is its own root.

    Null and empty texts have no words, repeated rows count as often as they
    occur, and an empty table gives an empty result.
    """
    words = written(vocabulary(docs, least_chars, least_count, text_col))
    lists = _groups(words).repartition("key").sortWithinPartitions("key", "middle")
    found = lists.mapInArrow(_near, "word string, n_near long, near string, near_n long")
    commonest = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = written(found.groupBy("word").agg(F.sum("n_near").alias("n_near"), commonest.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")))
    usual = F.col("near_n") >= ratio * F.col("n")
    both = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"))
    both = written(both)
    return both.join(_roots(both.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
