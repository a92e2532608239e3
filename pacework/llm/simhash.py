"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 * half_bits`` bits have a value
half way between them.  So every fingerprint emits all variants within
``half_bits`` flips, and equal variants meet in a shuffle.  All fingerprints
that share a variant are within the full distance of each other, so linking
each to the smallest of them keeps the component whole without listing pairs.

A 64-bit fingerprint has 2081 variants within two flips.  Most fingerprints
have no neighbour at all, and a cheaper test finds that out first: of three
parts of the word, the two that differ least hold at most half the distance,
so the same ball hashing over those 42 or 43 bits needs 44 variants or fewer.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacework.llm.components import components
from pacework.llm.tables import utf8, written

SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
_PARTS = (range(21), range(21, 42), range(42, 64))


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """Majority of each bit over the hashes of all word shingles, repeats included; 0 without words."""
    found = (text or b"").lower().split()  # on bytes: ASCII letters and blanks only
    if not found:
        return 0
    line, sizes = b" ".join(found), np.fromiter(map(len, found), "i8", len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts, size = (ends - sizes).tolist(), min(words, len(found))
    ends = ends[size - 1 :].tolist()
    total = np.zeros(64, "i8")
    for low in range(0, len(ends), COUNTED):
        part = ends[low : low + COUNTED]
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in zip(starts[low:], part, strict=False)], ">u8")
        total += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * total > len(ends)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(bits, flips: int) -> list[int]:
    return [_signed(sum(1 << b for b in some)) for n in range(flips + 1) for some in combinations(bits, n)]


def _variants(masks: list[int]):
    return F.explode(F.from_json(F.lit(str(masks)), "array<long>"))  # one literal


def _with_company(prints: DataFrame, half_bits: int) -> DataFrame:
    """Fingerprints that may have a neighbour; the others certainly have none."""
    worst = -(-2 * half_bits // len(_PARTS))  # the part that differs most takes this many bits at least
    flips = (2 * half_bits - worst + 1) // 2
    tables = []
    for i, left_out in enumerate(_PARTS):
        kept = [b for b in range(64) if b not in left_out]
        mask = _signed(sum(1 << b for b in kept))
        tables.append(prints.select("print", F.lit(i).alias("part"), _variants(_masks(kept, flips)).alias("flip"))
                      .select("print", "part", F.col("print").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip")).alias("variant")))
    rows = tables[0].unionAll(tables[1]).unionAll(tables[2])
    meet = Window.partitionBy("variant", "part")
    return (rows.withColumn("company", F.min("print").over(meet) != F.max("print").over(meet))
            .filter("company").select("print").distinct())


def _links(prints: DataFrame, half_bits: int) -> DataFrame:
    balls = prints.select("print", _variants(_masks(range(64), half_bits)).alias("flip"))
    meet = Window.partitionBy("variant")
    return (balls.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("variant"))
            .withColumn("least", F.min("print").over(meet)).filter("print <> least")
            .select(F.col("print").alias("a"), F.col("least").alias("b")).distinct()
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * half_bits))


def near_duplicates(docs: DataFrame, words: int = 4, half_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``2 * half_bits`` differing bits.

    Returns ``id_col, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links.  A text of fewer than ``words`` words is
    one shingle; texts without words, null ones included, have fingerprint
    zero and link like any other.  Repeated rows each get their row; null ids
    take part but never name a component that has another id.  An empty table
    gives an empty result.
    """
    def emit(batches):
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in utf8(batch.column(1))], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], [id_col, "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = written(docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(emit, f"`{id_col}` {kind}, print long"))
    prints = written(rows.groupBy("print").agg(F.min(id_col).alias("first")))
    roots = components(_links(written(_with_company(prints.select("print"), half_bits)), half_bits))
    member = prints.join(roots, prints["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    named = member.join(member.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    return rows.join(named, "print").select(id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
