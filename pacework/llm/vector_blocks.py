"""Integer vectors and blocks of them, for searches with exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "block long, ids binary, labels binary, vectors binary"


def integer_rows(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str | None = None) -> DataFrame:
    """Columns ``id, label, v`` with every component turned into ``floor(scale * x)``.

    Rows whose id, label or vector is null, or whose vector holds a null or
    non-finite component, are left out.  Of rows that share an id the one with
    the greatest label and vector stays.
    """
    x = F.col(vector_col).cast("array<double>")
    sound = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    label = F.col(label_col).cast("long") if label_col else F.lit(0).cast("long")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), label.alias("label"), x.alias("x")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    whole = rows.select("id", F.struct("label", F.transform("x", lambda c: F.floor(c * scale)).alias("v")).alias("row"))
    return whole.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.label", "row.v")


def usual_size(rows: DataFrame) -> int:
    """The commonest number of components; vectors of other lengths have no inner product with most."""
    first = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 0


def packed(rows: DataFrame, per_block: int, extend=None, schema: str = "") -> tuple[DataFrame, int]:
    """``rows`` in blocks of about ``per_block``, dealt by a hash of the id, and the number of blocks.

    ``extend`` may add binary columns, named in ``schema``, made of the matrix of a block.
    """
    n = max(1, -(-rows.count() // per_block))

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        matrix = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)[order]
        columns = {"block": table.column("block")[:1], "ids": [ids[order].tobytes()], "labels": [table.column("label").to_numpy()[order].tobytes()],
                   "vectors": [matrix.tobytes()]}
        return pa.table(columns | (extend(matrix) if extend else {}))

    dealt = rows.select("id", "label", "v", F.pmod(F.xxhash64("id"), F.lit(n)).cast("long").alias("block"))
    return dealt.groupBy("block").applyInArrow(pack, BLOCK_SCHEMA + schema), n


def beside(queries: DataFrame, blocks: DataFrame, n: int) -> DataFrame:
    """Each row of ``queries`` beside every one of the ``n`` blocks, whose columns keep their names; one task a block."""
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    return queries.withColumn("block", numbers).repartition(n, "block").join(blocks.repartition(n, "block"), "block")


def matrix(data: bytes, rows: int, other: int = 1) -> np.ndarray:
    """Packed vectors as a matrix whose products with components up to ``other`` are exact.

    Floats hold whole numbers up to 2**24, doubles up to 2**53, and both
    multiply fast; beyond that the numbers stay 64-bit integers.
    """
    whole = np.frombuffer(data, "i8").reshape(rows, -1)
    size = int(np.abs(whole).max(initial=0)) * max(1, other) * max(1, whole.shape[1])
    return whole.astype("f4" if size < 1 << 24 else "f8") if size < 1 << 53 else whole
