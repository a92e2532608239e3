"""Tables an operator writes on its way, checked broadcasts and Arrow helpers."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacework.session import shared_dir

#: Largest table, in bytes of its rows, that a join copies to every executor.
BROADCAST_BYTES = 48 << 20
#: Row keys from here on belong to rows that have no id of their own.
SPARE_KEYS = (1 << 63) - (1 << 53)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor re-reads files instead of running
    the steps before again, and two readers do not compute them twice.
    """
    path = f"{shared_dir(df.sparkSession)}/pacework/scratch/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int, items: str | None = None, item_bytes: int = 0) -> DataFrame:
    """Mark a written table for broadcast if its measured size allows it.

    Beyond :data:`BROADCAST_BYTES` the table comes back as it is, and the join
    shuffles both sides.
    """
    size = F.lit(row_bytes)
    if items:
        size = size + F.size(items) * item_bytes
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text, None for null."""
    return column.cast(pa.large_binary()).to_pylist()


def keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc`` and ``text`` only; rows without an id share the smallest one."""
    return df.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.col(text_col).cast("string").alias("text"),
    )


def with_row_keys(docs: DataFrame, id_col: str, key: str) -> DataFrame:
    """``docs`` plus a column ``key`` that differs in every row.

    It is the row's id, so keys sort like ids.  Rows without an id, and all
    but one of those that share an id, get keys after all ids.
    """
    rows = written(docs.withColumn(key, F.monotonically_increasing_id()))
    own, spare = F.col(id_col).cast("long"), F.col(key) + F.lit(SPARE_KEYS)
    shared = written(rows.filter(own < SPARE_KEYS).groupBy(own.alias("__id")).agg(F.min(key).alias("__first"), F.count("*").alias("__n"))
                     .filter("__n > 1").select("__id", "__first"))
    if shared.isEmpty():
        return rows.withColumn(key, F.when(own < SPARE_KEYS, own).otherwise(spare))
    marked = rows.join(small_side(shared, 32), own == F.col("__id"), "left")
    first = F.col("__first").isNull() | (F.col("__first") == F.col(key))
    return written(marked.withColumn(key, F.when((own < SPARE_KEYS) & first, own).otherwise(spare)).drop("__id", "__first"))


def without(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in the one-column table ``ids``."""
    gone = written(ids.select(F.col(ids.columns[0]).alias("__gone")).distinct())
    return docs.join(small_side(gone, 24), docs[id_col].eqNullSafe(F.col("__gone")), "left_anti")
