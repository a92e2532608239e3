"""Versioned Parquet tables written by the jobs.

Plain Parquet has no atomic replace: overwriting a folder in place leaves a
window where readers see half a table, and a dynamic partition overwrite
keeps old rows when the replacement is empty.  Each write therefore goes to
a new version folder; Spark's ``_SUCCESS`` marker makes it visible and
readers take the newest committed version.  Older versions stay until an
operator prunes them.

A table that is changed key by key is split into parts by a hash of its key.
A change writes a version that holds the touched parts only, and readers take
every part from the newest version that has it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a split table unless its first change asks for another number; the folder names keep it.
PARTS = 16
_PART, _GAP = "part", "_gap"  # a gap row keeps the folder of a part that has no rows


def _part(key: str, parts: int) -> Column:
    number = F.pmod(F.xxhash64(F.expr(key).cast("string")), F.lit(parts))
    return F.concat_ws("-of-", F.lpad(number.cast("string"), 5, "0"), F.lit(f"{parts:05d}"))


class TableStore:
    """Tables under one warehouse folder, each a series of committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def versions(self, name: str, before: str | None = None) -> list[str]:
        """Committed version folders of a table, oldest first; only those older than ``before`` if given."""
        fs, p = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            child = st.getPath()
            if st.isDirectory() and child.getName()[:1] in ("a", "b", "v") and (before is None or child.getName() < before):
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                    out.append(child.toString())
        return sorted(out)

    def _parts(self, version: str) -> dict[str, str]:
        """Folder of every part that a version holds; none for a table written whole."""
        fs, p = self._fs(version)
        folders = (st.getPath() for st in fs.listStatus(p))
        return {f.getName().split("=")[1]: f.toString() for f in folders if f.getName().startswith(f"{_PART}=")}

    def _newest_parts(self, name: str, before: str | None = None) -> dict[str, str]:
        """Newest committed folder of every part of a split table, newest version first."""
        found: dict[str, str] = {}
        for version in reversed(self.versions(name, before)):
            parts = self._parts(version)
            if not parts:
                break
            found |= {n: folder for n, folder in parts.items() if n not in found}
            if len(found) == int(next(iter(parts)).split("-of-")[1]):
                break
        return found

    def _folders(self, folders: list[str]) -> DataFrame:
        """Rows of part folders; the first one has the newest columns."""
        schema = self.spark.read.parquet(folders[0]).schema
        return self.spark.read.schema(schema).parquet(*folders).filter(F.col(_GAP).isNull()).drop(_GAP)

    def read(self, name: str, before: str | None = None, parts: list[str] | None = None) -> DataFrame | None:
        """Newest committed state, or that before a version; None when the table was never written.

        ``parts`` limits a split table to those of its parts.
        """
        versions = self.versions(name, before)
        if not versions:
            return None
        folders = self._newest_parts(name, before)
        if not folders:
            return self.spark.read.parquet(versions[-1])
        wanted = [f for n, f in folders.items() if parts is None or n in parts]
        return self._folders(wanted) if wanted else self._folders(list(folders.values())).limit(0)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None, version: str | None = None) -> DataFrame:
        """Write a whole table and return it read back (lineage cut here).

        A named ``version`` may be written again: a replayed batch has the same effect once or twice.
        """
        path = f"{self.root}/{name}/{version or f'v{time.time_ns():020d}'}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        w = df.write.mode("overwrite" if version else "errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)

    def change(self, name: str, key: str, touched: DataFrame, change: Callable[[DataFrame | None], DataFrame],
               first: DataFrame | None = None, version: str | None = None, parts: int = PARTS) -> None:
        """Rewrite the parts of a table that hold touched keys; the files of all others stay as they are.

        ``key`` is the SQL expression whose hash deals rows into parts, and the
        only column of ``touched`` holds its values.  ``change`` turns the rows of
        those parts into their new rows.  A table without parts, which starts as
        ``first``, is split whole.
        """
        version = version or f"v{time.time_ns():020d}"
        folders = self._newest_parts(name, version)
        if folders:
            parts = int(next(iter(folders)).split("-of-")[1])
            value = f"`{touched.columns[0]}`"
            names = [r[0] for r in touched.select(_part(value, parts)).distinct().collect()]  # no more than there are parts
            if not names:
                return
            old = self._folders([f for n, f in folders.items() if n in names])
        else:
            names = [r[0] for r in self.spark.range(parts).select(F.format_string(f"%05d-of-{parts:05d}", "id")).collect()]
            old = self.read(name, version)
            old = first if old is None else old
        gaps = self.spark.createDataFrame([(n, True) for n in names], f"{_PART} string, {_GAP} boolean")
        rows = change(old).withColumn(_PART, _part(key, parts)).unionByName(gaps, allowMissingColumns=True)
        rows.hint("rebalance", F.col(_PART)).write.mode("overwrite").partitionBy(_PART).parquet(f"{self.root}/{name}/{version}")

    def replace(self, name: str, key: str, fresh: DataFrame, replaced: DataFrame, **options) -> None:
        """Save ``fresh`` rows in place of all rows whose ``key`` is in the only column of ``replaced``."""
        gone = replaced.select(F.col(replaced.columns[0]).cast("string").alias("_replaced")).distinct()

        def change(old: DataFrame | None) -> DataFrame:
            if old is None:
                return fresh
            kept = old.join(gone, F.expr(key).cast("string") == F.col("_replaced"), "left_anti")
            return kept.unionByName(fresh, allowMissingColumns=True)

        self.change(name, key, gone, change, **options)

    def append(self, name: str, key: str, rows: DataFrame, version: str, parts: int = PARTS) -> list[str]:
        """Add a version with only ``rows`` to a log that is split like a table; return the parts they fall into."""
        path = f"{self.root}/{name}/{version}"
        rows.withColumn(_PART, _part(key, parts)).hint("rebalance", F.col(_PART)).write.mode("overwrite").partitionBy(_PART).parquet(path)
        return sorted(self._parts(path))

    def appended(self, name: str, parts: list[str], before: str, last: str) -> DataFrame:
        """Rows of some parts of a log: all versions older than ``before``, and the version ``last``."""
        versions = [*self.versions(name, before), f"{self.root}/{name}/{last}"]
        folders = [f for v in reversed(versions) for n, f in self._parts(v).items() if n in parts]
        return self.spark.read.schema(self.spark.read.parquet(folders[0]).schema).parquet(*folders)
