"""Count tokens per document in flat token files that have no index.

A flat file is a row of fixed-width token ids in which a separator id ends
each document.  Files are cut into blocks, blocks are searched with vector
operations, and documents that cross blocks are stitched with a prefix scan:
what a block needs from all blocks before it is only where the last separator
stood and how many there were.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes searched at once; a multiple of every token width.
BLOCK = 4 << 20
#: Largest file that is read as one value; tasks read larger ones in ranges of about this size.
WHOLE = 128 << 20


def _opened(path: str) -> pa.NativeFile:
    """A file by the path that Spark gives it, for reading anywhere in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    system, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return system.open_input_file(name)


def documents_in(spark: SparkSession, path: str, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """Token counts of the documents in all files under ``path``.

    ``width`` is the number of bytes of a token id, little-endian.  Returns
    ``file, document`` (from 0, in file order), ``start`` (offset in tokens),
    ``n_tokens`` without the separator, and ``ended``, false for tokens after
    the last separator of a file.

    Two separators in a row hold an empty document.  Empty files have no
    documents, and bytes after the last whole token are ignored.  Files over
    :data:`WHOLE` bytes are only listed by Spark; tasks read their own ranges
    of them through Arrow, which must know the file system.
    """
    if block % width:
        raise ValueError("block must be a multiple of width")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).filter(f"length >= {width}")
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block))).alias("block")
    place = [F.col("path").alias("file"), F.floor(F.col("length") / width).alias("total"), number]
    schema = "file string, block long, total long, ends array<long>"

    def search(batches, read):
        for batch in batches:
            ends = []
            for row in batch.to_pylist():
                data = read(row)
                ids = np.frombuffer(data, f"<u{width}", len(data) // width)
                ends.append(np.flatnonzero(ids == separator) + row["block"] * (block // width))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("file", "block", "total")), pa.array(ends, pa.list_(pa.int64()))], ["file", "block", "total", "ends"])

    def search_range(batches):
        def read(row):
            with _opened(row["file"]) as file:
                return file.read_at(block, row["block"] * block)
        return search(batches, read)

    found = (files.filter(F.col("length") <= WHOLE).select("content", *place)
             .select("file", "block", "total", F.substring("content", F.col("block").cast("int") * block + 1, F.lit(block)).alias("bytes"))
             .mapInArrow(lambda batches: search(batches, lambda row: row["bytes"]), schema))
    large = files.filter(F.col("length") > WHOLE).select("path", "length")
    size = large.agg(F.sum("length")).first()[0]
    if size:
        ranges = large.select(*place).repartition(-(-size // WHOLE), "file", "block")
        found = found.unionAll(ranges.mapInArrow(search_range, schema))
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.withColumns({
        "carry": F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)),
        "earlier": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
        "last": F.lead("block").over(order).isNull(),
    })
    tail = F.greatest(F.col("carry"), F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(-1))) + 1 < F.col("total")
    bounds = F.when(F.col("last") & tail, F.concat("ends", F.array("total"))).otherwise(F.col("ends"))
    return (stitched.withColumn("bounds", bounds).select("*", F.posexplode("bounds").alias("nth", "end"))
            .withColumn("start", F.when(F.col("nth") == 0, F.col("carry")).otherwise(F.try_element_at("bounds", F.col("nth"))) + 1)
            .select("file", (F.col("earlier") + F.col("nth")).alias("document"), "start", (F.col("end") - F.col("start")).alias("n_tokens"),
                    (F.col("nth") < F.size("ends")).alias("ended")))
