"""Mix sources to target weights along a time-varying curriculum.

Every source gets a share of the mix by weight.  Its documents queue in a
fixed random order, and the words before a document in the queue are its
demand.  A source's rate changes over training; integrating the rate gives the
words it has delivered by any moment, and inverting that gives the moment at
which each document is due.  Sorting by that position yields the stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacework.llm.tables import small_side, written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents, about, whose queue one task adds up.
QUEUE = 20_000


def _targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """Words to take from each source: by weight, at most ``repeats`` times its size, the excess shared again."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("rank") - 1) % len(values) + 1)
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("rank", rank.cast("int"))
             .withColumns({"weight": cycle([float(w) for w in weights]), "most": F.col("source_size") * float(repeats)}))
    # Sources fill up in the order of most / weight.  The level is what a unit of weight gets beyond those.
    order, every = Window.orderBy(F.col("most") / F.col("weight"), "rank"), Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * float(share) - filled) / open_weight
    table = table.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return table.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, ramps: tuple[float, ...] = (0.5, 1.0, 1.5),
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how many words of each document the mix takes, and when.

    Sources in code point order, null last, get ``weights`` in turn, and share
    ``share`` times the words of all documents.  A source gives at most
    ``repeats`` times its size; what it cannot give goes to the others.
    ``ramps`` are, in the same turn, the rates at which sources start relative
    to their mean; rates change linearly, so 0.5 grows to 1.5.

    Returns ``id_col, size, source, source_size, target, taken`` and
    ``due``, a moment from 0 to 1 and a number of words for each time the document
    comes round, sorted by the first moment.  Only the last document a source gives is cut short,
    so a source's words match its target to the word.

    Null or blank texts have size 0 and are never due.  The order depends on
    ids alone, so reruns agree; repeated rows queue one after another.
    """
    sizes = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                    .withColumn("turn", F.xxhash64("id")))
    bits = max(0, math.ceil(math.log2(max(1, sizes.count()) / QUEUE)))
    sizes = sizes.withColumn("queue", F.shiftright("turn", 64 - bits) if bits else F.lit(0).cast("long"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    queues = (sizes.groupBy("source", "queue").agg(F.sum("size").alias("size"))
              .select(F.col("source").alias("__source"), F.col("queue").alias("__queue"), before(Window.partitionBy("source").orderBy("queue")).alias("offset")))
    start = F.element_at(F.array(*(F.lit(float(r)) for r in ramps)), (F.col("rank") - 1) % len(ramps) + 1)
    sources = _targets(sizes, weights, share, repeats).select(F.col("source").alias("__of"), "source_size", "target", start.alias("start"))

    placed = (sizes.join(small_side(written(queues), 64), sizes["source"].eqNullSafe(F.col("__source")) & (sizes["queue"] == F.col("__queue")))
              .withColumn("at", F.col("offset") + before(Window.partitionBy("source", "queue").orderBy("turn", "id", "size"))))
    placed = placed.join(small_side(written(sources), 96), placed["source"].eqNullSafe(F.col("__of")))
    words = F.round("target").cast("long")

    def turn(nth: int):
        """The words taken when the source comes round for the ``nth`` time, and the moment they are due."""
        demand = F.col("source_size") * nth + F.col("at")
        part, rate = F.try_divide(demand, F.col("target")), F.col("start")  # a source without words has target 0
        return F.struct((2 * part / (rate + F.sqrt(rate * rate + 4 * (1 - rate) * part))).alias("position"),
                        F.greatest(F.lit(0), F.least(F.col("size"), words - demand)).alias("words"))

    due = F.filter(F.array(*(turn(n) for n in range(math.ceil(repeats)))), lambda x: x["words"] > 0)
    plan = placed.select(F.col("id").alias(id_col), "size", "source", "source_size", "target", due.alias("due"))
    taken = F.aggregate("due", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return plan.withColumn("taken", taken).orderBy(F.try_element_at("due", F.lit(1))["position"].asc_nulls_last())


def training_stream(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in training order, once for each time they are due.

    All columns of ``docs`` plus ``position``, which replaces a column of that
    name.  A document that is due for fewer words than it has is cut to its
    first ones.
    """
    due = plan.filter("taken > 0").select(F.col(id_col).alias("__id"), F.col("size").alias("__size"), F.explode("due").alias("__due"))
    first = F.regexp_extract_all(F.col(text_col), F.lit(f"({WORD})"))
    cut = F.when(F.col("__due.words") < F.col("__size"), F.array_join(F.slice(first, F.lit(1), F.col("__due.words").cast("int")), " "))
    rows = docs.drop("position").join(due, docs[id_col].eqNullSafe(F.col("__id")))
    return (rows.withColumns({text_col: F.coalesce(cut, F.col(text_col)), "position": F.col("__due.position")})
            .drop("__id", "__size", "__due").repartitionByRange("position").sortWithinPartitions("position"))
