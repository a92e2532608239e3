"""Workouts that an athlete recorded more than once, such as on two devices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spans longer than this many milliseconds (some 285,000 years) count as this long.
LONGEST_MS = 9e15


def _spans(activities: DataFrame) -> DataFrame:
    """``activity_id, athlete_id, training_load, start, end, length``, in whole milliseconds."""
    seconds = F.coalesce("elapsed_duration_s", "duration_s")
    usable = activities.filter(F.col("start_time_utc").isNotNull() & (seconds > 0) & (seconds < float("inf")))
    start = F.unix_millis(F.col("start_time_utc").cast("timestamp"))
    length = F.round(F.least(seconds * 1000, F.lit(LONGEST_MS))).cast("long")
    return usable.select("activity_id", "athlete_id", "training_load", start.alias("start"), (start + length).alias("end"),
                         length.alias("length")).filter("length > 0")


def _matches(spans: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of one athlete's spans that share at least half of the shorter one.

    The middle of the shorter span then lies in the longer one.  So longer
    spans are posted in time slots about as wide as themselves, and shorter
    ones look up the slot of their middle, once for each width in use.
    """
    spans = spans.withColumn("width", F.floor(F.log2("length") / 4).cast("int") * 4 + 4)
    widths = sorted(r.width for r in spans.select("width").distinct().collect())  # 14 at most
    posted = spans.selectExpr("athlete_id", "node AS b", "start AS b_start", "end AS b_end", "length AS b_length", "width",
                              "explode(sequence(shiftright(start - 1, width), shiftright(end, width))) AS slot")
    sought = spans.withColumnRenamed("width", "own").withColumn("width", F.explode(F.array(*map(F.lit, widths)))) \
        .filter("width >= own").withColumn("slot", F.expr("shiftright(start + end, width + 1)"))
    shared = F.least("end", "b_end") - F.greatest("start", "b_start")
    longer = (F.col("b_length") > F.col("length")) | ((F.col("b_length") == F.col("length")) & (F.col("b") > F.col("node")))
    return sought.join(posted, ["athlete_id", "width", "slot"]).filter(longer & (2 * shared >= F.col("length"))) \
        .select(F.col("node").alias("a"), "b")


def _groups(links: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, root`` for all linked nodes; the root is the smallest node reachable.

    Each round takes the smallest root among the neighbours, then that root's
    own root, so long chains close in few rounds.
    """
    links = save(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    roots = save(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root"), F.lit(True).alias("moved")))
    while not roots.filter("moved").isEmpty():
        near = links.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        step = save(roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root")))
        above = step.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = save(step.join(above, "root").select("node", F.col("top").alias("root"), (F.col("top") != F.col("old")).alias("moved")))
    return roots.select("node", "root")


def double_recordings(activities: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Groups of recordings of one workout, and which one load reports should count.

    Two activities of an athlete match when their time spans share at least
    half of the shorter one, whatever their sport; matches of matches join the
    group.  The longest recording is kept (the lowest id on ties), and
    ``excess_load`` is what the others would count twice.  Activities without
    a start or a positive, finite span are left out.

    ``save`` writes a table and reads it back.  Equal spans are grouped before
    any are paired, so many copies of one recording cost no pairs.
    """
    spans = save(_spans(activities))
    same = ["athlete_id", "start", "end", "length"]
    distinct = save(spans.groupBy(*same).agg(F.min("activity_id").alias("node")))
    named = distinct.join(_groups(_matches(distinct), save), "node", "left").withColumn("group_id", F.coalesce("root", "node"))
    member = save(spans.join(named.select(*same, "group_id"), same))
    groups = member.groupBy("group_id").agg(
        F.count("*").alias("recordings"), F.max(F.struct("length", -F.col("activity_id")))["col2"].alias("best")).filter("recordings > 1")
    keep = F.col("activity_id") == -F.col("best")
    return member.join(groups, "group_id").select(
        "activity_id", "athlete_id", "group_id", keep.alias("keep"),
        F.when(keep, 0.0).otherwise(F.coalesce("training_load", F.lit(0.0))).alias("excess_load"))
