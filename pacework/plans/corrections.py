"""Jobs that put saved tables right: summaries an ingest passed over, samples with a corrupt clock, reports after an ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacework.operators import load, signals
from pacework.operators.activities import SUPPLIED_COLUMNS, upsert_activities, usable_summaries
from pacework.plans import jobs
from pacework.plans.context import DEFAULT_AS_OF, JobContext, SavedTables
from pacework.plans.sync import sync_run

#: Longest pause, in seconds, between two samples of one activity; a longer one is a corrupt clock.
LONGEST_PAUSE_S = 86_400
#: Reports written after an ingest, by the name of their job.
REPORTS = ("rolling_load", "load_daily", "weekly_summary", "running_trends", "running_weekly", "cycling_trends", "best_power_curve",
           "swimming_trends", "wellness_daily")


def missed_edits(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Activities that an incremental ingest leaves behind their newest usable summary; corrections are saved.

    An ingest only looks at summaries dated near the newest activity, so old
    edits and late uploads pass it by.  One row per activity that its table lacks
    (``missing``) or holds with other values (``changed``).
    """
    c = JobContext(spark, tables_dir, as_of or DEFAULT_AS_OF)
    ingested, _ = jobs._ingested_activities(c)
    newest = usable_summaries(c.table("payloads")).filter(F.to_date("start_time_local") <= F.lit(c.as_of))
    newest = c.store.write("newest_summaries", newest)
    compared = sorted(set(SUPPLIED_COLUMNS) - {"activity_id", "raw"})
    had = ingested.select("athlete_id", "activity_id", F.struct(*compared).alias("had"))
    both = newest.join(had, ["athlete_id", "activity_id"], "left")
    changed = F.array_compact(F.array(*[F.when(~F.col(x).eqNullSafe(F.col(f"had.{x}")), x) for x in compared]))
    both = both.withColumns({"kind": F.when(F.col("had").isNull(), "missing").otherwise("changed"), "changed": changed})
    found = c.store.write("missed_edits", both.filter((F.col("kind") == "missing") | (F.size("changed") > 0)).select(
        "activity_id", "athlete_id", "kind", F.when(F.col("kind") == "changed", F.col("changed")).alias("changed_columns"),
        F.col("had.training_load").alias("load_before"), F.col("training_load").alias("load_after")))
    missed = newest.join(found.select("athlete_id", "activity_id"), ["athlete_id", "activity_id"], "left_semi")
    jobs._save_activities(c, missed, lambda saved: upsert_activities(saved, missed, c.now, per_athlete=True))
    return found


def sample_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut samples with a corrupt clock off activities and redo the power curves and decoupling that they distorted.

    A sample is corrupt when its time is negative or not finite, or from the
    first pause above a day on.  Corrupt samples move to a quarantine table.
    """
    c = JobContext(spark, tables_dir)
    samples, at = c.table("activity_samples"), F.col("elapsed_s")
    # A pause above a day needs a time above a day, so the scan finds all activities concerned by that column alone.
    odd = F.coalesce((at < 0) | F.isnan(at) | (at > LONGEST_PAUSE_S), F.lit(True))
    suspects = c.store.write("suspect_activities", samples.filter(odd).select("activity_id").distinct())
    rows = signals.with_corrupt_clock(samples.join(suspects, "activity_id", "left_semi"), LONGEST_PAUSE_S)
    rows = c.store.write("checked_samples", rows)
    broken = rows.filter("corrupt").groupBy("activity_id").agg(F.count("*").alias("removed"))
    broken = c.store.write("broken_activities", broken)
    rows = rows.join(broken.select("activity_id"), "activity_id", "left_semi")
    kept = rows.filter("NOT corrupt").drop("corrupt")
    c.store.write("corrupt_samples", rows.filter("corrupt").drop("corrupt"))
    c.store.replace("activity_samples", "activity_id", kept, broken.select("activity_id"), first=samples)
    curves = jobs._replaced(c, "power_curve", signals.power_curve(kept), broken)
    decoupling = c.store.write("repaired_decoupling", jobs._decoupling(c, samples=kept))
    jobs._save_decoupling(c, decoupling)

    point = F.struct("duration_s", "max_avg_power_w")
    curves = curves.groupBy("activity_id").agg(F.array_sort(F.collect_list(point)).alias("curve"))
    ends = rows.groupBy("activity_id").agg(F.min("athlete_id").alias("athlete_id"), F.max(F.when(~F.col("corrupt"), at)).alias("end_s"))
    none = F.array().cast(curves.schema["curve"].dataType)
    return ends.join(broken, "activity_id").join(curves, "activity_id", "left").join(decoupling.drop("athlete_id"), "activity_id", "left").select(
        "activity_id", "athlete_id", "removed", "end_s", F.coalesce("curve", none).alias("curve"), "aerobic_decoupling_pct")


def reports_after_sync(spark: SparkSession, tables_dir: str, as_of=None, weeks: int = 16) -> DataFrame:
    """Run one ingest, write every report from the tables it saved, and list the weekly totals that the ingest changed."""
    c = JobContext(spark, tables_dir, as_of or DEFAULT_AS_OF)
    names = {"sessions": "sessions", "duration": "duration_s", "distance": "distance_m", "load": "training_load"}

    def totals(activities: DataFrame, side: str) -> DataFrame:
        sums = load.weekly_summary(activities, c.as_of, weeks)
        return sums.select("athlete_id", "week", F.col("sport"), *[F.round(x, 3).cast("long" if n == "sessions" else "double").alias(f"{n}_{side}") for n, x in names.items()])

    before, after = totals(c.table("activities"), "before"), totals(jobs._ingested_activities(c)[0], "after")
    same = F.lit(True)
    for n in names:
        same = same & F.col(f"{n}_before").eqNullSafe(F.col(f"{n}_after"))
    changed = c.store.write("changed_weeks", before.join(after, ["athlete_id", "week", "sport"], "full").filter(~same).select(
        "athlete_id", "week", "sport", *[f"{n}_{side}" for n in names for side in ("before", "after")]))
    sync_run(spark, str(tables_dir), c.as_of)
    saved = SavedTables(tables_dir)
    for name in REPORTS:
        c.store.write(f"report_{name}", getattr(jobs, name)(spark, saved))
    return changed
