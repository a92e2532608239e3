"""Data profiling: activity census, detail channels, freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacework.functions.jsontext import json_kind_of_valid, json_valid
from pacework.functions.timeparse import midnight_days_before
from pacework.sources.envelope import latest_per_key, successful_fetches

STALE_AFTER_HOURS = 6


def activity_census(activities: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Activities per exact type key over the last year, most common first."""
    a = activities.filter(F.col("start_time_local") >= midnight_days_before(as_of, days))
    g = a.groupBy("athlete_id", "type_key").agg(F.count("*").alias("activities"))
    w = Window.partitionBy("athlete_id").orderBy(F.col("activities").desc(), F.col("type_key").asc_nulls_last())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def activity_census_global(activities: DataFrame) -> DataFrame:
    """Most frequent type keys over all athletes and time, with their share.

    Counting is one grouped aggregate that combines map-side, so a key
    holding a third of all rows costs one counter per task, not a hot
    partition.
    """
    g = activities.groupBy("type_key").agg(F.count("*").alias("activities"))
    total = activities.agg(F.count("*").alias("n"))
    j = g.crossJoin(F.broadcast(total))
    return j.select(
        "type_key", "activities", (F.col("activities") / F.col("n")).alias("share"))


_DESCRIPTORS = T.StructType([T.StructField("metricDescriptors", T.ArrayType(
    T.StructType([T.StructField("key", T.StringType())])))])


def channel_catalog(payloads: DataFrame) -> DataFrame:
    """Sorted channel keys of each activity's newest detail payload ('?' = no key)."""
    f = successful_fetches(payloads, ("activity_details",))
    f = f.filter((json_kind_of_valid("payload") == "object") & json_valid("payload"))
    newest = latest_per_key(f.select("athlete_id", "entity_key", "fetched_at", "seq", "payload"),
                            ["athlete_id", "entity_key"])
    d = newest.select("athlete_id", "entity_key",
                      F.from_json("payload", _DESCRIPTORS)["metricDescriptors"].alias("m"))
    keys = F.transform(F.coalesce("m", F.array().cast(_DESCRIPTORS["metricDescriptors"].dataType)),
                       lambda x: F.coalesce(x["key"], F.lit("?")))
    return d.select("athlete_id", "entity_key", F.array_sort(keys).alias("channels")) \
        .withColumn("channel_count", F.size("channels").cast("int"))


def data_freshness(activities: DataFrame, athletes: DataFrame, runs: DataFrame, wellness: DataFrame, now) -> DataFrame:
    """Per athlete: activity count, newest activity and wellness day, last run, staleness."""
    ids = athletes.select("athlete_id").unionByName(activities.select("athlete_id")) \
        .unionByName(runs.select("athlete_id")).distinct()
    act = activities.groupBy("athlete_id").agg(F.count("*").alias("activity_count"),
                                                F.max("start_time_local").alias("newest_activity_at"))
    wl = wellness.groupBy("athlete_id").agg(F.max("date").alias("newest_wellness_date"))
    last = F.struct("started_at", "run_id")
    rn = runs.groupBy("athlete_id").agg(
        F.max_by("status", last).alias("last_run_status"),
        F.max_by("started_at", last).alias("last_run_started_at"),
        F.max(F.when(F.col("status") == "ok", F.col("finished_at"))).alias("last_success_at"),
    )
    j = ids.join(act, "athlete_id", "left").join(wl, "athlete_id", "left").join(rn, "athlete_id", "left")
    cutoff = F.lit(now).cast("timestamp_ntz") - F.expr(f"INTERVAL {STALE_AFTER_HOURS} HOURS")
    stale = F.col("last_success_at").isNull() | (F.col("last_success_at") < cutoff)
    return j.select(
        "athlete_id", F.coalesce("activity_count", F.lit(0)).cast("long").alias("activity_count"),
        "newest_activity_at", "newest_wellness_date", "last_run_status", "last_run_started_at",
        "last_success_at", stale.alias("stale"),
    )
