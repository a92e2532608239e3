"""Activity summaries: payload -> ``activities`` rows, sport families, upserts.

A refreshed summary supplies every payload-derived column, NULLs included,
while the columns the detail ingest owns (``aerobic_decoupling_pct``,
``details_synced``, ``detail_error``) and ``ingested_at`` keep their stored
values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacework.functions.sports import sport_of
from pacework.functions.timeparse import parse_local_ts
from pacework.sources.envelope import latest_per_key, usable_fetches

D = T.DoubleType()
S = T.StringType()

_DOUBLE_FIELDS = [
    "duration", "movingDuration", "elapsedDuration", "distance", "averageSpeed", "maxSpeed",
    "avgGradeAdjustedSpeed", "averageHR", "maxHR", "calories", "activityTrainingLoad",
    "aerobicTrainingEffect", "anaerobicTrainingEffect", "vO2MaxValue", "steps",
    "hrTimeInZone_1", "hrTimeInZone_2", "hrTimeInZone_3", "hrTimeInZone_4", "hrTimeInZone_5",
    "powerTimeInZone_1", "powerTimeInZone_2", "powerTimeInZone_3", "powerTimeInZone_4",
    "powerTimeInZone_5", "avgPower", "maxPower", "normPower",
    "averageRunningCadenceInStepsPerMinute", "averageBikingCadenceInRevPerMinute",
    "maxRunningCadenceInStepsPerMinute", "maxBikingCadenceInRevPerMinute",
    "avgVerticalOscillation", "avgGroundContactTime", "avgVerticalRatio", "avgStrideLength",
    "avgGroundContactBalance", "elevationGain", "elevationLoss", "startLatitude",
    "startLongitude", "poolLength", "activeLengths", "averageSwolf", "avgStrokes",
    "averageSwimCadenceInStrokesPerMinute", "strokes", "fastestSplit_100", "fastestSplit_1000",
    "moderateIntensityMinutes", "vigorousIntensityMinutes", "waterEstimated",
    "differenceBodyBattery",
]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("activityId", T.LongType()),
        T.StructField("activityName", S),
        T.StructField("startTimeGMT", S),
        T.StructField("startTimeLocal", S),
        T.StructField("deviceId", T.LongType()),
        T.StructField("ownerFullName", S),
        T.StructField("pr", T.BooleanType()),
        T.StructField("activityType", T.StructType([T.StructField("typeKey", S)])),
        T.StructField("trainingEffectLabel", S),
        T.StructField("locationName", S),
        T.StructField("unitOfPoolLength", T.StructType([T.StructField("factor", D)])),
    ]
    + [T.StructField(f, D) for f in _DOUBLE_FIELDS]
)

# Stored column order of the activities table.
ACTIVITY_COLUMNS = [
    "activity_id", "athlete_id", "name", "type_key", "start_time_utc", "start_time_local",
    "duration_s", "moving_duration_s", "elapsed_duration_s", "distance_m", "avg_speed_ms",
    "max_speed_ms", "avg_gas_ms", "avg_hr", "max_hr", "calories", "training_load", "aerobic_te",
    "anaerobic_te", "te_label", "vo2max", "steps", "hr_z1_s", "hr_z2_s", "hr_z3_s", "hr_z4_s",
    "hr_z5_s", "power_z1_s", "power_z2_s", "power_z3_s", "power_z4_s", "power_z5_s",
    "avg_power_w", "max_power_w", "norm_power_w", "avg_cadence_spm", "max_cadence_spm",
    "avg_vertical_osc_cm", "avg_gct_ms", "avg_vertical_ratio_pct", "avg_stride_len_cm",
    "avg_gct_balance_pct", "elevation_gain_m", "elevation_loss_m", "start_lat", "start_lon",
    "location_name", "pool_length_m", "active_lengths", "avg_swolf", "avg_strokes_per_length",
    "avg_swim_cadence", "total_strokes", "fastest_100m_s", "fastest_1000m_s", "moderate_im",
    "vigorous_im", "water_estimated_ml", "bb_diff", "device_id", "pr", "details_synced",
    "detail_error", "raw", "ingested_at",
]
# Columns the summary never supplies; an upsert keeps their stored values.
INGEST_OWNED = ["aerobic_decoupling_pct", "details_synced", "detail_error", "ingested_at"]


def _count(c: Column) -> Column:
    return F.round(c, 0).cast("long")


def _or(a: Column, b: Column) -> Column:
    """``a`` unless it is NULL or zero, else ``b`` (zero means not recorded)."""
    return F.coalesce(F.when(a != 0, a), b)


def summary_columns(j: str = "j") -> list[Column]:
    """Typed activity columns from a parsed summary struct column ``j``."""
    def g(f):
        return F.col(f"{j}.{f}")

    factor = F.coalesce(F.when(g("unitOfPoolLength.factor") != 0, g("unitOfPoolLength.factor")), F.lit(100.0))
    pool = F.when(g("poolLength") != 0, g("poolLength")) / factor
    return [
        g("activityId").alias("activity_id"),
        g("activityName").alias("name"),
        g("activityType.typeKey").alias("type_key"),
        parse_local_ts(g("startTimeGMT")).alias("start_time_utc"),
        parse_local_ts(g("startTimeLocal")).alias("start_time_local"),
        g("duration").alias("duration_s"),
        g("movingDuration").alias("moving_duration_s"),
        g("elapsedDuration").alias("elapsed_duration_s"),
        g("distance").alias("distance_m"),
        g("averageSpeed").alias("avg_speed_ms"),
        g("maxSpeed").alias("max_speed_ms"),
        g("avgGradeAdjustedSpeed").alias("avg_gas_ms"),
        g("averageHR").alias("avg_hr"),
        g("maxHR").alias("max_hr"),
        g("calories").alias("calories"),
        g("activityTrainingLoad").alias("training_load"),
        g("aerobicTrainingEffect").alias("aerobic_te"),
        g("anaerobicTrainingEffect").alias("anaerobic_te"),
        g("trainingEffectLabel").alias("te_label"),
        g("vO2MaxValue").alias("vo2max"),
        _count(g("steps")).alias("steps"),
        *[g(f"hrTimeInZone_{i}").alias(f"hr_z{i}_s") for i in range(1, 6)],
        *[g(f"powerTimeInZone_{i}").alias(f"power_z{i}_s") for i in range(1, 6)],
        g("avgPower").alias("avg_power_w"),
        g("maxPower").alias("max_power_w"),
        g("normPower").alias("norm_power_w"),
        _or(g("averageRunningCadenceInStepsPerMinute"), g("averageBikingCadenceInRevPerMinute")).alias("avg_cadence_spm"),
        _or(g("maxRunningCadenceInStepsPerMinute"), g("maxBikingCadenceInRevPerMinute")).alias("max_cadence_spm"),
        g("avgVerticalOscillation").alias("avg_vertical_osc_cm"),
        g("avgGroundContactTime").alias("avg_gct_ms"),
        g("avgVerticalRatio").alias("avg_vertical_ratio_pct"),
        g("avgStrideLength").alias("avg_stride_len_cm"),
        g("avgGroundContactBalance").alias("avg_gct_balance_pct"),
        g("elevationGain").alias("elevation_gain_m"),
        g("elevationLoss").alias("elevation_loss_m"),
        g("startLatitude").alias("start_lat"),
        g("startLongitude").alias("start_lon"),
        g("locationName").alias("location_name"),
        pool.alias("pool_length_m"),
        _count(g("activeLengths")).alias("active_lengths"),
        g("averageSwolf").alias("avg_swolf"),
        g("avgStrokes").alias("avg_strokes_per_length"),
        g("averageSwimCadenceInStrokesPerMinute").alias("avg_swim_cadence"),
        g("strokes").alias("total_strokes"),
        g("fastestSplit_100").alias("fastest_100m_s"),
        g("fastestSplit_1000").alias("fastest_1000m_s"),
        _count(g("moderateIntensityMinutes")).alias("moderate_im"),
        _count(g("vigorousIntensityMinutes")).alias("vigorous_im"),
        g("waterEstimated").alias("water_estimated_ml"),
        _count(g("differenceBodyBattery")).alias("bb_diff"),
        g("deviceId").alias("device_id"),
        g("pr").alias("pr"),
    ]


SUPPLIED_COLUMNS = [c for c in ACTIVITY_COLUMNS if c not in INGEST_OWNED + ["raw", "athlete_id"]] + ["raw"]


def parse_summaries(payloads: DataFrame, every: bool = False) -> DataFrame:
    """Newest ok summary per activity, or every one, parsed; bad rows flagged in ``reject_reason``.

    A summary without ``activityId`` or with an unparseable local start
    cannot be stored: it is kept with a reason so the caller can quarantine it
    instead of failing the whole run.
    """
    ok = usable_fetches(payloads, ("activity_summary",))
    latest = ok.select("athlete_id", "entity_key", "ref_date", "fetched_at", "seq", "payload")
    if not every:
        latest = latest_per_key(latest, ["athlete_id", "entity_key"])
    parsed = latest.withColumn("j", F.from_json("payload", SUMMARY_SCHEMA))
    rows = parsed.select(
        "athlete_id", "entity_key", "fetched_at", "seq",
        *summary_columns("j"),
        F.col("payload").alias("raw"),
    )
    reason = (
        F.when(F.col("activity_id").isNull(), F.lit("missing_activity_id"))
        .when(F.col("start_time_local").isNull(), F.lit("bad_start_time_local"))
    )
    return rows.withColumn("reject_reason", reason)


def usable_summaries(payloads: DataFrame, keys: tuple[str, ...] = ("athlete_id", "activity_id")) -> DataFrame:
    """Newest summary per activity among those that can be stored; a bad one never hides an older good one."""
    good = parse_summaries(payloads, every=True).filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return latest_per_key(good, list(keys))


def upsert_activities(stored: DataFrame | None, summaries: DataFrame, ingested_at, per_athlete: bool = False) -> DataFrame:
    """Apply parsed summaries to the stored table, keyed by ``activity_id``, or by athlete and activity.

    Supplied columns overwrite (NULL included); ingest-owned columns keep
    stored values, and new activities start undetailed.
    """
    new = summaries.select("athlete_id", *SUPPLIED_COLUMNS).withColumn("_new", F.lit(True))
    if stored is None:
        joined = new.select(
            *[F.col(c) for c in ["athlete_id"] + SUPPLIED_COLUMNS],
            F.lit(None).cast("double").alias("aerobic_decoupling_pct"),
            F.lit(False).alias("details_synced"),
            F.lit(None).cast("string").alias("detail_error"),
            F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"),
        )
        return joined.select(*ACTIVITY_COLUMNS, "aerobic_decoupling_pct")
    if "aerobic_decoupling_pct" not in stored.columns:
        stored = stored.withColumn("aerobic_decoupling_pct", F.lit(None).cast("double"))
    old = stored.alias("o")
    n = new.alias("n")
    same = F.col("o.activity_id") == F.col("n.activity_id")
    if per_athlete:
        same = same & (F.col("o.athlete_id") == F.col("n.athlete_id"))
    j = old.join(n, same, "full")
    has_new = F.col("n._new").isNotNull()
    cols = []
    for c in ["athlete_id"] + SUPPLIED_COLUMNS:
        cols.append(F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    cols += [
        F.col("o.aerobic_decoupling_pct").alias("aerobic_decoupling_pct"),
        F.coalesce(F.col("o.details_synced"), F.lit(False)).alias("details_synced"),
        F.col("o.detail_error").alias("detail_error"),
        F.coalesce(F.col("o.ingested_at"), F.lit(ingested_at).cast("timestamp_ntz")).alias("ingested_at"),
    ]
    return j.select(*cols).select(*ACTIVITY_COLUMNS, "aerobic_decoupling_pct")


def activity_window(stored: DataFrame | None, athletes: DataFrame, as_of, backfill_days: int = 1825) -> DataFrame:
    """Per athlete, the first local date an incremental summary ingest covers.

    Newest stored local start minus three days (re-reads recent edits), or
    ``as_of - backfill_days`` for an athlete with nothing stored yet.
    """
    asof = F.lit(as_of).cast("date")
    if stored is None:
        base = athletes.select("athlete_id").distinct().withColumn("newest", F.lit(None).cast("timestamp_ntz"))
    else:
        newest = stored.groupBy("athlete_id").agg(F.max("start_time_local").alias("newest"))
        base = athletes.select("athlete_id").distinct().join(newest, "athlete_id", "full")
    return base.select(
        "athlete_id",
        F.coalesce(F.date_sub(F.to_date("newest"), 3), F.date_sub(asof, backfill_days)).alias("window_start"),
    )


def with_sport(df: DataFrame) -> DataFrame:
    return df.withColumn("sport", sport_of("type_key"))


def classify_sport(activities: DataFrame) -> DataFrame:
    """Sport family of every stored activity."""
    return activities.select("activity_id", "athlete_id", "type_key", sport_of("type_key").alias("sport"))
