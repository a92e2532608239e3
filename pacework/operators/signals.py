"""Per-activity metrics over samples: aerobic decoupling, power curve, thinning.

All three partition the samples by activity; an activity is a bounded unit
(hours of 1-3 s samples), so no task ever holds more than one long workout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacework.functions.rounding import round_half_even
from pacework.functions.sports import sport_of

# Durations (seconds) of the best-mean-power curve.
CURVE_DURATIONS: tuple[int, ...] = (5, 15, 30, 60, 120, 300, 600, 1200, 1800, 3600)

# Decoupling thresholds: a sample counts when HR > 90 and speed > 0.5 m/s.
DECOUPLING_MIN_HR = 90
DECOUPLING_MIN_SPEED = 0.5
DECOUPLING_MIN_SAMPLES = 60
DECOUPLING_MIN_SPAN_S = 1200
DECOUPLING_MIN_HALF = 30

# Power samples an activity needs before a curve is computed.
CURVE_MIN_SAMPLES = 30


def aerobic_decoupling(samples: DataFrame) -> DataFrame:
    """Percent drop in speed per heartbeat from the first to the second half.

    Speed is grade-adjusted speed unless NULL or 0, else plain speed.  The
    halves split at the time midpoint of the kept samples (the midpoint is in
    the first half); each half's efficiency is mean speed / mean HR.  Every
    activity with samples gets a row, NULL when a requirement fails.
    """
    speed = F.coalesce(F.when(F.col("gas_ms") != 0, F.col("gas_ms")), F.col("speed_ms"))
    s = samples.select(
        "activity_id", "athlete_id", "elapsed_s", "hr", speed.alias("speed"),
    ).withColumn(
        "keep",
        F.coalesce((F.col("hr") > DECOUPLING_MIN_HR) & (F.col("speed") > DECOUPLING_MIN_SPEED), F.lit(False)),
    )
    w = Window.partitionBy("activity_id")
    ke = F.when(F.col("keep"), F.col("elapsed_s"))
    s = s.withColumn("lo", F.min(ke).over(w)).withColumn("hi", F.max(ke).over(w))
    first = F.col("keep") & (F.col("elapsed_s") <= F.col("lo") + (F.col("hi") - F.col("lo")) / 2)
    second = F.col("keep") & ~(F.col("elapsed_s") <= F.col("lo") + (F.col("hi") - F.col("lo")) / 2)
    agg = s.groupBy("activity_id", "athlete_id").agg(
        F.count_if("keep").alias("n"),
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        F.count_if(first).alias("n1"),
        F.count_if(second).alias("n2"),
        F.avg(F.when(first, F.col("speed"))).alias("s1"),
        F.avg(F.when(first, F.col("hr"))).alias("h1"),
        F.avg(F.when(second, F.col("speed"))).alias("s2"),
        F.avg(F.when(second, F.col("hr"))).alias("h2"),
    )
    ef1 = F.try_divide(F.col("s1"), F.col("h1"))
    ef2 = F.try_divide(F.col("s2"), F.col("h2"))
    ok = (
        (F.col("n") >= DECOUPLING_MIN_SAMPLES)
        & (F.col("hi") - F.col("lo") >= DECOUPLING_MIN_SPAN_S)
        & (F.col("n1") >= DECOUPLING_MIN_HALF)
        & (F.col("n2") >= DECOUPLING_MIN_HALF)
        & (ef1 != 0)
    )
    pct = F.when(ok, round_half_even(F.try_divide(ef1 - ef2, ef1) * 100, 2))
    return agg.select("activity_id", "athlete_id", pct.alias("aerobic_decoupling_pct"))


def power_curve(samples: DataFrame, durations: tuple[int, ...] = CURVE_DURATIONS) -> DataFrame:
    """Best mean power over fixed durations on a 1 s grid, per activity.

    Needs ``CURVE_MIN_SAMPLES`` non-NULL power samples (counted before seconds
    merge).  Seconds are ``floor(elapsed_s)``; the highest watts in a second
    wins; gaps hold the last value; seconds before the first sample take the
    first second's lowest value.  Only full windows count and durations
    longer than the grid (0 .. last second) give no row.

    The grid is never spelled out.  Power is constant from one sampled second
    to the next, so some best window starts or ends at a sampled second or at
    an end of the grid.  Only those windows are measured, from running sums
    at the samples.  Memory follows the samples, which are sorted once,
    however long the gaps between them are.
    """
    cap = max(durations)
    key = ["activity_id", "athlete_id"]
    # By both columns: otherwise samples decoded from payloads that lie by activity would stay in parts of the payloads' size.
    p = samples.filter(F.col("power_w").isNotNull()).select(
        *key, F.floor("elapsed_s").cast("long").alias("sec"), F.col("power_w").cast("double").alias("v"),
    ).repartition(*key)
    # The windows by second need a prefix of this order, so the rows are not sorted again.
    by_sec = Window.partitionBy(*key).orderBy("sec")
    by_sec_and_power = Window.partitionBy(*key).orderBy("sec", F.col("v").desc())
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    whole = by_sec_and_power.rowsBetween(*everything)
    merged = p.select(
        "*", F.lag("sec").over(by_sec_and_power).alias("before"), F.count("*").over(whole).alias("n"),
        F.min(F.struct("sec", "v")).over(whole).alias("first"), (F.max("sec").over(whole) + 1).alias("end"),
    ).filter((F.col("n") >= CURVE_MIN_SAMPLES) & (F.col("before").isNull() | (F.col("before") < F.col("sec"))))

    # Each row is now a stretch of constant power ``v`` from ``sec`` to before ``until``; ``sum_sec`` and ``sum_until`` are
    # the running sums there.  No window sees more than ``cap`` seconds of a stretch, so longer ones add no more to the sums.
    sec, until, v, end = F.col("sec"), F.col("until"), F.col("v"), F.col("end")
    first, first_v, sum_first = F.col("first.sec"), F.col("first.v"), F.col("sum_first")
    added = v * F.least(until - sec, F.lit(cap))
    stretches = (
        merged.withColumn("until", F.coalesce(F.lead("sec").over(by_sec), end))
        .withColumn("sum_first", first_v * F.least(F.greatest(first, F.lit(0)), F.lit(cap)))
        .withColumn("sum_until", sum_first + F.sum(added).over(by_sec.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("sum_sec", F.col("sum_until") - added)
    )
    lead_in = F.struct(first.alias("until"), first_v.alias("v"), sum_first.alias("sum_until"))

    def stretch_at(seconds: int, *columns: str):
        """The stretch that holds the second this far from ``sec``."""
        return F.last(F.struct(*columns)).over(by_sec.rangeBetween(Window.unboundedPreceding, seconds))

    looked_up = stretches.select(
        "*", F.last("sum_until").over(by_sec.rowsBetween(*everything)).alias("sum_end"),
        *[stretch_at(d, "sec", "v", "sum_sec").alias(f"ahead{d}") for d in durations],
        *[F.coalesce(stretch_at(-d, "until", "v", "sum_until"), F.when(sec >= d, lead_in)).alias(f"back{d}") for d in durations],
    )

    def most(d: int):
        """Largest sum of the windows of ``d`` seconds that start or end at ``sec``, or that touch an end of the grid and this stretch."""
        ahead, back = F.col(f"ahead{d}"), F.col(f"back{d}")
        last_start, sum_end = end - d, F.col("sum_end")
        return F.greatest(
            F.when(sec <= last_start, ahead["sum_sec"] + ahead["v"] * (sec + d - ahead["sec"]) - F.col("sum_sec")),
            F.col("sum_sec") - back["sum_until"] + back["v"] * (back["until"] - (sec - d)),
            F.when((first > 0) & (sec <= d) & (until >= d), F.col("sum_sec") + v * (d - sec)),
            F.when((sec <= last_start) & (until > last_start), sum_end - F.col("sum_until") + v * (until - last_start)),
            F.when((sec == first) & (last_start >= 0) & (last_start < first), sum_end - sum_first + first_v * (first - last_start)),
        )

    best = looked_up.groupBy(*key).agg(
        F.first("end").alias("grid_len"), *[(F.max(most(d)) / d).alias(f"m{d}") for d in durations])
    stacked = best.select(
        "activity_id", "athlete_id", "grid_len",
        F.inline(F.array(*[
            F.struct(F.lit(d).alias("duration_s"), F.col(f"m{d}").alias("m")) for d in durations
        ])),
    )
    return stacked.filter((F.col("duration_s") <= F.col("grid_len")) & F.col("m").isNotNull()).select(
        "activity_id", "athlete_id", F.col("duration_s").cast("int"),
        round_half_even("m", 1).alias("max_avg_power_w"),
    )


VIEW_COLUMNS = [
    "activity_id", "athlete_id", "elapsed_s", "distance_m", "hr", "speed_ms", "gas_ms", "power_w",
    "cadence_spm", "vertical_osc_cm", "gct_ms", "vertical_ratio", "stride_len_cm", "elevation_m",
]


def thin_samples(samples: DataFrame, every: int = 1) -> DataFrame:
    """Chart view: every n-th sample per activity in elapsed order, from the first.

    ``every`` below 1 means 1, which keeps all rows without ranking them.
    """
    every = max(int(every), 1)
    s = samples.select(*VIEW_COLUMNS)
    if every == 1:
        return s
    w = Window.partitionBy("activity_id").orderBy("elapsed_s")
    return s.withColumn("_rn", F.row_number().over(w)).filter((F.col("_rn") - 1) % every == 0).drop("_rn")


def with_corrupt_clock(samples: DataFrame, longest_pause_s: float) -> DataFrame:
    """Add ``corrupt``: the elapsed time is missing, negative or not finite, or follows a pause that is too long."""
    at = F.col("elapsed_s")
    sound = F.coalesce((at >= 0) & (at < float("inf")), F.lit(False))
    activity = Window.partitionBy("activity_id")
    before = F.coalesce(F.lag("_at").over(activity.orderBy(F.col("_at").asc_nulls_last())), F.lit(0.0))
    jump = F.when(F.col("_at") - before > longest_pause_s, F.col("_at"))
    return (samples.withColumn("_at", F.when(sound, at)).withColumn("_jump", jump).withColumn("_cut", F.min("_jump").over(activity))
            .withColumn("corrupt", F.col("_at").isNull() | F.coalesce(F.col("_at") >= F.col("_cut"), F.lit(False))).drop("_at", "_jump", "_cut"))


def hr_zone_times(samples: DataFrame, activities: DataFrame, zones: DataFrame, preferred: DataFrame,
                  longest_gap_s: int = 60) -> DataFrame:
    """Seconds in each heart-rate zone per activity with heart rates.

    A sample lasts until the next one; gaps above ``longest_gap_s`` (pauses,
    corrupt clocks) count nothing.  Runs and rides use the athlete's zones of
    that sport, where set, and everything else the ``preferred`` ones.
    """
    floors = [f"z{i}_floor" for i in range(1, 6)]
    own = zones.select("athlete_id", F.col("sport").alias("zone_sport"), F.struct(*floors).alias("own"))
    other = preferred.select("athlete_id", F.struct(*floors).alias("other"))
    sport = sport_of("type_key")
    missing = F.coalesce(*[F.col(f"hr_z{i}_s") for i in range(1, 6)]).isNull()
    a = activities.select(
        "activity_id", "athlete_id", missing.alias("missing"),
        F.when(sport == "run", "RUNNING").when(sport == "ride", "CYCLING").alias("zone_sport"))
    a = a.join(own, ["athlete_id", "zone_sport"], "left").join(other, "athlete_id").select(
        "activity_id", "athlete_id", "missing", F.coalesce("own", "other").alias("z"))
    # Times are whole milliseconds, so sums are exact.
    at = F.round(F.col("elapsed_s") * 1000).cast("long")
    timed = samples.select("activity_id", "hr", at.alias("at"))
    lasts = F.lead("at").over(Window.partitionBy("activity_id").orderBy("at")) - F.col("at")
    timed = timed.withColumn("lasts", F.when(lasts <= longest_gap_s * 1000, lasts).otherwise(0)).filter("hr IS NOT NULL")
    per_rate = timed.groupBy("activity_id", "hr").agg(F.sum("lasts").alias("lasts"))
    zone = F.coalesce(*[F.when(F.col("hr") >= F.col(f"z.z{i}_floor"), i) for i in range(5, 0, -1)])
    return per_rate.join(a, "activity_id").withColumn("zone", zone).groupBy("activity_id", "athlete_id", "missing").agg(
        *[(F.sum(F.when(F.col("zone") == i, F.col("lasts")).otherwise(0)) / 1000).alias(f"z{i}_s") for i in range(1, 6)]
    ).select("activity_id", "athlete_id", *[f"z{i}_s" for i in range(1, 6)], "missing")
