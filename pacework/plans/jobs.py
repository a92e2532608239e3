"""One runnable job per report or ingest step.

Every job takes ``(spark, tables_dir, **parameters)``: it reads the stored
tables of ``tables_dir`` (``payloads``, ``activities``, ``activity_samples``,
``athletes``, ``target_settings``, ``target_edits``, ``sync_runs``), applies
operators, writes the tables an ingest step owns to the warehouse below
``spark.checkpoint.dir`` and returns its result as a DataFrame.  Reports
derive everything from the stored tables and write nothing; exports write one
working copy of the archive, as they read it several times.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacework.functions.sports import sport_of
from pacework.operators import activities as act
from pacework.operators import current_state, daily, exports, load, profiling, races, recordings, reports, signals, targets, trends
from pacework.operators.details import DETAIL_SOURCES, DetailBatch, apply_outcomes, detail_batch, newest_detail_fetch
from pacework.operators.imputation import training_load_imputation as _impute
from pacework.operators.samples import SAMPLE_COLUMNS, replace_children
from pacework.plans.context import DEFAULT_AS_OF, JobContext
from pacework.sources.archive import ARCHIVE_KEY
from pacework.sources.archive import payload_versions as _payload_versions
from pacework.sources.archive import raw_archive as _raw_archive
from pacework.sources.envelope import classify_fetches

EXPORT_START = date(2000, 1, 1)


def _ctx(spark, tables_dir, as_of=None, now=None) -> JobContext:
    return JobContext(spark, tables_dir, as_of or DEFAULT_AS_OF, now)


# ---------------------------------------------------------------- landing --

def land_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every fetch, quarantine rejects with a reason, route ok rows by source."""
    c = _ctx(spark, tables_dir)
    fetches = classify_fetches(c.table("payloads").dropDuplicates())
    # One write: usable fetches below ``route=<source>``, all others below their status, so rejects lie in a folder of their own.
    route = F.when(F.col("status") == "ok", F.col("source")).otherwise(F.concat(F.lit("_"), "status"))
    landed = c.store.write("landed", fetches.withColumn("route", route), partition_by=["route"])
    return landed.select("athlete_id", "source", "entity_key", "ref_date", "fetched_at", "seq", "status", "json_kind").distinct()


def _archive(c: JobContext) -> DataFrame:
    if "archive" not in c._cache:
        c._cache["archive"] = _raw_archive(c.table("payloads"))
    return c._cache["archive"]


def _written_archive(c: JobContext) -> DataFrame:
    """The archive of the landed payloads, written once for jobs that read it several times.

    So is the list of refetched entities, whose size then tells Spark whether payloads can stay where they are.
    """
    if "written archive" not in c._cache:
        archive = _raw_archive(c.table("payloads"), lambda repeated: c.store.write("refetched_entities", repeated))
        c._cache["written archive"] = c.store.write("landed_archive", archive, partition_by=["source"])
    return c._cache["written archive"]


def _merged_archive(c: JobContext) -> DataFrame:
    """The landed archive, and the saved entries that no landed payload has."""
    archive, saved = _written_archive(c), c.store.read("raw_archive")
    if saved is None:
        return archive
    return archive.unionByName(saved.select(*archive.columns).join(archive.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_anti"))


def _save_archive(c: JobContext) -> DataFrame:
    """Merge the landed archive into the saved one; return the landed entries."""
    c.store.write("raw_archive", _merged_archive(c), partition_by=["source"], sort_within=["athlete_id", "entity_key"])
    return _written_archive(c)


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest non-empty payload per athlete, source and entity; archive written.

    Entries of the saved archive that no landed payload has, such as those of
    a backfill, stay in it but are not returned.
    """
    return _save_archive(_ctx(spark, tables_dir))


def payload_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct version of every landed entity with the time it was valid; history written."""
    c = _ctx(spark, tables_dir)
    return c.store.write("payload_versions", _payload_versions(c.table("payloads")))


def _save_activities(c: JobContext, touched: DataFrame, change) -> DataFrame:
    """Apply a change to those parts of the saved activities, at first the stored ones, that hold ``touched`` ids."""
    touched = c.store.write("touched_activities", touched.select("activity_id").distinct())
    c.store.change("activities", "activity_id", touched, change, first=c.table("activities"))
    return c.store.read("activities")


# ------------------------------------------------------------- activities --

def classify_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.classify_sport(_ctx(spark, tables_dir).table("activities"))


def _ingested_activities(c: JobContext, windowed: bool = True) -> tuple[DataFrame, DataFrame]:
    """(activities after applying summaries, the applied summaries)."""
    key = ("ingested", windowed)
    if key not in c._cache:
        stored = c.table("activities")
        good = act.usable_summaries(c.table("payloads"))
        if windowed:
            win = act.activity_window(stored, c.table("athletes"), c.as_of)
            d = F.to_date("start_time_local")
            good = good.join(win, "athlete_id", "left").filter(
                (d >= F.coalesce("window_start", F.date_sub(F.lit(c.as_of), 1825))) & (d <= F.lit(c.as_of))
            ).drop("window_start")
        c._cache[key] = (act.upsert_activities(stored, good, c.now), good)
    return c._cache[key]


def activity_ingest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Upsert summaries dated from the athlete's newest stored start minus 3 days."""
    c = _ctx(spark, tables_dir, as_of)
    rejects = act.parse_summaries(c.table("payloads"), every=True).filter(F.col("reject_reason").isNotNull())
    c.store.write("activity_rejects", rejects.select("athlete_id", "entity_key", "fetched_at", "seq", "raw",
                                                     "reject_reason"))
    _, summaries = _ingested_activities(c)
    return _save_activities(c, summaries, lambda saved: act.upsert_activities(saved, summaries, c.now))


# ----------------------------------------------------------------- details --

def _details(c: JobContext) -> DetailBatch:
    """What the landed details hold; decoded samples are not kept, so read them once."""
    if "details" not in c._cache:
        acts, _ = _ingested_activities(c)
        c._cache["details"] = detail_batch(c.table("payloads"), acts, c.table("activity_samples"))
    return c._cache["details"]


def _replaced(c: JobContext, name: str, fresh: DataFrame, activities: DataFrame) -> DataFrame:
    """Save the child rows of re-ingested activities beside those of all others; return the former."""
    activities = c.store.write("touched_activities", activities.select("activity_id").distinct())
    c.store.replace(name, "activity_id", fresh, activities)
    return c.store.read(name).join(activities, "activity_id", "left_semi").select(*fresh.columns)


def sample_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode newest detail payloads; replace the samples of re-ingested activities."""
    c = _ctx(spark, tables_dir)
    return c.store.write("activity_samples", _details(c).samples.select(*SAMPLE_COLUMNS),
                         sort_within=["activity_id", "elapsed_s"])


def lap_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    b = _details(c)
    return _replaced(c, "activity_laps", b.laps, b.split)


def swim_interval_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    b = _details(c)
    return _replaced(c, "swim_intervals", b.intervals, b.swum)


def swim_length_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    b = _details(c)
    return _replaced(c, "swim_lengths", b.lengths, b.swum)


def power_curve_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    b = _details(c)
    return _replaced(c, "power_curve", b.curves, b.detailed)


def _open_payloads(c: JobContext, saved: DataFrame, activities: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(payloads of details not settled yet, saved outcomes of settled ones).

    An activity is settled when its saved outcome is final, nothing newer has
    landed since and it is still marked as done.
    """
    newest = newest_detail_fetch(c.table("payloads"))
    settled = saved.filter("outcome <> 'pending'").join(newest, ["activity_id", "fetch"], "left_semi")
    if activities is not None:
        settled = settled.join(activities.filter("NOT details_synced").select("activity_id"), "activity_id", "left_anti")
    ids = settled.select(F.col("activity_id").alias("_settled"))
    detail = F.col("source").isin(*DETAIL_SOURCES)
    payloads = c.table("payloads").filter(detail).join(
        ids, F.col("entity_key").try_cast("long") == F.col("_settled"), "left_anti")
    return payloads, settled


def detail_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every detail ingest; activities' flags, errors and decoupling updated.

    Only activities without a final outcome, or with a newer fetch than it
    saw, are decoded; the others keep the saved outcome.
    """
    c = _ctx(spark, tables_dir)
    acts, summaries = _ingested_activities(c)
    payloads, saved, settled = c.table("payloads"), c.store.read("detail_outcomes"), None
    if saved is not None:
        payloads, settled = _open_payloads(c, saved, c.store.read("activities"))
    b = detail_batch(payloads, acts, None, materialize=lambda df: c.store.write("decoded_samples", df))
    fresh = b.outcome.join(newest_detail_fetch(payloads), "activity_id")
    out = c.store.write("detail_outcomes", fresh if settled is None else settled.select(*fresh.columns).unionByName(fresh))
    touched = summaries.select("activity_id").unionByName(out.select("activity_id"))
    _save_activities(c, touched, lambda saved: apply_outcomes(act.upsert_activities(saved, summaries, c.now), out))
    return out.drop("fetch")


def pending_detail_ingest(spark: SparkSession, tables_dir: str, resume: bool = False) -> DataFrame:
    """Ingest the landed details of runs, rides and swims that still lack them.

    An activity's samples, laps, swim rows and power curve are replaced all
    together or, unless the outcome is 'ok', not at all.  Final outcomes are
    saved on the activity, so a later run with ``resume``, which goes by the
    saved activities instead of those of ``tables_dir``, leaves it alone.
    """
    c = _ctx(spark, tables_dir)
    stored = c.store.read("activities") if resume else None
    stored = c.table("activities") if stored is None else stored
    new = act.usable_summaries(c.table("payloads"), ("activity_id",)).join(stored.select("activity_id"), "activity_id", "left_anti")
    lacking = c.store.write("pending_activities", act.upsert_activities(stored, new, c.now).filter(
        ~F.col("details_synced") & sport_of("type_key").isin("run", "ride", "swim")))
    ids = lacking.select(F.col("activity_id").alias("_lacking"))
    payloads = c.store.write("pending_payloads", c.table("payloads").filter(F.col("source").isin(*DETAIL_SOURCES)).join(
        ids, F.col("entity_key").try_cast("long") == F.col("_lacking"), "left_semi"))
    b = detail_batch(payloads, lacking, None, materialize=lambda df: c.store.write("decoded_samples", df))
    outcome = c.store.write("pending_outcomes", b.outcome)
    ok = outcome.filter("outcome = 'ok'").select("activity_id")

    samples = c.store.read("activity_samples")
    samples = c.table("activity_samples") if samples is None else samples
    children = {  # name of the count: table, fresh rows, activities whose rows they replace
        "samples": ("activity_samples", samples, b.fresh_samples.select(*SAMPLE_COLUMNS), b.detailed.join(ok, "activity_id", "left_semi")),
        "laps": ("activity_laps", c.store.read("activity_laps"), b.laps, ok),
        "intervals": ("swim_intervals", c.store.read("swim_intervals"), b.intervals, ok),
        "lengths": ("swim_lengths", c.store.read("swim_lengths"), b.lengths, ok),
        "curve_points": ("power_curve", c.store.read("power_curve"), b.curves, ok),
    }
    result = outcome.select("activity_id", "outcome").join(lacking.select("activity_id", "athlete_id"), "activity_id")
    for count, (name, saved, fresh, replaced) in children.items():
        table = c.store.write(name, replace_children(saved, fresh.join(ok, "activity_id", "left_semi"), replaced))
        rows = table.join(ok, "activity_id", "left_semi").groupBy("activity_id").agg(F.count("*").alias(count))
        result = result.join(rows, "activity_id", "left")
    touched = new.select("activity_id").unionByName(outcome.select("activity_id"))
    _save_activities(c, touched, lambda saved: apply_outcomes(act.upsert_activities(saved, new, c.now), outcome))
    return result.select("activity_id", "athlete_id", "outcome", *[
        F.when(F.col("outcome") == "ok", F.coalesce(count, F.lit(0))).cast("long").alias(count) for count in children])


def channel_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.channel_catalog(_ctx(spark, tables_dir).table("payloads"))


# ------------------------------------------------------------------- daily --

def _wellness(c: JobContext) -> DataFrame:
    if "wellness" not in c._cache:
        c._cache["wellness"] = daily.wellness_rows(c.table("payloads"))
    return c._cache["wellness"]


def _status(c: JobContext) -> DataFrame:
    if "status" not in c._cache:
        c._cache["status"] = daily.training_status_rows(c.table("payloads"))
    return c._cache["status"]


def _readiness(c: JobContext) -> DataFrame:
    if "readiness" not in c._cache:
        c._cache["readiness"] = daily.readiness_rows(c.table("payloads"))
    return c._cache["readiness"]


def wellness_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wellness row per athlete and fetched day; wellness table upserted."""
    c = _ctx(spark, tables_dir)
    _upserted(c, "daily_wellness", _wellness(c), ["athlete_id", "date"])
    return c.store.read("daily_wellness")


def training_status_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device load and VO2max per day; upserted column group by column group."""
    return _save_status(_ctx(spark, tables_dir))


def _save_status(c: JobContext) -> DataFrame:
    fresh = c.store.write("fresh_status", _status(c))
    groups = {"load": daily.LOAD_GROUP, "vo2": daily.VO2_GROUP}
    c.store.change("training_status", "athlete_id", fresh.select("athlete_id"), lambda saved: daily.upsert_by_group(
        saved, fresh, ["athlete_id", "date"], groups, daily.STATUS_COLUMNS))
    return c.store.read("training_status")


def _upserted(c: JobContext, name: str, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Save fresh rows in place of saved ones with the same keys; return the fresh ones."""
    fresh = c.store.write(f"fresh_{name}", fresh)
    key = f"concat_ws('/', {', '.join(keys)})"
    c.store.replace(name, key, fresh, fresh.select(F.expr(key)))
    return fresh


def readiness_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readiness snapshot per athlete and day; readiness table upserted."""
    c = _ctx(spark, tables_dir)
    return _upserted(c, "training_readiness", _readiness(c), ["athlete_id", "date"])


def _biometrics(c: JobContext) -> DataFrame:
    if "bio" not in c._cache:
        c._cache["bio"] = current_state.biometric_rows(c.table("payloads"))
    return c._cache["bio"]


def biometrics_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated biometric values; biometrics table upserted."""
    c = _ctx(spark, tables_dir)
    return _upserted(c, "biometrics", _biometrics(c), ["athlete_id", "metric", "calendar_date"])


def _save_hr_zones(c: JobContext) -> DataFrame:
    _upserted(c, "hr_zone_config", current_state.hr_zone_rows(c.table("payloads"), c.now), ["athlete_id"])
    return c.store.read("hr_zone_config")


def hr_zone_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone settings per athlete and sport; each athlete's zone set replaced whole."""
    return _save_hr_zones(_ctx(spark, tables_dir))


def _preferred_zones(zones: DataFrame) -> DataFrame:
    """Each athlete's running zones, else default ones, else any."""
    prio = F.when(F.col("sport") == "RUNNING", 0).when(F.col("sport") == "DEFAULT", 1).otherwise(2)
    w = Window.partitionBy("athlete_id").orderBy(prio, "sport")
    return zones.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def preferred_hr_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    top = _preferred_zones(current_state.hr_zone_rows(c.table("payloads"), c.now))
    return top.select("athlete_id", "sport", "z1_floor", "z2_floor", "z3_floor", "z4_floor", "z5_floor",
                      (F.col("z3_floor") - 1).alias("z2_ceiling"), "max_hr")


def hr_zone_time_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone seconds from stored samples, saved on activities that recorded none."""
    c = _ctx(spark, tables_dir)
    zones = current_state.hr_zone_rows(c.table("payloads"), c.now)
    times = c.store.write("hr_zone_times", signals.hr_zone_times(
        c.table("activity_samples"), c.table("activities"), zones, _preferred_zones(zones)))
    names = [f"z{i}_s" for i in range(1, 6)]
    found = times.select("activity_id", *names)

    def update(saved: DataFrame) -> DataFrame:
        lacks = F.coalesce(*[F.col(f"hr_{n}") for n in names]).isNull()
        return saved.join(found, "activity_id", "left").withColumns(
            {f"hr_{n}": F.when(lacks, F.col(n)).otherwise(F.col(f"hr_{n}")) for n in names}).select(*saved.columns)

    _save_activities(c, times, update)
    return times


# ------------------------------------------------------------------ reports --

def _reported(c: JobContext, name: str, build) -> DataFrame:
    """The saved daily or state table for reports on saved tables, else its rows built from the payloads."""
    saved = c.saved(name)
    return build(c) if saved is None else saved


def _targets(c: JobContext) -> DataFrame:
    if "targets" not in c._cache:
        c._cache["targets"] = targets.effective_targets(c.table("athletes"), c.table("target_settings"))
    return c._cache["targets"]


def effective_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _targets(_ctx(spark, tables_dir))


def _rolling(c: JobContext, days: int) -> DataFrame:
    return load.rolling_load(c.table("activities"), c.table("athletes"), c.as_of, days)


def rolling_load(spark: SparkSession, tables_dir: str, as_of=None, days: int = 120) -> DataFrame:
    return _rolling(_ctx(spark, tables_dir, as_of), days)


def _load_daily(c: JobContext, days: int) -> DataFrame:
    return load.load_daily(
        _rolling(c, days), _reported(c, "training_status", _status), _reported(c, "training_readiness", _readiness))


def load_daily(spark: SparkSession, tables_dir: str, as_of=None, days: int = 120) -> DataFrame:
    return _load_daily(_ctx(spark, tables_dir, as_of), days)


def load_status_report(spark: SparkSession, tables_dir: str, as_of=None, days: int = 120) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    return reports.load_status(_load_daily(c, days), _targets(c))


def weekly_summary(spark: SparkSession, tables_dir: str, as_of=None, weeks: int = 16) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    return load.weekly_summary(c.table("activities"), c.as_of, weeks)


def cohort_standing(spark: SparkSession, tables_dir: str, as_of=None, weeks: int = 16) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    return load.cohort_standing(c.table("activities"), c.as_of, weeks)


def weekly_intensity(spark: SparkSession, tables_dir: str, as_of=None, weeks: int = 16) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    return load.weekly_intensity(c.table("activities"), _targets(c), c.as_of, weeks)


def weekly_sport_pivot(spark: SparkSession, tables_dir: str, as_of=None, weeks: int = 16) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    return load.weekly_sport_pivot(load.weekly_summary(c.table("activities"), c.as_of, weeks))


def weekly_training_digest(spark: SparkSession, tables_dir: str, as_of=None, weeks: int = 16) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    a = c.table("activities")
    return load.weekly_training_digest(load.weekly_summary(a, c.as_of, weeks),
                                       load.weekly_intensity(a, _targets(c), c.as_of, weeks), _targets(c))


def running_weekly(spark: SparkSession, tables_dir: str, as_of=None, weeks: int = 16) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    return load.running_weekly(c.table("activities"), c.as_of, weeks)


def _wellness_daily(c: JobContext, days: int) -> DataFrame:
    return reports.wellness_daily(
        _reported(c, "daily_wellness", _wellness), _reported(c, "training_readiness", _readiness),
        _reported(c, "training_status", _status), c.as_of, days)


def wellness_daily(spark: SparkSession, tables_dir: str, as_of=None, days: int = 90) -> DataFrame:
    return _wellness_daily(_ctx(spark, tables_dir, as_of), days)


def wellness_status_report(spark: SparkSession, tables_dir: str, as_of=None, days: int = 90) -> DataFrame:
    return reports.wellness_status(_wellness_daily(_ctx(spark, tables_dir, as_of), days))


def recovery_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How heart-rate variability, resting heart rate and sleep follow the training load of the days before."""
    c = _ctx(spark, tables_dir)
    return reports.recovery_response(c.table("activities"), _reported(c, "daily_wellness", _wellness))


def _decoupling(c: JobContext, samples: DataFrame | None = None) -> DataFrame:
    samples = c.table("activity_samples") if samples is None else samples
    runs = c.table("activities").filter(sport_of("type_key") == "run").select("activity_id")
    return signals.aerobic_decoupling(samples.join(runs, "activity_id", "left_semi"))


def decoupling_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoupling of every stored run with samples, written back to activities."""
    c = _ctx(spark, tables_dir)
    d = c.store.write("decoupling", _decoupling(c))
    _save_decoupling(c, d)
    return d


def _save_decoupling(c: JobContext, d: DataFrame) -> None:
    value = d.select("activity_id", F.col("aerobic_decoupling_pct").alias("_value"), F.lit(True).alias("_found"))

    def update(saved: DataFrame) -> DataFrame:
        old = F.col("aerobic_decoupling_pct") if "aerobic_decoupling_pct" in saved.columns else F.lit(None).cast("double")
        return saved.join(value, "activity_id", "left").withColumn(
            "aerobic_decoupling_pct", F.when(F.col("_found"), F.col("_value")).otherwise(old)).drop("_value", "_found")

    _save_activities(c, d, update)


def power_curve_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power curves of all activities with stored samples; saved curves of other activities stay."""
    c = _ctx(spark, tables_dir)
    return _replaced(c, "power_curve", signals.power_curve(c.table("activity_samples")), c.table("activity_samples"))


def recent_activities(spark: SparkSession, tables_dir: str, limit: int = 100, sport: str | None = None) -> DataFrame:
    return trends.recent_activities(_ctx(spark, tables_dir).table("activities"), limit, sport)


def _running_trends(c: JobContext, limit: int, decoupled: bool = True) -> DataFrame:
    a = c.table("activities")
    if not decoupled:
        return trends.running_trends(a, None, limit)
    runs = trends.newest_of_sport(a, "run", limit).select("activity_id")
    dec = signals.aerobic_decoupling(c.table("activity_samples").join(runs, "activity_id", "left_semi"))
    return trends.running_trends(a, dec, limit)


def running_trends(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    return _running_trends(_ctx(spark, tables_dir), limit)


def running_status_report(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return reports.running_status(_running_trends(c, limit), _targets(c))


def report_labels(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    return reports.report_labels(_running_trends(_ctx(spark, tables_dir), limit, decoupled=False))


def cycling_trends(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    return trends.cycling_trends(_ctx(spark, tables_dir).table("activities"), limit)


def swimming_trends(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    return trends.swimming_trends(_ctx(spark, tables_dir).table("activities"), limit)


def best_power_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time best mean powers.  On saved tables they come from the curves that ingests keep current, without any samples."""
    c = _ctx(spark, tables_dir)
    a, curves = c.table("activities"), c.saved("power_curve")
    if curves is None:
        rides = a.filter(sport_of("type_key") == "ride").select("activity_id")
        curves = signals.power_curve(c.table("activity_samples").join(rides, "activity_id", "left_semi"))
    return trends.best_power_curve(curves, a)


def cycling_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return trends.cycling_fitness(_reported(c, "biometrics", _biometrics), c.table("activities"), c.table("athletes"), _targets(c))


def biometric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.biometric_history(_reported(_ctx(spark, tables_dir), "biometrics", _biometrics))


def swim_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    b = _details(c)
    acts, _ = _ingested_activities(c)
    return trends.swim_session(b.intervals, b.lengths, acts)


def activity_sample_view(spark: SparkSession, tables_dir: str, every: int = 1) -> DataFrame:
    return signals.thin_samples(_ctx(spark, tables_dir).table("activity_samples"), every)


def metric_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return trends.metric_availability(_running_trends(c, 200), trends.cycling_trends(c.table("activities"), 200))


def latest_by_discipline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.latest_by_discipline(_ctx(spark, tables_dir).table("activities"))


def detail_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.detail_backlog(_ctx(spark, tables_dir).table("activities"))


def activity_census(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    return profiling.activity_census(c.table("activities"), c.as_of)


def activity_census_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.activity_census_global(_ctx(spark, tables_dir).table("activities"))


def data_freshness(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    c = _ctx(spark, tables_dir, now=now)
    return profiling.data_freshness(c.table("activities"), c.table("athletes"), c.table("sync_runs"),
                                    _reported(c, "daily_wellness", _wellness), c.now)


def latest_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    a = c.table("activities")
    ids = c.table("athletes").select("athlete_id").unionByName(a.select("athlete_id")).distinct()
    return reports.latest_snapshot(
        ids, _load_daily(c, 120), load.weekly_summary(a, c.as_of, 16), _running_trends(c, 200, decoupled=False),
        trends.cycling_trends(a, 200), trends.swimming_trends(a, 200), _wellness_daily(c, 90))


def double_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workouts recorded more than once, and the recording that load reports should count."""
    c = _ctx(spark, tables_dir)
    return recordings.double_recordings(c.table("activities"), lambda df: c.store.write("recording_groups", df))


def race_prediction_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest recorded race distances beside the device's latest predictions."""
    c = _ctx(spark, tables_dir)
    return races.race_prediction_check(c.table("activities"), c.table("activity_samples"), _biometrics(c))


def training_load_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _impute(_ctx(spark, tables_dir).table("activities"))


# ---------------------------------------------------------------- targets --

def validate_target_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return targets.validate_target_edits(c.table("target_edits"), c.table("target_settings"))


def target_edit_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply edits in order; the final settings of each athlete are saved."""
    c = _ctx(spark, tables_dir)
    final = targets.replay_target_edits(c.table("target_edits"), c.table("target_settings"))
    out = c.store.write("target_state", final)
    saved = out.groupBy("athlete_id").agg(F.to_json(F.map_from_entries(
        F.collect_list(F.struct("key", "value")))).alias("settings")).withColumn(
        "saved_at", F.lit(c.now).cast("timestamp_ntz"))
    c.store.write("target_settings", saved)
    return out


# ---------------------------------------------------------------- archive --

def archive_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return exports.archive_coverage(_archive(c), c.table("athletes"))


def archive_coverage_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return exports.archive_coverage_scalable(_archive(c), c.table("athletes"))


def export_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_config(_archive(_ctx(spark, tables_dir)))


def export_activities(spark: SparkSession, tables_dir: str, start=EXPORT_START, end=None,
                      include_details: bool = False) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return exports.export_activities(_written_archive(c), start, end or c.as_of, include_details)


def export_daily(spark: SparkSession, tables_dir: str, start=EXPORT_START, end=None) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return exports.export_daily(_archive(c), start, end or c.as_of)


def _stamp() -> str:
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None).isoformat() + "Z"


def raw_export(spark: SparkSession, tables_dir: str, start=EXPORT_START, end=None,
               include_details: bool = False) -> DataFrame:
    """One JSON bundle per athlete, written as JSON lines to an export folder."""
    c = _ctx(spark, tables_dir)
    b = exports.export_bundles(_written_archive(c), c.table("athletes"), start, end or c.as_of, include_details, _stamp())
    out = c.store.write("raw_export_bundles", b)
    out.select("bundle").write.mode("errorifexists").text(f"{c.store.root}/exports/raw-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}")
    return out.select("athlete_id", "bundle")


def export_stats(spark: SparkSession, tables_dir: str, start=EXPORT_START, end=None,
                 include_details: bool = False) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return exports.export_stats(_written_archive(c), c.table("athletes"), start, end or c.as_of, include_details, _stamp())


def export_bundle_shape(spark: SparkSession, tables_dir: str, start=EXPORT_START, end=None,
                        include_details: bool = True) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return exports.export_bundle_shape(_written_archive(c), start, end or c.as_of, include_details)


def archive_backfill(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Seed the archive from stored summaries, then mark details and wellness for re-ingest.

    Entries that an earlier backfill saved keep their time.
    """
    c = _ctx(spark, tables_dir, as_of)
    seeded = c.store.write("raw_archive", exports.archive_backfill(_merged_archive(c), c.table("activities"), c.now),
                           partition_by=["source"])
    saved = c.store.read("activities")
    c.store.write("activities", (c.table("activities") if saved is None else saved).withColumn("details_synced", F.lit(False)))
    ids = c.table("athletes").select("athlete_id").unionByName(c.table("payloads").select("athlete_id")).distinct()
    c.store.write("wellness_cursor", ids.select("athlete_id", F.lit(None).cast("date").alias("cursor")))
    return seeded


def source_presence(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    c = _ctx(spark, tables_dir, as_of)
    return exports.source_presence(c.table("payloads"), c.table("athletes"), c.as_of)


def athlete_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return exports.athlete_names(c.table("athletes"), _archive(c))
