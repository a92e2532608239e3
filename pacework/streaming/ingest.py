"""Continuous ingest: payload files land, micro-batches keep the tables current.

Each stream reads landed envelope files with the declared schema and hands
every micro-batch to ``foreachBatch``.  A fetch is about one entity: an
activity, a day of an athlete or an athlete's current state, and no row of a
typed table depends on the fetches of two.  A batch therefore appends its
fetches to a log, takes the whole history of the entities it touches from there,
rebuilds their rows with the operators of the batch jobs and replaces them.
Log and tables are split into the same parts by entity, so a batch reads and
writes only the parts that it touches.

Arrival order never matters, as rows are built from all fetches of an entity.
Progress lives in a checkpoint in shared storage, so a stopped stream resumes
where it left off, and versions are named by batch: one replayed after a failure
starts from the same predecessor, so nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacework.operators import current_state, daily
from pacework.operators.activities import upsert_activities, usable_summaries
from pacework.operators.details import DETAIL_SOURCES, apply_outcomes, detail_batch
from pacework.operators.samples import SAMPLE_COLUMNS
from pacework.plans.context import JobContext
from pacework.sources.archive import ARCHIVE_COLUMNS, raw_archive
from pacework.sources.envelope import ACTIVITY_SOURCES, ENVELOPE

WELLNESS_SOURCES = ("user_summary", "hrv", "sleep")
FETCH = list(ENVELOPE.fieldNames())
#: Version that holds the stored tables a stream starts from; it sorts before those of batches.
SEED = "a"

# The entity of a row, as SQL over the columns of a fetch or a typed table.
FETCHED = (f"coalesce('activity/' || if(source IN {ACTIVITY_SOURCES}, try_cast(entity_key AS bigint), NULL), "
           "athlete_id || '/' || entity_key)")
ACTIVITY = "'activity/' || activity_id"
DAY = "athlete_id || '/' || date"
STATE = "athlete_id || '/latest'"

#: Every typed table with its entity and the name its row count is reported under.
TABLES = {
    "raw_archive": (FETCHED, "raw_archive"),
    "activities": (ACTIVITY, "activities"),
    "activity_samples": (ACTIVITY, "sample_ingest"),
    "activity_laps": (ACTIVITY, "lap_ingest"),
    "swim_intervals": (ACTIVITY, "swim_interval_ingest"),
    "swim_lengths": (ACTIVITY, "swim_length_ingest"),
    "power_curve": (ACTIVITY, "power_curve_ingest"),
    "detail_outcome": (ACTIVITY, "detail_outcome"),
    "daily_wellness": (DAY, "wellness_ingest"),
    "training_status": (DAY, "training_status_ingest"),
    "training_readiness": (DAY, "readiness_ingest"),
    "biometrics": (STATE, "biometrics_ingest"),
    "hr_zone_config": (STATE, "hr_zone_ingest"),
}


def _version(batch_id: int) -> str:
    return f"b{batch_id:020d}"


def landed_stream(spark: SparkSession, landing_dir: str, glob: str = "payloads*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream of envelope rows from Parquet files landing in ``landing_dir``."""
    r = spark.readStream.schema(ENVELOPE).option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing_dir)


@dataclass
class Touched:
    """What a batch rebuilds: all fetches of the entities it touches, and their rows in the stored tables."""

    fetches: DataFrame
    stored: dict[str, DataFrame]
    materialize: Callable[[DataFrame], DataFrame]


class StreamJob:
    """One stream: its log, its tables, the stored tables it starts from and its checkpoint.

    ``parts`` is fixed by the first batch; a part should hold no more than a few GB.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, landing_dir: str | None, files_per_batch: int | None,
                 parts: int, starts_from: tuple[str, ...] = (), sources: tuple[str, ...] | None = None):
        self.c = JobContext(spark, tables_dir)
        self.name, self.parts, self.starts_from, self.sources = name, parts, starts_from, sources
        self.landing, self.files_per_batch = landing_dir or tables_dir, files_per_batch

    def table(self, t: str) -> str:
        return f"streams/{self.name}/{t}"

    def read(self, t: str) -> DataFrame | None:
        return self.c.store.read(self.table(t))

    def run(self, build: Callable[[Touched], dict[str, DataFrame]]) -> None:
        """Take in everything that has landed; ``build`` makes the rows of each table anew."""
        store = self.c.store
        for t in self.starts_from:
            if not store.versions(self.table(t)):
                stored = self.c.table(t)
                store.change(self.table(t), TABLES[t][0], stored.limit(0).select("activity_id"), lambda _, rows=stored: rows, version=SEED, parts=self.parts)

        def handle(batch: DataFrame, batch_id: int) -> None:
            v = _version(batch_id)
            fetches = batch.select(*FETCH).withColumn("entity", F.expr(FETCHED))
            if self.sources:
                fetches = fetches.filter(F.col("source").isin(*self.sources))
            parts = store.append(self.table("fetch_log"), "entity", fetches.dropDuplicates(), v, self.parts)
            if not parts:
                return
            new = store.appended(self.table("fetch_log"), parts, SEED, v)
            entities = store.write(self.table("touched"), new.select("entity").distinct(), version=v)
            history = store.appended(self.table("fetch_log"), parts, v, v).join(entities, "entity", "left_semi")
            history = store.write(self.table("history"), history.select(*FETCH).dropDuplicates(), ["source"], version=v)
            stored = {t: store.read(self.table(t), _version(0), parts).withColumn("entity", F.expr(TABLES[t][0])).join(
                entities, "entity", "left_semi").drop("entity") for t in self.starts_from}
            rebuilt = build(Touched(history, stored, lambda df: store.write(self.table("decoded"), df, version=v)))
            for t, rows in rebuilt.items():
                store.replace(self.table(t), TABLES[t][0], rows, entities, version=v, parts=self.parts)
            run = self.c.spark.createDataFrame([(batch_id, "stream", "ok", f"entities={entities.count()},parts={len(parts)}")],
                                               "run_id long, trigger string, status string, stats string")
            store.append(self.table("runs"), "run_id", run.withColumn("started_at", F.lit(self.c.now).cast("timestamp_ntz")), v, 1)

        stream = landed_stream(self.c.spark, self.landing, files_per_batch=self.files_per_batch)
        stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{store.root}/streams/{self.name}/checkpoint").trigger(
            availableNow=True).start().awaitTermination()


def streaming_raw_archive(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                          files_per_batch: int | None = None, parts: int = 8) -> DataFrame:
    """Raw archive kept current from the landed stream."""
    j = StreamJob(spark, tables_dir, "raw_archive", landing_dir, files_per_batch, parts)
    j.run(lambda touched: {"raw_archive": raw_archive(touched.fetches)})
    out = j.read("raw_archive")
    return (raw_archive(spark.createDataFrame([], ENVELOPE)) if out is None else out).select(*ARCHIVE_COLUMNS)


def streaming_wellness_upsert(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                              files_per_batch: int | None = None, parts: int = 8) -> DataFrame:
    """Daily wellness kept current; each source's newest successful fetch wins."""
    j = StreamJob(spark, tables_dir, "wellness", landing_dir, files_per_batch, parts, sources=WELLNESS_SOURCES)
    j.run(lambda touched: {"daily_wellness": daily.wellness_rows(touched.fetches)})
    out = j.read("daily_wellness")
    return daily.wellness_rows(spark.createDataFrame([], ENVELOPE)) if out is None else out


def streaming_detail_ingest(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                            files_per_batch: int | None = None, parts: int = 8) -> DataFrame:
    """Stored samples replaced, activity by activity, as detail payloads land."""
    j = StreamJob(spark, tables_dir, "details", landing_dir, files_per_batch, parts, ("activities", "activity_samples"), DETAIL_SOURCES)

    def build(touched: Touched) -> dict[str, DataFrame]:
        b = detail_batch(touched.fetches, touched.stored["activities"], touched.stored["activity_samples"])
        return {"activity_samples": b.samples.select(*SAMPLE_COLUMNS)}

    j.run(build)
    return j.read("activity_samples").select(*SAMPLE_COLUMNS)


def typed_tables(touched: Touched, now) -> dict[str, DataFrame]:
    """Rows of all typed tables, from the fetches of some entities and their stored activities and samples."""
    fetches = touched.fetches
    activities = upsert_activities(touched.stored["activities"], usable_summaries(fetches), now)
    b = detail_batch(fetches, activities, touched.stored["activity_samples"], materialize=touched.materialize)
    return {
        "raw_archive": raw_archive(fetches),
        "activities": apply_outcomes(activities, b.outcome),
        "activity_samples": b.samples.select(*SAMPLE_COLUMNS),
        "activity_laps": b.laps,
        "swim_intervals": b.intervals,
        "swim_lengths": b.lengths,
        "power_curve": b.curves,
        "detail_outcome": b.outcome,
        "daily_wellness": daily.wellness_rows(fetches),
        "training_status": daily.training_status_rows(fetches).select(*daily.STATUS_COLUMNS),
        "training_readiness": daily.readiness_rows(fetches),
        "biometrics": current_state.biometric_rows(fetches),
        "hr_zone_config": current_state.hr_zone_rows(fetches, now),
    }


def streaming_ingest(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                     files_per_batch: int | None = None, parts: int = 8) -> DataFrame:
    """Every typed table kept current from the landed stream; one run record per batch.

    The tables always equal the one-shot result over everything landed so far.
    Returns each table with its row count.
    """
    j = StreamJob(spark, tables_dir, "ingest", landing_dir, files_per_batch, parts, ("activities", "activity_samples"))
    j.run(lambda touched: typed_tables(touched, j.c.now))
    tables = {name: j.read(t) for t, (_, name) in TABLES.items()}
    return spark.createDataFrame([(name, 0 if df is None else df.count()) for name, df in tables.items()], "table_name string, rows long")
