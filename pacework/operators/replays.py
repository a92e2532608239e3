"""Replay cursors over past runs.

Runs and fetches of an athlete form one stream, sorted by time, and a fold
passes over it batch by batch.  No run is paired with the fetches before it, and
what the fold remembers is limited by the calendar: a cursor never goes back, so
days before it are forgotten.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_EVENT = ["athlete_id", "at", "run_id", "day", "start"]


def _event(df: DataFrame, at: str | None = None, run_id: str | None = None, day: str | None = None, start: str | None = None) -> DataFrame:
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp")) if c else F.lit(None)
    return df.select("athlete_id", micros(at).cast("long").alias("at"), (F.col(run_id) if run_id else F.lit(None)).cast("long").alias("run_id"),
                     (F.unix_date(day) if day else F.lit(None)).cast("long").alias("day"), micros(start).cast("long").alias("start"))


def _folded(events: DataFrame, new_fold: Callable[[], Callable], names: list[str]) -> DataFrame:
    """Pass each athlete's events in order of time to a fold of its own; a run comes before what landed at the same moment."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        athlete, step = None, None
        for batch in batches:
            rows = []
            for own, _, run, day, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if step is None or own != athlete:
                    athlete, step = own, new_fold()
                found = step(run, day, start)
                if run is not None:
                    rows.append((own, run, *found))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["athlete_id", "run_id", *names])

    ordered = events.select(*_EVENT).repartition("athlete_id").sortWithinPartitions(
        "athlete_id", F.col("at").asc_nulls_first(), F.col("run_id").asc_nulls_last())
    return ordered.mapInArrow(fold, ", ".join(f"{n} long" for n in ["athlete_id", "run_id", *names]))


def _date(name: str) -> Column:
    return F.date_from_unix_date(F.col(name).cast("int")).alias(name)


def wellness_replay(runs: DataFrame, failures: DataFrame, lookback: int) -> DataFrame:
    """Day range and new cursor of each run (``run_id, started_at, run_day``), given failed fetches (``day, fetched_at``).

    A run starts at the cursor the last one left, else ``lookback`` days back,
    and stops before the first failed day that it can see.
    """
    def new_fold():
        cursor, failed = None, []

        def step(run, day, _):
            nonlocal cursor
            if run is None:
                if day not in failed[bisect_left(failed, day) :][:1]:
                    insort(failed, day)
                return None
            start = day - lookback if cursor is None else cursor
            del failed[: bisect_left(failed, start)]
            first = failed[0] if failed and failed[0] <= day else None
            cursor = max(start, (day if first is None else first) - 1)
            return day, start, first, cursor
        return step

    events = _event(runs, "started_at", "run_id", "run_day").unionByName(_event(failures, "fetched_at", day="day"))
    names = ["run_day", "start_date", "first_failed", "new_cursor"]
    return _folded(events, new_fold, names).select("athlete_id", "run_id", *map(_date, names))


def activity_replay(runs: DataFrame, summaries: DataFrame, stored: DataFrame, backfill_days: int) -> DataFrame:
    """Window of each run and how many landed summaries (``fetched_at, start_time_local``) it applies.

    A window opens three days before the newest start stored or applied so far,
    else ``backfill_days`` back, and ends on the day of the run.
    """
    def new_fold():
        newest, seen = None, {}  # per local day: summaries landed, latest start

        def step(run, day, start):
            nonlocal newest
            if run is None and day is None:  # what was stored before the first run
                newest = start
            elif run is None:
                n, latest = seen.get(day, (0, start))
                seen[day] = n + 1, max(latest, start)
            else:
                since = day - backfill_days if newest is None else newest // _DAY_US - 3
                for old in [d for d in seen if d < since - 3]:  # the first start found may open the window three days earlier
                    del seen[old]
                inside = [x for d, x in seen.items() if since <= d <= day]
                newest = max([latest for _, latest in inside] + ([] if newest is None else [newest]), default=None)
                return since, day, sum(n for n, _ in inside)
        return step

    landed = summaries.withColumn("day", F.to_date("start_time_local"))
    events = _event(runs, "started_at", "run_id", "run_day").unionByName(
        _event(landed, "fetched_at", day="day", start="start_time_local")).unionByName(_event(stored, start="newest"))
    return _folded(events, new_fold, ["window_start", "window_end", "applied"]).select(
        "athlete_id", "run_id", _date("window_start"), _date("window_end"), F.col("applied").cast("int").alias("applied"))
