"""Double recordings, race times, pending details and resumed ingest; all rows are made up for the tests."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from pacework.operators.races import race_prediction_check, shortest_time
from pacework.operators.recordings import double_recordings
from pacework.plans import jobs
from pacework.plans.context import JobContext
from pacework.sources.store import TableStore

SPANS = "activity_id long, athlete_id long, start_time_utc timestamp_ntz, elapsed_duration_s double, duration_s double, training_load double"
DAY = dt.datetime(2024, 5, 1)


@pytest.fixture()
def own_folder(data_root, tmp_path):
    """A view of the small tables under a path of its own, so it gets its own saved tables."""
    for name in ("payloads", "activities", "activity_samples", "athletes", "sync_runs"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_root}/sf0.001/{name}.parquet")
    return str(tmp_path)


def _recordings(spark, tmp_path, rows):
    store = TableStore(spark, str(tmp_path))
    return {r.activity_id: (r.group_id, r.keep, r.excess_load)
            for r in double_recordings(spark.createDataFrame(rows, SPANS), lambda df: store.write("groups", df)).collect()}


def test_double_recordings(spark, tmp_path):
    at = lambda minute: DAY + dt.timedelta(minutes=minute)
    rows = [(1, 7, at(0), 3600.0, 5.0, 10.0), (2, 7, at(20), None, 3600.0, None), (3, 7, at(70), 1800.0, None, 30.0),
            (4, 8, at(0), 3600.0, None, 40.0), (5, 7, None, 3600.0, None, 50.0), (6, 7, at(0), float("nan"), None, 1.0),
            (7, 7, at(0), float("inf"), None, 1.0), (8, 7, at(0), 0.0, 60.0, 1.0),
            (9, 9, at(0), 60.0, None, 1.0), (10, 9, at(0), 60.0, None, 2.0), (11, 9, at(-9e5), 1e12, None, 3.0)]
    assert _recordings(spark, tmp_path, rows) == {1: (1, True, 0.0), 2: (1, False, 0.0), 9: (9, False, 1.0), 10: (9, False, 2.0), 11: (9, True, 0.0)}
    assert _recordings(spark, tmp_path, rows[2:4]) == {}


def test_double_recordings_against_all_pairs(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), DAY + dt.timedelta(seconds=rng.randrange(20_000)), float(rng.choice([1, 30, 400, 5000]) + rng.randrange(9)), None, 1.0)
            for i in range(150)]
    group = {r[0]: r[0] for r in rows}
    for a, b in itertools.combinations(rows, 2):
        (s, x), (t, y) = (((r[2] - DAY).total_seconds(), r[3]) for r in (a, b))
        if a[1] == b[1] and 2 * (min(s + x, t + y) - max(s, t)) >= min(x, y):
            old, new = sorted((group[a[0]], group[b[0]]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    size = {g: sum(v == g for v in group.values()) for g in group.values()}
    assert {i: g for i, (g, _, _) in _recordings(spark, tmp_path, rows).items()} == {i: g for i, g in group.items() if size[g] > 1}


def test_shortest_time_against_all_pairs():
    rng = np.random.default_rng(3)
    for case in range(200):
        ms, cm = np.cumsum(rng.integers(1, 5, 30)), rng.integers(-2 if case % 2 else 0, 6, 30).cumsum()
        pairs = [int(ms[j] - ms[i]) for i, j in itertools.combinations(range(30), 2) if cm[j] - cm[i] >= 20]
        assert shortest_time(ms, cm, 20) == min(pairs, default=None)


def test_race_times_beside_predictions(spark):
    acts = spark.createDataFrame([(1, 7, "running"), (2, 7, "running"), (3, 7, "cycling")], "activity_id long, athlete_id long, type_key string")
    rows = [(a, t, d) for a in (2, 1, 3) for t, d in ((0.0, 0.0), (10.0, 30.0), (700.0, None), (800.0, float("nan")), (1500.0, 5020.0 + (a == 3) * 9e4))]
    samples = spark.createDataFrame(rows, "activity_id long, elapsed_s double, distance_m double")
    bio = spark.createDataFrame([(7, "race_5k_s", dt.date(2024, 1, d), v) for d, v in ((1, 9.0), (2, 1200.0))] + [(8, "race_10k_s", dt.date(2024, 1, 1), 0.0)],
                                "athlete_id long, metric string, calendar_date date, value double")
    got = {tuple(r) for r in race_prediction_check(acts, samples, bio).collect()}
    assert got == {(7, "race_5k_s", 1500.0, 1, 1200.0, 25.0), (8, "race_10k_s", None, None, 0.0, None)}


def test_pending_details_are_ingested_once(spark, own_folder):
    before = {r.activity_id: r.details_synced for r in JobContext(spark, own_folder).table("activities").collect()}
    first = jobs.pending_detail_ingest(spark, own_folder).collect()
    assert first and not any(before.get(r.activity_id) for r in first)
    assert all((r.samples is None) == (r.outcome != "ok") for r in first)
    samples = JobContext(spark, own_folder).store.read("activity_samples").groupBy("activity_id").count().collect()
    held = {r.activity_id: r["count"] for r in samples}
    assert all(held.get(r.activity_id, 0) == r.samples for r in first if r.outcome == "ok")
    again = jobs.pending_detail_ingest(spark, own_folder, resume=True).collect()
    assert {r.activity_id for r in again} == {r.activity_id for r in first if r.outcome == "pending"}
