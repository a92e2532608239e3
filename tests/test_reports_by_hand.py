"""Rows of ingest steps and reports against values worked out by hand; all input is made up for the tests."""

import datetime as dt
import json

import pytest

from pacework.functions.rounding import round_half_even
from pacework.operators import  profiling, replays, signals
from pacework.operators.activities import parse_summaries, usable_summaries
from pacework.sources.archive import raw_archive
from pacework.sources.envelope import ENVELOPE

DAY, AT = dt.date, dt.datetime


def _payloads(spark, *rows):
    """Fetches given as (athlete, source, key, day fetched, payload, error)."""
    text = lambda p: p if p is None or isinstance(p, str) else json.dumps(p)
    return spark.createDataFrame([(a, s, k, None if k == "latest" else DAY(2024, 1, 2), AT(2024, 1, d), i, text(p), e)
                                  for i, (a, s, k, d, p, e) in enumerate(rows)], ENVELOPE)


def _table(spark, columns, *rows):
    """Rows of a table that has ``columns`` (as in a schema) and fills the rest of each row with NULL."""
    n = len(columns.split(","))
    return spark.createDataFrame([(*r, *[None] * (n - len(r))) for r in rows], columns)


def _activities(spark, *rows, extra=""):
    """Activities given as (id, athlete, type, start, then any of the further columns)."""
    names = ("duration_s distance_m avg_speed_ms max_speed_ms avg_power_w norm_power_w avg_hr max_hr training_load vo2max moving_duration_s avg_cadence_spm "
             "max_cadence_spm avg_vertical_osc_cm avg_gct_ms avg_vertical_ratio_pct avg_stride_len_cm avg_gct_balance_pct avg_gas_ms elevation_gain_m "
             "pool_length_m hr_z1_s hr_z2_s hr_z3_s hr_z4_s hr_z5_s").split()
    columns = "activity_id long, athlete_id long, type_key string, start_time_local timestamp_ntz, " + ", ".join(f"{n} double" for n in names)
    return _table(spark, f"{columns}, name string, details_synced boolean, detail_error string", *rows)


def test_an_unusable_summary_hides_no_older_one(spark):
    good = {"activityId": 5, "startTimeLocal": "2024-01-02 07:30:00", "activityName": "Run", "activityType": {"typeKey": "running"}, "steps": 99.6, "poolLength": 2500,
            "unitOfPoolLength": {"factor": 0}, "averageRunningCadenceInStepsPerMinute": 0, "averageBikingCadenceInRevPerMinute": 85, "pr": True, "differenceBodyBattery": -7}
    p = _payloads(spark, (1, "activity_summary", "5", 2, good, None), (1, "activity_summary", "5", 3, {**good, "startTimeLocal": "soon"}, None),
                  (1, "activity_summary", "6", 3, {"startTimeLocal": "2024-01-02 07:30:00"}, None))
    [r] = usable_summaries(p).collect()
    assert (r.activity_id, r.name, r.type_key, r.start_time_local, r.steps, r.pool_length_m, r.avg_cadence_spm, r.pr, r.bb_diff, r.duration_s) == (
        5, "Run", "running", AT(2024, 1, 2, 7, 30), 100, 25.0, 85.0, True, -7, None)
    assert {(r.entity_key, r.reject_reason) for r in parse_summaries(p, every=True).filter("reject_reason IS NOT NULL").collect()} == {
        ("5", "bad_start_time_local"), ("6", "missing_activity_id")}


def test_thinning_and_freshness(spark):
    samples = _table(spark, "activity_id long, athlete_id long, elapsed_s double, " + ", ".join(f"{c} double" for c in signals.VIEW_COLUMNS[3:]), *[(a, 1, float(t)) for a in (1, 2) for t in range(7)])
    assert sorted((r.activity_id, r.elapsed_s) for r in signals.thin_samples(samples, 3).collect()) == [(a, t) for a in (1, 2) for t in (0.0, 3.0, 6.0)]
    runs = spark.createDataFrame([(1, 1, AT(2024, 1, 1, 5), AT(2024, 1, 1, 6), "ok"), (2, 1, AT(2024, 1, 1, 9), None, "running")],
                                 "run_id long, athlete_id long, started_at timestamp_ntz, finished_at timestamp_ntz, status string")
    athletes, acts = spark.createDataFrame([(2,)], "athlete_id long"), _activities(spark, (1, 1, "running", AT(2024, 1, 1)))
    wellness = spark.createDataFrame([(1, DAY(2024, 1, 1))], "athlete_id long, date date")
    fresh = lambda now: {r.athlete_id: (r.activity_count, r.last_run_status, r.stale) for r in profiling.data_freshness(acts, athletes, runs, wellness, now).collect()}
    assert fresh(AT(2024, 1, 1, 12)) == {1: (1, "running", False), 2: (0, None, True)}
    assert fresh(AT(2024, 1, 1, 12, 1))[1] == (1, "running", True)


def test_channels_of_any_json_object(spark):
    p = _payloads(spark, (1, "activity_details", "1", 2, '\n{"metricDescriptors": [{"key": "b"}, {"key": "a"}, {}]}', None), (1, "activity_details", "2", 2, "{'a': 1}", None),
                  (1, "activity_details", "3", 2, "{}", None), (1, "activity_details", "4", 2, "[]", None))
    assert {r.entity_key: r.channels for r in profiling.channel_catalog(p).collect()} == {"1": ["?", "a", "b"], "3": []}


def test_corrupt_clocks(spark):
    times = {1: [0.0, 2.0, 4.0, 518791.0], 2: [-1.0, 5.0, float("nan"), float("inf")], 3: [0.0, 86400.0], 4: [86401.0, 86402.0]}
    samples = spark.createDataFrame([(a, t) for a, ts in times.items() for t in ts], "activity_id long, elapsed_s double")
    kept = sorted((r.activity_id, r.elapsed_s) for r in signals.with_corrupt_clock(samples, 86400).filter("NOT corrupt").collect())
    assert kept == [(1, 0.0), (1, 2.0), (1, 4.0), (2, 5.0), (3, 0.0), (3, 86400.0)]


def test_cursor_replays(spark):
    runs = spark.createDataFrame([(1, i, AT(2024, 1, d, 6), DAY(2024, 1, d)) for i, d in enumerate((10, 11, 12))], "athlete_id long, run_id long, started_at timestamp_ntz, run_day date")
    failures = spark.createDataFrame([(1, DAY(2024, 1, 10), AT(2024, 1, 11, 5)), (1, DAY(2024, 1, 1), AT(2024, 1, 9)), (1, DAY(2024, 1, 12), AT(2024, 1, 12, 6))],
                                     "athlete_id long, day date, fetched_at timestamp_ntz")
    got = [(r.start_date.day, r.first_failed and r.first_failed.day, r.new_cursor.day) for r in replays.wellness_replay(runs, failures, 5).orderBy("run_id").collect()]
    assert got == [(5, None, 9), (9, 10, 9), (9, 10, 9)]  # the last failure lands as the third run starts, too late for it
    summaries = spark.createDataFrame([(1, AT(2024, 1, d, h), AT(2024, 1, s, 7)) for d, h, s in ((9, 0, 8), (9, 0, 1), (10, 7, 4), (10, 7, 6), (12, 6, 12))],
                                      "athlete_id long, fetched_at timestamp_ntz, start_time_local timestamp_ntz")
    stored = spark.createDataFrame([(1, AT(2024, 1, 7))], "athlete_id long, newest timestamp_ntz")
    got = [(r.window_start.day, r.window_end.day, r.applied) for r in replays.activity_replay(runs, summaries, stored, 30).orderBy("run_id").collect()]
    assert got == [(4, 10, 1), (5, 11, 2), (5, 12, 2)]


def test_rounding_leaves_infinite_values(spark):
    [r] = spark.sql("SELECT double('inf') a, double('-inf') b, 2.675D c").select(*[round_half_even(c, 2).alias(c) for c in "abc"]).collect()
    assert tuple(r) == (float("inf"), float("-inf"), 2.67)
