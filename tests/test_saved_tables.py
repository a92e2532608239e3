"""Saved tables outlive later jobs, and rows survive odd input."""

import datetime as dt
import json

import pytest

from pacework.functions.jsontext import json_valid
from pacework.operators.signals import hr_zone_times
from pacework.plans import jobs
from pacework.plans.context import JobContext
from pacework.sources.archive import payload_versions, raw_archive
from pacework.sources.envelope import ENVELOPE


@pytest.fixture()
def own_folder(spark, data_root, tmp_path):
    """A view of the small tables under a path of its own, so it gets its own saved tables."""
    for name in ("payloads", "activities", "activity_samples", "athletes", "sync_runs", "target_settings", "target_edits"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_root}/sf0.001/{name}.parquet")
    return str(tmp_path)


def test_jobs_build_on_what_others_saved(spark, own_folder):
    saved = lambda name: JobContext(spark, own_folder).store.read(name)
    ids = {r.activity_id for r in jobs.activity_ingest(spark, own_folder).select("activity_id").collect()}
    done = {r.activity_id for r in jobs.detail_outcome(spark, own_folder).filter("details_synced").collect()}
    assert done
    jobs.decoupling_backfill(spark, own_folder)
    after = saved("activities").collect()
    assert ids <= {r.activity_id for r in after} and done <= {r.activity_id for r in after if r.details_synced}
    jobs.archive_backfill(spark, own_folder)
    assert ids <= {r.activity_id for r in saved("activities").collect()}
    keys = ("athlete_id", "source", "entity_key")
    before = set(saved("raw_archive").select(*keys).collect())
    jobs.raw_archive(spark, own_folder)
    assert set(saved("raw_archive").select(*keys).collect()) == before


def test_json_validity(spark):
    cases = {'{"a": 1}': True, '{"a": 1}\n': True, " [1, 2] ": True, "null": True, '"x"': True, "1.5": True, '{"a": 1, "a": 2}': True,
             "404 Not Found": False, '{"a":1} {"b":2}': False, "{}]": False, "1, 2": False, '{"a": 1': False, "": False, "<html>": False, None: False}
    df = spark.createDataFrame([(t, v) for t, v in cases.items()], "text string, want boolean")
    assert [r for r in df.select("text", "want", json_valid("text").alias("got")).collect() if r.want != r.got] == []


def _payloads(spark, rows):
    """Rows of (athlete, source, key, day fetched, payload, error); all made up for the test."""
    return spark.createDataFrame([(a, s, k, None, dt.datetime(2024, 1, d), i, p, e) for i, (a, s, k, d, p, e) in enumerate(rows)], ENVELOPE)


def test_settled_details_are_not_decoded_again(spark, own_folder):
    first = sorted(jobs.detail_outcome(spark, own_folder).collect(), key=lambda r: r.activity_id)
    again = sorted(jobs.detail_outcome(spark, own_folder).collect(), key=lambda r: r.activity_id)
    assert first == again
    decoded = {r.activity_id for r in JobContext(spark, own_folder).store.read("decoded_samples").select("activity_id").distinct().collect()}
    assert decoded <= {r.activity_id for r in first if r.outcome == "pending"}


def test_laps_do_not_decode_samples(spark, own_folder):
    plan = jobs._details(JobContext(spark, own_folder)).laps._jdf.queryExecution().optimizedPlan().toString()
    assert "lapDTOs" in plan and "activityDetailMetrics" not in plan


def test_versions_of_a_payload(spark):
    texts = ['{"a": 2, "b": "1.0"}', '{"b":"1.0","a":2.0e0}', '{"a": 2, "b": "1"}', "{}", '{"a": 2, "b": "1.0"}']
    got = payload_versions(_payloads(spark, [(1, "hrv", "2024-01-02", d, t, None) for d, t in enumerate(texts, 1)])).orderBy("version").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.fetches, r.payload) for r in got] == [
        (1, 1, 3, 2, texts[0]), (2, 3, 5, 1, texts[2]), (3, 5, None, 1, texts[4])]


def test_zone_times(spark):
    samples = spark.createDataFrame([(1, 0.0, 125.0), (1, 2.0, 150.0), (1, 5.0, 150.0), (1, 500.0, None), (2, 0.0, None)], "activity_id long, elapsed_s double, hr double")
    acts = spark.createDataFrame([(1, 7, "running", *[None] * 5), (2, 7, "running", *[None] * 5)], "activity_id long, athlete_id long, type_key string, "
                                 + ", ".join(f"hr_z{i}_s double" for i in range(1, 6)))
    zones = spark.createDataFrame([(7, "DEFAULT", 100, 120, 140, 160, 180)], "athlete_id long, sport string, " + ", ".join(f"z{i}_floor int" for i in range(1, 6)))
    assert [tuple(r) for r in hr_zone_times(samples, acts, zones, zones).collect()] == [(1, 7, 0.0, 2.0, 3.0, 0.0, 0.0, True)]


def test_number_spelling_starts_no_version(spark):
    versions = [['{"a": 1e20, "b": "1e2"}', '{"b": "1e2", "a": 100000000000000000000}', '{"a": 10.0E+19, "b": "1e2"}'], ['{"a": 1e20, "b": "100"}'],
                ['[[1e2], [], -2.50]', '[[100.0],[],-25e-1]'], ['[[], [100], -2.5]'], ['[0.0, 1e-7]', '[0e5, 0.0000001]'], ['[0, 1e-8]']]
    texts = [t for same in versions for t in same]
    got = payload_versions(_payloads(spark, [(1, "hrv", "2024-01-02", d, t, None) for d, t in enumerate(texts, 1)])).orderBy("version").collect()
    assert [(r.payload, r.fetches) for r in got] == [(same[0], len(same)) for same in versions]
