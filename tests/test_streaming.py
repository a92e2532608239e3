"""Streams resume from their checkpoint and end equal to the one-shot batch result."""

import glob
import os
import random

import pyarrow.parquet as pq
import pytest

from pacework.plans import jobs
from pacework.plans.context import JobContext
from pacework.sources.store import TableStore
from pacework.sources.tables import STORED_TABLES
from pacework.streaming import ingest
from tests.compare import rows_of_spark


def _land(src_dir, landing, parts, seed):
    """Shuffle the payload rows and split them over ``parts`` files (arrival order is random)."""
    t = pq.read_table(f"{src_dir}/payloads.parquet")
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    chunks = [idx[i::parts] for i in range(parts)]
    os.makedirs(landing, exist_ok=True)
    return [(t.take(c), f"{landing}/payloads-{i:03d}.parquet") for i, c in enumerate(chunks)]


def _tables_copy(src_dir, dst):
    os.makedirs(dst, exist_ok=True)
    for n in STORED_TABLES:
        os.symlink(f"{src_dir}/{n}.parquet", f"{dst}/{n}.parquet")
    return dst


@pytest.mark.parametrize("stream, batch", [
    ("streaming_raw_archive", "raw_archive"),
    ("streaming_wellness_upsert", "wellness_ingest"),
    ("streaming_detail_ingest", "sample_ingest"),
])
def test_stream_restart_equals_batch(spark, data_root, tmp_path, stream, batch):
    src = f"{data_root}/sf0.01"
    tables = _tables_copy(src, str(tmp_path / "tables"))
    landing = str(tmp_path / "landing")
    files = _land(src, landing, 3, seed=7)
    fn = getattr(ingest, stream)
    for t, path in files[:2]:
        pq.write_table(t, path)
    fn(spark, tables, landing_dir=landing, files_per_batch=1, parts=4)
    for t, path in files[2:]:
        pq.write_table(t, path)
    out = fn(spark, tables, landing_dir=landing, files_per_batch=1, parts=4)
    # A third start with nothing new changes nothing.
    again = fn(spark, tables, landing_dir=landing, files_per_batch=1, parts=4)
    want = getattr(jobs, batch)(spark, src)
    cols = want.columns
    assert rows_of_spark(out, cols) == rows_of_spark(want, cols)
    assert rows_of_spark(again, cols) == rows_of_spark(want, cols)


def test_all_streamed_tables_equal_the_batch_result(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    tables = _tables_copy(src, str(tmp_path / "tables"))
    landing = str(tmp_path / "landing")
    (first, one), (second, two) = _land(src, landing, 2, seed=3)
    pq.write_table(first, one)
    ingest.streaming_ingest(spark, tables, landing_dir=landing, parts=3)
    pq.write_table(second, two)
    counts = {r.table_name: r.rows for r in ingest.streaming_ingest(spark, tables, landing_dir=landing, parts=3).collect()}

    c = JobContext(spark, src)
    whole = ingest.Touched(c.table("payloads"), {t: c.table(t) for t in ("activities", "activity_samples")}, lambda df: df)
    store = JobContext(spark, tables).store
    for name, want in ingest.typed_tables(whole, c.now).items():
        rows = rows_of_spark(want, want.columns)
        assert rows_of_spark(store.read(f"streams/ingest/{name}"), want.columns) == rows, name
        assert counts[ingest.TABLES[name][1]] == len(rows), name
    for name, job in {"daily_wellness": jobs.wellness_ingest, "training_status": jobs.training_status_ingest, "training_readiness": jobs.readiness_ingest,
                      "biometrics": jobs.biometrics_ingest, "hr_zone_config": jobs.hr_zone_ingest, "raw_archive": jobs.raw_archive}.items():
        want = job(spark, src)
        assert rows_of_spark(store.read(f"streams/ingest/{name}"), want.columns) == rows_of_spark(want, want.columns), name


def test_a_change_leaves_other_parts_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(a, d, a * d) for a in range(30) for d in range(3)], "athlete long, day int, value long")
    store.replace("t", "athlete", rows, rows.select("athlete"), parts=5)
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/t/*/*/*.parquet")}
    before = files()
    fresh = spark.createDataFrame([(7, 9, -1, "new")], "athlete long, day int, value long, note string")
    store.replace("t", "athlete", fresh, fresh.select("athlete"))
    new = set(files()) - set(before)
    assert before.items() <= files().items() and len({os.path.dirname(f) for f in new}) == 1
    got = {tuple(r) for r in store.read("t").collect()}
    assert got == {(a, d, a * d, None) for a in range(30) for d in range(3) if a != 7} | {(7, 9, -1, "new")}

    # A part that loses all rows is empty, not as it was before.
    store.replace("t", "athlete", fresh.limit(0), rows.select("athlete"))
    assert store.read("t").count() == 0
    store.replace("t", "athlete", fresh, fresh.select("athlete"), version="b1")
    store.replace("t", "athlete", fresh, fresh.select("athlete"), version="b1")
    assert store.read("t", "b2").count() == 1
