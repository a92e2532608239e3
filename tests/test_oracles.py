"""Every job with a DuckDB statement of its result returns exactly that result."""

import pytest

from pacework.plans import jobs
from pacework.plans.oracles import ORACLE_SQL
from tests.compare import duckdb_over, rows_of_duckdb, rows_of_spark

TABLES = ["payloads", "activities", "activity_samples", "athletes", "target_settings", "target_edits", "sync_runs"]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    d = f"{data_root.rstrip('/')}/{scale}"
    df = getattr(jobs, name)(spark, d)
    con = duckdb_over(d, TABLES)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duckdb(con, ORACLE_SQL[name], cols)
    assert len(got) == len(want)
    assert got == want
