"""Readers for the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORED_TABLES = (
    "payloads",
    "activities",
    "activity_samples",
    "athletes",
    "target_settings",
    "target_edits",
    "sync_runs",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Parquet supplies the schema."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
