"""What every job shares: the session, its input tables and its warehouse."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pacework.session import configure, warehouse_for
from pacework.sources.envelope import ENVELOPE
from pacework.sources.store import TableStore
from pacework.sources.tables import read_table

# Report date used when a job is not given one; every report takes ``as_of``
# explicitly so results never depend on the wall clock.
DEFAULT_AS_OF = date(2024, 12, 30)


def default_now(as_of: date) -> datetime:
    """Clock reading for ingest timestamps and staleness: midnight of ``as_of``."""
    return datetime(as_of.year, as_of.month, as_of.day)


class SavedTables(str):
    """A data folder whose saved tables, where jobs have left any, stand in for the stored ones.

    Any report takes it in place of the plain path: ``jobs.weekly_summary(spark,
    SavedTables("/data"))`` shows what the last ingest saved.
    """


@dataclass
class JobContext:
    """Input tables of one data folder and the warehouse its jobs write to."""

    spark: SparkSession
    tables_dir: str
    as_of: date = DEFAULT_AS_OF
    now: datetime | None = None
    _cache: dict = field(default_factory=dict)

    def __post_init__(self):
        configure(self.spark)
        if isinstance(self.as_of, str):
            self.as_of = date.fromisoformat(self.as_of)
        if self.now is None:
            self.now = default_now(self.as_of)
        self.store = TableStore(self.spark, warehouse_for(self.spark, self.tables_dir))

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            saved = self.saved(name)
            if saved is not None:
                df = saved
            elif name == "payloads":
                df = self.spark.read.schema(ENVELOPE).parquet(f"{self.tables_dir.rstrip('/')}/payloads.parquet")
            else:
                df = read_table(self.spark, self.tables_dir, name)
            self._cache[name] = df
        return self._cache[name]

    def saved(self, name: str) -> DataFrame | None:
        """The saved table for a report on saved tables, else None."""
        return self.store.read(name) if isinstance(self.tables_dir, SavedTables) else None
