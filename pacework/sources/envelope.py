"""The landing envelope: one row per fetch of one vendor payload.

Every ingest starts here.  A fetch is ``failed`` when it carries an error,
``rejected`` when its source, key or JSON text is unusable, ``empty`` when
the vendor had no data (NULL, ``null``, ``{}`` or ``[]``) and ``ok``
otherwise.  Only ok fetches feed the archive and the typed tables; failed
and empty fetches erase nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacework.functions.jsontext import json_empty_text, json_kind_of_valid, json_valid

ENVELOPE = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("entity_key", T.StringType()),
    T.StructField("ref_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Payload kinds fetched once per activity, keyed by the activity id.
ACTIVITY_SOURCES = ("activity_summary", "activity", "activity_details", "activity_splits")
# Payload kinds fetched once per calendar day, keyed by the ISO date.
DAILY_SOURCES = (
    "user_summary", "hrv", "sleep", "stress", "training_status",
    "training_readiness", "max_metrics", "body_battery_events",
)
# Current-state payloads, keyed 'latest'.
STATE_SOURCES = ("hr_zones", "cycling_ftp", "lactate_threshold", "race_predictions", "user_profile")
ALL_SOURCES = ACTIVITY_SOURCES + DAILY_SOURCES + STATE_SOURCES

FETCH_ORDER = ("fetched_at", "seq")
ENVELOPE_KEY = ("athlete_id", "source", "entity_key", "fetched_at", "seq")


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed fetches with the declared envelope schema (never inferred)."""
    return spark.read.schema(ENVELOPE).format(fmt).load(path)


def _key_fits(source: Column, key: Column) -> Column:
    iso = key.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & key.try_cast("date").isNotNull()
    return (
        F.when(source.isin(*ACTIVITY_SOURCES), key.rlike(r"^[0-9]+$"))
        .when(source.isin(*DAILY_SOURCES), iso)
        .when(source.isin(*STATE_SOURCES), key == "latest")
        .otherwise(F.lit(False))
    )


def reject_reason(valid: Column) -> Column:
    """Why a fetch is unusable, NULL when it is usable (errors are not rejects)."""
    src, key, payload = F.col("source"), F.col("entity_key"), F.col("payload")
    return (
        F.when(F.col("error").isNotNull(), F.lit(None).cast("string"))
        .when(~F.coalesce(src.isin(*ALL_SOURCES), F.lit(False)), F.lit("unknown_source"))
        .when(payload.isNotNull() & ~valid, F.lit("invalid_json"))
        .when(~F.coalesce(_key_fits(src, key), F.lit(False)), F.lit("bad_entity_key"))
    )


def classify_fetches(df: DataFrame) -> DataFrame:
    """Add ``status``, ``json_kind`` and ``reject_reason`` to envelope rows.

    The payload is parsed once (failed fetches are not parsed at all); kind
    and emptiness come from its trimmed text.
    """
    df = df.withColumn("_valid", F.when(F.col("error").isNull(), json_valid("payload")))
    valid = F.col("_valid")
    out = df.withColumn("reject_reason", reject_reason(valid))
    status = (
        F.when(F.col("error").isNotNull(), F.lit("failed"))
        .when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
        .when(json_empty_text("payload"), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    out = out.withColumn("status", status)
    kind = json_kind_of_valid("payload")
    return out.withColumn(
        "json_kind", F.when((F.col("status") == "ok") & kind.isin("object", "array"), kind)
    ).drop("_valid")


def usable_fetches(df: DataFrame, sources: tuple[str, ...] | None = None) -> DataFrame:
    """Envelope rows whose status is ok, optionally of some sources only.

    The source filter comes first so Parquet skips other sources' row groups.
    """
    if sources is not None:
        df = df.filter(F.col("source").isin(*sources))
    return classify_fetches(df).filter(F.col("status") == "ok").drop("status", "reject_reason")


def successful_fetches(df: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """Fetches of the given sources without an error and with a fitting key.

    Unlike ``usable_fetches`` these include empty and unparseable payloads:
    normalizers that must turn an empty newest fetch into "no data" need them.
    """
    df = df.filter(F.col("source").isin(*sources) & F.col("error").isNull())
    return df.filter(F.coalesce(_key_fits(F.col("source"), F.col("entity_key")), F.lit(False)))


def latest_per_key(df: DataFrame, keys: list[str], order: tuple[str, ...] = FETCH_ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``row_number() = 1`` is planned as a group limit that already runs
    before the shuffle, so each task forwards at most one row per key: a key
    fetched millions of times costs one row per task, not a hot partition.
    Payload text joins the ordering only to make exact-tie choices
    deterministic.
    """
    order_cols = [F.col(c).desc_nulls_last() for c in order]
    if "payload" in df.columns and "payload" not in order:
        order_cols.append(F.col("payload").desc_nulls_last())
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
