"""The raw archive: newest usable payload per athlete, source and entity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacework.sources.envelope import latest_per_key, usable_fetches

ARCHIVE_KEY = ["athlete_id", "source", "entity_key"]
ARCHIVE_COLUMNS = ["athlete_id", "source", "entity_key", "ref_date", "fetched_at", "payload"]


def raw_archive(payloads: DataFrame, settle: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Keep the newest ok fetch by (fetched_at, seq) for every archive key.

    Failed, rejected and empty fetches are dropped before the choice, so they
    never erase an earlier payload.  The result does not depend on row order
    and replaying the same fetches changes nothing.

    Most entities are fetched once.  Those fetched again are found on the key
    columns alone, and only their payloads are shuffled and ranked.  ``settle``
    may write that list, so that Spark knows its size and can send it to the
    payloads instead of shuffling both.
    """
    again = settle(payloads.groupBy(*ARCHIVE_KEY).count().filter(F.col("count") > 1).select(*ARCHIVE_KEY))
    once = usable_fetches(payloads.join(again, ARCHIVE_KEY, "left_anti")).select(*ARCHIVE_COLUMNS)
    ranked = usable_fetches(payloads.join(again, ARCHIVE_KEY, "left_semi")).select(*ARCHIVE_COLUMNS, "seq")
    return once.unionByName(latest_per_key(ranked, ARCHIVE_KEY).select(*ARCHIVE_COLUMNS))


def merge_into_archive(archive: DataFrame, fetches: DataFrame) -> DataFrame:
    """Fold new fetches into an existing archive; newest (fetched_at, seq) wins.

    Archive rows carry no ``seq``; an archived row ranks below any new fetch
    with the same ``fetched_at`` only when that fetch has a higher seq, so
    archive rows are given the lowest seq.
    """
    old = archive.select(*ARCHIVE_COLUMNS).withColumn("seq", F.lit(None).cast("long"))
    new = usable_fetches(fetches).select(*ARCHIVE_COLUMNS, "seq")
    both = old.unionByName(new)
    return latest_per_key(both, ARCHIVE_KEY).select(*ARCHIVE_COLUMNS)


_STRING, _NUMBER = r'"(?:[^"\\]++|\\.)*+"', r"-?[0-9][0-9.]*+(?:[eE][-+]?[0-9]++)?"


def _plain_number(text: Column) -> Column:
    """One spelling for each value of a JSON number: its digits without outer zeros, and a power of ten."""
    text = F.upper(text)
    mantissa = F.substring_index(text, "E", 1)
    power = F.when(text.contains("E"), F.substring_index(text, "E", -1).try_cast("long")).otherwise(0)
    decimals = F.when(mantissa.contains("."), F.length(mantissa) - F.instr(mantissa, ".")).otherwise(0)
    digits = F.ltrim(F.translate(mantissa, "-.", ""), F.lit("0"))
    short = F.rtrim(digits, F.lit("0"))
    scaled = F.concat(F.when(text.startswith("-"), "-").otherwise(""), short, F.lit("E"), (power - decimals + F.length(digits) - F.length(short)).cast("string"))
    return F.when(short == "", "0").otherwise(F.coalesce(scaled, text))


def payload_versions(payloads: DataFrame) -> DataFrame:
    """One row per distinct version of an entity's payload, in the order fetched.

    A fetch starts a version when its payload differs as JSON from the one
    before: key order, blanks and spellings like 2.0 or 2e0 for 2 are no
    difference.  Payloads too large to parse as a value are compared as text.
    """
    ok = usable_fetches(payloads).select(*ARCHIVE_COLUMNS, "seq").distinct()
    parsed = F.coalesce(F.to_json(F.try_parse_json("payload")), F.col("payload"))
    # Parsed values keep a trailing .0 of numbers with an exponent; strings pass through unchanged.
    same = F.regexp_replace(parsed, rf"({_STRING})|(?<=[0-9])\.0(?![0-9])", "$1")
    # Exponents are rare, so numbers are only taken apart for entities that have one in some payload.
    numbers = F.filter(F.regexp_extract_all(parsed, F.lit(f"{_STRING}|({_NUMBER})"), F.lit(1)), lambda n: n != "")
    apart = F.concat(F.regexp_replace(parsed, f"({_STRING})|{_NUMBER}", "$1#"), F.array_join(F.transform(numbers, _plain_number), ","))
    scientific = F.max(F.col("payload").rlike("[0-9][eE][-+]?[0-9]")).over(Window.partitionBy(*ARCHIVE_KEY))
    ok = ok.withColumn("scientific", scientific).withColumn("digest", F.sha2(F.when(F.col("scientific"), apart).otherwise(same), 256))
    order = Window.partitionBy(*ARCHIVE_KEY).orderBy("fetched_at", "seq", "payload")
    new = F.coalesce((F.col("digest") != F.lag("digest").over(order)).cast("int"), F.lit(1))
    fetches = ok.withColumn("new", new).withColumn("version", F.sum("new").over(order).cast("int"))
    counts = fetches.groupBy(*ARCHIVE_KEY, "version").agg(F.count("*").alias("fetches"))
    firsts = fetches.filter("new = 1").withColumn(
        "valid_to", F.lead("fetched_at").over(Window.partitionBy(*ARCHIVE_KEY).orderBy("version")))
    return firsts.join(counts, [*ARCHIVE_KEY, "version"]).select(
        *ARCHIVE_KEY, "version", F.col("fetched_at").alias("valid_from"), "valid_to", "fetches", "payload")
