"""Sport families and disciplines derived from an activity's type key.

Matching is exact: case, padding and any other character count, so
``'Running'`` and ``' cycling'`` fall into ``other``.  A NULL type key is
``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type keys of each sport family, as the device vendor spells them.
SPORT_TYPE_KEYS: dict[str, tuple[str, ...]] = {
    "run": ("running", "trail_running", "treadmill_running", "track_running", "indoor_running"),
    "ride": ("cycling", "road_biking", "gravel_cycling", "indoor_cycling", "virtual_ride", "mountain_biking"),
    "swim": ("lap_swimming", "open_water_swimming"),
    "strength": ("strength_training",),
    "walk": ("walking", "hiking"),
    "mobility": ("mobility", "yoga", "pilates"),
}

# Sports shown as columns of the weekly pivot, in display order.
PIVOT_SPORTS: tuple[str, ...] = ("run", "ride", "swim", "strength", "walk", "mobility", "other")

# Sports whose activities carry second-by-second detail payloads.
DETAIL_SPORTS: tuple[str, ...] = ("run", "ride", "swim")

# Disciplines for "newest of each kind"; indoor running is not a run here.
DISCIPLINE_TYPE_KEYS: dict[str, tuple[str, ...]] = {
    "run": ("running", "trail_running", "treadmill_running", "track_running"),
    "ride": ("cycling", "road_biking", "gravel_cycling", "indoor_cycling", "virtual_ride", "mountain_biking"),
    "pool_swim": ("lap_swimming",),
    "open_water": ("open_water_swimming",),
}


def _lookup(type_key: Column, table: dict[str, tuple[str, ...]], fallback: Column) -> Column:
    expr = None
    for name, keys in table.items():
        cond = type_key.isin(*keys)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(fallback)


def sport_of(type_key: Column | str = "type_key") -> Column:
    """Sport family of a type key: one of SPORT_TYPE_KEYS, 'other' or 'unknown'."""
    tk = F.col(type_key) if isinstance(type_key, str) else type_key
    return F.when(tk.isNull(), F.lit("unknown")).otherwise(_lookup(tk, SPORT_TYPE_KEYS, F.lit("other")))


def discipline_of(type_key: Column | str = "type_key") -> Column:
    """Discipline of a type key, NULL when it is none of DISCIPLINE_TYPE_KEYS."""
    tk = F.col(type_key) if isinstance(type_key, str) else type_key
    return _lookup(tk, DISCIPLINE_TYPE_KEYS, F.lit(None).cast("string"))
