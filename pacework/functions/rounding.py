"""Decimal rounding that matches round-half-even on the exact binary value.

Spark's ``round`` rounds half up and ``bround`` rounds the shortest decimal
representation, so 2.675 (stored as 2.67499999...) would become 2.68 with
either.  ``format_number`` goes through ``java.text.DecimalFormat`` which
rounds the exact binary value half-even: 2.675 -> 2.67 and 81.25 -> 81.2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, half-even on its binary value.

    NULL, infinite values and NaN stay as they are.  The pattern has no grouping
    separator, so the text casts straight back to double.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = "0." + "0" * places if places > 0 else "0"
    finite = F.abs(c) < float("inf")  # NaN ranks above infinity
    return F.when(finite, F.call_function("format_number", F.when(finite, c), F.lit(pattern)).cast("double")).otherwise(c.cast("double"))


def round_half_up(col: Column | str) -> Column:
    """Round to a whole number, halves away from zero (for display labels)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0)
