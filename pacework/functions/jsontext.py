"""Checks on JSON text held in string columns.

A text is valid when it can stand as the only element of an array and as
the only value of an object.  Either test alone lets some trailing text
through.  The second parses strictly: names and strings need double quotes,
strings hold no raw line breaks, and NaN is no number.  Both stream over the
text, so payloads of any size pass, and duplicate object keys are legal (the
later one wins).  Kind and emptiness are read from the trimmed text itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that JSON allows around values.
BLANKS = " \t\r\n"
#: Parser settings that put any text that is not strict JSON into the column ``bad``.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "bad", "maxStringLen": "2000000000"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_valid(col: Column | str) -> Column:
    """True when the text is one complete JSON value, NULL text gives False."""
    c = _c(col)
    element = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    value = F.from_json(F.concat(F.lit('{"k":'), c, F.lit("}")), "k string, bad string", STRICT)
    return F.coalesce(element & value["bad"].isNull(), F.lit(False))


def json_kind_of_valid(col: Column | str) -> Column:
    """'object', 'array', 'null' or 'scalar' for text already known to be valid JSON."""
    t = F.btrim(_c(col), F.lit(BLANKS))
    first = F.substring(t, 1, 1)
    return F.when(first == "{", "object").when(first == "[", "array").when(t == "null", "null").otherwise("scalar")


def json_empty_text(col: Column | str) -> Column:
    """True for NULL text and for text spelling null, {} or [] (blanks allowed inside)."""
    c = _c(col)
    return c.isNull() | F.btrim(c, F.lit(BLANKS)).rlike(r"^(null|\{\s*\}|\[\s*\])$")


def json_empty(col: Column | str) -> Column:
    return json_empty_text(col)


def json_kind(col: Column | str) -> Column:
    """Kind of valid JSON text, NULL when the text is not valid JSON."""
    return F.when(json_valid(col), json_kind_of_valid(col))


def json_usable(col: Column | str) -> Column:
    """Valid JSON text that is not null, {} or []."""
    c = _c(col)
    return ~json_empty_text(c) & json_valid(c)
