"""Text comparison rules of the ticketing system.

Stored text does not follow one case and may carry trailing spaces, and the
source system compared text ignoring case and trailing spaces (leading spaces
do count). ``text_key`` is that comparison key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c) -> Column:
    """Comparison key: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def text_is(c, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing spaces (null is false)."""
    return F.coalesce(text_key(c) == F.lit(value.rstrip(" ").lower()), F.lit(False))


def text_in(c, *values: str) -> Column:
    return F.coalesce(text_key(c).isin([v.rstrip(" ").lower() for v in values]),
                      F.lit(False))


def full_name(first, last) -> Column:
    """``first + ' ' + last``; null if either part is null, as SQL ``+`` does."""
    return F.concat(col(first), F.lit(" "), col(last))


def blank_to_null(c) -> Column:
    """Treat an empty or all-space string as missing."""
    c = col(c)
    return F.when(F.trim(c) != F.lit(""), c)
